"""Reference SQL (DuckDB dialect) for the profiling jobs, used by the tests."""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT TARGET, count(*) AS rows FROM application_train GROUP BY TARGET)
SELECT TARGET, rows::BIGINT AS rows, rows / sum(rows) OVER () AS share,
       (sum(CASE WHEN TARGET = 0 THEN rows END) OVER ()) / nullif(sum(CASE WHEN TARGET = 1 THEN rows END) OVER (), 0) AS neg_pos_ratio
FROM c
"""

ALL_APPLICANTS_SQL = """
SELECT SK_ID_CURR, 'train' AS split, TARGET::INT AS TARGET, AMT_CREDIT FROM application_train
UNION ALL
SELECT SK_ID_CURR, 'test' AS split, NULL::INT AS TARGET, AMT_CREDIT FROM application_test
"""

APPLICANT_PREFIX_SAMPLE_SQL = """
SELECT SK_ID_CURR, TARGET, AMT_CREDIT FROM application_train ORDER BY SK_ID_CURR LIMIT 5000
"""

CLIENT_FILTER_SQL = """
SELECT SK_ID_CURR, AMT_CREDIT, CASE WHEN CODE_GENDER = 'F' THEN 'Female' ELSE 'Male' END AS gender_label,
       floor(DAYS_BIRTH / -365)::INT AS age_years
FROM application_test
WHERE AMT_CREDIT BETWEEN 0 AND 4000000 AND DAYS_BIRTH > -365 * 71 AND DAYS_BIRTH <= -365 * 20
"""

CLUSTER_GINI_SQL = """
WITH s AS (SELECT ORGANIZATION_TYPE, count(*) AS c FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1),
r AS (SELECT c, row_number() OVER (ORDER BY c, ORGANIZATION_TYPE) AS i, count(*) OVER () AS n FROM s)
SELECT count(*)::BIGINT AS clusters, sum(c)::BIGINT AS rows, sum((2 * i - n - 1) * c) / (any_value(n) * sum(c)) AS gini FROM r
"""

CLUSTER_PROFILE_SQL = """
WITH g AS (SELECT NAME_INCOME_TYPE AS cluster, count(*) AS size, avg(AMT_CREDIT) AS mean_AMT_CREDIT,
                  avg(AMT_INCOME_TOTAL) AS mean_AMT_INCOME_TOTAL, avg(EXT_SOURCE_3) AS mean_EXT_SOURCE_3,
                  avg(DAYS_BIRTH) AS mean_DAYS_BIRTH, avg(TARGET) AS default_rate
           FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY 1)
SELECT cluster, size::BIGINT AS size, size / sum(size) OVER () AS share, mean_AMT_CREDIT, mean_AMT_INCOME_TOTAL,
       mean_EXT_SOURCE_3, mean_DAYS_BIRTH, default_rate FROM g
"""

MISSING_VALUES_TABLE_SQL = """
WITH l AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
m AS (SELECT column_name, count_if(v IS NULL OR v = 'NaN')::BIGINT AS missing_values, count(*) AS n FROM l GROUP BY 1)
SELECT column_name, missing_values, round_even(100.0 * missing_values / n, 1) AS pct_of_total,
       row_number() OVER (ORDER BY round_even(100.0 * missing_values / n, 1) DESC, missing_values / n DESC, column_name)::INT AS rank
FROM m WHERE missing_values > 0
"""

REMOVE_MISSING_COLUMNS_SQL = """
WITH tr AS (SELECT column_name, 100.0 * count_if(v IS NULL OR v = 'NaN') / count(*) AS p
            FROM (SELECT COLUMNS(lambda c: c NOT IN ('SK_ID_CURR', 'TARGET'))::VARCHAR FROM application_train)
                 UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY 1),
te AS (SELECT column_name, 100.0 * count_if(v IS NULL OR v = 'NaN') / count(*) AS p
       FROM (SELECT COLUMNS(lambda c: c <> 'SK_ID_CURR')::VARCHAR FROM application_test)
            UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY 1)
SELECT column_name, tr.p AS pct_missing_train, te.p AS pct_missing_test,
       (tr.p > 90 OR te.p > 90) AS dropped_at_90, (tr.p > 75 OR te.p > 75) AS dropped_at_75
FROM tr JOIN te USING (column_name)
"""

FEATURE_KINDS_SQL = """
WITH l AS (FROM (SELECT COLUMNS(lambda c: c NOT IN ('SK_ID_CURR', 'TARGET'))::VARCHAR FROM application_train)
           UNPIVOT (v FOR feature IN (COLUMNS(*)))),
d AS (SELECT feature, count(DISTINCT v)::BIGINT AS n_distinct FROM l GROUP BY 1),
t AS (SELECT column_name AS feature,
             CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
      FROM information_schema.columns WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET'))
SELECT t.feature, t.data_type, coalesce(d.n_distinct, 0) AS n_distinct,
       CASE WHEN coalesce(d.n_distinct, 0) <= 3 THEN 'categorical' ELSE 'continuous' END AS kind
FROM t LEFT JOIN d USING (feature)
"""
