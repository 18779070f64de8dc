"""Reference SQL (DuckDB dialect) restating the history roll-ups over the raw tables,
used by the tests to check the Spark jobs value for value."""

BUREAU_LOAN_COUNTS_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
c AS (SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS n FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(c.n, 0)::BIGINT AS previous_loan_counts FROM apps a LEFT JOIN c USING (SK_ID_CURR)
"""

# Numeric statistics of one table per key, long form.  {cols} lists the numeric columns.
_NUMERIC_LONG = """
WITH src AS (SELECT {key} AS k, {casts} FROM {table} WHERE {key} IS NOT NULL),
l AS (FROM src UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (k))))),
s AS (SELECT k, col, count(v)::DOUBLE AS "count", avg(v) AS "mean", max(v) AS "max", min(v) AS "min",
             coalesce(sum(v), 0)::DOUBLE AS "sum" FROM l GROUP BY k, col),
u AS (FROM s UNPIVOT INCLUDE NULLS (value FOR stat IN ("count", "mean", "max", "min", "sum")))
SELECT k AS {key}, '{prefix}_' || col || '_' || stat AS feature, value FROM u
"""


def _casts(cols):
    return ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in cols)


BUREAU_NUMERIC = [
    "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
    "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
    "DAYS_CREDIT_UPDATE", "AMT_ANNUITY",
]
PREVIOUS_NUMERIC = [
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE", "HOUR_APPR_PROCESS_START",
    "RATE_DOWN_PAYMENT", "DAYS_DECISION", "SELLERPLACE_AREA", "CNT_PAYMENT", "DAYS_FIRST_DUE", "DAYS_TERMINATION",
    "NFLAG_INSURED_ON_APPROVAL",
]
INSTALLMENTS_NUMERIC = [
    "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT",
    "AMT_PAYMENT",
]

BUREAU_NUMERIC_BY_CLIENT_SQL = _NUMERIC_LONG.format(
    key="SK_ID_CURR", casts=_casts(BUREAU_NUMERIC), table="bureau", prefix="bureau"
)
PREVIOUS_NUMERIC_BY_CLIENT_SQL = _NUMERIC_LONG.format(
    key="SK_ID_CURR", casts=_casts(PREVIOUS_NUMERIC), table="previous_application", prefix="previous"
)

BUREAU_CATEGORICAL_COUNTS_SQL = """
WITH src AS (SELECT SK_ID_CURR AS k, CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM bureau WHERE SK_ID_CURR IS NOT NULL),
l AS (FROM src UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (k))))),
levels AS (SELECT DISTINCT col, v AS level FROM l WHERE v IS NOT NULL),
n AS (SELECT k, count(*) AS rows FROM src GROUP BY k),
hits AS (SELECT l.k, lv.col, lv.level, count_if(l.v = lv.level) AS c FROM l JOIN levels lv ON l.col = lv.col GROUP BY ALL)
SELECT h.k AS SK_ID_CURR, 'bureau_' || h.col || '_' || h.level || '_' || s.stat AS feature,
       CASE WHEN s.stat = 'count' THEN h.c::DOUBLE ELSE h.c / n.rows END AS value
FROM hits h JOIN n USING (k) CROSS JOIN (VALUES ('count'), ('count_norm')) s(stat)
"""

# Two-level roll-up of a history table with only numeric columns (weighted or not).
_TWO_LEVEL = """
WITH src AS (SELECT SK_ID_PREV, SK_ID_CURR, {casts} FROM {table} WHERE SK_ID_PREV IS NOT NULL),
l AS (FROM (SELECT * EXCLUDE (SK_ID_CURR) FROM src) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (SK_ID_PREV))))),
s AS (SELECT SK_ID_PREV, col, count(v)::DOUBLE AS "count", avg(v) AS "mean", max(v) AS "max", min(v) AS "min",
             coalesce(sum(v), 0)::DOUBLE AS "sum" FROM l GROUP BY SK_ID_PREV, col),
lf AS (SELECT SK_ID_PREV, '{prefix}_' || col || '_' || stat AS feat, f FROM (FROM s UNPIVOT INCLUDE NULLS (f FOR stat IN ("count", "mean", "max", "min", "sum")))),
links AS (SELECT SK_ID_PREV, SK_ID_CURR, {weight} AS w FROM src WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_PREV, SK_ID_CURR),
cs AS (SELECT SK_ID_CURR, feat, coalesce(sum(CASE WHEN f IS NOT NULL THEN w END), 0)::DOUBLE AS c,
              coalesce(sum(w * f), 0)::DOUBLE AS s, max(f) AS mx, min(f) AS mn
       FROM links JOIN lf USING (SK_ID_PREV) GROUP BY SK_ID_CURR, feat),
u AS (FROM (SELECT SK_ID_CURR, feat, c AS "count", s / nullif(c, 0) AS "mean", mx AS "max", mn AS "min", s AS "sum" FROM cs)
      UNPIVOT INCLUDE NULLS (value FOR stat IN ("count", "mean", "max", "min", "sum")))
SELECT SK_ID_CURR, 'client_' || feat || '_' || stat AS feature, value FROM u
"""

INSTALLMENTS_BY_CLIENT_SQL = _TWO_LEVEL.format(
    casts=_casts(INSTALLMENTS_NUMERIC), table="installments_payments", prefix="installments", weight="count(*)"
)
INSTALLMENTS_BY_CLIENT_UNWEIGHTED_SQL = _TWO_LEVEL.format(
    casts=_casts(INSTALLMENTS_NUMERIC), table="installments_payments", prefix="installments", weight="1"
)

REPAYMENT_RECORD_BY_CLIENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM installments_payments),
i AS (SELECT SK_ID_CURR, AMT_INSTALMENT, coalesce(sum(AMT_PAYMENT) FILTER (NOT isnan(AMT_PAYMENT)), 0) AS paid,
             greatest(max(DAYS_ENTRY_PAYMENT) FILTER (NOT isnan(DAYS_ENTRY_PAYMENT)) - DAYS_INSTALMENT, 0) AS late,
             count(DAYS_ENTRY_PAYMENT) FILTER (NOT isnan(DAYS_ENTRY_PAYMENT)) AS dated
      FROM p GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT)
SELECT SK_ID_CURR, count(*) AS instalments, count(*) FILTER (dated > 0 AND late > 0) AS late_instalments,
       max(late) FILTER (dated > 0) AS max_days_late, avg(late) FILTER (dated > 0) AS mean_days_late,
       round(coalesce(sum(AMT_INSTALMENT - paid) FILTER (AMT_INSTALMENT > paid), 0), 3) AS amount_missing
FROM i GROUP BY SK_ID_CURR
"""

_CHANGE = """
SELECT SK_ID_CURR, '{table}' AS "table", column_name,
       count(v) FILTER (t >= {year}) AS recent_count, count(v) FILTER (t < {year}) AS earlier_count,
       avg(v) FILTER (t >= {year}) AS recent_mean, avg(v) FILTER (t < {year}) AS earlier_mean
FROM (FROM (SELECT SK_ID_CURR, {time} AS t, {casts} FROM {table} WHERE {time} <= 0)
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (SK_ID_CURR, t)))))
GROUP BY SK_ID_CURR, column_name
"""
CASH_NUMERIC = ["CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF"]
CARD_NUMERIC = [
    "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT", "AMT_INST_MIN_REGULARITY",
    "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT", "AMT_RECEIVABLE_PRINCIPAL", "AMT_TOTAL_RECEIVABLE",
    "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF",
]
BEHAVIOUR_CHANGE_BY_CLIENT_SQL = " UNION ALL ".join([
    _CHANGE.format(table="pos_cash_balance", time="MONTHS_BALANCE", year=-12, casts=_casts(CASH_NUMERIC)),
    _CHANGE.format(table="credit_card_balance", time="MONTHS_BALANCE", year=-12, casts=_casts(CARD_NUMERIC)),
    _CHANGE.format(
        table="installments_payments", time="DAYS_INSTALMENT", year=-365,
        casts=_casts([c for c in INSTALLMENTS_NUMERIC if c != "DAYS_INSTALMENT"]),
    ),
])

LOAN_STATUS_MIGRATION_SQL = """
WITH RECURSIVE months AS (
    SELECT SK_ID_BUREAU AS loan, MONTHS_BALANCE AS m, coalesce(max(STATUS) FILTER (STATUS <> 'NA'), 'NA') AS s
    FROM bureau_balance GROUP BY ALL),
moved AS (SELECT a.s AS f, b.s AS t, count(*) AS n FROM months a JOIN months b ON a.loan = b.loan AND b.m = a.m + 1 GROUP BY ALL),
states AS (SELECT DISTINCT s FROM months),
p AS (
    SELECT f.s AS f, t.s AS t, coalesce(n, 0) AS n,
           CASE WHEN sum(n) OVER (PARTITION BY f.s) > 0 THEN coalesce(n, 0) / sum(n) OVER (PARTITION BY f.s)
                ELSE (f.s = t.s)::INT::DOUBLE END AS share
    FROM states f CROSS JOIN states t LEFT JOIN moved ON moved.f = f.s AND moved.t = t.s),
later AS (
    SELECT 1 AS step, f, t, share FROM p
    UNION ALL
    SELECT step, f, t, sum(share) FROM (
        SELECT later.step + 1 AS step, later.f AS f, p.t AS t, later.share * p.share AS share FROM later JOIN p ON later.t = p.f WHERE later.step < 12)
    GROUP BY step, f, t)
SELECT p.f AS from_status, p.t AS to_status, n AS moves, p.share, later.share AS share_after_12
FROM p JOIN later ON later.f = p.f AND later.t = p.t AND step = 12
"""
