"""The jobs against their reference SQL (DuckDB) on the sf0.01 tables."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from credit_engine.plans import history, history_sql, profiling, profiling_sql

CASES = {
    "bureau_loan_counts": (history.bureau_loan_counts, history_sql.BUREAU_LOAN_COUNTS_SQL),
    "bureau_numeric_by_client": (history.bureau_numeric_by_client, history_sql.BUREAU_NUMERIC_BY_CLIENT_SQL),
    "bureau_categorical_counts": (history.bureau_categorical_counts, history_sql.BUREAU_CATEGORICAL_COUNTS_SQL),
    "previous_numeric_by_client": (history.previous_numeric_by_client, history_sql.PREVIOUS_NUMERIC_BY_CLIENT_SQL),
    "installments_by_client": (history.installments_by_client, history_sql.INSTALLMENTS_BY_CLIENT_SQL),
    "installments_by_client_unweighted": (
        history.installments_by_client_unweighted, history_sql.INSTALLMENTS_BY_CLIENT_UNWEIGHTED_SQL),
    "repayment_record_by_client": (history.repayment_record_by_client, history_sql.REPAYMENT_RECORD_BY_CLIENT_SQL),
    "behaviour_change_by_client": (history.behaviour_change_by_client, history_sql.BEHAVIOUR_CHANGE_BY_CLIENT_SQL),
    "loan_status_migration": (history.loan_status_migration, history_sql.LOAN_STATUS_MIGRATION_SQL),
    "class_balance": (profiling.class_balance, profiling_sql.CLASS_BALANCE_SQL),
    "all_applicants": (profiling.all_applicants, profiling_sql.ALL_APPLICANTS_SQL),
    "applicant_prefix_sample": (profiling.applicant_prefix_sample, profiling_sql.APPLICANT_PREFIX_SAMPLE_SQL),
    "client_filter": (profiling.client_filter, profiling_sql.CLIENT_FILTER_SQL),
    "cluster_gini": (profiling.cluster_gini, profiling_sql.CLUSTER_GINI_SQL),
    "cluster_profile": (profiling.cluster_profile, profiling_sql.CLUSTER_PROFILE_SQL),
    "missing_values_table": (profiling.missing_values_table, profiling_sql.MISSING_VALUES_TABLE_SQL),
    "remove_missing_columns": (profiling.remove_missing_columns, profiling_sql.REMOVE_MISSING_COLUMNS_SQL),
    "feature_kinds": (profiling.feature_kinds, profiling_sql.FEATURE_KINDS_SQL),
}


def canon(df):
    out = []
    for r in df.itertuples(index=False):
        row = []
        for v in r:
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            else:
                v = v.item() if hasattr(v, "item") else v
                row.append(float(v) if isinstance(v, float) else v)
        out.append(tuple(row))
    return sorted(out, key=lambda t: tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t))


def same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def duck(folder, sql):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    exp = duck(data_dir, sql)[list(got.columns)]
    assert same(canon(got), canon(exp))
