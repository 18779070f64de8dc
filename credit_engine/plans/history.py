"""Applicant features from loan histories.

Each ``*_features`` function takes DataFrames and returns a wide table (one row
per applicant, one column per feature); the jobs taking ``(spark, folder)``
read the tables from a folder of Parquet files and return long tables
``(SK_ID_CURR, feature, value)``, whose shape does not depend on how many
levels or columns the data holds.

Plan shape: every feature table is one aggregation over its source (two for
the loan-then-client roll-ups), shuffled on the loan key and then on the
client key; application tables are joined on ``SK_ID_CURR`` so the feature
tables keep their hash partitioning across joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credit_engine.functions.columns import col, logical_names, numeric_columns, string_columns, to_long
from credit_engine.operators.aggregate import (
    agg_categorical,
    agg_numeric,
    agg_numeric_and_counts,
    aggregate_client,
    child_count,
    count_categorical,
    fit_levels,
    means_by_period,
    roll_up,
)
from credit_engine.operators.columns import align, columns_over_null_share, mostly_missing, one_hot
from credit_engine.operators.migration import state_migration
from credit_engine.sources import tables as tb
from credit_engine.sources.storage import new_run_folder, side_by_side, write_table

KEY = tb.CLIENT_KEY


def feature_names(wide: DataFrame, key: str = KEY) -> list[str]:
    return [c for c in wide.columns if c != key]


def long_features(wide: DataFrame, key: str = KEY) -> DataFrame:
    return to_long(wide, [key], feature_names(wide, key))


# ---- outside (bureau) history -------------------------------------------------


def bureau_numeric_features(bureau: DataFrame) -> DataFrame:
    return agg_numeric(bureau, KEY, "bureau")


def bureau_categorical_features(bureau: DataFrame) -> DataFrame:
    return count_categorical(bureau, KEY, "bureau", fit_levels(bureau, string_columns(bureau, exclude=(KEY,))))


def bureau_balance_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Monthly balances summarised per outside loan, then per applicant through
    the bureau loan table, each loan counted once."""
    loan = tb.BUREAU_KEY
    loans = agg_numeric_and_counts(balance, loan, "bureau_balance")
    names = [c for c in loans.columns if c != loan]
    links = bureau.select(col(loan), col(KEY)).where(col(loan).isNotNull())
    return roll_up(loans, links, loan, KEY, names, prefix="client")


def bureau_loan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of outside loans per applicant of either application table (0 without)."""
    train, test = tb.applicants(spark, folder)
    bureau = tb.read_table(spark, folder, tb.BUREAU)
    apps = train.select(KEY).unionByName(test.select(KEY))
    return child_count(apps, bureau, KEY, tb.BUREAU_KEY, "previous_loan_counts")


def bureau_numeric_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(bureau_numeric_features(tb.read_table(spark, folder, tb.BUREAU)))


def bureau_categorical_counts(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(bureau_categorical_features(tb.read_table(spark, folder, tb.BUREAU)))


def bureau_balance_by_client(spark: SparkSession, folder: str) -> DataFrame:
    bureau = tb.read_table(spark, folder, tb.BUREAU)
    balance = tb.read_table(spark, folder, tb.BUREAU_BALANCE)
    return long_features(bureau_balance_features(bureau, balance))


# ---- inside (previous loans at the lender) history ------------------------------


def previous_numeric_features(previous: DataFrame) -> DataFrame:
    return agg_numeric(previous, KEY, "previous")


def previous_categorical_features(previous: DataFrame) -> DataFrame:
    return agg_categorical(previous, KEY, "previous")


def cash_features(pos: DataFrame, weighted: bool = True) -> DataFrame:
    return aggregate_client(pos, tb.PREVIOUS_KEY, KEY, "cash", weighted=weighted)


def credit_features(cards: DataFrame, weighted: bool = True) -> DataFrame:
    return aggregate_client(cards, tb.PREVIOUS_KEY, KEY, "credit", weighted=weighted)


def installments_features(payments: DataFrame, weighted: bool = True) -> DataFrame:
    return aggregate_client(payments, tb.PREVIOUS_KEY, KEY, "installments", weighted=weighted)


def previous_numeric_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(previous_numeric_features(tb.read_table(spark, folder, tb.PREVIOUS_APPLICATION)))


def previous_categorical_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(previous_categorical_features(tb.read_table(spark, folder, tb.PREVIOUS_APPLICATION)))


def cash_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(cash_features(tb.read_table(spark, folder, tb.POS_CASH_BALANCE)))


def credit_card_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(credit_features(tb.read_table(spark, folder, tb.CREDIT_CARD_BALANCE)))


def installments_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(installments_features(tb.read_table(spark, folder, tb.INSTALLMENTS_PAYMENTS)))


def installments_by_client_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    payments = tb.read_table(spark, folder, tb.INSTALLMENTS_PAYMENTS)
    return long_features(installments_features(payments, weighted=False))


# ---- attaching features to the applications ------------------------------------


def attach(apps: DataFrame, features: list[DataFrame]) -> DataFrame:
    """Left-join per-applicant feature tables to an application table on the key;
    applicants without a row get nulls."""
    out = apps
    for f in features:
        out = out.join(f, KEY, "left")
    return out


def split_long(train_wide: DataFrame, test_wide: DataFrame, features: list[str]) -> DataFrame:
    """Long (SK_ID_CURR, split, feature, value) over both wide tables."""
    tr = to_long(train_wide, [KEY], features).withColumn("split", F.lit("train"))
    te = to_long(test_wide, [KEY], features).withColumn("split", F.lit("test"))
    return tr.unionByName(te).select(KEY, "split", "feature", "value")


def external_wide(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Wide train and test tables with the outside-history features, written to ``run``."""
    train, test = tb.applicants(spark, folder)
    bureau = tb.read_table(spark, folder, tb.BUREAU)
    balance = tb.read_table(spark, folder, tb.BUREAU_BALANCE)
    written = side_by_side({
        "bureau": lambda: write_table(agg_numeric_and_counts(bureau, KEY, "bureau"), run, "bureau"),
        "bureau_balance": lambda: write_table(bureau_balance_features(bureau, balance), run, "bureau_balance"),
    })
    feats = list(written.values())
    names = [c for f in feats for c in feature_names(f)]
    train_w = write_table(attach(train, feats), run, "external_train")
    test_w = write_table(attach(test, feats), run, "external_test")
    return train_w, test_w, names


def external_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Outside-bureau features for every train and test applicant, long form.

    Writes the wide train table (application columns, TARGET, features), the wide
    test table, and the missing-values report of the train table.
    """
    run = new_run_folder(spark, "external_history_features")
    train_w, test_w, names = external_wide(spark, folder, run)
    write_table(missing_report(train_w), run, "train_missing_values")
    return split_long(train_w, test_w, names)


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and share of every column holding nulls (the missing-values table)."""
    from credit_engine.operators.profile import missing_values_table

    return missing_values_table(df)


def internal_wide(
    spark: SparkSession, folder: str, run: str, threshold_pct: float = 90.0
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Wide train and test tables with the inside-history features.

    Columns whose null share is strictly above ``threshold_pct`` in train or in test
    are dropped from both (key and label excepted).  A join on the applicant never
    changes the null share of a column from another table, so every feature table is
    judged by itself, against the applicants' ids alone, and joined once.
    """
    train, test = tb.applicants(spark, folder)
    previous = tb.read_table(spark, folder, tb.PREVIOUS_APPLICATION)
    steps = {
        "previous_numeric": lambda: previous_numeric_features(previous),
        "previous_categorical": lambda: previous_categorical_features(previous),
        "cash": lambda: cash_features(tb.read_table(spark, folder, tb.POS_CASH_BALANCE)),
        "credit": lambda: credit_features(tb.read_table(spark, folder, tb.CREDIT_CARD_BALANCE)),
        "installments": lambda: installments_features(tb.read_table(spark, folder, tb.INSTALLMENTS_PAYMENTS)),
    }
    ids = train.select(KEY, F.lit("train").alias("__split")).unionByName(test.select(KEY, F.lit("test").alias("__split")))
    applicants = {r["__split"]: r["count"] for r in ids.groupBy("__split").count().collect()}

    def often_filled(name: str) -> DataFrame:
        feats = write_table(steps[name](), run, name)
        return feats.drop(*mostly_missing(ids.join(feats, KEY), "__split", applicants, feature_names(feats), threshold_pct))

    feats = side_by_side({name: (lambda name=name: often_filled(name)) for name in steps})
    own = columns_over_null_share(train, test, [c for c in train.columns if c not in (KEY, tb.LABEL)], threshold_pct)
    tables = list(feats.values())
    train_w = write_table(attach(train.drop(*own), tables), run, "internal_train")
    test_w = write_table(attach(test.drop(*own), tables), run, "internal_test")
    return train_w, test_w, [c for f in tables for c in feature_names(f)]


def internal_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Inside-history features, pruned at 90% missing after each table, long form."""
    run = new_run_folder(spark, "internal_history_features")
    train_w, test_w, names = internal_wide(spark, folder, run)
    return split_long(train_w, test_w, names)


def merge_sides(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inner join on the key: all left columns plus right-only columns; a report of
    which side each column came from."""
    ln, rn = logical_names(left), logical_names(right)
    lcols = [c for c in left.columns if c != KEY]
    rcols = [c for c in right.columns if c != KEY]
    lset = {ln[c].lower() for c in lcols} | {c.lower() for c in lcols}
    rset = {rn[c] for c in rcols}
    only_right = [c for c in rcols if rn[c].lower() not in lset]
    merged = left.join(right.select(col(KEY), *[col(c) for c in only_right]), KEY, "inner")
    spark = left.sparkSession
    sides = [(ln[c], "both" if ln[c] in rset else "left_only") for c in lcols] + [(rn[c], "right_only") for c in only_right]
    report = spark.createDataFrame(sides, "feature string, side string")
    return merged, report


def merge_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the merged wide train table come from which feature set;
    writes the merged table."""
    run = new_run_folder(spark, "merge_feature_sets")
    ext_train, _, _ = external_wide(spark, folder, run)
    int_train, _, _ = internal_wide(spark, folder, run)
    merged, report = merge_sides(ext_train, int_train)
    write_table(merged, run, "merged_train")
    return report


def encoded_wide(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merged, one-hot encoded and aligned wide train and test tables (written), and
    the report of features only in train, only in test, and shared."""
    ext_train, ext_test, _ = external_wide(spark, folder, run)
    int_train, int_test, _ = internal_wide(spark, folder, run)
    train_m, _ = merge_sides(ext_train, int_train)
    test_m, _ = merge_sides(ext_test, int_test)
    train_e, _ = one_hot(train_m, keep=(KEY,))
    test_e, _ = one_hot(test_m, keep=(KEY,))
    report = alignment_report(train_e, test_e)
    train_a, test_a = align(train_e, test_e, keep_train=(tb.LABEL,))
    train_a = write_table(train_a, run, "encoded_train")
    test_a = write_table(test_a, run, "encoded_test")
    write_table(report, run, "alignment_report")
    return train_a, test_a, report


def alignment_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Which (exact) feature names exist in train only, test only, or both."""
    tr = [n for c, n in logical_names(train).items() if c not in (KEY, tb.LABEL)]
    te = [n for c, n in logical_names(test).items() if c not in (KEY, tb.LABEL)]
    trs, tes = set(tr), set(te)
    rows = [(c, True, c in tes, c in tes) for c in tr] + [(c, False, True, False) for c in te if c not in trs]
    return train.sparkSession.createDataFrame(rows, "feature string, in_train boolean, in_test boolean, kept boolean")


def encoded_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The purely numeric, aligned train and test feature tables, long form."""
    run = new_run_folder(spark, "encoded_feature_table")
    train_a, test_a, _ = encoded_wide(spark, folder, run)
    feats = [c for c in train_a.columns if c not in (KEY, tb.LABEL)]
    return split_long(train_a, test_a, feats)


def drop_collinear_wide_features(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Collinearity cut over the whole encoded training table; the listed columns are
    dropped from both encoded tables, which are written."""
    from credit_engine.operators.wide_correlation import collinear_drops_wide

    run = new_run_folder(spark, "drop_collinear_wide_features")
    train_a, test_a, _ = encoded_wide(spark, folder, run)
    feats = [c for c in train_a.columns if c not in (KEY, tb.LABEL)]
    names = logical_names(train_a)
    drops = write_table(collinear_drops_wide(train_a, feats, threshold), run, "drops")
    dropped = [r["feature"] for r in drops.select("feature").collect()]
    write_table(train_a.drop(*dropped), run, "selected_train")
    write_table(test_a.drop(*[c for c in dropped if c in test_a.columns]), run, "selected_test")
    label = F.create_map(*[x for c in feats for x in (F.lit(c), F.lit(names[c]))])
    return drops.select(label[F.col("feature")].alias("feature"), label[F.col("partner")].alias("partner"), "abs_corr")


#: Histories with the column that holds a row's time before the application, and how far the last year reaches.
BEHAVIOUR_TABLES = {
    tb.POS_CASH_BALANCE: ("MONTHS_BALANCE", -12),
    tb.CREDIT_CARD_BALANCE: ("MONTHS_BALANCE", -12),
    tb.INSTALLMENTS_PAYMENTS: ("DAYS_INSTALMENT", -365),
}


def behaviour_change_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Each applicant's loan behaviour in the last year beside the time before.

    Rows dated after the application are not known when it is judged and are left out."""
    parts = []
    for table, (time, year) in BEHAVIOUR_TABLES.items():
        rows = tb.read_table(spark, folder, table).where(F.col(time) <= 0)
        columns = numeric_columns(rows, exclude=(time,))
        parts.append(means_by_period(rows, KEY, columns, {"recent": F.col(time) >= year, "earlier": F.col(time) < year}).withColumn("table", F.lit(table)))
    changes = reduce(DataFrame.unionByName, parts)
    return changes.select(KEY, "table", "column_name", "recent_count", "earlier_count", "recent_mean", "earlier_mean")


def loan_status_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How outside loans move between payment states from month to month, and where that leads within a year.

    Of several states in one month an unknown one gives way to the others."""
    balance = tb.read_table(spark, folder, tb.BUREAU_BALANCE)
    known = F.struct(F.col("STATUS") != "NA", F.col("STATUS"))
    return state_migration(balance, tb.BUREAU_KEY, "MONTHS_BALANCE", "STATUS", known, steps=12).select(
        "from_status", "to_status", "moves", "share", F.col("share_later").alias("share_after_12")
    )


def repayment_record_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """How late and how incompletely each applicant paid the instalments of earlier loans.

    Payments for one instalment are added up; what was overpaid on one doesn't
    make up for another.  Repeated rows count once."""
    due = ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    payments = tb.read_table(spark, folder, tb.INSTALLMENTS_PAYMENTS).select(*due, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT").distinct()
    instalments = payments.groupBy(*due).agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"), F.max("DAYS_ENTRY_PAYMENT").alias("last_paid")
    )
    late = F.col("last_paid") - F.col("DAYS_INSTALMENT")
    late = F.when(late.isNotNull(), F.greatest(late, F.lit(0.0)))
    missing = F.greatest(F.col("AMT_INSTALMENT") - F.col("paid"), F.lit(0.0))
    return instalments.groupBy("SK_ID_CURR").agg(
        F.count("*").alias("instalments"),
        F.count_if(late > 0).alias("late_instalments"),
        F.max(late).alias("max_days_late"),
        F.avg(late).alias("mean_days_late"),
        F.round(F.sum(missing), 3).alias("amount_missing"),
    )
