"""Jobs that profile the application tables and their columns.

Each function takes ``(spark, folder)``, reads the tables it needs from the
folder, and returns a DataFrame; wide per-column statistics are one
aggregation each and come back in long form.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credit_engine.functions.columns import col, logical_names, string_columns, to_long
from credit_engine.functions.scoring import days_to_years, gender_label
from credit_engine.operators import profile as pf
from credit_engine.operators.aggregate import child_count
from credit_engine.operators.columns import duplicate_columns, one_hot, storage_type_rules
from credit_engine.operators.describe import describe_features, joined_descriptions
from credit_engine.operators.drift import distribution_gaps
from credit_engine.operators.preprocess import fit_medians, fit_scaler, impute, medians_dict, scale
from credit_engine.operators.segments import assign, settled_centres
from credit_engine.operators.selection import missing_shares
from credit_engine.plans.history import bureau_balance_features, bureau_numeric_features, encoded_wide
from credit_engine.sources import tables as tb
from credit_engine.sources.csv import column_summary, read_csv, write_csv
from credit_engine.sources.schemas import COLUMNS_DESCRIPTION_SCHEMA, SCHEMAS
from credit_engine.sources.storage import new_run_folder, write_table

KEY, LABEL = tb.CLIENT_KEY, tb.LABEL


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, tb.APPLICATION_TRAIN)


def missing_values_table(spark: SparkSession, folder: str) -> DataFrame:
    return pf.missing_values_table(_train(spark, folder))


def feature_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return pf.feature_kinds(_train(spark, folder), exclude=(KEY, LABEL))


def approx_feature_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return pf.feature_kinds(_train(spark, folder), exclude=(KEY, LABEL), approx=True)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return pf.class_balance(_train(spark, folder), LABEL)


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    train = _train(spark, folder)
    return pf.target_correlations(train, LABEL, pf.numeric_features(train))


def top_bureau_correlations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k bureau features most correlated with default among training applicants:
    the outside-loan count and every numeric bureau statistic."""
    train = _train(spark, folder).select(KEY, LABEL)
    bureau = tb.read_table(spark, folder, tb.BUREAU)
    counts = child_count(train, bureau, KEY, tb.BUREAU_KEY, "previous_loan_counts")
    numeric = bureau_numeric_features(bureau)
    wide = train.join(counts, KEY, "left").join(numeric, KEY, "left")
    feats = [c for c in wide.columns if c not in (KEY, LABEL)]
    corr = pf.target_correlations(wide, LABEL, feats).where(F.col("corr").isNotNull())
    from pyspark.sql import Window

    w = Window.orderBy(F.bround(F.abs("corr"), 6).desc(), F.asc("feature"))
    return corr.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "corr").where(F.col("rank") <= k)


def collinear_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """|r| of every pair of numeric application columns (partition Gram sums)."""
    from credit_engine.operators.wide_correlation import pair_table

    train = _train(spark, folder)
    return pair_table(train, pf.numeric_features(train))


def drop_collinear_features(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    from credit_engine.operators.wide_correlation import collinear_drops_wide

    train = _train(spark, folder)
    return collinear_drops_wide(train, pf.numeric_features(train), threshold)


def class_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    train = _train(spark, folder)
    return pf.class_feature_summary(train, LABEL, pf.numeric_features(train))


def class_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    train = _train(spark, folder)
    cols = [c for c in train.columns if c not in (KEY, LABEL)]
    return pf.class_value_shares(train, LABEL, pf.low_cardinality_columns(train, cols, 3))


def class_density_curves(spark: SparkSession, folder: str, features=("EXT_SOURCE_3", "DAYS_BIRTH")) -> DataFrame:
    train = _train(spark, folder)
    out = None
    for f in features:
        d = pf.class_density_curves(train, LABEL, f)
        out = d if out is None else out.unionByName(d)
    return out


def median_density(spark: SparkSession, folder: str) -> DataFrame:
    train = _train(spark, folder)
    return pf.median_density(train, LABEL, pf.numeric_features(train))


def cluster_gini(spark: SparkSession, folder: str, group: str = "ORGANIZATION_TYPE") -> DataFrame:
    return pf.cluster_gini(_train(spark, folder), group)


def cluster_metric_means(spark: SparkSession, folder: str, group: str = "NAME_INCOME_TYPE") -> DataFrame:
    train = _train(spark, folder)
    return pf.cluster_metric_means(train, group, pf.numeric_features(train))


def cluster_profile(spark: SparkSession, folder: str, group: str = "NAME_INCOME_TYPE") -> DataFrame:
    return pf.cluster_profile(
        _train(spark, folder), group, ["AMT_CREDIT", "AMT_INCOME_TOTAL", "EXT_SOURCE_3", "DAYS_BIRTH"], LABEL
    )


def all_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test applicants stacked by name; TARGET null for test rows."""
    train, test = tb.applicants(spark, folder)
    a = train.select(KEY, F.lit("train").alias("split"), col(LABEL).cast("int").alias(LABEL), "AMT_CREDIT")
    b = test.select(KEY, F.lit("test").alias("split"), F.lit(None).cast("int").alias(LABEL), "AMT_CREDIT")
    return a.unionByName(b)


def applicant_prefix_sample(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The n training applicants with the smallest ids (a top-k, not a full sort)."""
    return _train(spark, folder).select(KEY, LABEL, "AMT_CREDIT").orderBy(KEY).limit(n)


def client_filter(
    spark: SparkSession,
    folder: str,
    client_id: int | None = None,
    gender: str | None = None,
    amt_range: tuple[float, float] = (0, 4_000_000),
    age_range: tuple[int, int] = (20, 70),
) -> DataFrame:
    """Test applicants matching an optional id and gender, an inclusive amount range and
    an age range (-365 * (hi + 1) < DAYS_BIRTH <= -365 * lo)."""
    test = tb.read_table(spark, folder, tb.APPLICATION_TEST)
    lo, hi = age_range
    cond = F.col("AMT_CREDIT").between(amt_range[0], amt_range[1]) & (F.col("DAYS_BIRTH") > -365 * (hi + 1)) & (
        F.col("DAYS_BIRTH") <= -365 * lo
    )
    if client_id is not None:
        cond = cond & (F.col(KEY) == client_id)
    if gender == "Female":
        cond = cond & (F.col("CODE_GENDER") == "F")
    elif gender == "Male":
        cond = cond & F.col("CODE_GENDER").isNotNull() & (F.col("CODE_GENDER") != "F")
    return test.where(cond).select(
        KEY, "AMT_CREDIT", gender_label(F.col("CODE_GENDER")).alias("gender_label"),
        days_to_years(F.col("DAYS_BIRTH")).alias("age_years"),
    )


def remove_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    train, test = tb.applicants(spark, folder)
    cols = [c for c in train.columns if c in set(test.columns) and c != KEY]
    return missing_shares(train, test, cols)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the training applications as 0/1 indicators, long form."""
    train = _train(spark, folder)
    texts = string_columns(train, id_pattern=None)
    encoded, names = one_hot(train.select(KEY, *texts), keep=(KEY,))
    return to_long(encoded, [KEY], names).select(KEY, "feature", F.col("value").cast("int"))


def align_train_test(spark: SparkSession, folder: str) -> DataFrame:
    from credit_engine.plans.history import alignment_report

    train, test = tb.applicants(spark, folder)
    tr, _ = one_hot(train, keep=(KEY,))
    te, _ = one_hot(test, keep=(KEY,))
    return alignment_report(tr, te)


def convert_types(spark: SparkSession, folder: str) -> DataFrame:
    """Storage type of every column of the eight loan tables (one profiling pass each)."""
    names = [
        tb.APPLICATION_TRAIN, tb.APPLICATION_TEST, tb.BUREAU, tb.BUREAU_BALANCE, tb.PREVIOUS_APPLICATION,
        tb.POS_CASH_BALANCE, tb.CREDIT_CARD_BALANCE, tb.INSTALLMENTS_PAYMENTS,
    ]
    out = None
    for n in names:
        t = storage_type_rules(tb.read_table(spark, folder, n, clean=False), n)
        out = t if out is None else out.unionByName(t)
    return out


def drop_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau statistic columns that repeat an earlier one for every applicant."""
    wide = bureau_numeric_features(tb.read_table(spark, folder, tb.BUREAU))
    feats = [c for c in wide.columns if c != KEY]
    pairs = duplicate_columns(wide, feats)
    return spark.createDataFrame(pairs, "feature string, kept_feature string")


def load_columns_description(spark: SparkSession, folder: str) -> DataFrame:
    """The data dictionary as delivered; written as a table for the scoring bundle."""
    d = tb.read_table(spark, folder, tb.COLUMNS_DESCRIPTION).select("Table", "Row", "Description", "Special")
    run = new_run_folder(spark, "columns_description")
    return write_table(d, run, "columns_description")


def feature_description(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary description of each application column and bureau feature."""
    train = _train(spark, folder)
    bureau = tb.read_table(spark, folder, tb.BUREAU)
    balance = tb.read_table(spark, folder, tb.BUREAU_BALANCE)
    names = list(train.columns)
    names += [c for c in bureau_numeric_features(bureau).columns if c != KEY]
    names += [c for c in bureau_balance_features(bureau, balance).columns if c != KEY]
    feats = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "feature string")
    return describe_features(feats, tb.read_table(spark, folder, tb.COLUMNS_DESCRIPTION))


def client_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each test applicant's values beside the description of each column."""
    test = tb.read_table(spark, folder, tb.APPLICATION_TEST)
    types = dict((f.name, f.dataType) for f in test.schema.fields)
    cols = [c for c in test.columns if c != KEY]
    from credit_engine.functions.columns import is_numeric

    long = test.select(
        KEY,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        (col(c).cast("double") if is_numeric(types[c]) else F.lit(None).cast("double")).alias("value_number"),
                        (F.lit(None).cast("string") if is_numeric(types[c]) else col(c).cast("string")).alias("value_text"),
                    )
                    for c in cols
                ]
            )
        ).alias("p"),
    ).select(KEY, "p.*")
    feats = spark.createDataFrame([(c,) for c in cols], "feature string")
    desc = joined_descriptions(feats, tb.read_table(spark, folder, tb.COLUMNS_DESCRIPTION))
    return long.join(F.broadcast(desc), "feature", "left").select(KEY, "feature", "value_number", "value_text", "description")




def load_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copies of the eight raw tables, a quarantine per table, and the load report."""
    from credit_engine.sources.load import load_tables

    return load_tables(spark, folder, new_run_folder(spark, "load_history_tables"))


def csv_table_exchange(spark: SparkSession, folder: str, dictionary_encoding: str = "UTF-16") -> DataFrame:
    """Write all loan tables and the data dictionary as CSV, read them back and describe every column."""
    out = new_run_folder(spark, "csv_table_exchange")
    schemas = SCHEMAS | {tb.COLUMNS_DESCRIPTION: COLUMNS_DESCRIPTION_SCHEMA}
    report = None
    for name, schema in schemas.items():
        encoding = dictionary_encoding if name == tb.COLUMNS_DESCRIPTION else "UTF-8"
        write_csv(tb.read_table(spark, folder, name), f"{out}/{name}.csv", encoding)
        summary = column_summary(read_csv(spark, f"{out}/{name}.csv", schema, encoding), name)
        report = summary if report is None else report.unionByName(summary)
    return report


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null shares and distribution gap of every model feature between training and new applicants."""
    out = new_run_folder(spark, "feature_drift_report")
    train, test, _ = encoded_wide(spark, folder, out)
    features = [c for c in test.columns if c != KEY]
    names = logical_names(train)
    exact = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(names[f]))])
    return distribution_gaps(train, test, features, out).select(
        exact[F.col("feature")].alias("feature"), F.col("null_share_1").alias("null_share_train"), F.col("null_share_2").alias("null_share_test"), "drift"
    )


def applicant_segments(spark: SparkSession, folder: str, clusters: int = 5, axes: tuple[int, int] = (1, 2), seed: int = 42) -> DataFrame:
    """Segments of applicants with similar features, and their place on two principal axes.

    Also writes size and mean scaled features of each segment, the bound of the
    plane (largest coordinate / 0.9) and the explained variance of both axes."""
    out = new_run_folder(spark, "applicant_segments")
    train = _train(spark, folder)
    medians = medians_dict(fit_medians(train, pf.numeric_features(train)))
    features = list(medians)
    filled = impute(train.select(KEY, *[col(f) for f in features]), medians)
    scaling = {r["feature"]: (r["mean"], r["scale"]) for r in fit_scaler(filled, features).collect()}
    rows = write_table(scale(filled, scaling).select(KEY, F.array(*[col(f) for f in features]).alias("x")), out, "scaled")
    centres = settled_centres(rows, clusters, seed)
    pca = PCA(k=max(axes), inputCol="v", outputCol="p").fit(rows.select(array_to_vector("x").alias("v")))
    placed = pca.transform(assign(rows, centres, KEY).withColumn("v", array_to_vector("x"))).withColumn("p", vector_to_array("p"))
    segments = write_table(
        placed.select(KEY, "cluster", "distance", *[F.col("p")[axis - 1].alias(name) for axis, name in zip(axes, "xy")]), out, "segments"
    )
    profile = [(k, f, float(v)) for k, centre in enumerate(centres, 1) for f, v in zip(features, centre)]
    sizes = segments.groupBy("cluster").agg(F.count("*").alias("size"))
    write_table(spark.createDataFrame(profile, "cluster int, feature string, mean double").join(sizes, "cluster"), out, "profile")
    explained = [float(pca.explainedVariance[axis - 1]) for axis in axes]
    bound = F.max(F.greatest(F.abs("x"), F.abs("y"))) / 0.9
    write_table(segments.agg(bound.alias("bound")).withColumns({f"explained_{n}": F.lit(v) for n, v in zip("xy", explained)}), out, "plane")
    return segments
