"""Jobs that split, shuffle, sample and weight the training applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credit_engine.operators import sampling as sp
from credit_engine.operators.preprocess import fit_medians, fit_scaler, impute, medians_dict
from credit_engine.operators.profile import numeric_features
from credit_engine.sources import tables as tb
from credit_engine.sources.storage import new_run_folder, write_table

KEY, LABEL = tb.CLIENT_KEY, tb.LABEL


def holdout_split(spark: SparkSession, folder: str, seed: int = 42, test_size: float = 0.25) -> DataFrame:
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN).select(KEY)
    return sp.holdout_split(train, KEY, test_size, seed).select(KEY, "part")


def stratified_split(spark: SparkSession, folder: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN).select(KEY, LABEL)
    return sp.stratified_split(train, KEY, LABEL, test_size, seed).select(KEY, LABEL, "part")


def undersample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN).select(KEY, LABEL)
    return sp.undersample(train, KEY, LABEL, seed)


def shuffle_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN).select(KEY)
    return sp.shuffle_positions(train, KEY, seed).select(KEY, "position")


def sample_n(spark: SparkSession, folder: str, seed: int = 42, n_train: int = 30000, n_test: int = 1000) -> DataFrame:
    train, test = tb.applicants(spark, folder)
    a = sp.sample_n(train.select(KEY, LABEL), KEY, n_train, seed).select(KEY, F.lit("train").alias("split"), F.col(LABEL).cast("int"))
    b = sp.sample_n(test.select(KEY), KEY, n_test, seed).select(KEY, F.lit("test").alias("split"), F.lit(None).cast("int").alias(LABEL))
    return a.unionByName(b)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sp.class_weights(tb.read_table(spark, folder, tb.APPLICATION_TRAIN), LABEL)


def median_impute(spark: SparkSession, folder: str, approx: bool = False) -> DataFrame:
    """Training medians per feature and how many test nulls each fills; writes the
    imputed test table and the fitted medians."""
    train, test = tb.applicants(spark, folder)
    feats = numeric_features(train)
    run = new_run_folder(spark, "median_impute")
    medians = write_table(fit_medians(train, feats, approx=approx), run, "medians")
    m = medians_dict(medians)
    write_table(impute(test, m, [f for f in feats if f not in m]), run, "imputed_test")
    nulls = test.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in m]) if m else None
    counts = nulls.first().asDict() if nulls is not None else {}
    filled = spark.createDataFrame([(f, int(counts.get(f, 0))) for f in m], "feature string, filled_test long")
    name = "median_approx" if approx else "median"
    return medians.join(filled, "feature").select("feature", F.col("median").alias(name), "filled_test")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    return median_impute(spark, folder, approx=True)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN)
    feats = numeric_features(train)
    m = medians_dict(fit_medians(train, feats))
    kept = [f for f in feats if f in m]
    return fit_scaler(impute(train, m), kept)


def _smote_inputs(spark: SparkSession, folder: str):
    train, test = tb.applicants(spark, folder)
    feats = numeric_features(train)
    m = medians_dict(fit_medians(train, feats))
    kept = [f for f in feats if f in m]
    filled = impute(train, m, [f for f in feats if f not in m]).select(KEY, LABEL, *kept)
    top = train.select(KEY).unionByName(test.select(KEY)).agg(F.max(KEY)).first()[0] or 0
    return filled, kept, top + 1


def smote(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic defaulted applicants up to class balance: one row per synthetic applicant
    (its base, its neighbour and the gap); writes the resampled table."""
    from credit_engine.operators.smote import smote_draws, synthesize

    filled, kept, first_id = _smote_inputs(spark, folder)
    draws, mins, minority = smote_draws(filled, KEY, LABEL, kept, 1.0, seed, first_id=first_id)
    run = new_run_folder(spark, "smote")
    draws = write_table(draws, run, "draws")
    synth = synthesize(draws, mins, KEY, kept).withColumn(LABEL, F.lit(minority).cast("int"))
    write_table(filled.unionByName(synth.select(KEY, LABEL, *kept)), run, "resampled")
    return draws


def smote_undersample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthesise defaulted applicants up to a tenth of the repaid count, then cut repaid
    applicants to twice the defaulted count; rows per class (real and synthetic)."""
    from credit_engine.operators.smote import smote_draws, synthesize

    filled, kept, first_id = _smote_inputs(spark, folder)
    draws, mins, minority = smote_draws(filled, KEY, LABEL, kept, 0.1, seed, first_id=first_id)
    synth = synthesize(draws, mins, KEY, kept).withColumn(LABEL, F.lit(minority).cast("int"))
    real = filled.withColumn("__synthetic", F.lit(False))
    both = real.unionByName(synth.select(KEY, LABEL, *kept).withColumn("__synthetic", F.lit(True)))
    run = new_run_folder(spark, "smote_undersample")
    both = write_table(both, run, "oversampled")
    resampled = write_table(sp.undersample(both, KEY, LABEL, seed, ratio=0.5), run, "resampled")
    return resampled.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("__synthetic")).alias("real_rows"),
        F.count_if(F.col("__synthetic")).alias("synthetic_rows"),
    )
