"""Fitted preprocessing: median imputation and standard scaling.

Fitted parameters are small per-feature tables (feature, value), so they are
stored as Parquet next to a model and applied as plain column expressions
(``coalesce`` and arithmetic) that stay inside whole-stage code generation.
Exact medians come from bucketed ranks (``evaluation.exact_quantiles``), so no
task ever holds all of one feature's values; ``approx`` uses
``percentile_approx`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credit_engine.functions.columns import col
from credit_engine.operators.evaluation import exact_quantiles


def long_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, v) for every non-null value of the features."""
    return (
        df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("v")) for f in features])).alias("p"))
        .select("p.feature", "p.v")
        .where(F.col("v").isNotNull())
    )


def fit_medians(df: DataFrame, features: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """(feature, median) of each feature's non-null values; all-null features are absent.

    Exact medians interpolate halfway between the two middle values for an even count."""
    if approx:
        wide = df.agg(*[F.percentile_approx(col(f).cast("double"), 0.5, accuracy).alias(f"__m{i}") for i, f in enumerate(features)])
        long = wide.select(
            F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"__m{i}").alias("median")) for i, f in enumerate(features)])).alias("p")
        ).select("p.*")
        return long.where(F.col("median").isNotNull())
    return exact_quantiles(long_values(df, features), ["feature"], "v", [0.5]).select("feature", F.col("quantile").alias("median"))


def medians_dict(medians: DataFrame) -> dict[str, float]:
    """Fitted medians as a dict (one value per feature: schema-sized)."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute(df: DataFrame, medians: dict[str, float], drop_unfitted: Sequence[str] = ()) -> DataFrame:
    """Fill nulls of each fitted feature with its median; drop features listed in
    ``drop_unfitted`` (all-null at fit)."""
    out = []
    for f in df.schema.fields:
        if f.name in drop_unfitted:
            continue
        if f.name in medians:
            out.append(F.coalesce(col(f.name).cast("double"), F.lit(float(medians[f.name]))).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, mean, scale): population deviation, 1 when it is 0."""
    exprs = []
    for i, f in enumerate(features):
        x = col(f).cast("double")
        exprs += [F.avg(x).alias(f"__m{i}"), F.stddev_pop(x).alias(f"__s{i}")]
    wide = df.agg(*exprs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"__m{i}").alias("mean"),
                        F.when(F.col(f"__s{i}") > 0, F.col(f"__s{i}")).otherwise(F.lit(1.0)).alias("scale"),
                    )
                    for i, f in enumerate(features)
                ]
            )
        ).alias("p")
    ).select("p.*")


def scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / scale for each fitted feature."""
    return df.select(
        *[
            ((col(f.name).cast("double") - F.lit(params[f.name][0])) / F.lit(params[f.name][1])).alias(f.name)
            if f.name in params
            else col(f.name)
            for f in df.schema.fields
        ]
    )
