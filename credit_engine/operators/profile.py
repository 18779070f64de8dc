"""Profiling and statistics over applicant tables.

Wide statistics are computed in one aggregation over the table (one expression
per column or pair) and then unpivoted, so a table is scanned once however
many columns it has.  Ranking windows only ever run over these small
per-column or per-group results, never over data rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credit_engine.functions.columns import col, is_floating, numeric_columns, type_name


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null with fewer than two such rows
    or a constant side (a plain ``corr`` raises on those under ANSI mode)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def missing_values_table(df: DataFrame) -> DataFrame:
    """Null count and percentage (half-even to 1 decimal) of each column holding nulls,
    ranked by percentage, then unrounded share, then name."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = []
    for c in df.columns:
        x = col(c)
        miss = x.isNull() | F.isnan(x) if is_floating(types[c]) else x.isNull()
        exprs.append(F.count_if(miss).alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    long = wide.unpivot(["__rows"], [col(c) for c in df.columns], "column_name", "missing_values").where(
        F.col("missing_values") > 0
    )
    share = F.col("missing_values") / F.col("__rows")
    long = long.select(
        "column_name",
        F.col("missing_values").cast("long").alias("missing_values"),
        F.bround(F.col("missing_values") * 100.0 / F.col("__rows"), 1).alias("pct_of_total"),
        share.alias("__share"),
    )
    w = Window.orderBy(F.desc("pct_of_total"), F.desc("__share"), F.asc("column_name"))
    return long.select(
        "column_name", "missing_values", "pct_of_total", F.row_number().over(w).cast("int").alias("rank")
    )


def feature_kinds(df: DataFrame, exclude: Sequence[str] = (), approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column and 'categorical' (3 or fewer) or 'continuous'.

    ``approx`` uses HyperLogLog++ (``approx_count_distinct``) with relative standard
    deviation ``rsd``: constant memory per column instead of a set of all values.
    """
    cols = [c for c in df.columns if c not in exclude]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if approx:
        exprs = [F.approx_count_distinct(col(c), rsd).alias(c) for c in cols]
    else:
        exprs = [F.count_distinct(col(c)).alias(c) for c in cols]
    wide = df.agg(*exprs)
    name = "n_distinct_approx" if approx else "n_distinct"
    long = wide.unpivot([], [col(c) for c in cols], "feature", name)
    kinds = df.sparkSession.createDataFrame([(c, type_name(types[c])) for c in cols], "feature string, data_type string")
    return long.join(F.broadcast(kinds), "feature").select(
        "feature",
        "data_type",
        F.col(name).cast("long").alias(name),
        F.when(F.col(name) <= 3, "categorical").otherwise("continuous").alias("kind"),
    )


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows and share per class, and negatives over positives on every row."""
    counts = df.groupBy(col(label).alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    total = F.sum("rows").over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(w)
    return counts.select(
        col(label),
        F.col("rows").cast("long"),
        (F.col("rows") / total).alias("share"),
        F.try_divide(neg.cast("double"), pos.cast("double")).alias("neg_pos_ratio"),
    )


def target_correlations(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Pearson r of each feature with the label (one aggregation), ranked by |r|
    descending, ties by name, undefined ones last by name."""
    y = col(label).cast("double")
    wide = df.agg(*[pearson(col(f).cast("double"), y).alias(f) for f in features])
    long = wide.unpivot([], [col(f) for f in features], "feature", "corr")
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), F.asc("feature"))
    return long.select("feature", "corr", F.row_number().over(w).cast("int").alias("abs_rank"))


def pair_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """|r| of every pair (a before b) over rows where both are non-null, as one wide
    aggregation: suited to tens of columns.  Wider tables use ``gram_correlations``."""
    features = list(features)
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "feature_a string, feature_b string, abs_corr double")
    exprs = [
        F.abs(pearson(col(a).cast("double"), col(b).cast("double"))).alias(f"__p{k}") for k, (a, b) in enumerate(pairs)
    ]
    wide = df.agg(*exprs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"__p{k}").alias("abs_corr"))
                for k, (a, b) in enumerate(pairs)
            ]
        )
    ).alias("p")
    return wide.select(stacked).select("p.feature_a", "p.feature_b", "p.abs_corr")


def class_medians(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """(feature, cls, median): exact interpolated medians by bucketed ranks, so no task
    holds all of one group's values."""
    from credit_engine.operators.evaluation import exact_quantiles

    long = df.select(
        col(label).alias("cls"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("v")) for f in features])).alias("p"),
    ).select("cls", "p.feature", "p.v").where(F.col("v").isNotNull() & F.col("cls").isNotNull())
    return exact_quantiles(long, ["feature", "cls"], "v", [0.5]).select("feature", "cls", F.col("quantile").alias("median"))


def class_feature_summary(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Per feature: exact interpolated median among label 0 and label 1, and r with the label."""
    y = col(label).cast("double")
    corr = df.agg(*[pearson(col(f).cast("double"), y).alias(f) for f in features]).unpivot(
        [], [col(f) for f in features], "feature", "corr"
    )
    med = class_medians(df, label, features)
    m0 = med.where(F.col("cls") == 0).select("feature", F.col("median").alias("median_repaid"))
    m1 = med.where(F.col("cls") == 1).select("feature", F.col("median").alias("median_default"))
    return corr.join(m0, "feature", "left").join(m1, "feature", "left").select(
        "feature", "median_repaid", "median_default", "corr"
    )


def low_cardinality_columns(df: DataFrame, columns: Sequence[str], limit: int = 3) -> list[str]:
    """Columns with at most ``limit`` distinct non-null values (one aggregation)."""
    r = df.agg(*[F.count_distinct(col(c)).alias(f"__d{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if r[f"__d{i}"] <= limit]


def class_value_shares(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Share of each value within each class, nulls excluded; a value absent from a
    class gives 0, a class without values gives null."""
    stacked = df.select(
        col(label).alias("__y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("string").alias("value")) for f in features])).alias("p"),
    ).select("__y", "p.feature", "p.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "value").agg(
        F.count_if(F.col("__y") == 0).alias("n0"), F.count_if(F.col("__y") == 1).alias("n1")
    )
    w = Window.partitionBy("feature")
    return counts.select(
        "feature",
        "value",
        F.try_divide(F.col("n0").cast("double"), F.sum("n0").over(w).cast("double")).alias("share_repaid"),
        F.try_divide(F.col("n1").cast("double"), F.sum("n1").over(w).cast("double")).alias("share_default"),
    )


def kernel_params(df: DataFrame, label: str, feature: str) -> dict:
    """Per class: n, sample deviation and Scott bandwidth h = s * n^(-1/5) (a few numbers)."""
    x = col(feature).cast("double")
    rows = (
        df.where(x.isNotNull() & col(label).isNotNull())
        .groupBy(col(label).alias("cls"))
        .agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"))
        .collect()
    )
    out = {}
    for r in rows:
        n, s = r["n"], r["s"]
        h = s * n ** -0.2 if (n >= 2 and s is not None and s > 0) else None
        out[r["cls"]] = (n, h)
    return out


def class_density_curves(df: DataFrame, label: str, feature: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per class on a common grid of ``points`` from the
    feature's overall min to max.  Each value row contributes to every grid point
    (generated in-stage), and contributions are summed per (class, point) with
    map-side partial aggregation; only the bounds and bandwidths reach the driver."""
    x = col(feature).cast("double")
    b = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    params = kernel_params(df, label, feature)
    spark = df.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    if lo is None:
        return grid.select(
            F.lit(feature).alias("feature"), F.col("i").alias("point_index"), F.lit(None).cast("double").alias("x"),
            F.lit(None).cast("double").alias("density_repaid"), F.lit(None).cast("double").alias("density_default"),
        )
    step = (hi - lo) / (points - 1)
    grid = grid.select("i", (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"))
    out = grid
    for cls, name in ((0, "density_repaid"), (1, "density_default")):
        n, h = params.get(cls, (0, None))
        if h is None:
            out = out.withColumn(name, F.lit(None).cast("double"))
            continue
        vals = df.where(x.isNotNull() & (col(label) == cls)).select(x.alias("v"))
        contrib = vals.select("v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")).select(
            "i", F.exp(-F.pow(F.lit(lo) + F.col("i") * F.lit(step) - F.col("v"), 2) / F.lit(2 * h * h)).alias("k")
        )
        dens = contrib.groupBy("i").agg((F.sum("k") / F.lit(n * h * math.sqrt(2 * math.pi))).alias(name))
        out = out.join(dens, "i", "left")
    return out.select(F.lit(feature).alias("feature"), F.col("i").alias("point_index"), "x", "density_repaid", "density_default")


def median_density(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Per feature and class: the interpolated median and the class's Gaussian kernel
    density at that median (Scott bandwidth; null with n < 2 or zero deviation)."""
    long = df.select(
        col(label).alias("cls"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("v")) for f in features])).alias("p"),
    ).select("cls", "p.feature", "p.v")
    classes = [r["cls"] for r in df.select(col(label).alias("cls")).where(F.col("cls").isNotNull()).distinct().collect()]
    spread = long.where(F.col("v").isNotNull()).groupBy("feature", "cls").agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s")
    )
    params = spread.join(class_medians(df, label, features), ["feature", "cls"], "left").select(
        "feature", "cls", "median", "n", "s", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")
    )
    contrib = (
        long.where(F.col("v").isNotNull())
        .join(F.broadcast(params.where((F.col("n") >= 2) & (F.col("s") > 0))), ["feature", "cls"])
        .groupBy("feature", "cls")
        .agg(
            (
                F.sum(F.exp(-F.pow(F.col("median") - F.col("v"), 2) / (2 * F.col("h") * F.col("h"))))
                / (F.first("n") * F.first("h") * F.lit(math.sqrt(2 * math.pi)))
            ).alias("density")
        )
    )
    combos = df.sparkSession.createDataFrame(
        [(f, int(c)) for f in features for c in sorted(classes)], "feature string, cls int"
    )
    return (
        combos.join(params.select("feature", F.col("cls").cast("int").alias("cls"), "median"), ["feature", "cls"], "left")
        .join(contrib.select("feature", F.col("cls").cast("int").alias("cls"), "density"), ["feature", "cls"], "left")
        .select("feature", F.col("cls").alias(label), "median", "density")
    )


def group_sizes(df: DataFrame, group: str) -> DataFrame:
    return df.where(col(group).isNotNull()).groupBy(col(group).alias("cluster")).agg(F.count(F.lit(1)).alias("size"))


def cluster_gini(df: DataFrame, group: str) -> DataFrame:
    """Gini coefficient of group sizes: sum (2i - n - 1) c_i / (n * sum c), sizes ascending."""
    sizes = group_sizes(df, group)
    ranked = sizes.select(
        "size",
        F.row_number().over(Window.orderBy("size", "cluster")).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    return ranked.agg(
        F.count(F.lit(1)).cast("long").alias("clusters"),
        F.sum("size").cast("long").alias("rows"),
        F.try_divide(
            F.sum((2 * F.col("i") - F.col("n") - 1) * F.col("size")).cast("double"),
            (F.first("n") * F.sum("size")).cast("double"),
        ).alias("gini"),
    )


def cluster_metric_means(df: DataFrame, group: str, metrics: Sequence[str]) -> DataFrame:
    """Mean of each metric per group, long form, with the group's size."""
    rows = df.where(col(group).isNotNull())
    wide = rows.groupBy(col(group).alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(col(m).cast("double")).alias(m) for m in metrics]
    )
    return wide.unpivot(["cluster", "rows"], [col(m) for m in metrics], "metric", "value").select(
        "cluster", "metric", F.col("rows").cast("long"), "value"
    )


def cluster_profile(df: DataFrame, group: str, features: Sequence[str], label: str | None = "TARGET") -> DataFrame:
    """Size, share and chosen feature means per group (plus the label's mean)."""
    rows = df.where(col(group).isNotNull())
    aggs = [F.count(F.lit(1)).alias("size")] + [F.avg(col(f).cast("double")).alias(f"mean_{f}") for f in features]
    if label:
        aggs.append(F.avg(col(label).cast("double")).alias("default_rate"))
    g = rows.groupBy(col(group).alias("cluster")).agg(*aggs)
    share = (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("share")
    rest = [f"mean_{f}" for f in features] + (["default_rate"] if label else [])
    return g.select("cluster", F.col("size").cast("long"), share, *rest)


def numeric_features(df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> list[str]:
    return numeric_columns(df, exclude=(key, label), id_pattern=None)
