"""Model evaluation and the acceptance strategy, over a long score table.

A score table holds one row per (key, model) with ``score`` (predicted default
probability), ``label`` (1 = default) and ``amount`` (credit amount).  Every
operator groups by ``model``, so one pass compares all models.  Running sums
over scores use bucketed windows (``ordering.running_totals``): score ranges
are cut into buckets so no model's rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credit_engine.operators.ordering import running_totals

SCORE_BUCKETS = 4096
RATES = tuple(k / 20 for k in range(1, 21))


def score_bucket(score_col: str = "score", buckets: int = SCORE_BUCKETS):
    """Equal-width bucket of a probability in [0, 1] (clamped), descending order
    of score gives ascending bucket."""
    b = F.floor((F.lit(1.0) - F.col(score_col)) * buckets)
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("long")


def distinct_score_counts(scores: DataFrame) -> DataFrame:
    """Positives and negatives per (model, distinct score)."""
    return (
        scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
        .groupBy("model", "score")
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """fpr and tpr at every distinct score s (rows with score >= s), per model."""
    counts = distinct_score_counts(scores)
    cum = running_totals(
        counts, ["model"], score_bucket(), [F.col("score").desc()], {"pos": F.col("pos"), "neg": F.col("neg")}
    )
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, "model").select(
        "model",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("neg_cum").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("pos_cum").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve per model: share of (positive, negative) pairs in which
    the positive scores higher, ties counting one half; null if a class is empty."""
    counts = distinct_score_counts(scores)
    cum = running_totals(counts, ["model"], score_bucket(), [F.col("score").desc()], {"pos": F.col("pos")})
    # positives strictly above s = pos_cum - pos
    part = cum.groupBy("model").agg(
        F.sum(F.col("neg") * ((F.col("pos_cum") - F.col("pos")) + F.col("pos") / 2.0)).alias("__area"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    rows = scores.where(F.col("score").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    return part.join(rows, "model").select(
        "model",
        F.col("rows").cast("long"),
        F.try_divide(F.col("__area"), F.col("P").cast("double") * F.col("N")).alias("auc"),
    )


def log_loss(scores: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean of -ln(p) for label 1 and -ln(1 - p) for label 0, p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col("label") == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return (
        scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
        .groupBy("model")
        .agg(F.avg(loss).alias("log_loss"))
    )


def calibration_curve(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Rows, mean score and positive share per equal-width bin [k/bins, (k+1)/bins),
    the last bin also holding 1.0; empty bins omitted."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (
        scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
        .groupBy("model", b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("label").cast("double")).alias("positive_share"),
        )
    )


def quantile_calibration(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Rows, mean score and positive share per model in bins of equally many rows.

    Bin edges are the linear-interpolation quantiles k/bins of the scores, each
    edge belonging to the bin above it.  A score thus lies in bin k if the last
    row that has it stands at k/bins of the order or later.  Equal scores share
    a bin, and bins without rows are left out.
    """
    counts = distinct_score_counts(scores)
    ascending = (F.lit(SCORE_BUCKETS - 1) - score_bucket()).cast("long")
    size = F.col("pos") + F.col("neg")
    ranked = running_totals(counts, ["model"], ascending, [F.col("score")], {"upto": size}, suffix="")
    totals = counts.groupBy("model").agg(F.sum(size).alias("n"))
    place = F.when(F.col("n") > 1, F.floor(F.expr(f"({bins} * (upto - 1)) div (n - 1)"))).otherwise(F.lit(bins))
    return (
        ranked.join(totals, "model")
        .groupBy("model", F.least(place, F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(
            F.sum(size).alias("rows"),
            (F.sum(F.col("score") * size) / F.sum(size)).alias("mean_score"),
            (F.sum("pos") / F.sum(size)).alias("positive_share"),
        )
    )


def outcomes_by_group(decisions: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """How often applicants of each group default, are rejected, and are judged wrongly.

    ``decisions`` holds ``label`` (1 = default) and ``rejected`` beside the columns
    that ``attributes`` use.  Every applicant counts once per attribute; a missing
    value is a group of its own."""
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("group_value")) for name, value in attributes.items()]))
    share = lambda of, among: F.try_divide(F.count_if(of & among).cast("double"), F.count_if(among).cast("double"))
    default, rejected, anyone = F.col("label") == 1, F.col("rejected"), F.lit(True)
    return (
        decisions.select("label", "rejected", groups.alias("group"))
        .groupBy("group.attribute", "group.group_value")
        .agg(
            F.count("*").alias("applicants"),
            share(default, anyone).alias("default_rate"),
            share(rejected, anyone).alias("rejected_share"),
            share(rejected, ~default).alias("repaid_rejected_share"),
            share(~rejected, default).alias("default_accepted_share"),
        )
    )


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles (position p * (n - 1) of the sorted values) per group.

    Equal values are counted first and ranked together, so a value that fills a
    column reaches the bucketed window as one row.  Returns (group..., prob, quantile)."""
    group = list(group)
    if not group:
        out = exact_quantiles(df.withColumn("__all", F.lit(0)), ["__all"], value, probs)
        return out.drop("__all")
    vals = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("double").alias("__x")).agg(F.count(F.lit(1)).alias("__k"))
    stats = vals.groupBy(*group).agg(F.sum("__k").alias("__n"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    with_stats = vals.join(stats, group)
    width = F.col("__hi") - F.col("__lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("__x") - F.col("__lo")) / width * SCORE_BUCKETS), F.lit(SCORE_BUCKETS - 1))).otherwise(F.lit(0)).cast("long")
    ranked = running_totals(with_stats, group, bucket, [F.col("__x")], {"__last": F.col("__k")}, suffix="")
    wanted = ranked.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
    at = F.col("prob") * (F.col("__n") - 1)
    holds = lambda position: (position > F.col("__last") - F.col("__k")) & (position <= F.col("__last"))
    low, high = (F.max(F.when(holds(f(at) + 1), F.col("__x"))) for f in (F.floor, F.ceil))
    hit = wanted.where(holds(F.floor(at) + 1) | holds(F.ceil(at) + 1))
    return hit.groupBy(*group, "prob").agg((low + (high - low) * (F.first(at) - F.floor(F.first(at)))).alias("quantile"))


def strategy_table(
    scores: DataFrame,
    rates: Sequence[float] = RATES,
    profit_rate: float = 0.2,
    lgd: float = 1.0,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """For each model and acceptance rate: threshold (rate quantile of the scores, half-even
    to 3 decimals), bad rate among accepted (score <= threshold; half-even to 3 decimals,
    0 if none), estimated value (profit_rate * good amounts - lgd * bad amounts), and the
    number accepted counting score < threshold and score <= threshold.

    ``approx`` takes the quantiles from ``percentile_approx`` (bounded memory) instead of
    exact ranks.  The 20 thresholds then meet the scores in one conditional aggregation.
    """
    s = scores.where(F.col("score").isNotNull())
    if approx:
        q = s.groupBy("model").agg(
            F.percentile_approx("score", [float(r) for r in rates], accuracy).alias("__q")
        )
        thresholds = q.select(
            "model",
            F.explode(F.arrays_zip(F.array(*[F.lit(float(r)) for r in rates]).alias("prob"), F.col("__q").alias("quantile"))).alias("z"),
        ).select("model", F.col("z.prob").alias("acceptance_rate"), F.bround(F.col("z.quantile"), 3).alias("threshold"))
    else:
        thresholds = exact_quantiles(s, ["model"], "score", rates).select(
            "model", F.col("prob").alias("acceptance_rate"), F.bround("quantile", 3).alias("threshold")
        )
    joined = s.join(thresholds, "model")
    acc = F.col("score") <= F.col("threshold")
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    agg = joined.groupBy("model", "acceptance_rate", "threshold").agg(
        F.count_if(acc).alias("n_accepted_inclusive"),
        F.count_if(F.col("score") < F.col("threshold")).alias("n_accepted_loans"),
        F.count_if(acc & (F.col("label") == 1)).alias("__bad"),
        F.sum(F.when(acc & (F.col("label") == 0), amount).otherwise(0.0)).alias("__good_amt"),
        F.sum(F.when(acc & (F.col("label") == 1), amount).otherwise(0.0)).alias("__bad_amt"),
    )
    return agg.select(
        "model",
        F.col("acceptance_rate").cast("double"),
        "threshold",
        F.when(F.col("n_accepted_inclusive") > 0, F.bround(F.col("__bad") / F.col("n_accepted_inclusive"), 3))
        .otherwise(F.lit(0.0))
        .alias("bad_rate"),
        (F.lit(profit_rate) * F.col("__good_amt") - F.lit(lgd) * F.col("__bad_amt")).alias("estimated_value"),
        F.col("n_accepted_loans").cast("long"),
        F.col("n_accepted_inclusive").cast("long"),
    )


def best_strategy(strategies: DataFrame) -> DataFrame:
    """Per model the row with the highest estimated value, ties to the lower rate."""
    w = Window.partitionBy("model").orderBy(F.desc("estimated_value"), F.asc("acceptance_rate"))
    return (
        strategies.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") == 1)
        .select("model", "acceptance_rate", "threshold", "bad_rate", "estimated_value")
    )


def score_agreement(scores: DataFrame, key: str, model_a: str, model_b: str) -> DataFrame:
    """Share of keys scored by both models whose two scores are exactly equal."""
    a = scores.where((F.col("model") == model_a) & F.col("score").isNotNull()).select(key, F.col("score").alias("__a"))
    b = scores.where((F.col("model") == model_b) & F.col("score").isNotNull()).select(key, F.col("score").alias("__b"))
    return a.join(b, key).agg(
        F.lit(model_a).alias("model_a"),
        F.lit(model_b).alias("model_b"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__a") == F.col("__b")).alias("equal_rows"),
    ).select(
        "model_a", "model_b", F.col("rows").cast("long"), F.col("equal_rows").cast("long"),
        F.try_divide(F.col("equal_rows").cast("double"), F.col("rows").cast("double")).alias("share"),
    )


def evaluate_models(scores: DataFrame) -> DataFrame:
    """One row per model: AUC, log-loss, rows, and the best strategy."""
    best = best_strategy(strategy_table(scores))
    return (
        roc_auc(scores)
        .join(log_loss(scores), "model")
        .join(best, "model", "left")
        .select(
            "model",
            F.col("rows").alias("holdout_rows"),
            "auc",
            "log_loss",
            F.col("acceptance_rate").alias("best_acceptance_rate"),
            F.col("threshold").alias("best_threshold"),
            F.col("estimated_value").alias("best_value"),
        )
    )

