"""Splits, resampling and class weights with exact sizes.

Every random choice is a seeded hash of (seed, key), so the same seed picks
the same rows however the table is partitioned, and sizes are exact: rows are
ranked in hash order (bucketed, see ``ordering``) and cut at a count.  Only
class counts (a few numbers) are gathered to size the cuts.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credit_engine.functions.columns import col
from credit_engine.operators.ordering import hash_positions


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _share(x: float | str | Fraction) -> Fraction:
    return x if isinstance(x, Fraction) else Fraction(str(x))


def holdout_split(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 42, names=("fit", "validation")) -> DataFrame:
    """Unstratified split: exactly ceil(test_size * n) rows in the second part."""
    n = df.count()
    k = math.ceil(_share(test_size) * n)
    ranked = hash_positions(df, key, seed)
    return ranked.withColumn("part", F.when(F.col("position") <= k, names[1]).otherwise(names[0])).drop("position")


def stratified_sizes(counts: dict, test_size) -> dict:
    """Per-class cut sizes: floor(share * n_c), plus one for the classes with the
    largest remainders until the total is ceil(share * n) (exact arithmetic)."""
    share = _share(test_size)
    exact = {c: share * n for c, n in counts.items()}
    sizes = {c: math.floor(v) for c, v in exact.items()}
    need = math.ceil(share * sum(counts.values())) - sum(sizes.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - sizes[c]), str(c)))
    for c in order[:need]:
        sizes[c] += 1
    return sizes


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42, names=("fit", "holdout")) -> DataFrame:
    """Split within each class: about ``test_size`` of each class (off by less than one
    row) and exactly ceil(test_size * n) rows in total in the second part."""
    sizes = stratified_sizes(class_counts(df, label), test_size)
    ranked = hash_positions(df, key, seed, partition=[label])
    cut = F.lit(None).cast("long")
    for c, k in sizes.items():
        cut = F.when(col(label) == F.lit(c), F.lit(k)).otherwise(cut)
    return ranked.withColumn("part", F.when(F.col("position") <= cut, names[1]).otherwise(names[0])).drop("position")


def take_per_class(df: DataFrame, key: str, label: str, sizes: dict, seed: int = 42) -> DataFrame:
    """Exactly ``sizes[c]`` random rows of each class c (all rows of classes not listed)."""
    ranked = hash_positions(df, key, seed, partition=[label])
    keep = F.lit(True)
    for c, k in sizes.items():
        keep = F.when(col(label) == F.lit(c), F.col("position") <= F.lit(int(k))).otherwise(keep)
    return ranked.where(keep).drop("position")


def undersample(df: DataFrame, key: str, label: str, seed: int = 42, ratio: float = 1.0) -> DataFrame:
    """Every row of the minority class and floor(minority / ratio) random majority rows
    (ratio = minority / majority wanted; 1 balances the classes)."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    majority = max(counts, key=lambda c: (counts[c], str(c)))
    want = min(counts[majority], math.floor(Fraction(counts[minority]) / _share(ratio)))
    return take_per_class(df, key, label, {majority: want}, seed)


def shuffle_positions(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """A random but reproducible permutation: position 1..n per row."""
    return hash_positions(df, key, seed)


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement."""
    return hash_positions(df, key, seed).where(F.col("position") <= int(n)).drop("position")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: balanced weight n / (2 * rows) and the ratio weight (neg/pos)/3 for
    the positive class (1 for the negative class)."""
    counts = df.groupBy(col(label).alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    w = Window.partitionBy()
    n = F.sum("rows").over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(w)
    return counts.select(
        col(label),
        F.col("rows").cast("long"),
        (n / (2.0 * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.try_divide(neg.cast("double"), pos.cast("double")) / 3.0)
        .otherwise(F.lit(1.0))
        .alias("ratio_weight"),
    )
