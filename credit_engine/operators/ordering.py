"""Exact ranks and running totals without a single-partition window.

A window ordered over a whole table (or over one class or model) runs in one
task.  Instead rows are cut into ordered buckets, each bucket is totalled, the
small table of bucket totals gets its running offsets, and the window then
runs within each bucket only.  The bucket must be monotone in the order:
for hash order we take the top bits of the hash, which spreads rows evenly
however the keys are distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def seeded_hash(seed: int, *keys: Column) -> Column:
    """A 64-bit hash of (seed, keys): the random order of a row, independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *keys)


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` of a 64-bit hash as an unsigned bucket, monotone in the hash's
    unsigned order; within a bucket the signed order equals the unsigned one."""
    return F.shiftrightunsigned(h, 64 - bits)


def running_totals(
    df: DataFrame,
    partition: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    values: dict[str, Column],
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``values`` within ``partition`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a partition.  Adds one
    column ``{name}{suffix}`` per value.
    """
    part = list(partition)
    b = "__bucket"
    with_b = df.withColumn(b, bucket)
    for name, v in values.items():
        with_b = with_b.withColumn(f"__v_{name}", v)
    totals = with_b.groupBy(*part, b).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    before = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, b, *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in values]
    )
    within = Window.partitionBy(*part, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = with_b.join(offsets, [*part, b])
    out = joined.select(
        *[F.col(c) for c in with_b.columns if not c.startswith("__v_")],
        *[(F.col(f"__o_{n}") + F.sum(f"__v_{n}").over(within)).alias(f"{n}{suffix}") for n in values],
    )
    return out.drop(b)


def hash_positions(df: DataFrame, key: str, seed: int, partition: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Each row's 1-based position in a seeded random order within ``partition``.

    Exact and reproducible for a seed whatever the partitioning: the order is the
    seeded hash of the key (ties by key)."""
    h = "__h"
    hashed = df.withColumn(h, seeded_hash(seed, F.col(key)))
    ranked = running_totals(
        hashed, partition, hash_bucket(F.col(h)), [F.col(h), F.col(key)], {name: F.lit(1)}, suffix=""
    )
    return ranked.withColumn(name, F.col(name).cast("long")).drop(h)
