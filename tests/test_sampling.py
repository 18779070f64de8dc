"""Exact sizes and reproducibility of splits and samples, whatever the partitioning."""

import math

import numpy as np
from pyspark.sql import functions as F

from credit_engine.operators import sampling as sp
from credit_engine.operators.ordering import hash_positions


def table(spark, n=997, pos_every=13):
    # made-up applicants: every 13th is a default
    return spark.createDataFrame([(i, int(i % pos_every == 0)) for i in range(n)], "k long, y int")


def test_holdout_size_and_partition_invariance(spark):
    df = table(spark)
    a = {r.k: r.part for r in sp.holdout_split(df, "k", 0.25, 7).collect()}
    b = {r.k: r.part for r in sp.holdout_split(df.repartition(13), "k", 0.25, 7).collect()}
    assert a == b
    assert sum(v == "validation" for v in a.values()) == math.ceil(0.25 * 997)
    c = {r.k: r.part for r in sp.holdout_split(df, "k", 0.25, 8).collect()}
    assert a != c


def test_stratified_split_class_shares(spark):
    df = table(spark)
    out = sp.stratified_split(df, "k", "y", 0.2, 42)
    counts = {(r.y, r.part): r["count"] for r in out.groupBy("y", "part").count().collect()}
    total = {0: 997 - 77, 1: 77}
    assert counts[(0, "holdout")] + counts[(1, "holdout")] == math.ceil(0.2 * 997)
    for c in (0, 1):
        assert abs(counts[(c, "holdout")] - 0.2 * total[c]) < 1


def test_positions_are_a_permutation(spark):
    df = table(spark, 5000)
    pos = hash_positions(df.repartition(7), "k", 3)
    r = pos.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(r) == (1, 5000, 5000)


def test_sample_n_is_exact(spark):
    df = table(spark)
    assert sp.sample_n(df, "k", 100).count() == 100
    assert sp.sample_n(df, "k", 5000).count() == 997


def test_undersample_when_positives_are_the_majority(spark):
    df = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)], "k long, y int")
    counts = {r.y: r["count"] for r in sp.undersample(df, "k", "y").groupBy("y").count().collect()}
    assert counts == {0: 10, 1: 10}
