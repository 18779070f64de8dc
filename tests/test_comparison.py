"""Calibration in equal bins, outcomes by group, and the shared training table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from credit_engine.operators.evaluation import outcomes_by_group, quantile_calibration
from credit_engine.operators.migration import state_migration
from credit_engine.plans.modelling import _cv_log_loss, split_train

SCORES = "model string, score double, label int"


@pytest.mark.parametrize("n,distinct", [(1, 5), (2, 5), (7, 100), (51, 1000), (400, 30), (1000, 100000)])
def test_equal_bins_match_plain_quantiles(spark, n, distinct):
    draw = np.random.default_rng(n)
    scores, labels = draw.integers(0, distinct, n) / distinct, draw.integers(0, 2, n)
    got = quantile_calibration(spark.createDataFrame([("m", float(s), int(t)) for s, t in zip(scores, labels)], SCORES)).collect()
    ordered, bins = np.sort(scores), {}
    for s, t in zip(scores, labels):
        # The edge k/50 lies at or below a score if no smaller score than this one stands at or after its place.
        reached = [k for k in range(50) if ordered[-(-k * (n - 1) // 50)] <= s]
        bins.setdefault(49 if s == ordered[-1] else max(reached), []).append((s, t))
    assert {r.bin: r.rows for r in got} == {k: len(v) for k, v in bins.items()}
    for r in got:
        assert (r.mean_score, r.positive_share) == pytest.approx(tuple(np.mean(bins[r.bin], axis=0)))


def test_outcomes_by_group(spark):
    """Five invented decisions."""
    rows = spark.createDataFrame([(1, True, "a"), (1, False, "a"), (0, True, "a"), (0, False, None), (0, False, None)], "label int, rejected boolean, g string")
    got = {(r.attribute, r.group_value): tuple(r)[2:] for r in outcomes_by_group(rows, {"g": F.col("g"), "all": F.lit(1)}).collect()}
    assert got[("g", "a")] == pytest.approx((3, 2 / 3, 2 / 3, 1.0, 0.5))
    assert got[("g", None)] == (2, 0.0, 0.0, 0.0, None)
    assert got[("all", "1")] == pytest.approx((5, 0.4, 0.4, 1 / 3, 0.5))


def test_split_is_stored(spark, small_dir, capsys):
    fit, hold, _ = split_train(spark, small_dir)
    capsys.readouterr()
    fit.join(hold, "SK_ID_CURR").explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Window" not in plan


def test_cross_validation_reads_the_given_folds(spark):
    """Invented rows; a fold's score is the share of defaults in the other one."""
    rows = spark.createDataFrame([(i, int(i in (3, 5, 6, 7)), i // 4) for i in range(8)], "SK_ID_CURR long, TARGET int, fold int")

    def fit(others):
        share = others.agg(F.avg("TARGET")).first()[0]
        return lambda held, keep: held.select(*keep, F.lit(share).alias("score"))

    assert _cv_log_loss(rows, fit, 2) == pytest.approx(-(3 * np.log(0.25) + np.log(0.75)) / 4)


def test_migration_of_states(spark):
    rows = [(1, -2, "D0"), (1, -1, "D1"), (1, 0, "D0"), (1, 0, "D0"), (2, -5, "D1"), (2, -3, "D0"), (3, 0, "NA"), (3, 0, "CL"), (None, 0, "D0"), (3, None, "X")]
    states = spark.createDataFrame(rows, "loan long, month int, state string")
    known = F.struct(F.col("state") != "NA", F.col("state"))
    got = {(r.from_status, r.to_status): tuple(r)[2:] for r in state_migration(states, "loan", "month", "state", known, 12).collect()}
    assert len(got) == 9
    assert got["D0", "D0"] == (0, 0.0, 1.0) and got["D0", "D1"] == (1, 1.0, 0.0) and got["CL", "CL"] == (0, 1.0, 1.0)
    assert state_migration(states.limit(0), "loan", "month", "state", known, 12).count() == 0
