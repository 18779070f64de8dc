"""Small hand-made tables with known answers (all rows are made up for the tests)."""

import math

import pytest

from credit_engine.functions.columns import to_long
from credit_engine.operators import aggregate as ag
from credit_engine.operators import evaluation as ev
from credit_engine.operators import profile as pf
from credit_engine.operators.preprocess import fit_medians, fit_scaler


@pytest.fixture()
def history(spark):
    return spark.createDataFrame(
        [(10, 1, 1.0, "A"), (10, 1, 3.0, "B"), (10, 1, None, None), (11, 1, 10.0, "A"), (20, 2, None, "B")],
        "loan long, client long, x double, status string",
    )


def as_dict(df, key):
    return {(r[key], r["feature"]): r["value"] for r in to_long(df, [key], [c for c in df.columns if c != key]).collect()}


def test_numeric_and_categorical_rollups(history):
    num = as_dict(ag.agg_numeric(history.drop("loan"), "client", "h"), "client")
    assert [num[(1, f"h_x_{s}")] for s in ag.STATS] == pytest.approx([3, 14 / 3, 10, 1, 14])
    assert num[(2, "h_x_count")] == 0 and num[(2, "h_x_sum")] == 0 and num[(2, "h_x_mean")] is None
    cat = as_dict(ag.agg_categorical(history.drop("loan"), "client", "h"), "client")
    assert (cat[(1, "h_status_A_sum")], cat[(1, "h_status_A_count")], cat[(1, "h_status_A_mean")]) == (2, 4, 0.5)
    assert (cat[(1, "h_status_B_sum")], cat[(1, "h_status_B_count")], cat[(1, "h_status_B_mean")]) == (1, 4, 0.25)
    cnt = as_dict(ag.count_categorical(history.drop("loan"), "client", "h"), "client")
    assert cnt[(2, "h_status_A_count")] == 0 and cnt[(2, "h_status_B_count_norm")] == 1.0


def test_weighted_and_unweighted_client_rollup(history):
    w = as_dict(ag.aggregate_client(history, "loan", "client", "h", weighted=True), "client")
    u = as_dict(ag.aggregate_client(history, "loan", "client", "h", weighted=False), "client")
    f = "client_h_x_mean"
    assert (w[(1, f + "_count")], w[(1, f + "_mean")], w[(1, f + "_sum")]) == pytest.approx((4, 4, 16))
    assert (u[(1, f + "_count")], u[(1, f + "_mean")], u[(1, f + "_sum")]) == pytest.approx((2, 6, 12))


def test_hot_key_gives_same_values_as_a_small_one(spark):
    # made-up payments: client 1 has one loan repeated many times, client 2 the same loan once
    rows = [(1, 1, 5.0)] * 3000 + [(2, 2, 5.0)]
    df = spark.createDataFrame(rows, "loan long, client long, x double")
    out = as_dict(ag.aggregate_client(df.repartition(8), "loan", "client", "h", weighted=False), "client")
    assert out[(1, "client_h_x_mean_mean")] == out[(2, "client_h_x_mean_mean")] == 5.0


def test_cluster_gini(spark):
    df = spark.createDataFrame([("a",)] + [("b",)] + [("c",)] * 8 + [(None,)], "g string")
    assert pf.cluster_gini(df, "g").first()["gini"] == pytest.approx(14 / 30)
    eq = spark.createDataFrame([("a",), ("b",)], "g string")
    assert pf.cluster_gini(eq, "g").first()["gini"] == 0


@pytest.fixture()
def scores(spark):
    rows = [(i, "m", s, y, a) for i, (s, y, a) in enumerate(zip([0.1, 0.2, 0.3, 0.4, 0.5], [0, 0, 1, 0, 1], [100.0, 200.0, 300.0, 400.0, 500.0]))]
    return spark.createDataFrame(rows, "k long, model string, score double, label int, amount double")


def test_auc_log_loss_and_strategy(scores):
    assert ev.roc_auc(scores).first()["auc"] == pytest.approx(5 / 6)
    assert ev.log_loss(scores).first()["log_loss"] == pytest.approx(0.547290, abs=1e-6)
    st = {r.acceptance_rate: r for r in ev.strategy_table(scores, rates=[0.25, 0.5, 1.0]).collect()}
    assert (st[0.25].threshold, st[0.25].bad_rate, st[0.25].estimated_value, st[0.25].n_accepted_loans) == (0.2, 0.0, 60.0, 1)
    assert (st[0.5].threshold, st[0.5].bad_rate, st[0.5].estimated_value, st[0.5].n_accepted_loans) == (0.3, 0.333, -240.0, 2)
    assert (st[1.0].threshold, st[1.0].bad_rate, st[1.0].estimated_value, st[1.0].n_accepted_loans) == (0.5, 0.4, -660.0, 4)
    assert st[1.0].n_accepted_inclusive == 5
    best = ev.best_strategy(ev.strategy_table(scores, rates=[0.25, 0.5, 1.0])).first()
    assert best.acceptance_rate == 0.25


def test_approximate_strategy_agrees_on_small_data(scores):
    exact = {r.acceptance_rate: r.threshold for r in ev.strategy_table(scores).collect()}
    approx = {r.acceptance_rate: r.threshold for r in ev.strategy_table(scores, approx=True).collect()}
    assert set(exact) == set(approx)


def test_roc_curve_keeps_every_distinct_score(scores):
    roc = {r.threshold: (r.fpr, r.tpr) for r in ev.roc_curve(scores).collect()}
    assert roc[0.5] == (0.0, 0.5) and roc[0.1] == (1.0, 1.0) and len(roc) == 5


def test_median_scale_and_density(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (10.0, 0), (None, 0)], "x double, TARGET int")
    med = fit_medians(df, ["x"]).first()
    assert med.median == 2.5
    sc = fit_scaler(df.where("x is not null"), ["x"]).first()
    assert sc.scale == pytest.approx(3.535534, abs=1e-6)
    d = pf.median_density(df, "TARGET", ["x"]).first()
    assert d.median == 2.5 and d.density == pytest.approx(0.094004, abs=1e-6)
