"""Distribution gaps and settled clusters against plain versions."""

import numpy as np
import pytest
from credit_engine.operators.segments import assign, settled_centres
from credit_engine.plans import profiling


def plain_gap(a, b):
    a, b = np.array([x for x in a if x is not None and x == x]), np.array([x for x in b if x is not None and x == x])
    if not len(a) or not len(b):
        return None
    return max(abs((a <= v).mean() - (b <= v).mean()) for v in np.concatenate([a, b]))


def test_no_row_is_nearer_to_another_centre(spark):
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(c, 0.6, (150, 3)) for c in (0, 1, 2, 5)])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, x array<double>").cache()
    centres = settled_centres(rows, 4)
    got = assign(rows, centres, "id").toPandas().sort_values("id")
    clusters = got.cluster.to_numpy()
    means = np.stack([points[clusters == k].mean(axis=0) for k in (1, 2, 3, 4)])
    far = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    assert (far[np.arange(len(far)), clusters - 1] <= 1.0001 * far.min(axis=1)).all()
    assert np.allclose(got.distance, far[np.arange(len(far)), clusters - 1], atol=1e-5)


def test_few_distinct_rows(spark):
    rows = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(30)], "id long, x array<double>")
    assert sorted(settled_centres(rows, 3)[:, 0]) == [0, 1, 2]
    assert len(settled_centres(rows, 5)) == 3


def test_segments(spark, data_dir):
    got = profiling.applicant_segments(spark, data_dir).toPandas()
    assert got.SK_ID_CURR.is_unique and set(got.cluster) == {1, 2, 3, 4, 5}
    assert (got.distance >= 0).all() and abs(got.x.mean()) < 1e-6 and got.x.var() > got.y.var()
