"""Groups of similar rows: k-means that runs until it settles.

The rows are stored once as vectors.  Each pass sends them past the current
centres and adds up rows and values per nearest centre, so only the centres
travel.  It ends when no row is noticeably nearer to another centre than to
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1))


def _pass(rows: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[float, list[float]]]]:
    """Rows and sums per nearest centre, and the farthest row of each centre."""
    width = centres.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch.column("x"), width)
            far = _distances(x, centres)
            own = far.argmin(axis=1)
            for k in np.unique(own):
                mine = np.flatnonzero(own == k)
                last = mine[far[mine, k].argmax()]
                yield pa.RecordBatch.from_pylist(
                    [{"k": int(k), "n": len(mine), "sums": x[mine].sum(axis=0).tolist(), "far": float(far[last, k]), "row": x[last].tolist()}], schema=schema
                )

    doubles = pa.list_(pa.float64())
    schema = pa.schema([("k", pa.int32()), ("n", pa.int64()), ("sums", doubles), ("far", pa.float64()), ("row", doubles)])
    found = rows.select("x").mapInArrow(sums, "k int, n long, sums array<double>, far double, row array<double>")
    added = found.groupBy("k").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"), F.max(F.struct("far", "row")).alias("last")
    )
    counts, totals, farthest = np.zeros(len(centres)), np.zeros(centres.shape), []
    for r in added.collect():
        counts[r["k"]], totals[r["k"]] = r["n"], r["sums"]
        farthest.append((r["last"]["far"], r["last"]["row"]))
    return counts, totals, sorted(farthest, reverse=True)


def settled_centres(rows: DataFrame, k: int, seed: int = 42, moved: float = 1e-7) -> np.ndarray:
    """Centres of ``k`` clusters of the vectors ``x``, each the mean of the rows nearest to it.

    A cluster that runs empty starts again at the row farthest from its
    centre.  There are fewer than ``k`` only if there are fewer distinct rows.
    """
    start = KMeans(k=k, seed=seed, featuresCol="v", maxIter=20).fit(rows.select(array_to_vector("x").alias("v")))
    centres = np.array(start.clusterCenters())
    while True:
        counts, totals, farthest = _pass(rows, centres)
        means = totals[counts > 0] / counts[counts > 0, None]
        spare = [row for far, row in farthest if far > 0][: k - len(means)]
        if spare:
            centres = np.concatenate([means, spare])
            continue
        if len(means) == len(centres) and np.abs(means - centres).max() <= moved:
            return means
        centres = means


def assign(rows: DataFrame, centres: np.ndarray, keep: str) -> DataFrame:
    """``keep, cluster`` (from 1) and ``distance`` of each row to its nearest centre."""
    width = centres.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_vectors(batch.column("x"), width), centres)
            own = far.argmin(axis=1)
            columns = [batch.column(keep), pa.array(own + 1, pa.int32()), pa.array(far[np.arange(len(far)), own]), batch.column("x")]
            yield pa.RecordBatch.from_arrays(columns, [keep, "cluster", "distance", "x"])

    kind = rows.schema[keep].dataType.simpleString()
    return rows.select(keep, "x").mapInArrow(nearest, f"{keep} {kind}, cluster int, distance double, x array<double>")
