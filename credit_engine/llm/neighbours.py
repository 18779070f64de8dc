"""Nearest vectors by a few stable projections and an exact check.

Every vector is projected to a few dimensions with normally distributed
weights.  For two vectors at distance ``d``, the square of their projected
distance divided by ``d * d`` then follows a chi-square distribution.  Vectors
are visited by growing projected distance, and each visited one is measured
exactly.  Once a nearer vector would have to lie improbably far out in the
projection, the search stops.

The projected vectors lie in a kd-tree.  Its upper levels, fitted on a bounded
sample, cut the table into cells; each task builds the lower levels of one
block of a cell.  A query first searches its own block.  The distances found
there decide which other cells can still hold a nearer vector.  Blocks have a
bounded size and queries stream past them, so memory doesn't grow with either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from credit_engine.llm.tables import save
from credit_engine.sources.storage import new_run_folder

#: Dimensions of the projection (an even number), and how surely a given neighbour isn't missed.
DIMENSIONS, CONFIDENCE = 8, 0.97
#: Vectors that the cells are fitted on, and vectors of a leaf of a task's tree.
SAMPLE, LEAF = 1 << 14, 1 << 7
#: Blocks are made larger rather than more than this many, up to so many numbers in one block.
BLOCKS, LEAST_ROWS, NUMBERS = 256, 1 << 12, 1 << 23

_FOUND = "array<struct<score: double, id: bigint>>"


@cache
def reach(dimensions: int, confidence: float) -> float:
    """The value that a chi-square variable stays below with this probability (even dimensions only)."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(80):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < confidence else (low, middle)
    return high


@cache
def _weights(width: int) -> np.ndarray:
    return np.random.default_rng(20240501).standard_normal((width, DIMENSIONS))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.all(lengths == width):
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Tree:
    """A kd-tree over projected vectors: rows in the order of its leaves, and the box around each leaf."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.starts: list[int] = []
        pending = [(0, len(points))]
        while pending:
            start, end = pending.pop()
            if end - start <= leaf:
                self.starts.append(start)
                continue
            rows = self.order[start:end]
            here = points[rows]
            half = (end - start) // 2
            self.order[start:end] = rows[np.argpartition(here[:, np.ptp(here, axis=0).argmax()], half)]
            pending += [(start + half, end), (start, start + half)]
        self.ends = [*self.starts[1:], len(points)]
        self.low = np.minimum.reduceat(points[self.order], self.starts)
        self.high = np.maximum.reduceat(points[self.order], self.starts)


def _gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point from each box, without what rounding can add."""
    outside = np.maximum(np.maximum(low - point, point - high), 0)
    return np.maximum((outside**2).sum(axis=1) - 1e-12 * (point @ point), 0)


class Block:
    """The vectors of one block, searched by growing projected distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors @ _weights(vectors.shape[1])
        self.tree = Tree(points, LEAF)
        self.ids, self.vectors = ids[self.tree.order], vectors[self.tree.order]

    def nearest(self, query: int, vector: np.ndarray, k: int, bound: float) -> list[tuple[float, int]]:
        """The ``k`` nearest vectors that can lie within ``bound``; equal distances are ordered by id."""
        tree, far = self.tree, reach(DIMENSIONS, CONFIDENCE)
        gaps = _gaps(vector @ _weights(len(vector)), tree.low, tree.high)
        leaves = np.argsort(gaps)
        scores, ids = np.empty(0), np.empty(0, np.int64)
        at, step = 0, 1
        while at < len(leaves) and gaps[leaves[at]] <= bound * bound * far:
            rows = np.concatenate([np.arange(tree.starts[i], tree.ends[i]) for i in leaves[at : at + step]])
            rows = rows[self.ids[rows] != query]
            scores = np.concatenate([scores, np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))])
            ids = np.concatenate([ids, self.ids[rows]])
            first = np.lexsort([ids, scores])[:k]
            scores, ids = scores[first], ids[first]
            if len(scores) == k:
                bound = min(bound, scores[-1])
            at, step = at + step, min(2 * step, 32)
        near = scores <= bound
        return list(zip(scores[near].tolist(), ids[near].tolist()))


def _search(k: int, width: int):
    """Rows come sorted by block, the vectors of each block before the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, block, parts = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "query")], axis=1)
            starts = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=-1), axis=1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows, key = batch.slice(start, end - start), tuple(keys[start, :2])
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width)
                if key != here:
                    here, block, parts = key, None, []
                if not keys[start, 2]:
                    parts.append((ids, vectors))
                    continue
                if parts:
                    block, parts = Block(*(np.concatenate(x) for x in zip(*parts))), []
                bounds = rows.column("bound").to_numpy()
                found = [[{"score": s, "id": i} for s, i in block.nearest(*one, k, bound)] if block else [] for *one, bound in zip(ids, vectors, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("id", "vector", "cell", "part")), pa.array(found, pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))],
                    ["id", "vector", "cell", "part", "found"],
                )

    return run


def _visit(index: DataFrame, queries: DataFrame, k: int, width: int, tasks: int) -> DataFrame:
    """Let every query visit the block that its row names."""
    both = index.select("cell", "part", F.lit(False).alias("query"), "id", "vector", F.lit(0.0).alias("bound")).unionByName(
        queries.select("cell", "part", F.lit(True).alias("query"), "id", "vector", "bound")
    )
    schema = f"id long, vector {index.schema['vector'].dataType.simpleString()}, cell int, part int, found {_FOUND}"
    return both.repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "query").mapInArrow(_search(k, width), schema)


class Cells:
    """The upper levels of the kd-tree: boxes that cover the whole projected space."""

    def __init__(self, points: np.ndarray, n: int):
        self.splits: list[tuple[int, float]] = []
        boxes = [(np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf), points)]
        while len(boxes) < n:
            halves = []
            for low, high, inside in boxes:
                axis = int(np.ptp(inside, axis=0).argmax()) if len(inside) else 0
                at = float(np.median(inside[:, axis])) if len(inside) else 0.0
                self.splits.append((axis, at))
                below = inside[:, axis] < at
                edge = np.where(np.arange(DIMENSIONS) == axis, at, np.nan)
                halves += [(low, np.fmin(high, edge), inside[below]), (np.fmax(low, edge), high, inside[~below])]
            boxes = halves
        self.low, self.high = (np.stack([b[i] for b in boxes]) for i in (0, 1))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.low).bit_length() - 1):
            axis, at = (np.array(x)[node] for x in zip(*self.splits))
            node = 2 * node + 1 + (points[np.arange(len(points)), axis] >= at)
        return node - len(self.splits)


def nearest(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of each row that ``queries`` holds for.

    Returns ``query_id, rank`` (from 1)``, id, score``: the Euclidean distance,
    in double precision.  Equal distances are ordered by id.  A row is no
    neighbour of its own id.  If there are fewer than ``k`` others, all are
    returned.  The search finds a given neighbour with a probability of at
    least ``CONFIDENCE``; the distances of those found are exact.

    Vectors that are null, empty, all zero or hold null or numbers that aren't
    finite take no part.  Rows that are equal in id and vector count once, and
    shorter vectors count as filled with zeros.  Of very many equal vectors
    only the smallest ids are searched, which loses nothing.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark, value = vectors.sparkSession, vectors[f"`{vector}`"]
    folder = new_run_folder(spark, "neighbours")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.exists(value, lambda x: x != 0)).select(
        vectors[f"`{key}`"].cast("long").alias("id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    rows = save(rows.where("id is not null").distinct(), folder, "vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    least = min(max(n // BLOCKS, LEAST_ROWS), max(NUMBERS // width, LEAF))
    tasks = 2 * max(n // least, 1)
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    points = np.concatenate([np.empty((0, DIMENSIONS)), *(_matrix(c, width) @ _weights(width) for c in sample["vector"].chunks)])
    cells = Cells(points, min(max(n // least, 1), SAMPLE // 16))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells.of(_matrix(batch.column("vector"), width) @ _weights(width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    id_and_vector = f"id long, vector {rows.schema['vector'].dataType.simpleString()}"
    placed = save(rows.mapInArrow(place, f"{id_and_vector}, asks boolean, cell int"), folder, "placed")
    sought = placed.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / least).cast("int").alias("parts"))
    part = F.pmod(F.hash("id"), F.col("parts")).alias("part")
    index = save(sought.join(F.broadcast(parts), "cell").select("id", "vector", "cell", part), folder, "index")
    asking = placed.where("asks").join(F.broadcast(parts), "cell").select("id", "vector", "cell", part, F.lit(float("inf")).alias("bound"))
    home = save(_visit(index, asking, k, width, tasks), folder, "home")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = reach(DIMENSIONS, CONFIDENCE)
        for batch in batches:
            bounds = np.array([f[-1]["score"] if len(f) == k else np.inf for f in batch.column("found").to_pylist()])
            points = _matrix(batch.column("vector"), width) @ _weights(width)
            near = [np.flatnonzero(_gaps(p, cells.low, cells.high) <= b * b * far).astype(np.int32) for p, b in zip(points, bounds)]
            columns = [batch.column(c) for c in ("id", "vector", "cell", "part")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bounds), pa.array(near, pa.list_(pa.int32()))], ["id", "vector", "own_cell", "own_part", "bound", "cells"])

    routes = home.mapInArrow(route, f"{id_and_vector}, own_cell int, own_part int, bound double, cells array<int>")
    visits = (
        routes.withColumn("cell", F.explode("cells"))
        .join(F.broadcast(parts), "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("cell != own_cell or part != own_part")
    )
    found = home.select("id", "found").unionByName(_visit(index, visits, k, width, tasks).select("id", "found"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    near = found.select(F.col("id").alias("query_id"), F.inline("found")).distinct()
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
