"""Graded quality of documents by ordinal regression on hashed words.

A cumulative-link model has one weight per hashed word, shared by all grades,
and an ordered threshold between neighbouring grades.  It gives the
probability of each grade, from which the expected grade and the probability
of reaching a wanted grade follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.hashing import word_hashes
from credit_engine.llm.tables import byte_views

FEATURES = 1 << 15
#: Rated documents used for fitting; more are thinned out by a hash of their text.
FIT_DOCUMENTS = 20_000
#: Share of the rated documents of a wanted grade that the selection may miss.
MISSED = 0.005


def word_vector(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a text and their damped counts, smaller in long texts."""
    features, n = np.unique((word_hashes(text) >> np.uint64(36)).astype(np.int64) % FEATURES, return_counts=True)
    values = 1 + np.log(n)
    return features, values / (values**2).sum() ** 0.25 if len(n) else values


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_vector(text) for text in byte_views(batch.column("text"))]
        columns = [batch.column("grade"), *(pa.array([x[k] for x in found], pa.list_(kind)) for k, kind in ((0, pa.int64()), (1, pa.float64())))]
        yield pa.RecordBatch.from_arrays(columns, ["grade", "features", "weights"])


class GradeModel:
    """Word weights and ordered thresholds, fitted by gradient descent with momentum."""

    def __init__(self, grades: np.ndarray, rows: np.ndarray, features: np.ndarray, values: np.ndarray, steps: int = 300, rate: float = 3.0, penalty: float = 1e-5):
        self.levels = int(grades.max()) + 1 if len(grades) else 1
        self.weights, n = np.zeros(FEATURES), max(len(grades), 1)
        share = np.array([(np.sum(grades > k) + 1) / (n + 2) for k in range(self.levels - 1)])
        self.thresholds = np.sort(-np.log(share / (1 - share)))
        # Words of one or two rated documents say nothing about others.
        self.known = np.bincount(features, minlength=FEATURES) > 2
        values = values * self.known[features]
        # Rare grades count as much as common ones.
        balance = n / (self.levels * np.maximum(np.bincount(grades, minlength=self.levels), 1))[grades] if len(grades) else np.empty(0)
        speed = np.zeros(FEATURES + self.levels - 1)
        for _ in range(steps if self.levels > 1 else 0):
            score = np.bincount(rows, values * self.weights[features], len(grades))
            reached = _sigmoid(score[:, None] - self.thresholds)
            tail = np.concatenate([np.ones((len(grades), 1)), reached, np.zeros((len(grades), 1))], axis=1)
            at = np.arange(len(grades))
            upper, lower = tail[at, grades], tail[at, grades + 1]
            # Derivative of -log(upper - lower); each end of the interval moves with its own threshold.
            of_upper, of_lower = upper * (1 - upper), lower * (1 - lower)
            chance = np.maximum(upper - lower, 1e-9)
            slope = -balance * (of_upper - of_lower) / chance / n
            gradient = np.empty(FEATURES + self.levels - 1)
            gradient[:FEATURES] = np.bincount(features, values * slope[rows], FEATURES) + penalty * self.weights
            for k in range(self.levels - 1):
                gradient[FEATURES + k] = np.sum(balance * ((grades == k + 1) * of_upper - (grades == k) * of_lower) / chance) / n
            speed = 0.9 * speed + gradient
            move = rate * speed
            self.weights -= move[:FEATURES]
            gaps = 1e-3 * np.arange(self.levels - 1)
            self.thresholds = np.maximum.accumulate(self.thresholds - move[FEATURES:] - gaps) + gaps
        # A cut for each threshold that nearly all rated documents above it pass.
        score = np.bincount(rows, values * self.weights[features], len(grades))
        reached = _sigmoid(score[:, None] - self.thresholds)
        self.cuts = [float(np.quantile(reached[grades > k, k], MISSED)) if (grades > k).any() else 0.5 for k in range(self.levels - 1)]

    def tail(self, text: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        features, values = word_vector(text)
        return _sigmoid((values * self.weights[features]).sum() - self.thresholds)


def fit_grades(rated: DataFrame, text: str = "text", grade: str = "grade") -> GradeModel:
    """Fit on at most about ``FIT_DOCUMENTS`` rows with a text and a grade of 0, 1, 2, ..."""
    rows = rated.select(rated[f"`{text}`"].alias("text"), rated[f"`{grade}`"].cast("long").alias("grade")).where("text is not null and grade >= 0")
    share = min(1.0, FIT_DOCUMENTS / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    table = rows.mapInArrow(_vectors, "grade long, features array<long>, weights array<double>").toArrow().combine_chunks()
    grades, features, values = (table.column(k).combine_chunks() for k in ("grade", "features", "weights"))
    index = np.repeat(np.arange(len(grades)), features.value_lengths().to_numpy())
    return GradeModel(grades.to_numpy(), index, features.flatten().to_numpy(), values.flatten().to_numpy())


def grade(docs: DataFrame, model: GradeModel, text: str = "text", wanted: int = 1) -> DataFrame:
    """``doc`` (a struct of the other input columns), ``expected_grade``, ``tail_probability`` and ``selected``.

    ``tail_probability`` is that of the grade ``wanted`` or better; a document
    is selected from the cut that all but ``MISSED`` of such rated documents pass.  Null texts and texts without words have no
    evidence, get the model's base rate and are not selected.  Equal rows get
    equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value.cuts
        cut = cuts[wanted - 1] if len(cuts) >= wanted > 0 else 0.5
        for batch in batches:
            tails = [shared.value.tail(view) for view in byte_views(batch.column("text"))]
            worded = [len(word_hashes(view)) > 0 for view in byte_views(batch.column("text"))]
            wanted_tail = [float(x[wanted - 1]) if len(x) >= wanted > 0 else float(wanted <= 0) for x in tails]
            columns = [pa.array([float(x.sum()) for x in tails], pa.float64()), pa.array(wanted_tail, pa.float64()), pa.array([w and t >= cut for w, t in zip(worded, wanted_tail)], pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "expected_grade", "tail_probability", "selected"])

    others = [docs[f"`{c}`"] for c in docs.columns if c != text]
    rows = docs.select((F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("none"))).alias("doc"), docs[f"`{text}`"].alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, expected_grade double, tail_probability double, selected boolean")
