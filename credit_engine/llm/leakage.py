"""Benchmark passages in documents, found by latent semantic retrieval.

Documents are cut into overlapping windows of words.  A randomised SVD of
their TF-IDF vectors gives a small latent space, in which windows near a
benchmark item are candidates.  A candidate counts when the longest common
subsequence of words covers enough of the item and, where the item has an
answer, the answer stands nearby.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.hashing import as_bytes, word_hashes
from credit_engine.llm.tables import byte_views

#: Words are hashed to so many features.
FEATURES = 1 << 13
#: Dimensions of the latent space.
RANK = 64
#: Words that are multiplied with the random matrix at once.
WORDS_AT_ONCE = 1 << 16
#: Items that are compared with a window at once.
ITEMS_PER_BLOCK = 5_000
WINDOW, STEP = 40, 20


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % FEATURES


def _window_sums(values: np.ndarray) -> np.ndarray:
    """Sums of rows over windows of ``WINDOW`` rows, one every ``STEP``; a short text is one window."""
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    start = np.arange(0, max(len(values) - WINDOW + STEP, 1), STEP)
    return sums[np.minimum(start + WINDOW, len(values))] - sums[start]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in byte_views(batch.column("text")):
            total[np.unique(_features(word_hashes(text)))] += 1
            total[FEATURES] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])


def feature_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature over all documents."""
    counts = texts.mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(FEATURES + 1)
    n[counts["feature"]] = counts["n"]
    return np.log((n[FEATURES] + 1) / (n[:FEATURES] + 1)) + 0.01


def _word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The features of the words of each text that has any, some texts at a time."""
    group, words = [], 0
    for batch in batches:
        for text in byte_views(batch.column("text")):
            features = _features(word_hashes(text))
            if len(features):
                group.append(features.astype(np.uint16))
                words += len(features)
            if words >= WORDS_AT_ONCE:
                yield group
                group, words = [], 0
    if group:
        yield group


def _add_product(total: np.ndarray, texts: list[np.ndarray], guess: np.ndarray) -> None:
    """Add to ``total`` the product of the texts' windows with ``guess``, taken back to the features.

    Both have a row per dimension and a column per feature.  A window is two steps long, so it is the sum of two neighbouring steps of words."""
    features, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    steps = -(-sizes // STEP)
    ends = np.cumsum(steps)
    inside = np.arange(ends[-1]) - np.repeat(ends - steps, steps)
    starts = np.repeat(np.cumsum(sizes) - sizes, steps) + inside * STEP
    follows = (inside > 0)[1:]
    of_step = np.add.reduceat(guess.take(features, axis=1), starts, axis=1)
    windows = of_step.copy()
    windows[:, :-1] += of_step[:, 1:] * follows
    # The last step of a text begins no window, unless it is the only one.
    windows[:, (ends - 1)[steps > 1]] = 0
    near = windows.copy()
    near[:, 1:] += windows[:, :-1] * follows
    by = np.argsort(features, kind="stable")
    first = np.flatnonzero(np.diff(features[by].astype(np.int32), prepend=-1))
    step_of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(features)]))
    total[:, features[by[first]]] += np.add.reduceat(near.take(step_of[by], axis=1), first, axis=1)


def latent_space(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the window-by-feature matrix, found by random projection.

    Each task multiplies its windows with a random matrix and back; the sums
    are small and span the leading singular vectors.
    """
    guess = (np.random.default_rng(11).standard_normal((FEATURES, RANK)) * weights[:, None]).T.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((RANK, FEATURES))
        for texts in _word_groups(batches):
            _add_product(total, texts, guess)
        used = np.flatnonzero(total.any(axis=0))
        columns = [pa.array(used), *(pa.array(row[used]) for row in total)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", *(f"v{k}" for k in range(RANK))])

    sums = texts.mapInArrow(run, "feature long, " + ", ".join(f"v{k} double" for k in range(RANK)))
    sums = sums.groupBy("feature").agg(*(F.sum(f"v{k}").alias(f"v{k}") for k in range(RANK))).toPandas().sort_values("feature")
    image = np.zeros((FEATURES, RANK))
    image[sums["feature"]] = sums.drop(columns="feature").to_numpy()
    return np.linalg.svd(image * weights[:, None], full_matrices=False)[0]


def common_subsequence(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has a bit mask of places for each word."""
    full = (1 << size) - 1
    state = full
    for word in words:
        places = item.get(word)
        if places:
            met = state & places
            state = ((state + met) | (state - met)) & full
    return size - state.bit_count()


class _Items:
    def __init__(self, rows: list, space: np.ndarray):
        self.ids, self.words, self.answers, vectors = [], [], [], []
        for row in rows:
            words = word_hashes(as_bytes(row["text"]))
            if len(words):
                self.ids.append(row["id"])
                self.words.append(words)
                self.answers.append(word_hashes(as_bytes(row["answer"])))
                # Long items are found by each of their windows.
                vectors.append(_window_sums(space[_features(words)]))
        self.of = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
        together = np.concatenate(vectors) if vectors else np.empty((0, RANK))
        self.vectors = (together / np.maximum(np.linalg.norm(together, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        #: Distinct words of all items, and the place there of each word of each item.
        self.vocabulary, self.word_at = np.unique(np.concatenate(self.words) if self.words else np.empty(0, np.uint64), return_inverse=True)
        self.begins = np.cumsum([0, *map(len, self.words)])[:-1]
        self.sizes = np.array([len(x) for x in self.words])
        self.places = []
        for words in self.words:
            places: dict[int, int] = {}
            for k, word in enumerate(words.tolist()):
                places[word] = places.get(word, 0) | 1 << k
            self.places.append(places)

    def places_of(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary; words of no item get the place after the last."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, len(self.vocabulary))


def _search(shared, cosine: float, covered: float):
    def found_in(text: np.ndarray, items: _Items, space: np.ndarray) -> dict[int, float]:
        words = word_hashes(text)
        if not len(words) or not items.ids:
            return {}
        # An item whose words the whole document lacks can't be in any of its windows.
        known = items.places_of(words)
        present = np.zeros(len(items.vocabulary) + 1, bool)
        present[known] = True
        possible = np.add.reduceat(present[items.word_at], items.begins, dtype=np.int64) >= covered * items.sizes
        if not possible.any():
            return {}
        wanted = np.flatnonzero(possible[items.of])
        windows = _window_sums(space[_features(words)]).astype(np.float32)
        windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        best: dict[int, float] = {}
        near_window, near_item = np.nonzero(windows @ items.vectors[wanted].T >= cosine)
        for window, k in sorted(set(zip(near_window.tolist(), items.of[wanted[near_item]].tolist()))):
            size = len(items.words[k])
            near = slice(max(window * STEP - size, 0), window * STEP + WINDOW + size)
            present[:] = False
            present[known[near]] = True
            if np.count_nonzero(present[items.word_at[items.begins[k] : items.begins[k] + size]]) < covered * size:  # bounds the subsequence
                continue
            around = words[near]
            share = common_subsequence(items.places[k], size, around.tolist()) / size
            if share >= covered and np.isin(items.answers[k], around).all():
                best[k] = max(best.get(k, 0), share)
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space = shared.value
        for batch in batches:
            found = [found_in(text, items, space) for text in byte_views(batch.column("text"))]
            ids = pa.array([[items.ids[k] for k in sorted(x)] for x in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), ids, pa.array([max(x.values(), default=0.0) for x in found], pa.float64())], ["doc", "item_ids", "covered"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", answer: str | None = None, cosine: float = 0.4, covered: float = 0.7) -> DataFrame:
    """``doc`` (a struct of all input columns), ``item_ids`` of the benchmark items in it, and ``covered``.

    ``covered`` is the largest share of an item's words that the document has
    in the same order.  An item without words is never found; null and empty
    documents hold no items.  Equal rows get equal results.  Items are searched
    in blocks, so their number is not limited.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[f"`{text}`"].alias("text"))
    weights = feature_weights(texts)
    space = latent_space(texts, weights)
    scaled = space * weights[:, None]

    rows = benchmark.select(benchmark[f"`{item}`"].cast("long").alias("id"), benchmark[f"`{item_text}`"].alias("text"), (benchmark[f"`{answer}`"] if answer else F.lit(None).cast("string")).alias("answer"))
    blocks = max(1, -(-rows.count() // ITEMS_PER_BLOCK))
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.lit(None).cast("array<long>").alias("item_ids"), F.lit(0.0).alias("covered"))
    for block in range(blocks):
        some = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast((_Items(some, scaled), scaled.astype(np.float32)))
        before = found.select("doc", F.col(f"doc.`{text}`").alias("text"), "item_ids", "covered")
        now = before.select(F.struct("doc", "item_ids", "covered").alias("doc"), "text").mapInArrow(
            _search(shared, cosine, covered), f"doc struct<doc:{found.schema['doc'].dataType.simpleString()},item_ids:array<bigint>,covered:double>, item_ids array<long>, covered double"
        )
        found = now.select(
            "doc.doc", F.concat(F.coalesce("doc.item_ids", F.array().cast("array<long>")), "item_ids").alias("item_ids"), F.greatest("doc.covered", "covered").alias("covered")
        )
    return found
