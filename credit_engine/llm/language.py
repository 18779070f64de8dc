"""Language identification with interpolated Kneser-Ney character models.

Spark counts the four-character strings of all labelled texts.  Each language
gets a model of order four whose shorter orders count distinct contexts.  The
log-probabilities of all known strings lie in one sorted array of hashes, with
a column per language, so a text is scored with one search per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.hashing import mix

DISCOUNT = 0.75
#: Size of the alphabet over which the shortest order is spread.
ALPHABET = 5000
#: Characters after which more text adds no confidence to the score.
CONFIDENT_CHARS = 40
_ONE, _TWO = (1 << 21) - 1, (1 << 42) - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def strings_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character: hash of the four up to it, the last three, and the three before it.

    Letters are lower-cased; a run of anything else is one blank.  A text
    without letters has no strings.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 32)
    if not len(codes) or codes.max() == 32:
        return (np.empty(0, np.int64),) * 3
    codes = np.concatenate([[32, 32, 32], codes[(codes != 32) | np.append(True, codes[:-1] != 32)]])
    three = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    before, last = three[:-1], three[1:]
    key = mix(mix(before.view(np.uint64)) + codes[3:].astype(np.uint64))
    return key.view(np.int64), last, before


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            key, last, before = strings_of(text.as_py())
            key, first, n = np.unique(key, return_index=True, return_counts=True)
            frame.append(pd.DataFrame({"lang": lang, "key": key, "last": last[first], "before": before[first], "n": n}))
            if len(frame) == 200:
                frame = [_summed(frame)]
        if frame:
            yield pa.RecordBatch.from_pandas(_summed(frame), preserve_index=False)


def _summed(frames: list[pd.DataFrame]) -> pd.DataFrame:
    together = pd.concat(frames).groupby(["lang", "key"], as_index=False)
    return together.agg({"last": "min", "before": "min", "n": "sum"})


class _Order:
    """Discounted shares of one order: strings given the characters before them."""

    def __init__(self, string: np.ndarray, context: np.ndarray, n: np.ndarray):
        by = np.argsort(string)
        self.string, self.n = string[by], n[by].astype(float)
        self.context, at = np.unique(context, return_inverse=True)
        self.total = np.bincount(at, n, len(self.context))
        self.types = np.bincount(at, minlength=len(self.context))

    def refine(self, shorter: np.ndarray, string: np.ndarray, context: np.ndarray) -> np.ndarray:
        i, j = (np.minimum(np.searchsorted(a, b), len(a) - 1) for a, b in ((self.string, string), (self.context, context)))
        seen = self.context[j] == context
        n = np.where(self.string[i] == string, self.n[i], 0)
        found = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * self.types[j] * shorter) / self.total[j]
        return np.where(seen, found, shorter)


class _Language:
    def __init__(self, counts: pd.DataFrame):
        key, last, before, n = (counts[c].to_numpy() for c in ("key", "last", "before", "n"))
        three, n_three = np.unique(last, return_counts=True)
        two, n_two = np.unique(three & _TWO, return_counts=True)
        one, n_one = np.unique(two & _ONE, return_counts=True)
        self.orders = _Order(one, one * 0, n_one), _Order(two, two >> 21, n_two), _Order(three, three >> 21, n_three), _Order(key, before, n)

    def log_probability(self, key: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        share = np.full(len(key), 1 / ALPHABET)
        two = last & _TWO
        for order, string, context in zip(self.orders, (last & _ONE, two, last, key), (two * 0, two >> 21, last >> 21, before)):
            share = order.refine(share, string, context)
        return np.log(share)


class LanguageModels:
    """Models of all languages and the sorted array of what they know."""

    def __init__(self, counts: pd.DataFrame):
        self.names = sorted(counts["lang"].unique())
        self.languages = [_Language(counts[counts["lang"] == name]) for name in self.names]
        known = counts.drop_duplicates("key").sort_values("key")
        self.keys = known["key"].to_numpy()
        self.table = self._exact(*(known[c].to_numpy() for c in ("key", "last", "before")))
        self.limits = []
        for k, name in enumerate(self.names):
            own = counts[counts["lang"] == name]
            loss = -self.table[np.searchsorted(self.keys, own["key"].to_numpy()), k]
            mean = np.average(loss, weights=own["n"])
            self.limits.append((mean, np.sqrt(np.average((loss - mean) ** 2, weights=own["n"]))))

    def _exact(self, key: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.empty((len(key), 0)) if not self.languages else np.stack([x.log_probability(key, last, before) for x in self.languages], axis=1)

    def predict(self, text: str | None) -> tuple[str | None, float, float | None, bool]:
        """Language, score, cross-entropy per character, and whether the text looks like that language at all."""
        key, last, before = strings_of(text)
        if not len(key) or not self.names:
            return None, 0.0, None, False
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        total = self.table[at[known]].sum(axis=0)
        if not known.all():
            total = total + self._exact(key[~known], last[~known], before[~known]).sum(axis=0)
        loss = -total / len(key)
        best = int(np.argmin(loss))
        score = 1 / np.exp((loss[best] - loss) * min(len(key), CONFIDENT_CHARS)).sum()
        mean, spread = self.limits[best]
        return self.names[best], float(score), float(loss[best]), bool(loss[best] <= mean + spread * (0.5 + 4 / np.sqrt(len(key))))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn from all rows that have a language and a text."""
    rows = labelled.select(labelled[f"`{lang}`"].alias("lang"), labelled[f"`{text}`"].alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, key long, last long, before long, n long")
    counts = counts.groupBy("lang", "key").agg(F.min("last").alias("last"), F.min("before").alias("before"), F.sum("n").alias("n"))
    return LanguageModels(counts.toPandas())


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``doc`` (a struct of the other input columns), ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

    The language is the one with the lowest cross-entropy per character.
    ``accepted`` is false where even that is above what the language's own
    texts show.  Null texts and texts without letters get the language ``und``
    and score 0, and so do all texts if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            name, score, loss, accepted = zip(*found) if found else ([],) * 4
            columns = [pa.array([x or "und" for x in name], pa.string()), pa.array(score, pa.float64()), pa.array(loss, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "lang_pred", "score", "cross_entropy", "accepted"])

    others = [docs[f"`{c}`"] for c in docs.columns if c != text]
    rows = docs.select((F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("none"))).alias("doc"), docs[f"`{text}`"].alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double, cross_entropy double, accepted boolean")
