"""Packing of tokenised documents into sequences along a space-filling curve.

A document's hashed token vector is projected to a few dimensions, and its
place on the Hilbert curve through them is its sort key.  Documents are laid
end to end in that order and cut every ``length`` tokens, so a sequence holds
documents that resemble each other and only the last one is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from credit_engine.llm.tables import save
from credit_engine.sources.storage import new_run_folder

DIMENSIONS, BITS = 4, 12
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class WordIds:
    """Token ids of texts, put together from the remembered ids of their words.

    No token of this vocabulary spans white space, so a text has the ids of its
    words in a row.  Memory holds about ``most`` short words and then starts anew.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 1 << 19, longest: int = 64):
        self.tokenizer, self.most, self.longest = tokenizer, most, longest
        self.known: dict[str, bytes] = {}

    def of(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            # Encoded as one text; where a token begins tells its word.
            found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            begins = np.cumsum([0, *(len(word) + 1 for word in new)])
            firsts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
            cuts, raw = (4 * np.searchsorted(firsts, begins)).tolist(), np.array(found.ids, "<u4").tobytes()
            self.known.update((word, raw[start:end]) for word, start, end in zip(new, cuts, cuts[1:]))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        for word in new:
            if len(word) > self.longest:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(_tokenizer(path))


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A fixed random direction for each of 65,536 hashed tokens."""
    return np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of each row of integer coordinates."""
    x = places.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[n - 1] >> level) & 1 != 0, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _tokens(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, directions = _word_ids(path).of, _directions()
        for batch in batches:
            packed, sizes, vectors = [], [], []
            for text in batch.column("text"):
                ids = np.append(ids_of(text.as_py() or ""), np.array(end_id, "<u4"))
                total = directions[ids & 0xFFFF].sum(axis=0)
                vectors.append(total / max(float(np.sqrt((total**2).sum())), 1e-9))
                sizes.append(len(ids))
                packed.append((ids.astype("<u2") if ids.max() < 1 << 16 else ids).tobytes())
            places = ((np.array(vectors).reshape(-1, DIMENSIONS) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            columns = [batch.column("id"), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()), pa.array(hilbert_keys(places), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "n", "curve"])

    return run


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, (packed, n, at) in enumerate(zip(batch.column("ids"), batch.column("n").to_pylist(), batch.column("at").to_pylist())):
                raw = packed.as_py()
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    out.append((k, start, size, zlib.crc32(ids[start : start + size].tobytes()), n, sequence, offset))
                    start += size
            columns = [pa.array(x, pa.int64()) for x in zip(*out)] or [pa.array([], pa.int64())] * 7
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(columns[0]), *columns[1:]], names)

    return run


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``id``, where it lies in its document and in its sequence.

    ``start``, ``length`` and ``doc_tokens`` place the piece in the document,
    ``sequence_id`` and ``offset`` in the sequence; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.  Every document ends
    with ``end_id``; a null or empty text consists of it alone.  Equal rows are
    packed once each, side by side.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    rows = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    tokens = rows.mapInArrow(_tokens(tokenizer, end_id), f"id {id_type}, ids binary, n long, curve long")
    tokens = save(tokens.withColumn("row", F.monotonically_increasing_id()), folder, "tokens")

    # Rows with equal keys are told apart by a hash, so copies spread over ranges too.
    order = ["curve", "tie", "row"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    curve = tokens.select("row", "n", "curve", F.xxhash64("row").alias("tie")).repartitionByRange(parts, *order)
    curve = save(curve.withColumn("part", F.spark_partition_id()), folder, "curve")
    totals = {r["part"]: r["n"] for r in curve.groupBy("part").agg(F.sum("n").alias("n")).collect()}  # one row per range
    before, begins = 0, []
    for part in sorted(totals):
        begins.append((part, before))
        before += totals[part]
    begins = F.broadcast(spark.createDataFrame(begins, "part int, begin long"))
    ahead = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    places = curve.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).join(begins, "part").select("row", (F.col("begin") + F.col("ahead")).alias("at"))
    return tokens.join(places, "row").select("id", "ids", "n", "at").mapInArrow(_pieces(length), f"id {id_type}, {_PIECE}")
