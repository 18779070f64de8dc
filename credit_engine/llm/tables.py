"""Shared plumbing of the text operators: row keys, saved tables, Arrow access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.hashing import as_bytes
from credit_engine.sources.storage import write_table

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to a run folder and read it back.

    This cuts the lineage: a lost executor costs the running step only.  The
    step's shuffle files are deleted as soon as the table is complete.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        return write_table(df, folder, name)
    finally:
        conf.set(_CLEAN_UP, before)


def keyed(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows as ``doc`` (a struct of all columns), ``text`` and a 128-bit row key ``k1``, ``k2``.

    The key depends only on id and text, so it is the same in every scan and
    after a retry.  Rows that are equal in both share a key, and each of them
    gets the same result.  All other columns travel inside ``doc``, where no
    name can clash with the operator's own.
    """
    key_of, text_of = docs[f"`{key}`"], docs[f"`{text}`"]
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        text_of.alias("text"),
        F.xxhash64(key_of, text_of).alias("k1"),
        F.xxhash64(text_of, key_of, F.lit(1)).alias("k2"),
    )


def byte_views(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string column, without copying; null is empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not (pa.types.is_string(chunk.type) or pa.types.is_large_string(chunk.type)):
            yield from map(as_bytes, chunk.to_pylist())
            continue
        width = np.int64 if pa.types.is_large_string(chunk.type) else np.int32
        _, offsets, data = chunk.buffers()
        if not len(chunk):
            continue
        at = np.frombuffer(offsets, width)[chunk.offset : chunk.offset + len(chunk) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        present = chunk.is_valid().to_numpy(zero_copy_only=False)
        for start, end, valid in zip(at[:-1].tolist(), at[1:].tolist(), present):
            yield whole[start:end] if valid else whole[:0]
