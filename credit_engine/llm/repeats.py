"""Removal of long byte strings that occur more than once in a corpus.

The texts are parsed prefix-free: rolling hashes pick trigger strings by
content, and each trigger cuts a phrase out of its text, so equal passages are
cut into equal phrases wherever they occur.  All strings of ``length`` bytes
that share a trigger start in one phrase.  Distinct phrases form the
dictionary; their occurrences form the parse.

* Phrases that occur twice or more settle all strings that start in them.
* A trigger that occurs once, or only in equal phrases, is settled as well.
* Only where different phrases share a trigger (around the edges of repeated
  passages) are the dictionary's suffixes compared one by one.

Suffixes are brought together by the fingerprint of their first ``length``
bytes.  That is the part of a suffix order that finds repeats: equal prefixes
become neighbours.  No step looks at pairs of documents, and a phrase with
millions of copies is summed before it moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from credit_engine.llm.hashing import Substrings
from credit_engine.llm.tables import byte_views, keyed, save
from credit_engine.sources.storage import new_run_folder

#: Neighbouring suffixes that are compared together before they are compared singly.
BLOCK = 16
#: Starts of one text that are parsed at once; positions must fit into 24 bits.
_SEGMENT = 1 << 23
_POSITION = np.uint64(0xFFFFFF)

_PHRASE = "trigger long, content long, k1 long, k2 long, start int, starts int, lead int"
_BLOCK = "core long, k1 long, k2 long, start int, open boolean, suffixes array<long>"
_CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def parse(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of one text: trigger and content hash, first start, number of starts, distance to the trigger.

    The trigger of a string is its substring of half the length with the
    smallest hash; strings with the same trigger start next to each other.
    """
    half = length // 2
    found = []
    for at in range(0, len(text) - length + 1, _SEGMENT):
        part = text[at : at + _SEGMENT + length - 1]
        hashes = Substrings(part)
        triggers = hashes.of_length(half)
        ranked = (triggers & ~_POSITION) | np.arange(len(triggers), dtype=np.uint64)
        trigger_at = (_sliding_min(ranked, length - half + 1) & _POSITION).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(trigger_at)) + 1])
        end = np.append(start[1:], len(trigger_at))
        trigger_at = trigger_at[start]
        found.append((triggers[trigger_at], hashes.between(start, end - 1 + length), start + at, end - start, trigger_at - start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.empty(0, np.int64) for _ in range(5))


def _longs(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64))


def _ints(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32))


def _keys(batch: pa.RecordBatch, repeats: list[int]) -> list[pa.Array]:
    return [pa.array(np.repeat(batch.column(k).to_numpy(), repeats)) for k in ("k1", "k2")]


def _phrases(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(text, length) for text in byte_views(batch.column("text"))]
            trigger, content, start, starts, lead = zip(*parsed) if parsed else ([],) * 5
            columns = [_longs([x.astype(np.uint64) for x in trigger]), _longs([x.astype(np.uint64) for x in content])]
            columns += [*_keys(batch, [len(x) for x in start]), _ints(start), _ints(starts), _ints(lead)]
            yield pa.RecordBatch.from_arrays(columns, ["trigger", "content", "k1", "k2", "start", "starts", "lead"])

    return run


def _suffix_blocks(length: int):
    """Hashes of the suffixes that start in the listed phrases, in blocks.

    Blocks are counted from the trigger, so equal suffixes lie in equal places
    of their blocks; ``core`` is the hash of what all suffixes of a block share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores, firsts, opens, values, sizes, rows = [], [], [], [], [], []
            for text, phrases in zip(byte_views(batch.column("text")), batch.column("phrases").to_pylist()):
                hashes = Substrings(text)
                suffixes = hashes.of_length(length)
                n = 0
                for phrase in phrases:
                    trigger_at = phrase["start"] + phrase["lead"]
                    nearest = phrase["lead"] - phrase["starts"] + 1
                    for block in range(nearest // BLOCK, phrase["lead"] // BLOCK + 1):
                        last = trigger_at - block * BLOCK
                        first = last - BLOCK + 1
                        cores.append(hashes.between(np.array([last]), np.array([first + length])))
                        first, last = max(first, phrase["start"]), min(last, phrase["start"] + phrase["starts"] - 1)
                        firsts.append(first)
                        opens.append(phrase["open"])
                        values.append(suffixes[first : last + 1])
                        sizes.append(last + 1 - first)
                        n += 1
                rows.append(n)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)), _longs(values))
            columns = [_longs(cores), *_keys(batch, rows), pa.array(firsts, pa.int32()), pa.array(opens, pa.bool_()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["core", "k1", "k2", "start", "open", "suffixes"])

    return run


def _cut(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            spans = batch.column("spans")
            values, ends = spans.flatten(), np.cumsum(np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            starts, counts = (values.field(k).to_numpy() for k in ("start", "starts"))
            at = 0
            for text, end in zip(byte_views(batch.column("text")), ends):
                kept = text
                runs = 0
                if end > at:
                    depth = np.zeros(len(text) + 1, np.int32)
                    np.add.at(depth, starts[at:end], 1)
                    np.add.at(depth, starts[at:end] + counts[at:end] + length - 1, -1)
                    covered = np.cumsum(depth[:-1]) > 0
                    runs = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
                    kept = text[~covered]
                at = end
                raw = kept.tobytes()
                out["n_bytes"].append(len(text))
                out["n_removed"].append(len(text) - len(kept))
                out["n_spans"].append(runs)
                out["kept_sha256"].append(hashlib.sha256(raw).hexdigest())
                out["kept"].append(raw.decode("utf-8", "ignore") if with_text else None)
            arrays = [batch.column("doc"), *(pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")), pa.array(out["kept_sha256"], pa.string())]
            names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if with_text:
                arrays, names = [*arrays, pa.array(out["kept"], pa.string())], [*names, "kept"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def _repeated_starts(rows: DataFrame, folder: str, length: int) -> DataFrame:
    """Where strings start that also start elsewhere: ``k1, k2, start, starts`` (runs of starts)."""
    texts = rows.select("text", "k1", "k2")
    occurrences = texts.mapInArrow(_phrases(length), _PHRASE)
    shared = (
        occurrences.groupBy("trigger")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("trigger", (F.col("low") != F.col("high")).alias("differ"))
    )
    # Read back, so that the join may split a trigger with very many occurrences.
    parsed = save(occurrences.join(save(shared, folder, "shared"), "trigger"), folder, "parse")
    places = ["k1", "k2", "start", "starts"]
    edges = parsed.where("differ")
    place = F.struct("k1", "k2", "start", "starts", "lead")
    dictionary = save(edges.groupBy("trigger", "content").agg(F.count("*").alias("n"), F.min(place).alias("first")), folder, "dictionary")
    copied = edges.join(dictionary.where("n > 1").select("trigger", "content"), ["trigger", "content"], "left_semi")

    phrase = F.struct("first.start", "first.starts", "first.lead", (F.col("n") == 1).alias("open"))
    wanted = dictionary.groupBy("first.k1", "first.k2").agg(F.collect_list(phrase).alias("phrases"))
    blocks = save(texts.join(wanted, ["k1", "k2"]).mapInArrow(_suffix_blocks(length), _BLOCK), folder, "suffix_blocks")
    met = blocks.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    suffixes = blocks.join(met, "core").select("core", "k1", "k2", "start", "open", F.posexplode("suffixes").alias("i", "suffix"))
    repeated = suffixes.groupBy("core", "suffix").agg(F.count("*").alias("n")).where("n > 1").select("core", "suffix")
    single = (
        suffixes.where("open")
        .join(repeated, ["core", "suffix"], "left_semi")
        .select("k1", "k2", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("starts"))
    )
    return parsed.where("not differ").select(places).unionByName(copied.select(places)).unionByName(save(single, folder, "suffixes"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 400, with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    "Elsewhere" is any other place in any text, the same text included, and
    overlaps count; strings never run across texts.  Returns one row per input
    row: ``doc`` (a struct of all input columns), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes
    and, with ``with_text``, ``kept``: those bytes as text, without the
    characters that a cut has split.

    Null and empty texts, and texts below ``length`` bytes, lose nothing.  Rows
    that are equal count as copies of each other.  An empty table gives an
    empty result.
    """
    rows = keyed(docs, text, key)
    spans = (
        _repeated_starts(rows, new_run_folder(docs.sparkSession, "repeats"), length)
        .groupBy("k1", "k2")
        .agg(F.collect_list(F.struct("start", "starts")).alias("spans"))
    )
    doc_type = rows.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, {_CUT}" + ", kept string" * with_text
    return rows.join(spans, ["k1", "k2"], "left").select("doc", "text", "spans").mapInArrow(_cut(length, with_text), schema)
