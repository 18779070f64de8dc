"""Words that stand together more often than chance has it.

Phrases are counted level by level.  Each task counts in a burst trie: word
ids lead to hash tables, and a table that grows too large bursts into one table
per further word.  A full trie leaves the task as sorted runs, subtree by
subtree, and Spark adds up equal phrases of all runs.  The runs are dealt by
the whole phrase, so that a common first word doesn't fill one partition.

A phrase can only be frequent if its first and last words are, so each level
counts only what extends frequent phrases of the level before.  These are known
to the tasks as a bit table of fixed size.  Its rare false hits are counted and
then dropped, so they cost time but change no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from credit_engine.llm.hashing import Substrings, as_bytes, lower_case, mix
from credit_engine.llm.tables import byte_views, save
from credit_engine.sources.storage import new_run_folder

#: Bytes of text that are read at once, entries of a table before it bursts, entries and words of a task's tries before they are emptied.
CHUNK, BURST, FULL = 1 << 19, 1 << 12, 1 << 19
_ID_BITS = 21
_TABLE_BITS = 25
#: Parts of each language that are ranked side by side before the last ranking.
_RANKED = 8

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True

_COUNT = "lang string, phrase string, n long"
_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class BurstTrie:
    """Counts of phrases of ``size`` words, each packed into one number of 21 bits a word."""

    def __init__(self, size: int):
        self.size = size
        self.ids: dict[bytes, int] = {}
        self.tables: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.entries = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray, depth: int | None = None) -> None:
        """Add sorted distinct phrases to the tables below their first ``depth`` words."""
        depth = min(1, self.size - 1) if depth is None else depth
        heads = phrases >> (_ID_BITS * (self.size - depth))
        starts = np.flatnonzero(np.diff(heads, prepend=-1))
        phrases_, counts_, ends = phrases.tolist(), counts.tolist(), [*starts[1:].tolist(), len(heads)]
        for head, start, end in zip(heads[starts].tolist(), starts.tolist(), ends):
            place = head * 4 + depth
            if place in self.burst:
                self.add(phrases[start:end], counts[start:end], depth + 1)
                continue
            table = self.tables.setdefault(place, {})
            before = len(table)
            for i in range(start, end):
                table[phrases_[i]] = table.get(phrases_[i], 0) + counts_[i]
            self.entries += len(table) - before
            if len(table) > BURST and depth < self.size - 1:
                self.burst.add(place)
                self.entries -= len(table)
                self.add(*_sorted(self.tables.pop(place)), depth + 1)

    def runs(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Phrases and counts of all subtrees as sorted runs; several small ones come together."""
        words = pa.array(list(self.ids), pa.binary()).cast(pa.string())
        part, size = [], 0
        for place in [*sorted(self.tables), None]:
            if place is not None:
                part.append(self.tables[place])
                size += len(part[-1])
            if part and (place is None or size > 1 << 16):
                phrases, counts = _sorted(*part)
                spelt = [words.take(pa.array(phrases >> (_ID_BITS * k) & ((1 << _ID_BITS) - 1))) for k in reversed(range(self.size))]
                yield pc.binary_join_element_wise(*spelt, " "), counts
                part, size = [], 0


def _sorted(*tables: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    n = sum(map(len, tables))
    phrases = np.fromiter(chain.from_iterable(tables), np.int64, n)
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(chain.from_iterable(t.values() for t in tables), np.int64, n)[order]


def _chunks(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The texts in a row, about ``CHUNK`` bytes at a time; only what marks separate is cut apart."""
    line_end = np.frombuffer(b"\n", np.uint8)
    parts, size = [], 0
    for text in texts:
        cuts = [0, len(text)]
        if len(text) > CHUNK:
            marks = np.flatnonzero(_ENDS_PIECE[text])
            cuts[1:1] = np.unique(marks[np.searchsorted(marks, np.arange(CHUNK, len(text), CHUNK)) - 1]).tolist() if len(marks) else []
        for start, end in zip(cuts, cuts[1:]):
            parts += [text[start:end], line_end]
            size += end - start + 1
            if size >= CHUNK:
                yield np.concatenate(parts)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and number of the piece of every word; letters A to Z are in lower case already."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_ENDS_WORD[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = Substrings(data).between(start, end) if len(start) else np.empty(0, np.uint64)
    return start, end, hashes, np.cumsum(_ENDS_PIECE[data])[start]


def _bits(lang: str, hashes: np.ndarray, size: int) -> np.ndarray:
    """Place in the bit table of the phrase of ``size`` words that begins at each word."""
    n = max(len(hashes) - size + 1, 0)
    total = np.full(n, Substrings(as_bytes(lang)).of_length(len(as_bytes(lang)))[0] if lang else 0, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(3) + hashes[k : k + n])
    return total >> np.uint64(64 - _TABLE_BITS)


def _counts(size: int, frequent=None):
    """Counts of all phrases of ``size`` words; with ``frequent`` only of those whose shorter phrases are in it."""

    def add(trie: BurstTrie, lang: str, data: np.ndarray) -> int:
        start, end, hashes, piece = _words(data)
        n = len(start) - size + 1
        if n < 1:
            return len(start)
        at = np.arange(n)
        if frequent is not None:
            bits = _bits(lang, hashes, size - 1)
            known = frequent.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0
            at = np.flatnonzero(known[:n] & known[1 : n + 1] & (piece[:n] == piece[size - 1 :]))
        places = at + np.arange(size)[:, None]
        _, first, word = np.unique(hashes[places].ravel(), return_index=True, return_inverse=True)
        first, raw, ids = places.ravel()[first], data.tobytes(), trie.ids
        word_ids = np.array([ids.setdefault(raw[s:e], len(ids)) for s, e in zip(start[first].tolist(), end[first].tolist())], np.int64)
        packed = np.zeros(len(at), np.int64)
        for row in word.reshape(size, -1):
            packed = packed << _ID_BITS | word_ids[row]
        trie.add(*np.unique(packed, return_counts=True))
        return len(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, BurstTrie] = {}
        totals: dict[str, int] = {}

        def spill() -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                for phrases, counts in trie.runs():
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), phrases, pa.array(counts)], schema=_ARROW)
            tries.clear()

        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), byte_views(batch.column("text"))):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                for data in _chunks(group):
                    totals[lang] = totals.get(lang, 0) + add(tries.setdefault(lang, BurstTrie(size)), lang, lower_case(data))
                    if sum(t.entries + len(t.ids) for t in tries.values()) > FULL:
                        yield from spill()
        yield from spill()
        if frequent is None:
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.nulls(len(totals), pa.string()), pa.array(totals.values(), pa.int64())], schema=_ARROW)

    return run


def _bit_table(phrases: DataFrame, size: int):
    """All given phrases as a table of 2**25 bits, known to every task."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").to_pylist()
            found = [_bits(of, _words(text)[2], size) for of, text in zip(lang, byte_views(batch.column("phrase")))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64))], ["place"])

    bits = phrases.mapInArrow(places, "place long").groupBy(F.shiftright("place", 6).alias("word"))
    rows = bits.agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (_TABLE_BITS - 6), np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def count_phrases(docs: DataFrame, folder: str, most_words: int = 3, least: int = 10, text: str = "text", lang: str = "lang") -> list[DataFrame]:
    """``lang, phrase, n`` of all phrases that occur ``least`` times or more, one table for each number of words.

    In the first table a null phrase holds the number of all words of the language.
    """
    rows = docs.select(F.coalesce(docs[f"`{lang}`"], F.lit("und")).alias("lang"), docs[f"`{text}`"].alias("text"))
    levels, known = [], None
    for size in range(1, most_words + 1):
        counts = rows.mapInArrow(_counts(size, known), _COUNT).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        levels.append(save(counts.where(F.col("phrase").isNull() | (F.col("n") >= least)), folder, f"phrases-{size}"))
        if size < most_words:
            known = _bit_table(levels[-1].where("phrase is not null"), size)
    return levels


def millionths() -> Column:
    """a * a / (l * r) in whole millionths, exact although the products pass 64 bits."""
    a, l, r = (f"cast({c} as decimal(19, 0))" for c in "alr")
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({l} * {r})")


def collocations(
    docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, absorbed: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of each language whose words belong together.

    Words are what blanks and tabs separate, with A to Z in lower case; phrases
    don't cross the marks ``.,;:!?`` or line ends.  A phrase that occurs ``a``
    times is cut in two parts that occur ``l`` and ``r`` times, where it scores
    lowest: a * a / (l * r) in whole millionths.  Phrases of which a longer one
    makes up ``absorbed`` percent or more are left out.  ``n`` counts all words
    of the language.

    A null language counts as ``und``, a null text as empty.  Equal scores are
    ranked by ``a``, then by phrase.  Other columns are ignored, and an empty
    table has no phrases.
    """
    levels = count_phrases(docs, new_run_folder(docs.sparkSession, "collocations"), most_words, least, text, lang)
    counted = levels[0].where("phrase is not null")
    longer = None
    for size, level in enumerate(levels[1:], 2):
        counted = counted.unionByName(level)
        longer = level.withColumn("size", F.lit(size)) if longer is None else longer.unionByName(level.withColumn("size", F.lit(size)))
    if longer is None:
        raise ValueError("phrases need two words at least")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(millionths().alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = F.explode(F.expr("""flatten(transform(sequence(2, size - 1), length ->
        transform(sequence(1, size - length + 1), start -> array_join(slice(split(phrase, ' '), start, length), ' '))))"""))
    holders = longer.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    left = scored.join(holders, ["lang", "phrase"], "left").where(f"held is null or 100 * held < {absorbed} * cut.a")

    best = [F.desc("cut.score"), F.desc("cut.a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(_RANKED))).orderBy(*best)
    first = left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = levels[0].where("phrase is null").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
