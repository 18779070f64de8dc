"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents are the rows and n-grams the columns of a sparse incidence matrix;
its product with its own transpose holds all overlaps.  The columns are cut
into blocks by hash.  Two sets of known sizes that are similar enough can
differ in a bounded number of n-grams, so with one block more than that bound
they agree on a whole block.  A hash of each row's part of a block is then all
that has to move: rows that agree nowhere are below the bound and never meet.
Rows that do agree get their exact overlap.

Equal sets are one row of the matrix.  Rows that are already connected by
links are not compared again, so a group of copies costs about as many
comparisons as it has members.  Rows that are still apart are multiplied in
tiles of a folded matrix first, which rules out most pairs below the bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from credit_engine.llm.components import components
from credit_engine.llm.hashing import mix, shingles, word_hashes
from credit_engine.llm.tables import byte_views, keyed, save
from credit_engine.sources.storage import new_run_folder

_MASK = (1 << 64) - 1


#: Up to this many blocks, an empty block is dealt out again; beyond, spare blocks make up for empty ones.
_FEW_BLOCKS = 12
#: Columns of the folded incidence matrix that rules out pairs before their texts are compared.
SKETCH_BITS = 1024
#: Parts of all block hashes that are matched one after another, so that only one part is on disk at a time.
HASH_PARTS = 2
#: Rows of a block that are multiplied at once.
TILE = 512


def _spare_blocks(blocks: int, smallest: int) -> int:
    """Blocks to add so that a set of at least ``smallest`` items rarely has more empty ones than that."""
    spare = 0
    while spare < 8 * blocks:
        total = blocks + spare
        share = math.exp(-smallest / total)
        empty = total * share
        spread = math.sqrt(empty * (1 - (1 + smallest / total) * share))
        if spare >= empty + 4.5 * spread:
            break
        spare += 1
    return spare


@lru_cache(maxsize=4096)
def blocks_by_size(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """``(size class, blocks, spare blocks among them)`` in which a set of this size looks for partners.

    Classes grow by the similarity, so partners lie in the same class or the
    next one; the larger partner's class fixes the number of blocks.
    """
    bounds, number = [1, 1], 0
    while bounds[-1] <= size:
        bounds.append(bounds[-1] * 100 // percent + 1)
        number += 1
    bounds.append(bounds[-1] * 100 // percent + 1)
    found = []
    for k in (number, number + 1):
        blocks = (100 - percent) * 2 * (bounds[k + 1] - 1) // (100 + percent) + 1
        spare = _spare_blocks(blocks, bounds[k - 1]) if blocks > _FEW_BLOCKS else 0
        found.append((k, blocks + spare, spare))
    return tuple(found)


def _block_hashes(items: np.ndarray, space: int, blocks: int, spare: int, depth: int = 0) -> list[np.ndarray]:
    """One hash for each column block of a set that has items.

    Sets that agree only on empty blocks would be missed.  Sets with more empty
    blocks than there are spare ones therefore share one more hash; where there
    are few blocks, an empty one is dealt out once more by another hash.
    """
    scrambled = mix(items + np.uint64((depth * 0x9E3779B97F4A7C15 + 1) & _MASK))
    block = (scrambled % np.uint64(blocks)).astype(np.int64)
    totals = np.zeros(blocks, np.uint64)
    np.add.at(totals, block, mix(scrambled))
    places = mix(np.arange(1, blocks + 1, dtype=np.uint64) + np.uint64(space))
    empty = np.bincount(block, minlength=blocks) == 0
    out = [mix(totals + places)[~empty]]
    if spare or depth == 8:
        if np.count_nonzero(empty) > spare:
            out.append(places[:1])
        return out
    for place in places[empty].tolist():
        out += _block_hashes(items, place, blocks, 0, depth + 1)
    return out


def set_hash(items: np.ndarray) -> int:
    """Signed 64-bit hash of a set of n-grams."""
    return int(mix(np.array([np.add.reduce(mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5))) + np.uint64(len(items))])).view(np.int64)[0])


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(word_hashes(text), words) for text in byte_views(batch.column("text"))]
            columns = [batch.column(k) for k in ("id", "k1", "k2")]
            columns += [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "k1", "k2", "n_shingles", "node"])

    return run


def _signatures(words: int, percent: int, part: int):
    """The block hashes of each set that belong to one of ``HASH_PARTS`` parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are sent once
        for batch in batches:
            hashes, nodes, counts = [], [], []
            for text in byte_views(batch.column("text")):
                items = shingles(word_hashes(text), words)
                if not len(items) or (node := set_hash(items)) in seen:
                    continue
                seen.add(node)
                for number, blocks, spare in blocks_by_size(len(items), percent):
                    if blocks > 1:  # with one block only equal sets agree
                        found = np.concatenate(_block_hashes(items, number, blocks, spare))
                        found = found[found % np.uint64(HASH_PARTS) == part]
                        hashes.append(found)
                        nodes.append(node)
                        counts.append(len(found))
            block = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
            node = np.repeat(np.array(nodes, np.int64), counts)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(node)], ["block", "node"])

    return run


def _shared_blocks(rows: DataFrame, words: int, percent: int, part: int) -> DataFrame:
    """``block, node, first``: the sets that agree on a block, for one part of the hashes, and the first set of each block."""
    in_block = Window.partitionBy("block").orderBy("node")
    blocks = rows.select("text").mapInArrow(_signatures(words, percent, part), "block long, node long")
    return (
        blocks.select("*", F.lag("node").over(in_block).alias("before"), F.lead("node").over(in_block).alias("after"),
                      F.first("node").over(in_block.rowsBetween(Window.unboundedPreceding, 0)).alias("first"))
        .where("before != node or after != node")
        .select("block", "node", "first")
    )


def _linked(words: int, percent: int):
    """Keep the pairs whose exact overlap reaches the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = []
            nodes = batch.column("b").to_pylist()
            for node, left, right in zip(nodes, byte_views(batch.column("left")), byte_views(batch.column("right"))):
                if node != last:
                    last, last_set = node, shingles(word_hashes(right), words)
                items = shingles(word_hashes(left), words)
                both = len(np.intersect1d(items, last_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(items) + len(last_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sketches(words: int):
    """The size of each set, and for each of ``SKETCH_BITS`` columns whether an odd number of its n-grams falls there.

    An n-gram that two sets share flips the same bit in both, so sketches
    differ in at most as many bits as the sets do in n-grams.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = [], []
            for text in byte_views(batch.column("text")):
                items = shingles(word_hashes(text), words)
                odd = np.bincount((mix(items) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sizes.append(len(items))
                sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["node", "size", "sketch"])

    return run


def _spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the symmetric matrix ``near`` connects."""
    edges, unseen = [], np.ones(len(near), bool)
    for root in range(len(near)):
        if not unseen[root]:
            continue
        unseen[root], waiting = False, [root]
        while waiting:
            node = waiting.pop()
            found = np.flatnonzero(near[node] & unseen).tolist()
            unseen[found] = False
            edges += [(node, other) for other in found]
            waiting += found
    return edges


def _products(percent: int, spanning: bool):
    """Pairs of rows from two tiles whose sketches leave room for the similarity and that are still apart.

    With ``spanning``, only as many of them as connect the same rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_out, right_out = [], []
            for same, *tiles in zip(*(batch.column(k) for k in ("same", "left", "right"))):
                parts = [tile.values for tile in (tiles[:1] if same.as_py() else tiles)]
                node, label, size = (np.concatenate([part.field(k).to_numpy() for part in parts]) for k in ("node", "label", "size"))
                sketch = np.frombuffer(b"".join(x for part in parts for x in part.field("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
                differ = np.zeros((len(node), len(node)), np.int64)
                for column in sketch.T:
                    differ += np.bitwise_count(column[:, None] ^ column)
                near = (differ * (100 + percent) <= (100 - percent) * (size[:, None] + size)) & (label[:, None] != label)
                a, b = np.array(_spanning(near), np.int64).reshape(-1, 2).T if spanning else np.nonzero(np.triu(near))
                left_out.append(np.maximum(node[a], node[b]))
                right_out.append(np.minimum(node[a], node[b]))
            columns = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (left_out, right_out)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return run


def _apart(blocks: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs ``a, b`` that agree on a block, may be similar and have no chain of links yet.

    The rows of a block form tiles of bounded size, and pairs of tiles are
    multiplied; tiles that one group fills are not multiplied with each other.
    """
    labelled = blocks.select("block", "node").join(groups, "node", "left").select("block", "node", F.coalesce("component", "node").alias("label"))
    mixed = labelled.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("block")
    rows = labelled.join(mixed, "block").join(sketches, "node")
    place = F.row_number().over(Window.partitionBy("block").orderBy("label", "node"))
    tiles = (
        rows.withColumn("tile", F.floor((place - 1) / TILE))
        .groupBy("block", "tile")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.collect_list(F.struct("node", "label", "size", "sketch")).alias("rows"))
    )
    left, right = (tiles.select("block", *(F.col(c).alias(f"{side}_{c}") for c in ("tile", "low", "high", "rows"))) for side in ("left", "right"))
    pairs = left.join(right, "block").where("left_tile <= right_tile and (left_low != right_high or left_high != right_low)")
    pairs = pairs.select((F.col("left_tile") == F.col("right_tile")).alias("same"), F.col("left_rows").alias("left"), F.col("right_rows").alias("right"))
    return pairs.mapInArrow(_products(percent, spanning), "a long, b long").distinct()


def _link(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return both.mapInArrow(_linked(words, percent), "a long, b long")


def group_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    Words are runs without ASCII white space, with A-Z lower-cased.  Two
    documents link when the Jaccard similarity of their sets is at least
    ``percent`` / 100; groups are the connected components.  One row per input
    row: ``id``, ``k1``, ``k2`` (its row key), ``n_shingles`` and ``group_id``,
    the smallest id in the group.

    A text with fewer words than ``words`` is one n-gram.  Null texts and texts
    without words have no n-grams and link with nothing.  Equal rows are copies
    of each other.  A null id never names a group that has other ids.  An empty
    table gives an empty result.
    """
    folder = new_run_folder(docs.sparkSession, "similarity")
    rows = keyed(docs.select(key, text), text, key).select(F.col(f"doc.`{key}`").cast("long").alias("id"), "text", "k1", "k2")
    sets = save(rows.mapInArrow(_sizes(words), "id long, k1 long, k2 long, n_shingles long, node long"), folder, "sets")

    blocks = reduce(DataFrame.union, [save(_shared_blocks(rows, words, percent, part), folder, f"blocks-{part}") for part in range(HASH_PARTS)])

    chosen = sets.join(blocks.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("k1", "k2")).alias("k"))
    # Equal rows share a key, and by that key they lie together already.
    texts = rows.join(chosen.select("node", "k.k1", "k.k2"), ["k1", "k2"]).select("k1", "k2", "node", "text").dropDuplicates(["k1", "k2"])
    texts = save(texts.select("node", "text"), folder, "texts")

    # Each row of the matrix first meets the row that it shares most blocks with.
    shared = blocks.where("node != first").groupBy("node", "first").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("node").agg(F.max(F.struct("n", "first")).alias("top")).select(F.col("node").alias("a"), F.col("top.first").alias("b"))
    tried = save(nearest, folder, "pairs-0")
    links = save(_link(tried, texts, words, percent), folder, "links-0")
    groups = save(components(links, folder, "stars-0"), folder, "groups-0")

    # Then rows that agree on a block and are still apart: first enough pairs to connect them, then all that are left.
    sketches = save(texts.mapInArrow(_sketches(words), "node long, size long, sketch binary"), folder, "sketches")
    for step, spanning in ((1, True), (2, False)):
        rest = save(_apart(blocks, groups, sketches, percent, spanning).join(tried, ["a", "b"], "left_anti"), folder, f"pairs-{step}")
        if rest.isEmpty():
            break
        tried = tried.union(rest)
        links = links.union(save(_link(rest, texts, words, percent), folder, f"links-{step}"))
        groups = save(components(links, folder, f"stars-{step}"), folder, f"groups-{step}")

    labelled = sets.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("least"))
    return labelled.join(least, "label", "left").select("id", "k1", "k2", "n_shingles", F.coalesce("least", "id").alias("group_id"))
