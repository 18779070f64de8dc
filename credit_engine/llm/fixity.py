"""Fixity audit of web-archive copies with hash trees.

Records are hashed and their hashes combined over ordered ranges of offsets,
range by range up to one root per archive file.  Two copies are compared from
the roots down, and only ranges that differ are opened, so intact files cost
one comparison each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from credit_engine.llm.tables import save
from credit_engine.sources.storage import new_run_folder

#: Bits of the offset that one range of the lowest level spans, and by which each level above is wider.
RANGE_BITS, STEP_BITS, LEVELS = 18, 4, 5


def archive_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", per_file: int = 1000) -> DataFrame:
    """Pages as WARC resource records: ``file, offset, id, record``.

    Pages are dealt to files of about ``per_file`` records by a hash.  Null
    values count as empty.
    """
    body, address = F.coalesce(pages[f"`{html}`"], F.lit("")), F.coalesce(pages[f"`{url}`"], F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), address, F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    files = max(1, pages.count() // per_file)
    rows = pages.select(pages[f"`{key}`"].alias("id"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record"))
    rows = rows.withColumn("mark", F.xxhash64("id", "record")).withColumn("tie", F.monotonically_increasing_id())
    rows = rows.withColumn("file", F.pmod(F.xxhash64("mark", "tie"), F.lit(files)))
    before = Window.partitionBy("file").orderBy("mark", "tie").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("file", offset.alias("offset"), "id", "record")


def hash_tree(records: DataFrame, folder: str, name: str) -> DataFrame:
    """``level, file, at, digest`` of all nodes; level 0 holds the records, the last level one root per file."""
    level = save(records.select("file", F.col("offset").alias("at"), F.sha2("record", 256).alias("digest")), folder, f"{name}-0")
    levels = [level.select(F.lit(0).alias("level"), "*")]
    for k in range(1, LEVELS + 1):
        at = F.shiftright("at", RANGE_BITS if k == 1 else STEP_BITS) if k < LEVELS else F.lit(0).cast("long")
        nodes = F.array_sort(F.collect_list(F.struct("at", "digest")))
        level = level.groupBy("file", at.alias("up")).agg(F.sha2(F.to_json(nodes), 256).alias("digest")).withColumnRenamed("up", "at")
        level = save(level, folder, f"{name}-{k}")
        levels.append(level.select(F.lit(k).alias("level"), "*"))
    return reduce(DataFrame.unionByName, levels)


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """``file, offset, damage`` of every record in which two copies of an archive differ.

    Both have ``file``, ``offset`` and ``record``.  ``damage`` is ``changed``,
    ``missing`` (from the copy) or ``added``.  Equal copies, and two empty ones,
    give no rows; a null record equals a null record only.
    """
    folder = new_run_folder(original.sparkSession, "fixity")
    trees = hash_tree(original, folder, "original"), hash_tree(copy, folder, "copy")
    suspects = None
    for k in range(LEVELS, -1, -1):
        left, right = (tree.where(F.col("level") == k).select("file", "at", F.coalesce("digest", F.lit("null")).alias("digest")) for tree in trees)
        if suspects is not None:
            up = F.shiftright("at", RANGE_BITS if k == 0 else STEP_BITS) if k < LEVELS - 1 else F.lit(0).cast("long")
            left, right = (x.withColumn("up", up).join(suspects, ["file", "up"], "left_semi").drop("up") for x in (left, right))
        both = left.withColumnRenamed("digest", "was").join(right.withColumnRenamed("digest", "is"), ["file", "at"], "full")
        differ = both.where("not (was <=> is)")
        suspects = save(differ.select("file", F.col("at").alias("up")), folder, f"differ-{k}") if k else differ
    damage = F.when(F.col("is").isNull(), "missing").when(F.col("was").isNull(), "added").otherwise("changed")
    return suspects.select("file", F.col("at").alias("offset"), damage.alias("damage"))
