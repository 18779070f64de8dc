"""Loading raw tables against declared schemas, with a quarantine and a report.

Every column is cast to its declared type with ``try_cast``; a row is
quarantined when its own key is null or when a non-null value does not fit
its declared type.  The typed rows are written as Parquet (floating NaN as
null), the quarantined ones beside them, and a report counts rows read,
quarantined, written, exact repeats and orphans (rows whose parent key is
missing from the parent table).  Parent keys are checked with anti-joins, so
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credit_engine.functions.columns import col, is_floating, nan_to_null
from credit_engine.sources import tables as tb
from credit_engine.sources.schemas import LINKS, SCHEMAS
from credit_engine.sources.storage import write_table


def typed(raw: DataFrame, schema: T.StructType, key: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows) of one table."""
    present = set(raw.columns)
    casts = []
    bad = F.lit(False)
    for f in schema.fields:
        if f.name in present:
            v = col(f.name).try_cast(f.dataType)
            if is_floating(f.dataType):
                v = F.nanvl(v, F.lit(None).cast(f.dataType))
            bad = bad | (col(f.name).isNotNull() & col(f.name).try_cast(f.dataType).isNull())
        else:
            v = F.lit(None).cast(f.dataType)
        casts.append(v.alias(f.name))
    bad = bad | col(key).isNull()
    flagged = raw.withColumn("__bad", bad)
    good = flagged.where(~F.col("__bad")).select(*casts)
    quarantined = flagged.where(F.col("__bad")).drop("__bad")
    return good, quarantined


def load_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the eight tables into ``out`` and return the load report."""
    written: dict[str, DataFrame] = {}
    stats = []
    for name, ddl in SCHEMAS.items():
        schema = T._parse_datatype_string(ddl)
        raw = spark.read.parquet(tb.table_path(folder, name))
        key = LINKS[name][0]
        good, bad = typed(raw, schema, key)
        written[name] = write_table(nan_to_null(good), out, name)
        write_table(bad, out, f"{name}_quarantine")
        stats.append((name, raw))
    rows = []
    for name, raw in stats:
        w = written[name]
        _, parent_key, parents = LINKS[name]
        n_read = raw.count()
        n_written = w.count()
        repeats = w.groupBy(*[col(c) for c in w.columns]).count().agg(F.sum(F.col("count") - 1)).first()[0] or 0
        orphans = 0
        if parents:
            keys = None
            for p in parents:
                k = written[p].select(col(parent_key).alias("__pk"))
                keys = k if keys is None else keys.unionByName(k)
            orphans = w.join(keys.distinct(), w[parent_key] == keys["__pk"], "left_anti").count()
        rows.append((name, n_read, n_read - n_written, n_written, int(repeats), int(orphans)))
    report = spark.createDataFrame(
        rows,
        "table string, rows_read long, rows_quarantined long, rows_written long, repeated_rows long, orphan_rows long",
    )
    return write_table(report, out, "load_report")
