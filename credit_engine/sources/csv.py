r"""Exchanging tables as CSV without losing or changing a value.

Plain CSV can't tell empty text from a missing value, and a line break inside a
field keeps a file from being split.  Text is therefore escaped: a backslash is
written as ``\b``, a line feed as ``\n``, a carriage return as ``\r`` and a
missing value as ``\N``.  Each row stays on one line, so large files are read in
parallel.  Everything else follows the usual rules: comma, quotes, a header.

Numbers are written with as many digits as they need to come back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credit_engine.functions.columns import col, is_string, nan_to_null, type_name

_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))
_OPTIONS = {
    "header": True, "nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _replaced(df: DataFrame, pairs) -> DataFrame:
    texts = {f.name for f in df.schema.fields if is_string(f.dataType)}
    change = lambda c: reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), pairs, col(c))
    return df.select(*[change(c).alias(c) if c in texts else col(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write a table as CSV files with a header; NaN counts as missing."""
    _replaced(nan_to_null(df), _ESCAPES).write.mode("errorifexists").options(**_OPTIONS, quoteAll=True, encoding=encoding).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read what :func:`write_csv` wrote.

    A value that doesn't fit its declared type, or a header with other names,
    is an error.  Files in UTF-16 are read whole, as their line ends can't be
    found from the middle."""
    whole = encoding.upper().startswith(("UTF-16", "UTF-32"))
    raw = spark.read.schema(schema).options(**_OPTIONS, encoding=encoding, mode="FAILFAST", enforceSchema=False, multiLine=whole).csv(path)
    return _replaced(raw, [(to, of) for of, to in reversed(_ESCAPES)])


def column_summary(df: DataFrame, table: str) -> DataFrame:
    """One row per column: type, rows, non-null and distinct values, length of all text or total of all numbers.

    Equal values are counted before they are compared, in one pass for all columns."""
    fields = df.schema.fields
    values = F.explode(
        F.array(*[F.struct(F.lit(i).alias("at"), col(f.name).cast("string").alias("value")) for i, f in enumerate(fields)])
    ).alias("cell")
    counts = df.select(values).groupBy("cell").count().select("cell.at", "cell.value", "count")
    size = F.char_length("value") * F.col("count")
    found = counts.groupBy("at").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(size), F.lit(0)).alias("length"),
        F.sum(F.expr("try_cast(value as double)") * F.col("count")).alias("sum"),
    )
    kinds = df.sparkSession.createDataFrame(
        [(i, table, f.name, type_name(f.dataType), is_string(f.dataType)) for i, f in enumerate(fields)],
        "at int, table string, column_name string, data_type string, text boolean",
    )
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return F.broadcast(kinds).join(found, "at", "left").select(
        "table", "column_name", "data_type", none("rows"), none("non_null"), none("distinct_values"),
        F.when(F.col("text"), F.coalesce("length", F.lit(0))).cast("long").alias("text_length"),
        F.when(~F.col("text"), F.col("sum")).alias("total"),
    )
