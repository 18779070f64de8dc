"""Column helpers shared by every operator: quoting, type tests, NaN rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def type_name(dtype: T.DataType) -> str:
    """Short stored type name: 'long', 'int', 'double', 'string', ..."""
    return "long" if isinstance(dtype, T.LongType) else dtype.simpleString()


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (), id_pattern: str | None = "SK_ID") -> list[str]:
    """Numeric columns in schema order, without ids (names holding id_pattern) and exclusions."""
    return [
        f.name
        for f in df.schema.fields
        if is_numeric(f.dataType)
        and f.name not in exclude
        and not (id_pattern and id_pattern in f.name)
    ]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = (), id_pattern: str | None = "SK_ID") -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if is_string(f.dataType)
        and f.name not in exclude
        and not (id_pattern and id_pattern in f.name)
    ]


def value(name: str, dtype: T.DataType) -> Column:
    """A column as double with floating NaN turned into null (NaN means missing)."""
    c = col(name)
    if is_floating(dtype):
        c = F.nanvl(c, F.lit(None).cast(dtype))
    return c.cast("double")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by null in every floating column, keeping names and types."""
    fields = df.schema.fields
    if not any(is_floating(f.dataType) for f in fields):
        return df
    return df.select(
        *[
            F.nanvl(col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if is_floating(f.dataType)
            else col(f.name)
            for f in fields
        ]
    )


class NameSpace:
    """Column names unique under Spark's case-insensitive resolution.

    Feature names keep level text exactly, so two names may differ only in case
    ('X_Couriers', 'X_COURIERS').  The first keeps its name; later ones get a
    ``#k`` suffix as their physical column name, and every feature column carries
    its exact name in column metadata under ``feature``.
    """

    def __init__(self, taken: list[str] | None = None):
        self._seen = {n.lower() for n in (taken or [])}

    def physical(self, logical: str) -> str:
        name, k = logical, 1
        while name.lower() in self._seen:
            name = f"{logical}#{k}"
            k += 1
        self._seen.add(name.lower())
        return name

    def alias(self, expr: Column, logical: str) -> Column:
        return expr.alias(self.physical(logical), metadata={"feature": logical})


def logical_name(df: DataFrame, physical: str) -> str:
    """The exact feature name of a column (its metadata name, else its own name)."""
    for f in df.schema.fields:
        if f.name == physical:
            return (f.metadata or {}).get("feature", f.name)
    raise KeyError(physical)


def logical_names(df: DataFrame) -> dict[str, str]:
    return {f.name: (f.metadata or {}).get("feature", f.name) for f in df.schema.fields}


def to_long(df: DataFrame, ids: list[str], values: list[str], name: str = "feature", value_name: str = "value") -> DataFrame:
    """Wide to long: one row per (ids, value column), nulls kept, values as double.
    The feature label is the column's exact feature name."""
    if not values:
        schema = df.select(*[col(i) for i in ids]).schema
        return df.sparkSession.createDataFrame(
            [], T.StructType(schema.fields + [T.StructField(name, T.StringType()), T.StructField(value_name, T.DoubleType())])
        )
    names = logical_names(df)
    # Only the numbers are repeated per row; each label is looked up by its place.
    places = F.posexplode(F.array(*[col(v).cast("double") for v in values])).alias("__place", value_name)
    label = F.get(F.array(*[F.lit(names[v]) for v in values]), F.col("__place"))
    return df.select(*[col(i) for i in ids], places).select(*[col(i) for i in ids], label.alias(name), value_name)
