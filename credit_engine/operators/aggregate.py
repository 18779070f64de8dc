"""Roll child rows up to their parent: the feature-engineering aggregations.

Statistic rules (shared by every roll-up):

* ``count`` is the number of non-null values, 0 when there are none;
* ``mean``, ``max`` and ``min`` skip nulls and are null when nothing is left;
* ``sum`` skips nulls and is 0 when nothing is left;
* floating NaN counts as null; integers are aggregated as double;
* rows with a null grouping key are left out.

Every roll-up is a single ``groupBy().agg()`` (Spark does the map-side partial
aggregation, so a parent holding a third of all rows is still spread over
every map task).  Text levels are fitted once, as a small sorted list per
column, and then applied as ``count_if`` expressions, so a level that a group
never shows still yields its zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credit_engine.functions.columns import NameSpace, col, logical_names, numeric_columns, string_columns, value

STATS = ("count", "mean", "max", "min", "sum")


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each text column, sorted; exact text, case and spaces kept.

    The result is one small list per column (categorical cardinality), gathered by a
    distributed ``distinct`` over (column, level) pairs.
    """
    columns = list(columns)
    if not columns:
        return {}
    pairs = (
        df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level")) for c in columns])
            ).alias("p")
        )
        .select("p.column", "p.level")
        .where(F.col("level").isNotNull())
        .distinct()
    )
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs.collect():
        out[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def numeric_stat_columns(df: DataFrame, columns: Sequence[str], prefix: str) -> list[Column]:
    """count, mean, max, min and sum of each column, named ``{prefix}_{column}_{stat}``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs: list[Column] = []
    for c in columns:
        x = value(c, types[c])
        exprs += [
            F.count(x).cast("double").alias(f"{prefix}_{c}_count"),
            F.avg(x).alias(f"{prefix}_{c}_mean"),
            F.max(x).alias(f"{prefix}_{c}_max"),
            F.min(x).alias(f"{prefix}_{c}_min"),
            F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{prefix}_{c}_sum"),
        ]
    return exprs


def agg_numeric(df: DataFrame, key: str, prefix: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``key``: count, mean, max, min and sum of every numeric non-id column.

    Returns one row per non-null key with columns ``{prefix}_{column}_{stat}``.
    """
    if columns is None:
        columns = numeric_columns(df, exclude=(key,))
    rows = df.where(col(key).isNotNull())
    return rows.groupBy(col(key).alias(key)).agg(*numeric_stat_columns(rows, columns, prefix))


def level_count_columns(levels: dict[str, list[str]], prefix: str, ns: NameSpace) -> list[Column]:
    """``{prefix}_{column}_{L}_count`` and ``..._count_norm`` aggregate expressions."""
    n = F.count(F.lit(1))
    exprs: list[Column] = []
    for c, lv in levels.items():
        for level in lv:
            hits = F.count_if(col(c) == F.lit(level))
            exprs += [
                ns.alias(hits.cast("double"), f"{prefix}_{c}_{level}_count"),
                ns.alias(hits / n, f"{prefix}_{c}_{level}_count_norm"),
            ]
    return exprs


def count_categorical(
    df: DataFrame, key: str, prefix: str, levels: dict[str, list[str]] | None = None
) -> DataFrame:
    """Per ``key`` and text level L: ``{prefix}_{column}_{L}_count`` (rows with L) and
    ``..._count_norm`` (that over all the group's rows, null values included)."""
    if levels is None:
        levels = fit_levels(df, string_columns(df, exclude=(key,)))
    rows = df.where(col(key).isNotNull())
    exprs = level_count_columns(levels, prefix, NameSpace([key]))
    if not exprs:
        return rows.select(col(key).alias(key)).distinct()
    return rows.groupBy(col(key).alias(key)).agg(*exprs)


def agg_numeric_and_counts(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """``agg_numeric`` and ``count_categorical`` of one table in a single aggregation."""
    numeric = numeric_columns(df, exclude=(key,))
    levels = fit_levels(df, string_columns(df, exclude=(key,)))
    rows = df.where(col(key).isNotNull())
    exprs = numeric_stat_columns(rows, numeric, prefix)
    exprs += level_count_columns(levels, prefix, NameSpace([key] + [f"{prefix}_{c}_{s}" for c in numeric for s in STATS]))
    return rows.groupBy(col(key).alias(key)).agg(*exprs)


def agg_categorical(
    df: DataFrame, key: str, prefix: str, levels: dict[str, list[str]] | None = None
) -> DataFrame:
    """Per ``key`` and text level L: ``{prefix}_{column}_{L}_sum`` (rows with L),
    ``..._count`` (all the group's rows) and ``..._mean`` (their ratio)."""
    if levels is None:
        levels = fit_levels(df, string_columns(df, exclude=(key,)))
    rows = df.where(col(key).isNotNull())
    n = F.count(F.lit(1))
    ns = NameSpace([key])
    exprs: list[Column] = []
    for c, lv in levels.items():
        for level in lv:
            hits = F.count_if(col(c) == F.lit(level))
            exprs += [
                ns.alias(hits.cast("double"), f"{prefix}_{c}_{level}_sum"),
                ns.alias(n.cast("double"), f"{prefix}_{c}_{level}_count"),
                ns.alias(hits / n, f"{prefix}_{c}_{level}_mean"),
            ]
    if not exprs:
        return rows.select(col(key).alias(key)).distinct()
    return rows.groupBy(col(key).alias(key)).agg(*exprs)


def child_count(parents: DataFrame, children: DataFrame, key: str, child_id: str, name: str) -> DataFrame:
    """Number of children with a non-null id per parent, 0 for parents without any."""
    counts = children.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.count(col(child_id)).alias(name))
    return (
        parents.select(col(key).alias(key))
        .join(counts, key, "left")
        .select(col(key), F.coalesce(col(name), F.lit(0)).cast("long").alias(name))
    )


def roll_up(
    loans: DataFrame,
    links: DataFrame,
    loan_key: str,
    client_key: str,
    features: Sequence[str],
    prefix: str = "client",
    weight: str | None = None,
) -> DataFrame:
    """Second level: per-loan features rolled up to the client through a link table.

    ``links`` holds (loan_key, client_key[, weight]).  With a weight w per link:
    count = sum of w over loans where the feature is non-null (0 if none),
    sum = sum of w * f (0 if none), mean = sum / count, max and min over non-null f.
    Without a weight every link counts once.  Links without loan features give
    nulls (they only add to nothing).
    """
    w = col(weight).cast("double") if weight else F.lit(1.0)
    joined = links.where(col(client_key).isNotNull()).join(loans, loan_key, "left")
    aggs: list[Column] = []
    for i, f in enumerate(features):
        x = col(f)
        aggs += [
            F.coalesce(F.sum(F.when(x.isNotNull(), w)), F.lit(0.0)).alias(f"__c{i}"),
            F.coalesce(F.sum(w * x), F.lit(0.0)).alias(f"__s{i}"),
            F.max(x).alias(f"__x{i}"),
            F.min(x).alias(f"__n{i}"),
        ]
    grouped = joined.groupBy(col(client_key).alias(client_key)).agg(*aggs)
    names = logical_names(loans)
    ns = NameSpace([client_key])
    out = [col(client_key)]
    for i, f in enumerate(features):
        g = names[f]
        out += [
            ns.alias(F.col(f"__c{i}"), f"{prefix}_{g}_count"),
            ns.alias(F.try_divide(F.col(f"__s{i}"), F.col(f"__c{i}")), f"{prefix}_{g}_mean"),
            ns.alias(F.col(f"__x{i}"), f"{prefix}_{g}_max"),
            ns.alias(F.col(f"__n{i}"), f"{prefix}_{g}_min"),
            ns.alias(F.col(f"__s{i}"), f"{prefix}_{g}_sum"),
        ]
    return grouped.select(*out)


def loan_partials(
    df: DataFrame,
    loan_key: str,
    client_key: str,
    numeric: Sequence[str],
    levels: dict[str, list[str]],
) -> DataFrame:
    """Mergeable partial aggregates per (loan, client): one scan of the raw rows."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(numeric):
        x = value(c, types[c])
        exprs += [
            F.count(x).alias(f"__c{i}"),
            F.sum(x).alias(f"__s{i}"),
            F.max(x).alias(f"__x{i}"),
            F.min(x).alias(f"__n{i}"),
        ]
    j = 0
    for c, lv in levels.items():
        for level in lv:
            exprs.append(F.count_if(col(c) == F.lit(level)).alias(f"__l{j}"))
            j += 1
    return df.where(col(loan_key).isNotNull()).groupBy(col(loan_key).alias(loan_key), col(client_key).alias(client_key)).agg(*exprs)


def loans_from_partials(
    partials: DataFrame,
    loan_key: str,
    numeric: Sequence[str],
    levels: dict[str, list[str]],
    prefix: str,
) -> tuple[DataFrame, list[str]]:
    """Merge (loan, client) partials into per-loan features: numeric stats and
    ``_sum``/``_count``/``_mean`` per text level."""
    exprs: list[Column] = []
    ns = NameSpace([loan_key])
    for i, c in enumerate(numeric):
        cnt, tot = F.sum(f"__c{i}"), F.sum(f"__s{i}")
        exprs += [
            ns.alias(cnt.cast("double"), f"{prefix}_{c}_count"),
            ns.alias(F.try_divide(tot, cnt.cast("double")), f"{prefix}_{c}_mean"),
            ns.alias(F.max(f"__x{i}"), f"{prefix}_{c}_max"),
            ns.alias(F.min(f"__n{i}"), f"{prefix}_{c}_min"),
            ns.alias(F.coalesce(tot, F.lit(0.0)), f"{prefix}_{c}_sum"),
        ]
    rows = F.sum("__rows")
    j = 0
    for c, lv in levels.items():
        for level in lv:
            hits = F.sum(f"__l{j}")
            exprs += [
                ns.alias(hits.cast("double"), f"{prefix}_{c}_{level}_sum"),
                ns.alias(rows.cast("double"), f"{prefix}_{c}_{level}_count"),
                ns.alias(hits / rows, f"{prefix}_{c}_{level}_mean"),
            ]
            j += 1
    loans = partials.groupBy(loan_key).agg(*exprs)
    return loans, [c for c in loans.columns if c != loan_key]


def aggregate_client(
    df: DataFrame,
    loan_key: str,
    client_key: str,
    prefix: str,
    weighted: bool = True,
    levels: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Two-level roll-up of a monthly or payment history: per loan, then per client.

    Loan step (per non-null loan key, over all its rows): numeric statistics and
    per-level ``_sum``/``_count``/``_mean``.  Client step: ``client_{f}_{stat}``.
    With ``weighted`` each loan counts as many times as it has rows for that
    client; otherwise each (loan, client) link counts once.

    The raw table is scanned once: partial aggregates per (loan, client) are
    merged per loan, and the link weights come from the same partials.
    """
    numeric = numeric_columns(df, exclude=(loan_key, client_key))
    if levels is None:
        levels = fit_levels(df, string_columns(df, exclude=(loan_key, client_key)))
    partials = loan_partials(df, loan_key, client_key, numeric, levels)
    loans, names = loans_from_partials(partials, loan_key, numeric, levels, prefix)
    links = partials.select(loan_key, client_key, "__rows")
    return roll_up(loans, links, loan_key, client_key, names, weight="__rows" if weighted else None)


def means_by_period(df: DataFrame, key: str, columns: Sequence[str], periods: dict[str, Column]) -> DataFrame:
    """Per ``key`` and column: number and mean of the values in each period.

    A period is a condition on the rows.  One aggregation serves all columns and
    periods; its sums are formed before rows move, so a busy key stays small.
    Keys without a row in ``df`` have none here either."""
    types = {f.name: f.dataType for f in df.schema.fields}
    stats = []
    for c in columns:
        of = {p: F.when(inside, value(c, types[c])) for p, inside in periods.items()}
        counts = [F.count(v).alias(f"{p}_count") for p, v in of.items()]
        means = [F.avg(v).alias(f"{p}_mean") for p, v in of.items()]
        stats.append(F.struct(F.lit(c).alias("column_name"), *counts, *means))
    grouped = df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.array(*stats).alias("__stats"))
    return grouped.select(col(key), F.inline("__stats"))
