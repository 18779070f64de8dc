"""Tables that go through CSV files come back unchanged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from credit_engine.plans import profiling
from credit_engine.sources import tables as tb
from credit_engine.sources.csv import column_summary, read_csv, write_csv

#: Text made up for the test.
ODD = [None, "", " ", " both ends ", "\t", '"', '""', 'a "quoted" word', "a,b", ",", "'", "\\", "\\N", "\\n", "\\bn", "\\\\", "line\nbreak", "\r\n", "\n", "é€😀", " ", "\u0085", "#", "null", "NaN", "﻿", "x" * 200_000]


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_every_value_comes_back(spark, tmp_path, encoding):
    numbers = [0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, 2**53 + 1.0, None, float("inf"), 1e7, 123456789.125]
    rows = [(t, i, numbers[i % len(numbers)], ODD[-i - 1]) for i, t in enumerate(ODD)]
    schema = "text string, `odd name, \"x\"` long, number double, last string"
    table = spark.createDataFrame(rows + rows[:3], schema)
    write_csv(table.repartition(3), f"{tmp_path}/table", encoding)
    back = read_csv(spark, f"{tmp_path}/table", schema, encoding)
    assert Counter(map(tuple, back.collect())) == Counter(rows + rows[:3])


def test_wrong_types_and_names_are_errors(spark, tmp_path):
    write_csv(spark.createDataFrame([("x", 1)], "a string, b long"), f"{tmp_path}/table")
    for schema in ("a long, b long", "a string, other long"):
        with pytest.raises(Exception):
            read_csv(spark, f"{tmp_path}/table", schema).collect()


def test_all_loan_tables_come_back(spark, data_dir):
    got = {(r.table, r.column_name): r for r in profiling.csv_table_exchange(spark, data_dir).collect()}
    for name in {t for t, _ in got}:
        table = tb.read_table(spark, data_dir, name)
        assert {c for t, c in got if t == name} == set(table.columns)
        texts = [c for c, kind in table.dtypes if kind == "string"]
        want = table.agg(
            F.count("*").alias("n"),
            *[F.count(c).alias(f"count {c}") for c in table.columns],
            *[F.count_distinct(c).alias(f"distinct {c}") for c in table.columns],
            *[(F.sum(F.length(c)) if c in texts else F.sum(F.col(c).cast("double"))).alias(f"sum {c}") for c in table.columns],
        ).first()
        for c in table.columns:
            row = got[name, c]
            assert (row.rows, row.non_null, row.distinct_values) == (want["n"], want[f"count {c}"], want[f"distinct {c}"])
            assert row.text_length == want[f"sum {c}"] if c in texts else row.total == pytest.approx(want[f"sum {c}"])


def test_summary_of_an_empty_table(spark):
    rows = column_summary(spark.createDataFrame([], "a string, b int"), "t").orderBy("column_name").collect()
    assert [tuple(r) for r in rows] == [("t", "a", "string", 0, 0, 0, 0, None), ("t", "b", "int", 0, 0, 0, None, None)]
