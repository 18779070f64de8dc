"""Wide feature tables turned into long ones."""

from pyspark.sql import functions as F

from credit_engine.functions.columns import to_long


def test_long_table_repeats_only_the_numbers_of_a_row(spark):
    """Labels are added after a row was taken apart; nulls and exact names stay."""
    wide = spark.createDataFrame([(1, 2, None), (1, 2, 0.5), (None, None, 4.0)], "id long, a int, b double").select(
        "id", "a", F.col("b").alias("A#1", metadata={"feature": "A"})
    )
    long = to_long(wide, ["id"], ["a", "A#1"])
    found = sorted(((r.id, r.feature, r.value) for r in long.collect()), key=str)
    assert found == sorted([(1, "a", 2.0), (1, "A", None), (1, "a", 2.0), (1, "A", 0.5), (None, "a", None), (None, "A", 4.0)], key=str)
    taken_apart = long._jdf.queryExecution().optimizedPlan().toString().split("Generate ")[1]
    assert taken_apart.startswith("posexplode(") and "struct" not in taken_apart
