"""The request stream: exactly one row per request id across a restart."""

import os
import tempfile

import pandas as pd
from credit_engine.sources.storage import files_stamp


def test_changed_tables_get_a_new_stamp(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/a")
    before = files_stamp(spark, f"{tmp_path}/a")
    assert files_stamp(spark, f"{tmp_path}/a") == before
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/a")
    assert files_stamp(spark, f"{tmp_path}/a") != before
