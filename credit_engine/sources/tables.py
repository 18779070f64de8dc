"""Reading the applicant and loan-history tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder
given by the caller.  Reads go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.  Floating NaN is turned into null
on entry because the domain treats NaN as missing (Spark would count it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credit_engine.functions.columns import nan_to_null

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS_APPLICATION = "previous_application"
POS_CASH_BALANCE = "pos_cash_balance"
CREDIT_CARD_BALANCE = "credit_card_balance"
INSTALLMENTS_PAYMENTS = "installments_payments"
COLUMNS_DESCRIPTION = "columns_description"
SCORING_REQUESTS = "scoring_requests"

CLIENT_KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
PREVIOUS_KEY = "SK_ID_PREV"
LABEL = "TARGET"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, clean: bool = True) -> DataFrame:
    """Read one table; with ``clean`` floating NaN becomes null."""
    df = spark.read.parquet(table_path(folder, name))
    return nan_to_null(df) if clean else df


def applicants(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The training and test application tables."""
    return read_table(spark, folder, APPLICATION_TRAIN), read_table(spark, folder, APPLICATION_TEST)
