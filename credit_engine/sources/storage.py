"""Where jobs keep intermediate and output tables.

Jobs write to a folder below the session's ``spark.checkpoint.dir`` (a shared
location on a cluster).  Only when that setting is absent do we fall back to
a folder below the SQL warehouse directory and register it as the checkpoint
directory, so ``DataFrame.checkpoint`` works too.  Every run takes a fresh
sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_credit_engine_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{checkpoint_root(spark)}/credit_engine/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back (this also cuts the lineage)."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or nothing if there is none; any other failure is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def files_stamp(spark: SparkSession, *paths: str) -> str:
    """A hash of names, sizes and times of all files of some tables, in any store that Spark reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    one = F.sha2(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")), 256)
    return files.agg(F.sha2(F.concat_ws(",", F.array_sort(F.collect_list(one))), 256)).first()[0]


def output_for(spark: SparkSession, job: str, tables: list[str], build: Callable[[str], object]) -> str:
    """The folder holding this job's output for ``tables`` as they are now.

    ``build`` fills a fresh folder if no finished run over the same files is
    known, so jobs that start from the same output share one run of it."""
    known = f"{checkpoint_root(spark)}/credit_engine/finished/{job}-{files_stamp(spark, *tables)[:24]}"
    finished = read_if_written(spark, known)
    if finished is not None and (row := finished.first()):
        return row["folder"]
    folder = new_run_folder(spark, job)
    build(folder)
    spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(known)
    return folder


def side_by_side(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent jobs at the same time, so that one's last tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        running = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: task.result() for name, task in running.items()}
