"""Tables that are replaced as a whole while others read them, such as a model or a rewritten event store.

Each version is a folder of its own. It counts once its name is in the table's log, which happens after all of it is
written, so a job that fails halfway leaves the version before it in place. Older versions are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    try:
        spark.read.format(kind).load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _latest(spark: SparkSession, path: str):
    if not table_exists(spark, f"{path}/log"):
        return None
    return spark.read.parquet(f"{path}/log").agg(F.max(F.struct("number", "folder")).alias("v")).first()["v"]


def latest_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table at ``path``; None before the first."""
    latest = _latest(spark, path)
    return f"{path}/{latest['folder']}" if latest else None


def publish(path: str, rows: DataFrame, folders_by: str | None = None) -> None:
    """Write ``rows`` as the newest version of the table at ``path``; they may come from the version before.

    With ``folders_by`` the version has a folder for each value of that column, which is then no longer a column.
    """
    spark = rows.sparkSession
    before = _latest(spark, path)
    number, folder = (before["number"] + 1 if before else 1), f"version-{uuid.uuid4().hex}"
    if folders_by is None:
        rows.write.parquet(f"{path}/{folder}")
    else:
        rows.drop(folders_by).limit(0).write.parquet(f"{path}/{folder}")  # the columns, also of a table without rows
        (rows.hint("rebalance", F.col(folders_by)).write.mode("append").partitionBy(folders_by)
         .parquet(f"{path}/{folder}"))
    spark.createDataFrame([(number, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    folder = latest_folder(spark, path)
    if folder is None:
        raise ValueError(f"no version of a table at {path}")
    return spark.read.parquet(folder)
