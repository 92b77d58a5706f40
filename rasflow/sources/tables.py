"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rasflow.functions.forest import Forest
from rasflow.functions.templates import Template
from rasflow.operators.matching import collect_templates


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The tables of one data folder, with the small static ones compiled once.

    ``log_records`` (captured topic), ``event_templates``, ``alert_forest``,
    ``labelled_lines``, ``event_logs``, ``parsed_logs`` and ``dated_lines``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def log_records(self) -> DataFrame:
        return self.table("log_records")

    @property
    def event_logs(self) -> DataFrame:
        return self.table("event_logs")

    @property
    def parsed_logs(self) -> DataFrame:
        return self.table("parsed_logs")

    @property
    def labelled_lines(self) -> DataFrame:
        return self.table("labelled_lines")

    @property
    def dated_lines(self) -> DataFrame:
        return self.table("dated_lines")

    @property
    def event_templates(self) -> DataFrame:
        return self.table("event_templates")

    @property
    def alert_forest(self) -> DataFrame:
        return self.table("alert_forest")

    @cached_property
    def templates(self) -> list[Template]:
        return collect_templates(self.event_templates)

    @cached_property
    def forest(self) -> Forest:
        return Forest.from_table(self.alert_forest)
