"""Results that are handed on once they can no longer change.

Lines arrive out of order, so a stream's windows and sessions stay open for ``final_after`` once they are over. Then they
are added to a change log, each exactly once. Should a line come later still, it is not lost: the next entries withdraw
the result that it changed and add the right one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.times import floor_ntz, instant_to_utc_ntz
from rasflow.sinks.store import table_exists

#: Results are handed on when the stream's clock has passed another multiple of this.
EVERY_S = 6 * 3600


def read_finals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The results handed on so far (by batches ``before`` a number), or None."""
    if not table_exists(spark, path):
        return None
    log = spark.read.option("basePath", path).parquet(path)
    if before is not None:
        log = log.where(F.col("batch") < before)
    columns = [c for c in log.columns if c not in ("change", "batch")]
    standing = log.groupBy(*columns).agg(F.sum("change").alias("change")).where(F.col("change") > 0)
    return standing.select(*columns)


def hand_on(results: DataFrame, path: str, batch: int) -> None:
    """Add to the log at ``path`` what is new in ``results``, and withdraw what no longer holds.

    A batch that runs again replaces its own entries.
    """
    before = read_finals(results.sparkSession, path, batch)
    changes = results.withColumn("change", F.lit(1))
    if before is not None:
        changes = (changes.unionByName(before.withColumn("change", F.lit(-1))).groupBy(*results.columns)
                   .agg(F.sum("change").cast("int").alias("change")).where(F.col("change") != 0))
    changes.write.mode("overwrite").parquet(f"{path}/batch={batch}")


class Finals:
    """Hands on a stream's final results after a batch, when its clock has moved far enough.

    The clock is the latest delivery time (``kafka_ts``) seen. ``results`` reads what the stream holds so far, and
    ``closes`` is the SQL time at which a result is over, without a zone.
    """

    def __init__(self, results: Callable[[SparkSession], DataFrame], closes: str, path: str, final_after: str = "3 days"):
        self.results, self.closes, self.path, self.final_after = results, closes, path, final_after
        self.until = None

    def after(self, batch: DataFrame, batch_id: int) -> None:
        clock = F.max(instant_to_utc_ntz(F.col("kafka_ts"))) - F.expr(f"INTERVAL {self.final_after}")
        until = batch.agg(clock.alias("t")).select(floor_ntz(F.col("t"), EVERY_S)).first()[0]
        if until is not None and (self.until is None or until > self.until):
            over = self.results(batch.sparkSession).where(F.expr(self.closes) <= F.lit(until))
            hand_on(over, self.path, batch_id)
            self.until = until

    def finish(self, spark: SparkSession) -> DataFrame:
        """Hand on all that is left when no more lines will come; all final results."""
        log = spark.read.option("basePath", self.path).parquet(self.path) if table_exists(spark, self.path) else None
        last = -1 if log is None else log.agg(F.max("batch")).first()[0]
        hand_on(self.results(spark), self.path, (-1 if last is None else last) + 1)
        return read_finals(spark, self.path)
