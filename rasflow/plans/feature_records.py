"""Jobs over stored model-input records (``parsed_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.operators.scoring import score_guarded, stored_feature_inputs, validate_features
from rasflow.schemas import FEATURES
from rasflow.session import new_work_path
from rasflow.sources.tables import Tables


def feature_value_profile_of(records: DataFrame) -> DataFrame:
    """Rows per (feature, value), nulls included, for all 30 model inputs.

    The unpivot multiplies rows by 30 inside the map side; partial counts
    are combined before the shuffle, whose size is bounded by the number of
    distinct (feature, value) pairs per task.
    """
    inputs = stored_feature_inputs(records).select(*[F.col(f).cast("int").alias(f) for f in FEATURES])
    long = inputs.unpivot([], FEATURES, "feature", "value")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("records"))


def feature_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return feature_value_profile_of(Tables(spark, root).parsed_logs)


def score_feature_records(spark: SparkSession, root: str) -> DataFrame:
    """Forest score per stored record; a record with any null input gets no score."""
    t = Tables(spark, root)
    inputs = stored_feature_inputs(t.parsed_logs)
    return score_guarded(inputs, t.forest, keep=["id"]).select("id", "p_alert", "label")


def validate_records(records: DataFrame) -> DataFrame:
    """All record columns plus ``valid`` and ``bad_columns``."""
    return validate_features(stored_feature_inputs(records))


def write_validated(validated: DataFrame, path: str) -> tuple[str, str]:
    """Write valid records and quarantined ones (with their failing columns)
    in one pass, as the ``valid=true`` and ``valid=false`` partitions of
    ``path``.  Returns the two table paths."""
    (validated.withColumnRenamed("eventId", "eventID")
     .write.mode("overwrite").partitionBy("valid").parquet(path))
    return f"{path}/valid=true", f"{path}/valid=false"


def validate_feature_records(spark: SparkSession, root: str) -> DataFrame:
    """Validate stored records, store valid ones and quarantine the rest.

    Returns ``id, valid, bad_columns`` read back from the two written tables.
    """
    t = Tables(spark, root)
    base = new_work_path(spark, "validate_feature_records")
    write_validated(validate_records(t.parsed_logs), base)
    stored = spark.read.parquet(base)
    return stored.select("id", F.col("valid").cast("boolean").alias("valid"), "bad_columns")


# --- the same results in DuckDB SQL (tables registered under their names), for tests -------------

def _model_name(column: str) -> str:
    return "eventId" if column == "eventID" else column


_STORED = ["eventID" if f == "eventId" else f for f in FEATURES]

FEATURE_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_model_name(c)}' AS feature, CAST({c} AS INTEGER) AS value, count(*) AS records "
    f"FROM parsed_logs GROUP BY {c}" for c in _STORED)

VALIDATE_FEATURE_RECORDS_SQL = (
    "SELECT id, len(bad) = 0 AS valid, bad AS bad_columns FROM (SELECT id, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{_model_name(c)}' END" for c in _STORED)
    + "], lambda x: x IS NOT NULL) AS bad FROM parsed_logs)")

SCORE_FEATURE_RECORDS_SQL = (
    "WITH RECURSIVE inputs AS (SELECT id, "
    + ", ".join(f"{c} AS \"{_model_name(c)}\"" for c in _STORED) + ", "
    + " AND ".join(f"{c} IS NOT NULL" for c in _STORED) + " AS complete FROM parsed_logs),\n"
    "walk AS (\n"
    "  SELECT i.id, f.tree, f.node, f.feature, f.threshold, f.\"left\", f.\"right\", f.p_alert, i.* EXCLUDE (id)\n"
    "  FROM inputs i JOIN alert_forest f ON f.node = 0 WHERE i.complete\n"
    "  UNION ALL\n"
    "  SELECT w.id, f.tree, f.node, f.feature, f.threshold, f.\"left\", f.\"right\", f.p_alert, w.* EXCLUDE "
    "(id, tree, node, feature, threshold, \"left\", \"right\", p_alert)\n"
    "  FROM walk w JOIN alert_forest f ON f.tree = w.tree AND f.node = CASE WHEN (CASE w.feature "
    + " ".join(f"WHEN '{_model_name(c)}' THEN w.\"{_model_name(c)}\"" for c in _STORED)
    + " END) <= w.threshold THEN w.\"left\" ELSE w.\"right\" END\n"
    "  WHERE w.feature IS NOT NULL AND w.threshold IS NOT NULL AND w.\"left\" IS NOT NULL AND w.\"right\" IS NOT NULL\n"
    "), sums AS (\n"
    "  SELECT id, sum(CASE WHEN feature IS NULL THEN p_alert END) AS s,\n"
    "         count(CASE WHEN feature IS NULL THEN p_alert END) AS k\n"
    "  FROM walk WHERE feature IS NULL OR threshold IS NULL OR \"left\" IS NULL OR \"right\" IS NULL\n"
    "  GROUP BY id\n"
    "), scored AS (\n"
    "  SELECT id, CASE WHEN k = (SELECT count(DISTINCT tree) FROM alert_forest) THEN s END AS s FROM sums\n"
    ")\n"
    "SELECT p.id, s.s / (SELECT count(DISTINCT tree) FROM alert_forest) AS p_alert,\n"
    "       CASE WHEN s.s IS NULL THEN NULL\n"
    "            WHEN s.s > (SELECT count(DISTINCT tree) FROM alert_forest) / 2.0 THEN 'Alert'\n"
    "            ELSE 'Non-alert' END AS label\n"
    "FROM parsed_logs p LEFT JOIN scored s ON s.id = p.id")
