"""Jobs that watch the labelling itself: its dictionary, its model inputs, its event store, and early signs of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.locations import names_rack
from rasflow.operators.comparison import distribution_drift, missing_rows, row_balance
from rasflow.operators.events import features_of, label_lines
from rasflow.operators.matching import assign_event_ids, extract_template_params
from rasflow.operators.mining import extend_dictionary
from rasflow.operators.precursors import precursor_rates
from rasflow.operators.sequences import order_scores, silences
from rasflow.operators.structure import fence, type_fields
from rasflow.plans.lines import derived_records
from rasflow.plans.model import accepted_labelled_lines
from rasflow.schemas import FEATURES
from rasflow.session import new_work_path
from rasflow.sources.tables import Tables

FIELDS = ["node", "type", "component", "level", "content"]
#: What makes two stored events the same; when they were stored and how they were labelled does not count.
AUDITED = ["timestamp", "date", "node", "nodeRepeat", "type", "component", "level", "content"]


def extend_templates(spark: SparkSession, root: str, min_lines: int = 10) -> DataFrame:
    """Write the template dictionary, extended by the messages that at least ``min_lines`` unmatched lines share."""
    t = Tables(spark, root)
    unmatched = derived_records(t, ["content"], lambda lines: assign_event_ids(lines, t.templates).where(
        F.col("event_id") == 0), ["content"])
    path = f"{new_work_path(spark, 'extend_templates')}/event_templates"
    extend_dictionary(t.event_templates, unmatched, min_lines).write.parquet(path)
    return spark.read.parquet(path)


def template_param_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct texts and numeric range of what each wildcard of each template stood for.

    Equal texts are counted together before a template's own figures are added up, so a template that matches most
    lines is no more work for a task than any other.
    """
    t = Tables(spark, root)
    lines = derived_records(t, ["content"], lambda lines: extract_template_params(lines, t.templates), ["template_id", "params"])
    texts = (lines.select("template_id", F.posexplode("params").alias("position", "text"))
             .groupBy("template_id", "position", "text").agg(F.count(F.lit(1)).alias("lines")))
    number = F.when(F.col("text").rlike("^-?[0-9]+(\\.[0-9]+)?\\z"), F.col("text").try_cast("double"))
    return (texts.withColumn("number", number).groupBy("template_id", (F.col("position") + 1).alias("position"))
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("distinct_values"),
                 F.coalesce(F.sum(F.when(F.col("number").isNotNull(), F.col("lines"))), F.lit(0)).alias("numbers"),
                 F.min("number").alias("min_value"), F.max("number").alias("max_value")))


def alert_precursors(spark: SparkSession, root: str, window_s: int = 3600) -> DataFrame:
    """Per template: how often its harmless lines are followed by an alert at the same location within ``window_s`` seconds."""
    t = Tables(spark, root)

    def derive(lines: DataFrame) -> DataFrame:
        keep = ["kafka_partition", "kafka_offset", "node", "event_time"]
        labelled = label_lines(_placed(lines), t.templates, t.forest, keep=keep, with_event_id=True)
        return labelled.withColumnRenamed("eventId", "event_id")

    return precursor_rates(derived_records(t, [*FIELDS, "date", "time"], derive, ["node", "event_time", "event_id", "label"]),
                           window_s=window_s)


def _placed(lines: DataFrame) -> DataFrame:
    """Accepted lines with an ``event_time`` whose node names a rack."""
    return fence(type_fields(lines.where(names_rack(F.col("node"))))).where(F.col("event_time").isNotNull())


def location_silences(spark: SparkSession, root: str, factor: float = 4.0, min_times: int = 20) -> DataFrame:
    """Times in which a hardware location wrote nothing for more than ``factor`` times its usual gap."""
    events = derived_records(Tables(spark, root), ["node", "date", "time"], _placed, ["node", "event_time"])
    return silences(events, factor, min_times)


def event_order_scores(spark: SparkSession, root: str, learn_until: str = "2026-02-09 00:00:00") -> DataFrame:
    """How usual each message is after the one before it at the same location, judged by the steps before ``learn_until``.

    Of lines with the same text, only the first position in the topic counts.
    """
    t = Tables(spark, root)

    def derive(lines: DataFrame) -> DataFrame:
        return assign_event_ids(_placed(lines), t.templates).withColumn("text", F.sha2("line", 256))

    events = derived_records(t, ["line", "node", "date", "time", "content"], derive, ["text", "node", "event_time", "event_id"])
    first = events.groupBy("text").agg(F.min(F.struct("kafka_partition", "kafka_offset", "node", "event_time", "event_id")).alias("first"))
    return order_scores(first.select("first.*"), learn_until)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input of the live lines has moved from the labelled lines that the model learns from."""
    t = Tables(spark, root)
    live = derived_records(t, FIELDS, lambda lines: features_of(lines, t.templates, keep=["kafka_partition", "kafka_offset"]), FEATURES)
    known = features_of(accepted_labelled_lines(t.labelled_lines), t.templates, keep=[])
    return distribution_drift(live.select(*FEATURES), known.select(*FEATURES), FEATURES)


def audit_events(expected: DataFrame, stored: DataFrame, missing_path: str) -> DataFrame:
    """Compare the events that a store should hold with those it holds, and write the missing ones to ``missing_path``.

    Per date: events ``expected`` and ``stored``, ``missing`` from the store, and in ``surplus`` there. An event that
    occurs several times must be stored as often. ``expected`` is read twice, so events that take long to work out should
    come from a table.
    """
    balance = row_balance(expected, stored, AUDITED, "date").checkpoint()
    missing_rows(expected, balance, AUDITED).write.mode("overwrite").parquet(missing_path)
    lacking = F.greatest(F.col("expected") - F.col("stored"), F.lit(0))
    spare = F.greatest(F.col("stored") - F.col("expected"), F.lit(0))
    return balance.groupBy("date").agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"),
                                       F.sum(lacking).alias("missing"), F.sum(spare).alias("surplus"))
