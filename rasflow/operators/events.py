"""From structured lines to labelled events, and the dashboards' view of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.functions.forest import Forest
from rasflow.functions.templates import Template
from rasflow.operators.features import add_features
from rasflow.operators.matching import assign_event_ids, assign_event_ids_compat
from rasflow.operators.records import decode_messages
from rasflow.operators.scoring import score
from rasflow.operators.structure import structure_lines
from rasflow.schemas import ALERT, EVENT_COLUMNS


def structured_records(records: DataFrame, topic: str = "raw-logs") -> DataFrame:
    """Decode and structure every captured record (narrow, before de-duplication).

    Columns: position, ``kafka_ts``, ``message`` (decoded, unstripped),
    ``line`` (stripped), ``reject_reason`` and the nine text fields.
    """
    return structure_lines(decode_messages(records, topic), "message")


def with_event_ids(df: DataFrame, templates: list[Template], compat: bool = False) -> DataFrame:
    if compat:
        return assign_event_ids_compat(df, templates)
    return assign_event_ids(df, templates)


def features_of(df: DataFrame, templates: list[Template], keep: list[str], compat: bool = False) -> DataFrame:
    """The 30 model inputs of accepted lines, next to the ``keep`` columns."""
    return add_features(with_event_ids(df, templates, compat), keep=keep, compat=compat)


def label_lines(df: DataFrame, templates: list[Template], forest: Forest, keep: list[str],
                with_event_id: bool = False) -> DataFrame:
    """Score accepted lines: ``keep`` columns plus ``p_alert`` and ``label``
    (and the matched ``eventId`` when asked).

    The features are computed in a projection of their own and the forest
    reads them there, so each is evaluated once per row.
    """
    # The kept columns travel as one struct so their names cannot clash
    # with feature names (``type`` is text here and an integer feature).
    nested = df.select(F.struct(*[F.col(c) for c in keep]).alias("_row"),
                       "node", "type", "component", "level", "content")
    feats = add_features(with_event_ids(nested, templates), keep=["_row"])
    extra = ["eventId"] if with_event_id else []
    scored = score(feats, forest, ["_row", *extra])
    return scored.select(*[F.col("_row")[c].alias(c) for c in keep], *extra, "p_alert", "label")


def to_event_rows(df: DataFrame) -> DataFrame:
    """The ten stored event columns; the raw line, position and event time are dropped."""
    return df.select(*EVENT_COLUMNS)


def is_alert(label: Column) -> Column:
    """True for exactly 'Alert', false for other labels, null for no label."""
    return F.when(label.isNotNull(), label == F.lit(ALERT))


def logs_view(events: DataFrame, alert: bool | None = None) -> DataFrame:
    """Stored events with a boolean ``is_alert``; optionally only alerts
    (``alert=True``) or non-alerts (``alert=False``).  A null flag matches
    neither."""
    view = events.select("id", is_alert(F.col("label")).alias("is_alert"), "level", "type", "component")
    if alert is not None:
        view = view.filter(F.col("is_alert") == F.lit(alert))
    return view


def stored_event_features(events: DataFrame, templates: list[Template], keep: list[str]) -> DataFrame:
    """Model inputs recomputed from the stored text fields of events.

    A null content matches no template (event id 0).
    """
    return add_features(assign_event_ids(events, templates), keep=keep)

