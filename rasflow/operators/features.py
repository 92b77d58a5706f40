"""Model inputs: location parts, integer encodings, indicators and event ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.functions.locations import (
    control_io_code, digits_or_minus_one, location_columns, location_parts, node_no_code,
    node_no_valid, node_type_code, one_hot, type_code,
)
from rasflow.schemas import CHANNELS, COMPONENTS, FEATURES, LEVELS


def decompose_locations(df: DataFrame, node: str = "node") -> DataFrame:
    """Add the eight location parts (nullable text) parsed from ``node``."""
    staged = df.withColumn("_parts", location_parts(F.col(node)))
    parts = location_columns(F.col("_parts"))
    keep = [c for c in df.columns if c not in parts]
    return staged.select(*keep, *[c.alias(n) for n, c in parts.items()])


def ordinal_columns(compat: bool = False) -> dict[str, Column]:
    """Integer encodings over the location parts and the ``type`` text.

    Expects the columns made by :func:`decompose_locations` and ``type``.
    """
    return {
        "rack": digits_or_minus_one(F.col("rack")),
        "midplane": digits_or_minus_one(F.col("midplane")),
        "node_type": node_type_code(F.col("node_type")),
        "node_no": node_no_code(F.col("node_no")),
        "control_IO": control_io_code(F.col("control_IO"), compat),
        "jid": digits_or_minus_one(F.col("jid")),
        "uid": digits_or_minus_one(F.col("uid")),
        "type": type_code(F.col("type")),
    }


def one_hot_columns() -> dict[str, Column]:
    """Indicators over channel, component and level, in model order."""
    cols = {}
    cols.update(one_hot(F.col("channel"), "channel", CHANNELS))
    cols.update(one_hot(F.col("component"), "component", COMPONENTS))
    cols.update(one_hot(F.col("level"), "level", LEVELS))
    return {name: cols[name] for name in FEATURES[9:]}


def feature_columns(event_id: Column, compat: bool = False) -> dict[str, Column]:
    """All 30 model inputs, in model order; none is null."""
    cols = ordinal_columns(compat)
    cols["eventId"] = F.coalesce(event_id, F.lit(0))
    cols.update(one_hot_columns())
    return {name: cols[name] for name in FEATURES}


def add_features(df: DataFrame, event_id: str = "event_id", node: str = "node",
                 compat: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Replace structured fields by the 30 features (plus ``keep`` columns).

    With ``compat`` (compatibility mode for stores built by earlier
    versions of the job) the I/O role ``I`` is not recognised and rows whose
    node number is not a single listed character are dropped.
    """
    keep = keep or []
    # Kept columns ride in a struct so that names such as ``type`` (text)
    # cannot clash with the feature of the same name (integer).
    inputs = df.select((F.struct(*[F.col(c) for c in keep]) if keep else F.lit(0)).alias("_keep"),
                       F.col(node).alias("node"), "type", "component", "level", event_id)
    located = decompose_locations(inputs, "node")
    if compat:
        located = located.filter(node_no_valid(F.col("node_no")))
    cols = feature_columns(F.col(event_id), compat)
    out = located.select("_keep", *[c.alias(n) for n, c in cols.items()])
    return out.select(*[F.col("_keep")[c].alias(c) for c in keep], *FEATURES)

