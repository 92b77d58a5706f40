"""Template dictionary lookups: event ids and wildcard captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.functions.templates import (
    WILDCARD, Template, capture_params, match_ordinal, ordinal_to_event_id, ordinal_to_template_id, sql_string,
)

# The dictionary is compiled into the query plan; past this size a
# dictionary should be matched another way.
MAX_TEMPLATES = 20_000


def collect_templates(table: DataFrame, wildcard: str = WILDCARD) -> list[Template]:
    """Collect the template dictionary (``template_id, template, ordinal``).

    The dictionary is static and small; its size is checked before it is
    brought to the driver.  ``wildcard`` is the dictionary's wildcard mark
    (``<*>``, or ``[*]`` for bracket-style dictionaries).
    """
    rows = table.select("template_id", "template", "ordinal").limit(MAX_TEMPLATES + 1).collect()
    if len(rows) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} templates; too many to compile into a plan")
    return sorted((Template(r["template_id"], r["template"], r["ordinal"], wildcard) for r in rows),
                  key=lambda t: t.ordinal)


def assign_event_ids(df: DataFrame, templates: list[Template], content: str = "content",
                     with_ordinal: bool = False) -> DataFrame:
    """Add ``event_id``: the number of the first template, in file order,
    matching the whole content (0 when none does)."""
    ordinal = match_ordinal(content, templates)
    staged = df.withColumn("template_ordinal", ordinal)
    out = staged.withColumn("event_id", ordinal_to_event_id(F.col("template_ordinal"), templates))
    return out if with_ordinal else out.drop("template_ordinal")


def literal_lookup(templates: list[Template]) -> dict[str, int]:
    """Template text to event id under plain equality; the lowest ordinal wins."""
    lookup: dict[str, int] = {}
    for t in sorted(templates, key=lambda t: t.ordinal):
        lookup.setdefault(t.template, t.event_id)
    return lookup


def assign_event_ids_compat(df: DataFrame, templates: list[Template], content: str = "content") -> DataFrame:
    """Add ``event_id`` under literal equality only (``<*>`` matches itself).

    A hash lookup in a literal map: equality needs no ordered scan once the
    lowest ordinal per text is chosen.
    """
    lookup = literal_lookup(templates)
    if not lookup:
        return df.withColumn("event_id", F.lit(0))
    mapping = F.expr("map(" + ", ".join(f"{sql_string(k)}, {v}" for k, v in lookup.items()) + ")")
    return df.withColumn("event_id", F.coalesce(F.try_element_at(mapping, F.col(content)), F.lit(0)))


def extract_template_params(df: DataFrame, templates: list[Template], content: str = "content") -> DataFrame:
    """Add ``template_id`` and ``params`` (text under each wildcard, left to right)."""
    staged = df.withColumn("template_ordinal", match_ordinal(content, templates))
    return staged.select(
        *[c for c in df.columns],
        ordinal_to_template_id(F.col("template_ordinal"), templates).alias("template_id"),
        capture_params(content, "template_ordinal", templates).alias("params"),
    )
