"""New message templates from messages that no known template matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasflow.functions.templates import WILDCARD

_WS, _NON_WS = "[ \\t\\n\\x0B\\f\\r]", "[^ \\t\\n\\x0B\\f\\r]"
# A word with an ASCII digit. It is tried at the start of a word only and never given back, so long words cost one pass.
_NUMBERED = f"(?<!{_NON_WS})[^ \\t\\n\\x0B\\f\\r0-9]*+[0-9]{_NON_WS}*+"
_THEN_NUMBERED = f"{_WS}++(?=[^ \\t\\n\\x0B\\f\\r0-9]*+[0-9])"


def generalised(content: Column) -> Column:
    """``content`` with a wildcard for every run of words that hold an ASCII digit; all else stays as written."""
    single = F.regexp_replace(content, _NUMBERED + _THEN_NUMBERED, "")
    return F.regexp_replace(single, _NUMBERED, WILDCARD.replace("$", "\\$"))


def extend_dictionary(dictionary: DataFrame, unmatched: DataFrame, min_lines: int = 10) -> DataFrame:
    """The template ``dictionary`` and new templates for the recurring contents of ``unmatched`` lines.

    Known templates keep their id and place (``lines`` is null). New ones follow, the most frequent first; their places
    and event numbers count on from the largest known ones. So lines that matched before still match the same template.
    """
    texts = (unmatched.select(generalised(F.col("content")).alias("template")).groupBy("template")
             .agg(F.count(F.lit(1)).alias("lines"))
             .where((F.col("lines") >= min_lines) & ~F.col("template").isin("", WILDCARD)))
    last = dictionary.agg(F.coalesce(F.max("ordinal"), F.lit(-1)).alias("ordinal"), F.coalesce(
        F.max(F.substring_index("template_id", "E", -1).try_cast("int")), F.lit(0)).alias("number")).first()
    # Each new template stands for many lines, and matching needs the whole dictionary in one place anyway.
    place = F.row_number().over(Window.orderBy(F.desc("lines"), "template"))
    new = texts.select(F.concat(F.lit("E"), place + last["number"]).alias("template_id"), "template",
                       (place + last["ordinal"]).alias("ordinal"), "lines")
    known = dictionary.select("template_id", "template", "ordinal", F.lit(None).cast("bigint").alias("lines"))
    return known.unionByName(new)
