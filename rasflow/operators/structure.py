"""Structuring raw lines into typed fields, with rejects set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.functions.lines import structure_stages
from rasflow.functions.text import ASCII_WS, strip_ascii
from rasflow.functions.times import line_date, line_time
from rasflow.schemas import LINE_FIELDS

REJECT_REASONS = ["marker", "tail", "head", "date"]


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying the projections below into later filters.

    Filter push-down substitutes column aliases, so a filter on a parsed
    field would re-run the parsing regexes.  Wrapping the row in a one-row
    ``inline`` keeps the fields materialised once; it is a narrow, per-row
    operator and works on streams too.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def structure_lines(df: DataFrame, message: str = "message", strip: bool = True) -> DataFrame:
    """Add the nine text fields and ``reject_reason`` to every row (narrow).

    Filters on the new columns belong after :func:`fence` (or after an
    aggregation followed by it), so the parsing is not repeated inside them.

    ``reject_reason`` is the first failing test: ``marker`` (null line or the
    RAS / NULL marker rule fails), ``tail`` (no component and level), ``head``
    (no epoch, date, node and time), ``date`` (not a calendar date); null for
    accepted lines.  ``line`` holds the stripped text.
    """
    line = strip_ascii(F.col(message)) if strip else F.col(message)
    keep = [c for c in df.columns if c not in LINE_FIELDS and c != "line"]
    staged = df.select(*keep, line.alias("line"))
    for step in structure_stages(F.col("line")):
        staged = staged.select(*[c for c in staged.columns if c not in step],
                               *[e.alias(n) for n, e in step.items()])
    reason = F.coalesce(F.col("reject_stage"),
                        F.when(line_date(F.col("date")).isNull(), F.lit("date")))
    fields = [F.when(F.col("reject_stage").isNull(), F.col(n)).alias(n) for n in LINE_FIELDS]
    return staged.select(*keep, "line", reason.alias("reject_reason"), *fields)


def structured_only(df: DataFrame) -> DataFrame:
    """Rows whose fields could be structured (the date is not checked)."""
    return df.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") == "date"))


def accepted_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull())


def rejected_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNotNull())


def type_fields(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Typed event fields for structured rows (narrow).

    ``date`` becomes a DATE, ``time`` the processing wall clock (no zone;
    pass ``clock`` to pin it), and ``event_time`` the line's own time with
    the fraction cut to microseconds.
    """
    now = clock if clock is not None else F.localtimestamp()
    others = [c for c in df.columns if c not in ("date", "time")]
    return df.select(
        *others,
        line_date(F.col("date")).alias("date"),
        now.cast("timestamp_ntz").alias("time"),
        line_time(F.col("time")).alias("event_time"),
    )


# --- date-prefixed service logs ------------------------------------------------

_PREFIX_TOKENS = f"{ASCII_WS}+"


def structure_prefixed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Structure ``yyMMdd HHmmss rest`` lines (narrow).

    Lines with fewer than two whitespace-separated tokens are dropped.  The
    first two tokens must be six digits each and form a real date and time;
    two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068.  The rest
    is joined by single spaces into ``content``.  Invalid dates give null
    time and content and ``reject_reason = 'date'``.
    """
    # An empty line splits into one empty token, so it is dropped too.
    staged = df.withColumn("_tok", F.split(strip_ascii(F.col(line)), _PREFIX_TOKENS))
    staged = staged.filter(F.size("_tok") >= 2)
    d, t = F.get(F.col("_tok"), 0), F.get(F.col("_tok"), 1)
    ok_shape = d.rlike("^[0-9]{6}\\z") & t.rlike("^[0-9]{6}\\z")
    yy = F.substring(d, 1, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)

    def two(s: Column, i: int) -> Column:
        return F.substring(s, i, 2).try_cast("int")

    sec = two(t, 5)
    ts = F.try_make_timestamp_ntz(year, two(d, 3), two(d, 5), two(t, 1), two(t, 3),
                                  sec.cast("decimal(16,6)"))
    event_time = F.when(ok_shape & (sec < 60), ts)
    content = F.array_join(F.slice(F.col("_tok"), F.lit(3), F.size("_tok") - 2), " ")
    keep = list(df.columns)
    out = staged.select(*keep, event_time.alias("event_time"), content.alias("_content"))
    return out.select(
        *keep, "event_time",
        F.when(F.col("event_time").isNotNull(), F.col("_content")).alias("content"),
        F.when(F.col("event_time").isNull(), F.lit("date")).alias("reject_reason"),
    )
