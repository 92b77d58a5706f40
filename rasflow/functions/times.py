"""Time parsing expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """Midnight, 1 January 1970, as a zone-less time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Largest epoch second that is still a four-digit-year time (9999-12-31 23:59:59).
MAX_EPOCH_SECOND = 253402300799

_LINE_TIME_RE = ("^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})\\.([0-9]{2})\\.([0-9]{2})"
                 "\\.([0-9]+)\\z")


def line_date(date_text: Column) -> Column:
    """``yyyy.MM.dd`` as a DATE; null when it names no calendar day."""
    return F.try_to_date(date_text, "yyyy.MM.dd")


def line_time(time_text: Column) -> Column:
    """``yyyy-MM-dd-HH.mm.ss.f+`` as TIMESTAMP_NTZ, fraction cut to six digits.

    Null when the text is not a real date and time.  The shape is checked
    once; the fixed-width fields are then cut out by position.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(time_text, start, length).try_cast("int")

    frac = F.rpad(F.substring(time_text, 21, 6), 6, "0")
    seconds = F.concat(F.substring(time_text, 18, 2), F.lit("."), frac).try_cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    # make_timestamp accepts a seconds value of 60 (rolling into the next
    # minute); a written time of 60 seconds is not a real time.
    return F.when(time_text.rlike(_LINE_TIME_RE) & (part(18, 2) < 60), ts)


def utc_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts_ntz)


def epoch_seconds_text_to_ntz(text: Column) -> Column:
    """Epoch seconds written as ASCII digits, as a zone-less UTC time.

    Null for anything that is not all digits or lies past year 9999.
    """
    secs = F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))
    secs = F.when(secs <= F.lit(MAX_EPOCH_SECOND), secs)
    return F.timestamp_add("SECOND", secs, epoch_ntz())


def floor_ntz(ts_ntz: Column, seconds: int) -> Column:
    """Truncate a zone-less time to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    micros = utc_micros(ts_ntz)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(step)), epoch_ntz())


def instant_to_utc_ntz(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its zone-less UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())
