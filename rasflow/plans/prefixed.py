"""Jobs over the date-prefixed service logs (``dated_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.times import floor_ntz
from rasflow.operators.structure import structure_prefixed_lines
from rasflow.sources.tables import Tables


def structure_prefixed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Event time and remaining text per line; bad dates are kept with reason ``date``."""
    lines = Tables(spark, root).dated_lines
    return structure_prefixed_lines(lines, "line").select(
        "file_name", "line_no", "event_time", "content", "reject_reason")


def lines_per_minute(structured: DataFrame) -> DataFrame:
    ok = structured.filter(F.col("reject_reason").isNull())
    level = F.get(F.split(F.col("content"), " "), 1)
    return (ok.groupBy(floor_ntz(F.col("event_time"), 60).alias("minute"), level.alias("level"))
            .agg(F.count(F.lit(1)).alias("lines")))


def prefixed_lines_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Lines per minute and level (second token of the text) of the service logs."""
    return lines_per_minute(structure_prefixed_logs(spark, root))


# --- the same results in DuckDB SQL (tables registered under their names), for tests -------------

STRUCTURE_PREFIXED_LOGS_SQL = r"""
WITH tok AS (
  SELECT file_name, line_no,
         string_split_regex(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                            '[ \t\n\v\f\r]+') AS t
  FROM dated_lines
), parsed AS (
  SELECT file_name, line_no, t,
         CASE WHEN regexp_full_match(t[1], '[0-9]{6}') AND regexp_full_match(t[2], '[0-9]{6}')
              THEN try_strptime(t[1] || t[2], '%y%m%d%H%M%S') END AS event_time
  FROM tok WHERE len(t) >= 2
)
SELECT file_name, line_no, event_time,
       CASE WHEN event_time IS NOT NULL THEN array_to_string(t[3:], ' ') END AS content,
       CASE WHEN event_time IS NULL THEN 'date' END AS reject_reason
FROM parsed
"""

PREFIXED_LINES_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_time) AS minute, string_split(content, ' ')[2] AS level, count(*) AS lines
FROM (""" + STRUCTURE_PREFIXED_LOGS_SQL + """) WHERE reject_reason IS NULL GROUP BY 1, 2
"""
