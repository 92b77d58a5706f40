"""Log files and template CSV files as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasflow.functions.text import clean_line
from rasflow.sources.start import without_first_files


def read_log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the log files: ``message``.

    Lines end at LF, CR LF or a lone CR.  Each line is decoded as UTF-8 with
    invalid bytes dropped, then stripped of outer ASCII whitespace; blank
    lines stay as empty strings.  Files are split across tasks by size.
    """
    return spark.read.text(paths).select(clean_line(F.col("value")).alias("message"))


def stream_log_files(spark: SparkSession, folder: str, from_head: bool = True,
                     max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Follow a folder of finished log files as a stream of ``file_name, message``.

    Each file is read once; which files were read is kept in the query's
    checkpoint, so a restart neither re-reads nor skips files.  With
    ``from_head`` false, files already in the folder when the job first
    starts contribute nothing.  ``checkpoint`` must then name the query's
    checkpoint, which remembers them: a restarted job also reads the files
    that arrived while it was stopped.
    """
    if not from_head and not checkpoint:
        raise ValueError("a stream of new files only needs its checkpoint, to remember which files are old")
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder).select("value", "_metadata")
    if checkpoint:
        lines = without_first_files(lines, spark.read.text(folder), checkpoint, from_head)
    # Spark gives names as in an address: %20 for a space, but + for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(name.alias("file_name"), clean_line(F.col("value")).alias("message"))


def read_templates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The template dictionary from a CSV file with header ``EventId,EventTemplate``.

    Fields are taken exactly as written (quotes doubled inside quoted
    fields, nothing trimmed).  ``ordinal`` is the 0-based data line position
    and ``event_id`` the number after the last ``E`` of the id.  The file is
    read whole (quoted fields may span lines), so it is one partition and
    keeps its order.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("escape", '"').option("quote", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", None).option("emptyValue", "")
           .option("mode", "FAILFAST").option("encoding", "UTF-8")
           .schema("EventId string, EventTemplate string").csv(path))
    numbered = raw.select(F.monotonically_increasing_id().alias("_pos"), "*")
    # One file is one partition already, so the window moves nothing.
    ordinal = F.row_number().over(Window.orderBy("_pos")) - 1
    ids = F.substring_index("EventId", "E", -1).try_cast("int")
    return numbered.select(
        F.col("EventId").alias("template_id"), F.col("EventTemplate").alias("template"),
        ordinal.cast("int").alias("ordinal"), ids.alias("event_id"))

