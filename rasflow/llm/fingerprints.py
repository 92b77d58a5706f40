"""Mergeable document fingerprints: every word shingle whose hash lies below a fixed threshold."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasflow.llm.lines import with_rows
from rasflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: One in ``2 ** SCALE_BITS`` shingles is kept, whatever the length of the text.
SCALE_BITS = 3


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the ascending hashes of the retained shingles of the column ``text``.

    All runs of five words (a shorter text is one run) are hashed to 63 bits, and those below the threshold
    stay. The smallest hash always stays, so no sketch is empty. Upper and lower case count as equal, and so does all
    white space. The sketch of several texts together is the union of theirs.
    """
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\r\t\x0b\x0c", "     ")
    rows = rows.withColumn("_words", F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w)))
    runs = F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    rows = rows.withColumn("_runs", F.transform(
        runs, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)), 1)))
    below = F.filter("_runs", lambda h: h < F.lit(1 << (63 - SCALE_BITS)))
    return rows.withColumn(name, F.array_sort(F.array_distinct(F.array_append(below, F.array_min("_runs"))))).drop("_words", "_runs")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles among all shingles of two sketched texts."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, however much longer ``b`` is."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def as_text(sketch: str) -> Column:
    """A sketch as text: its hashes in hexadecimal, separated by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), ",")


_KEY = "struct<nameless: boolean, doc_id: bigint, _row: bigint>"


def range_starts(keys: DataFrame, ranges: int) -> Column:
    """The first ``key`` of each of at most ``ranges`` ranges of similar size, as an ascending array.

    Only the keys are exchanged, and only the starts come to the driver.
    """
    ranged = keys.select("key").repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id())
    starts = ranged.groupBy("range").agg(F.min("key").alias("first")).agg(F.array_sort(F.collect_list("first")).alias("starts"))
    return F.from_json(F.lit(json.dumps([r.asDict() for r in starts.first()["starts"]])), f"array<{_KEY}>")


def with_next(docs: DataFrame, columns: Callable[[DataFrame], DataFrame], taken: list[str]) -> DataFrame:
    """What ``columns`` makes of each row, and the columns ``taken`` of the following row as ``next_`` and their name.

    ``docs`` holds a unique ``key``, which sets the order; the last row is followed by the first. The rows are dealt to
    ranges of keys, which are ordered on their own. The first row of a range is also sent, as a guest, to the end of the
    range before, so each row travels once and no range waits for another.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = range_starts(docs, ranges)
    # Binary search: how many ranges start at or before the key.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(ranges.bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= F.col("key"), at + step).otherwise(at))
    docs = docs.withColumn("range", place)
    own = F.struct("range", F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("range") > 1, F.col("range") - 1).otherwise(F.size(starts)).alias("range"), F.lit(True).alias("guest"))
    first = F.get(starts, F.col("range") - 1) == F.col("key")
    dealt = docs.withColumn("to", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own)))).drop("range")
    order = Window.partitionBy("range").orderBy("guest", "key")
    placed = columns(dealt.select("*", "to.*").drop("to").repartition("range"))
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in taken])
            .where("not guest").drop("range", "guest"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, which ends like the next document begins.

    The last quarter of the text, rounded down, gives way to as many characters from the start of the next
    document in ascending doc_id. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, from_sources``; the last is the share of the edited text's shingles found in the merged fingerprints of the two
    texts that it comes from. Null texts are empty. Every row is a document: rows that share a doc_id follow each
    other in the order in which they are stored, and rows without one come last. An empty table gives an empty one.
    """
    docs = with_rows(docs)
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").cast("long").alias("doc_id"), "_row")
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, lambda rows: with_sketch(rows, "text", "sketch"), ["text", "sketch"])
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, cast(n_chars - floor(n_chars / 4) as int)), "
                    "substring(next_text, 1, cast(floor(n_chars / 4) as int)))")
    pairs = with_sketch(pairs.select("key.doc_id", "n_chars", edited.alias("edited"), "sketch", "next_sketch"), "edited", "edited_sketch")
    return pairs.withColumn("sources", F.array_union("sketch", "next_sketch")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"), likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"), containment("edited_sketch", "sources").alias("from_sources"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and how they react to an edit of a quarter of the text."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
