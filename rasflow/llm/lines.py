"""Fuzzy de-duplication of lines across documents, in DataFrame operations only."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.graph import link_buckets
from rasflow.llm.storage import stored
from rasflow.sources.tables import read_table

SIMILARITY = 0.8
#: Shorter lines are only compared for equality.
LEAST_WORDS = 5
#: Runs of three words by which a line looks for similar ones. Lines of up to so many words use all their runs.
RUNS = 16
_PUNCTUATION = ".,;:!?\"'()[]{}<>|/\\*#_=+~`^%$&@-\t\r"


def normalized(line: Column) -> Column:
    """Lower case, punctuation as spaces, no spaces at the ends."""
    return F.btrim(F.translate(F.lower(line), _PUNCTUATION, " " * len(_PUNCTUATION)))


def sampled_runs(hashes: Column) -> Column:
    """The ``RUNS`` smallest hashes of a line's runs of three words, and of two at its start and end.

    A changed word touches three runs. With a fifth of the words changed at random, half of the runs stay, and two such
    lines have one of their smallest hashes in common with a chance of 99.9 %.
    """
    runs = F.transform(hashes, lambda h, i: F.xxhash64(F.get(hashes, i - 1), h, F.get(hashes, i + 1)))
    return F.slice(F.array_sort(F.array_distinct(runs)), 1, RUNS)


def word_bits(hashes: Column) -> Column:
    """64 bits, of which every word sets one."""
    one = F.lit(1).cast("long")
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", one, h.bitwiseAND(F.lit(63)).cast("int"))))


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells rows apart whatever their ids: a hash of the row's file and its place there.

    ``docs`` may select columns and rows of a file. Without a file behind it, it is written to one first.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    except AnalysisException:
        return with_rows(stored(docs, "documents"))


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, _row, line, node, code, runs, low, high`` of every line that is not blank.

    ``line`` is its number from 0 and ``node`` the hash of its normal form; a line of punctuation only is its own normal
    form. ``code`` has a byte for each word; each word also sets one bit of ``low`` or ``high``. All these and ``runs`` are
    null for lines that are only compared for equality.
    """
    lines = docs.select(F.col("doc_id").cast("long"), "_row", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    lines = lines.select("doc_id", "_row", "line", F.btrim("raw").alias("raw"), normalized(F.col("raw")).alias("plain"))
    words = F.filter(F.split("plain", " "), lambda w: w != "")
    lines = lines.where("raw <> ''").select(
        "doc_id", "_row", "line", F.xxhash64(F.when(F.col("plain") == "", F.col("raw")).otherwise(F.col("plain"))).alias("node"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    hashes = F.col("hashes")
    letters = F.encode(F.array_join(F.transform(hashes, lambda h: F.char(F.pmod(h, F.lit(255)) + 1)), ""), "ISO-8859-1")
    fuzzy = {"code": letters, "runs": sampled_runs(hashes), "low": word_bits(F.filter(hashes, lambda h: h < 0)),
             "high": word_bits(F.filter(hashes, lambda h: h >= 0))}
    return lines.select("doc_id", "_row", "line", "node",
                        *[F.when(F.size("hashes") >= LEAST_WORDS, c).alias(name) for name, c in fuzzy.items()])


def could_be_similar(a: Column, b: Column) -> Column:
    """Whether the words and lengths of two lines leave room for an edit similarity of ``SIMILARITY``.

    To change a word clears one bit at most, and sets one.
    """
    longest = F.greatest(a["words"], b["words"])
    changed = F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"]))
    return ((F.least(a["words"], b["words"]) >= SIMILARITY * longest)
            & (changed <= 2 * (1 - SIMILARITY) * longest + 1e-6))


def edit_similarity(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds ``similarity`` to pairs of lines ``(a, b)``: 1 less the share of words to edit to turn one into the other.

    Read as letters, the bytes to edit in the lines' codes are the words to edit. Pairs below ``SIMILARITY`` get 0.
    """
    pairs = stored(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = stored(lines.select("node", "code").join(needed, "node", "left_semi").groupBy("node")
                   .agg(F.decode(F.min("code"), "ISO-8859-1").alias("code")),
                   "codes")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("code").alias(f"c{side}")), side)
    longest = F.greatest(F.length("ca"), F.length("cb"))
    most = F.floor(longest * (1 - SIMILARITY) + 1e-6).cast("int")
    edits = F.call_function("levenshtein", F.col("ca"), F.col("cb"), most)  # -1 beyond the most that count
    return pairs.select("a", "b", longest.alias("longest"), edits.alias("edits")).select(
        "a", "b", F.when(F.col("edits") < 0, 0.0).otherwise((F.col("longest") - F.col("edits")) / F.col("longest")).alias("similarity"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, _row, removed``: the numbers of each document's lines that repeat a line kept elsewhere, or above.

    Lines are equal if their normal forms are. Lines of five words or more also count as repeats if they are linked
    by an edit similarity of at least 0.8, words being the units. Of each linked group, the occurrence in the smallest doc_id
    stays, there the first one. Blank lines always stay. Every row is a document of its own, also if it shares its
    doc_id or has none; ``_row`` tells them apart.
    """
    lines = stored(text_lines(docs if "_row" in docs.columns else with_rows(docs)), "lines")
    distinct = lines.where("runs is not null").groupBy("node").agg(F.first("runs").alias("runs"))
    sketches = lines.where("runs is not null").groupBy("node").agg(
        F.min("low").alias("low"), F.min("high").alias("high"), F.min(F.length("code")).alias("words"))
    sketches = sketches.select("node", F.struct("low", "high", "words").alias("sketch"))
    groups = link_buckets(distinct.select(F.explode("runs").alias("bucket"), "node"),
                          lambda pairs: edit_similarity(pairs, lines), SIMILARITY, sketches=sketches, likely=could_be_similar)
    placed = lines.select("doc_id", "_row", "line", "node").join(groups, "node", "left").select(
        "doc_id", "_row", "line", F.coalesce("component", "node").alias("group"))
    placed = stored(placed, "placed")
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "_row", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (placed.join(first, "group").where(~F.struct("doc_id", "_row", "line").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "_row").agg(F.collect_set("line").alias("removed")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; ``removed`` has their numbers, or null for none.

    All documents stay, also those left without text. Null texts stay null. ``n_chars``, if present, follows the text.
    """
    rows = with_rows(docs)
    joined = rows.join(repeated_lines(rows).select("_row", F.col("removed").alias("_removed")), "_row", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.when(F.col("_removed").isNull() | F.col("text").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n"))
    rebuilt = joined.withColumn("_lines", F.split("text", "\n")).withColumn("text", text)
    if "n_chars" in docs.columns:
        rebuilt = rebuilt.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return rebuilt.select(*docs.columns, F.col("_removed").alias("removed"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without repeated lines: ``doc_id``, the remaining ``text`` and the numbers of the ``removed`` lines."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "removed")
