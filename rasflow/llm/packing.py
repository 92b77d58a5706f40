"""Best-fit packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rasflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Documents that one task packs together. Each such share leaves at most one sequence half empty.
SHARE_DOCUMENTS = 5000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Little-endian 32-bit token ids of whitespace-separated words, each tokenised once.

    The tokenizer never joins text across white space, so the ids of a text are those of its words in order.
    Texts that hold one of ``WHOLE`` are the exceptions: control characters that only Python takes for white
    space, and the tokenizer's special tokens.
    """

    WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
    MOST = 1_000_000

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.plain: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[:-1].isalpha() and word[:-1] < "Ā" and max(word) < "Ā":
            found = self.lower(word[:-1]) + self.lower(word[-1])
        else:
            found = self.lower(word) if word.isascii() else self.ids(word)
        self[word] = found
        return found

    def lower(self, word: str) -> bytes:
        word = word.lower()
        if (found := self.plain.get(word)) is None:
            if word.isascii() and word.isalpha():  # already what the tokenizer's own clean-up makes of it
                found = np.array([x.id for x in self.merge(word)], "<u4").tobytes()
            else:
                found = self.ids(word)
            self.plain[word] = found
        return found

    def of(self, text: str) -> bytes:
        if any(x in text for x in self.WHOLE):
            return self.ids(text)
        if len(self) > self.MOST:
            self.clear()
            if len(self.plain) > self.MOST // 2:
                self.plain.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """One table of known words per Python worker and tokenizer."""
    return WordIds(path)


class OpenSequences:
    """Open sequences by free room, in a segment tree whose nodes count the sequences below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that is at least ``need``, and that room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: longest first, each into the tightest sequence that has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if (found := opened.take(length)) is None:
            found, n = (n, capacity), n + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            opened.put(found[0], found[1] - length)
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, on request, ``ids``.

    A document is its text's ids and ``end_id``; null texts are empty. Only documents longer than
    ``capacity`` are cut. ``tokenizer`` is the path of a tokenizers file that every executor can open.
    """
    schema = PIECES + ", ids array<int>" * with_ids
    wide = capacity * 4
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), wide)):
                    part = ids[at:at + wide]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part),
                                 *[np.frombuffer(part, "<i4")] * with_ids))
            columns = list(zip(*rows)) or [[]] * (5 + with_ids)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=[*PIECES.replace(",", "").split()[::2], *["ids"] * with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def pack(pieces: DataFrame, documents: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    Pieces are dealt by a hash into shares of about ``SHARE_DOCUMENTS`` of the ``documents``, and each share is packed
    by best-fit decreasing. Offsets are gapless from 0 in each sequence. No piece is longer than ``capacity``.
    """
    shares = max(1, round(documents / SHARE_DOCUMENTS))

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="share").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return (pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
            .groupBy("share").applyInPandas(one, schema))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that carry ``ids``: ``sequence_id, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every token piece of ``docs`` goes, in as few sequences of 4096 tokens as best-fit packing finds.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. Empty and null
    texts are one token, the end of the document. Repeated rows are packed as often as they occur; a null doc_id stays
    null. Other columns are ignored, and no documents give no pieces.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, tokenizer), docs.count())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table: one row per piece with its place in a sequence."""
    return pack_table(read_table(spark, folder, "documents"))
