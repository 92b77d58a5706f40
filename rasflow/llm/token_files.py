"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each shard ``00000``, ``00001`` and so on, three flat little-endian files:

* ``tokens-NNNNN.bin``: the token ids of its documents one after the other, as unsigned 16-bit integers if the
  vocabulary fits, else as 32-bit ones;
* ``offsets-NNNNN.bin``: where each document starts in that file, counted in ids from 0, with the end (64 bits);
* ``documents-NNNNN.bin``: the documents' ids (64 bits).

``shards.bin`` has one row of 64-bit integers for each shard: its number, documents, documents without an id (they
come first), tokens, and the documents and tokens of all shards before it. ``width.bin`` holds the bytes of one id.
A document's place in the corpus is thus its offset plus the tokens before its shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.subwords import PackedIds
from rasflow.session import new_work_path
from rasflow.sources.tables import read_table

END_ID = 2
#: Ids that a reader hands on at once.
READ_TOKENS = 1 << 21


@cache
def packed_ids(path: str) -> PackedIds:
    """One table of known words per Python worker and tokenizer."""
    return PackedIds(path)


def _name(kind: str, shard: int) -> str:
    return f"{kind}-{shard:05d}.bin"


def _write(uri: str, name: str, parts: Iterator[bytes] | list[bytes], attempt: int = 0) -> None:
    """Write a file under a name of its own first, so that a task that is repeated or lost never leaves half a file."""
    store, folder = fs.FileSystem.from_uri(uri)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/.{name}.{attempt}") as out:
        for part in parts:
            out.write(part)
    store.move(f"{folder}/.{name}.{attempt}", f"{folder}/{name}")


def mapped_file(uri: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the folder is a local or mounted one, else read."""
    store, folder = fs.FileSystem.from_uri(uri)
    path = f"{folder}/{name}"
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as data:
        return np.frombuffer(data.read(), dtype)


def as_uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` (``doc_id, text``) into ``folder``, in ascending order of ``doc_id``.

    Each document is its text's ids and ``end_id``; null and empty texts are only the latter. Documents without an id
    come first, and rows that share an id follow each other, each as a document of its own. ``folder`` must be one that
    all executors share, and ``tokenizer`` a file that all of them can open. Shards are the partitions of a sort, also
    when one id names many rows.
    """
    uri = as_uri(folder)
    placed = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("place"))
    ordered = placed.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = packed_ids(tokenizer)
        end = known.pack([end_id])
        context = TaskContext.get()
        shard, names, lengths = context.partitionId(), [], []

        def tokens() -> Iterator[bytes]:
            for batch in batches:
                names.append(batch["doc_id"])
                sizes = np.zeros(len(batch), np.int64)
                for i, text in enumerate(batch["text"]):
                    ids = known.of(text.as_py() or "") + end
                    sizes[i] = len(ids) // known.dtype.itemsize
                    yield ids
                lengths.append(sizes)

        attempt = context.taskAttemptId()
        _write(uri, _name("tokens", shard), tokens(), attempt)
        if not names:
            return
        ids, offsets = pa.chunked_array(names), np.concatenate([[0], *lengths]).cumsum()
        _write(uri, _name("offsets", shard), [offsets.astype("<i8").tobytes()], attempt)
        _write(uri, _name("documents", shard), [ids.fill_null(0).to_numpy().astype("<i8").tobytes()], attempt)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "documents": [len(ids)], "nameless": [ids.null_count],
                                          "tokens": [int(offsets[-1])]})

    # One row for each shard comes back, as many as Spark has tasks.
    written = ordered.select("doc_id", "text").mapInArrow(write, "shard long, documents long, nameless long, tokens long")
    shards = np.array(sorted(tuple(r) for r in written.collect()), np.int64).reshape(-1, 4)
    before = np.cumsum(shards[:, [1, 3]], axis=0) - shards[:, [1, 3]]
    _write(uri, "shards.bin", [np.hstack([shards, before]).astype("<i8").tobytes()])
    _write(uri, "width.bin", [bytes([packed_ids(tokenizer).dtype.itemsize])])


class TokenFiles:
    """Random access to the documents in a folder of token files, by their number in the corpus order."""

    def __init__(self, folder: str):
        self.uri = as_uri(folder)
        self.shards = mapped_file(self.uri, "shards.bin", "<i8").reshape(-1, 6)
        self.dtype = f"<u{mapped_file(self.uri, 'width.bin', 'u1')[0]}"

    def __len__(self) -> int:
        return int(self.shards[:, 1].sum())

    def shard(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, local offsets and document ids of one shard."""
        number = int(self.shards[row, 0])
        return (mapped_file(self.uri, _name("tokens", number), self.dtype),
                mapped_file(self.uri, _name("offsets", number), "<i8"),
                mapped_file(self.uri, _name("documents", number), "<i8"))

    def __getitem__(self, document: int) -> np.ndarray:
        if not 0 <= document < len(self):
            raise IndexError(document)
        row = int(np.searchsorted(self.shards[:, 4], document, "right")) - 1
        tokens, offsets, _ = self.shard(row)
        at = document - int(self.shards[row, 4])
        return tokens[offsets[at]:offsets[at + 1]]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is taken over its ids as little-endian
    unsigned 32-bit integers. Each task maps the files of one shard.
    """
    shards = len(TokenFiles(folder).shards)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch["id"].to_pylist()):
            files = TokenFiles(folder)
            tokens, offsets, names = files.shard(row)
            _, documents, nameless, _, _, base = files.shards[row]
            first = 0
            while first < documents:
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, "right")) - 1)
                ids = memoryview(tokens[offsets[first]:offsets[end]].astype("<u4")).cast("B")
                at = ((offsets[first:end + 1] - offsets[first]) * 4).tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names[first:end], mask=np.arange(first, end) < nameless),
                    "start": base + offsets[first:end], "n_tokens": np.diff(offsets[first:end + 1]),
                    "ids_crc32": pa.array(sums, pa.int64())})
                first = end

    return spark.range(0, shards, 1, max(shards, 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files in the shared folder, and read every document back from them.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. No documents give no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = new_work_path(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), files, tokenizer)
    return read_token_files(spark, files)
