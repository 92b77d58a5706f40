"""Token files against the tokenizer itself, on made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rasflow.llm import token_files
from rasflow.llm.subwords import PackedIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
KNOWN = PackedIds(PATH)
# Made-up texts: ordinary, empty, missing, repeated, very long, odd characters and white space.
TEXTS = ["The cat sat, on the mat.\nIt's née 12.5%.", "", None, "The cat sat, on the mat.\nIt's née 12.5%.", "word " * 9000,
         "<|endoftext|> İx\x1cy 中 🙂", " a  b\n\n\n c\t", "\nline\n", "x" * 5000]


def expected(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab Zé.,'s\n\t\r 1٣中'́ \x1c<|"), max_size=25))
def test_ids_equal_the_tokenizers_on_odd_texts(text):
    assert np.frombuffer(KNOWN.of(text), KNOWN.dtype).tolist() == expected(text)


def test_files_hold_every_document_in_order(spark, tmp_path):
    ids = [7, 3, None, 3, 12, 1, None, -4, 5]
    rows = [(i, t, "clash") for i, t in zip(ids, TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "files"), PATH)
    files = token_files.TokenFiles(str(tmp_path / "files"))
    stored = [files[i].tolist() for i in range(len(files))]
    read = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == sorted(ids, key=lambda i: (i is not None, i))
    assert sorted((i or 0, x) for i, x in zip((r.doc_id for r in read), stored)) == \
        sorted((i or 0, expected(t) + [2]) for i, t in zip(ids, TEXTS))
    at = 0
    for row, tokens in zip(read, stored):
        assert (row.start, row.n_tokens) == (at, len(tokens))
        assert row.ids_crc32 == zlib.crc32(np.array(tokens, "<u4").tobytes())
        at += len(tokens)
    with pytest.raises(IndexError):
        files[len(files)]


def test_no_documents_give_no_rows(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
