"""Alignment of two tokenizers against a plain restatement, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rasflow.llm import alignment
from rasflow.llm.subwords import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made-up texts: ordinary, empty, missing, repeated, very long, odd characters, and one that a tokenizer changes.
TEXTS = ["The mishandled cats sat, on née 12.5%.\nIt's thinger thing", "", None, "The cat sat thinger", "The cat sat thinger",
         "unlikely word " * 3000, "<|endoftext|> <s> İx 中🙂", " a  b\n\n\n c\t", "\nline\n", "▁ odd mark", "the the the", "\x00 x"]


def restated(texts: list[str | None]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    byte = {c: b for b, c in enumerate(byte_characters())}
    aligned = []
    for text in texts:
        spaced = " " + (text or "")
        a = [(x, bytes(byte[c] for c in a_model.id_to_token(x))) for x in a_model.encode(spaced, add_special_tokens=False).ids]
        b = [(x, bytes([int(b_model.id_to_piece(x)[3:5], 16)]) if b_model.is_byte(x)
              else b_model.id_to_piece(x).replace("▁", " ").encode()) for x in b_model.encode(text or "")]
        if not text or b"".join(x for _, x in a) != spaced.encode() or b"".join(x for _, x in b) != spaced.encode():
            aligned.append(([], [], []))
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for x, data in side:
                found.append((x, at, at + len(data)))
                at += len(data)
            spans.append(found)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        links = [(y, x) for x, s, e in spans[0] for y, t, f in spans[1] if max(s, t) < min(e, f)] if len(a) < 100 else None
        if links is None:  # quadratic only within the groups of the long text
            links = []
            for start, end in zip([0, *cuts], cuts):
                inside = [[z for z in side if start <= z[1] < end] for side in spans]
                links += [(y, x) for x, s, e in inside[0] for y, t, f in inside[1] if max(s, t) < min(e, f)]
        groups = []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(x) for x, s, _ in side if start <= s < end) for side in spans))
        aligned.append((spans, groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    highest = defaultdict(int)
    for (y, _), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(len(spans[0]) if spans else 0, len(spans[1]) if spans else 0, len(groups), len(links),
             sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for spans, groups, links in aligned]


@pytest.fixture(scope="module")
def want():
    short = [t[:1400] if t else t for t in TEXTS]
    return short, restated(short)


@pytest.mark.parametrize("run_chars", [50, 4_000_000])
def test_alignment_equals_a_plain_restatement(spark, want, monkeypatch, run_chars):
    texts, expected = want
    monkeypatch.setattr(alignment, "SLICE_RUNS", 2)
    ids = [None if i == 3 else 7 if i < 2 else i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, run int").coalesce(2)
    got = alignment.align_tokenizers(docs, *PATHS, run_chars).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, *x) for i, x in zip(ids, expected))


def test_merging_runs_adds_up_every_key(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 7)
    draw = np.random.default_rng(2)
    runs = []
    for n in [0, 1, 50, 90, 200]:
        keys = np.unique(draw.integers(0, 300, n, dtype=np.uint64))
        runs.append((keys, draw.integers(1, 9, len(keys), dtype=np.uint64)))
    want = Counter()
    for keys, counts in runs:
        want.update(dict(zip(keys.tolist(), counts.tolist())))
    keys, counts = alignment.merge(runs)
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(want.items())
    again = alignment.unpack(alignment.pack(keys, counts))
    assert all((x == y).all() for x, y in zip(again, (keys, counts)))


def test_no_documents_give_no_rows(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
