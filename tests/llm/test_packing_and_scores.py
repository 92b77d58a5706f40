"""Packing, language model scores and segmentation sampling against plain restatements."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rasflow.llm import language_model, packing
from rasflow.llm.elias_fano import EliasFano

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: ordinary, empty, missing, repeated, very long, odd characters.
TEXTS = ["The cat sat on the mat.", "", None, "The cat sat on the mat.", "word " * 9000, "It's 12.5% <|endoftext|> İx\x1cy, É. 中 🙂",
         "a  b\n\n c\t", "the the THE the"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")


def test_pieces_carry_the_tokenizers_ids_and_fill_sequences_without_gaps(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.tokenized_pieces(docs, path, with_ids=True), len(TEXTS)).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for r in pieces for x in r.ids] == expected
        assert [r.start for r in pieces] == list(range(0, len(expected), 4096))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_best_fit_picks_the_tightest_sequence_like_a_full_search():
    lengths = np.random.default_rng(3).integers(1, 101, 400)
    sequence, offset = packing.best_fit(lengths, 100)
    rooms = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[i]]
        room = min(fitting) if fitting else 100
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        assert offset[i] == 100 - room
    assert sequence.max() + 1 == len(rooms)


def test_empty_table_packs_to_nothing(docs):
    assert packing.pack_table(docs.limit(0)).count() == 0


@pytest.mark.parametrize("universe", [40, 5000, 1 << 40, 1 << 64])
def test_elias_fano_finds_what_it_holds(universe):
    draw = np.random.default_rng(5)
    values = np.unique(draw.integers(0, universe - 1, 300, dtype=np.uint64))
    held = EliasFano(values, universe)
    assert (held[np.arange(len(values))] == values).all()
    assert (held.find(values) == np.arange(len(values))).all()
    assert (held.find(np.setdiff1d(draw.integers(0, universe - 1, 300, dtype=np.uint64), values)) == -1).all()


def test_scores_follow_the_smoothed_bigram_formula(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [re.findall("[^\x20\x09-\x0D]+", (t or "").translate(fold)) + [None] for t in TEXTS]
    training = [t for i, t in enumerate(tokens) if i != 3]
    count = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["<start>", *t], t))
    context = Counter(w for t in training for w in ["<start>", *t[:-1]])
    size = sum(count.values())
    scale, prior = size + 0.5 * (len(count) + 1), language_model.PRIOR
    rows = language_model.score_texts(docs, "doc_id <> 3").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = tokens[row.doc_id]
        chance = [(count[w] + 0.5) / scale for w in text]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(count[w] > 0 for w in text), size)
        assert row.base_score == pytest.approx(sum(map(math.log10, chance)))
        assert row.score == pytest.approx(sum(math.log10((pairs[v, w] + prior * c) / (context[v] + prior))
                                              for v, w, c in zip(["<start>", *text], text, chance)), rel=1e-3, abs=1e-3)
