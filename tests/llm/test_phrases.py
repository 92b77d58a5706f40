"""Phrase counts and scores against a plain restatement, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasflow.llm import phrases
from rasflow.sources.tables import read_table

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def restated(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        often = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        ranked = []
        for p, a in often.items():
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            inside = any(100 * c >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, c in often.items())
            if not inside:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, n, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(result)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    """Few words, so that phrases repeat; odd characters, missing values, repeated rows and one long text."""
    draw = np.random.default_rng(4)
    words = np.array(["New", "york", "CITY", "of", "the", "É", "x\x1cy", "中", "b\xa0b"])
    rows = [(["en", "de", None, "und"][i % 4], "".join(w + s for w, s in zip(
        draw.choice(words, 40), draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n"], 40)))) for i in range(60)]
    return rows + rows[:9] + [("en", None), ("en", ""), (None, "."), ("fr", "alone"), ("en", "in the middle of the city " * 500)]


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 700])
def test_phrases_equal_a_plain_restatement(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "PART_CHARS", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = phrases.collocations(docs, least=12, most=40).collect()
    assert sorted(tuple(r) for r in got) == restated(rows, 12, 40)


def test_phrases_of_the_documents_table(spark, small):
    docs = read_table(spark, small, "documents")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in phrases.document_collocations(spark, small).collect()) == restated(rows, 30, 2000)


def test_index_extends_phrases_both_ways():
    words = np.random.default_rng(1).integers(0, 5, 400).astype(np.int32)
    index = phrases.WordIndex(words)
    pairs = index.extend_left(index.single_words())
    for found in (pairs, index.extend_right(index.single_words()), index.extend_left(pairs), index.extend_right(index.extend_left(pairs))):
        size = found.words.shape[1]
        want = Counter(tuple(words[i:i + size].tolist()) for i in range(len(words) - size + 1) if words[i:i + size].all())
        assert dict(zip(map(tuple, found.words.tolist()), found.counts.tolist())) == want


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).where(F.lit(True)).count() == 0
