"""De-duplication, filters and fingerprints on small tables built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rasflow.llm import fingerprints, graph, language, lines, near_documents, near_vectors, quality, url_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars int, node string"


def _words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=5)) for _ in range(n)]


def _rows(texts: list) -> list[tuple]:
    return [(i, t, "en", "s", len(t or ""), "clash") for i, t in enumerate(texts)]


def test_components_match_a_plain_search(spark):
    draw = random.Random(1)
    pairs = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    label = {x: x for p in pairs for x in p}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {x: c for x, c in label.items() if x in found}
    assert {x for a, b in pairs if a != b for x in (a, b)} == set(found)


def test_near_copies_share_a_group_and_others_do_not(spark):
    base = _words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(near), " ".join(_words(2, 300)), " ".join(base), "", None, "one two", "one two", "one three"]
    rows = near_documents.near_duplicate_groups(spark.createDataFrame(_rows(texts), DOCS)).collect()
    assert {r.doc_id: r.group_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows)
    assert near_documents.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_only_copies_are_dropped_whatever_their_ids(spark):
    a, b, c = (" ".join(_words(seed, 40)) for seed in (11, 12, 13))  # made-up texts
    for ids, texts, kept in [([None, None, None, 4], [a, b, a, c], [a, b, c]), ([1, 1, 2], [a, b, a], [a, b]),
                             ([1, 1], [a, a], [a]), ([5, 3, None], [a, a, a], [a])]:
        rows = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, node string")
        left = near_documents.drop_near_duplicates(rows)
        assert left.columns == rows.columns
        assert sorted(r.text for r in left.collect()) == sorted(kept)
    assert left.first().doc_id == 3


def test_a_pair_that_shares_one_full_bucket_is_found(spark):
    # Made-up texts of which only two are similar; all of them share one bucket and no other.
    texts = {i: " ".join(_words(100 + i, 60)) for i in range(60)}
    texts[41] = " ".join([*texts[40].split()[:-2], "changed", "end"])
    weights = near_documents.shingle_weights(np.ones(near_documents.COUNTERS), len(texts))
    table = spark.createDataFrame([(i, i, t) for i, t in texts.items()], "node long, uid long, text string")
    groups = graph.link_buckets(
        table.selectExpr("1L AS bucket", "node"), lambda pairs: near_documents.weighted_jaccard(pairs, table, weights), 0.8,
        keys=lambda nodes: near_documents.rare_shingles(table.join(nodes, "node", "left_semi"), weights))
    assert {tuple(r) for r in groups.collect()} == {(40, 40), (41, 40)}


def test_similar_texts_share_a_rare_shingle(spark):
    # Made-up texts with up to 15 changed words at one end, and with common and repeated words.
    base = _words(5, 200) + ["same"] * 20
    texts = [" ".join([*(f"new{k}x{j}" for j in range(k)), *base[k:]]) for k in range(16)]
    weights = np.random.default_rng(3).uniform(0.5, 1, near_documents.COUNTERS).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string").selectExpr("node", "node AS uid", "text")
    pairs = table.selectExpr("node AS a").join(table.selectExpr("node AS b")).where("a < b")
    keys = {}
    for r in near_documents.rare_shingles(table, weights).collect():
        keys.setdefault(r.node, set()).add(r.bucket)
    close = near_documents.weighted_jaccard(pairs, table, weights).where("similarity >= 0.8").collect()
    assert len(close) > 50 and all(keys[r.a] & keys[r.b] for r in close)
    assert all(len(k) < 60 for k in keys.values())


def test_samples_agree_with_the_weighted_similarity():
    draw = np.random.default_rng(2)
    shingles = np.unique(draw.integers(0, 1 << 63, 500, dtype=np.uint64))
    a, b = draw.uniform(0.5, 1, (2, len(shingles))).astype(np.float32)
    b[:100] = 1e-6
    same = (near_documents.consistent_samples(shingles, a, 2048) == near_documents.consistent_samples(shingles, b, 2048)).mean()
    assert same == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_repeated_lines_go_and_the_first_stays(spark):
    long = " ".join(_words(3, 40))
    texts = [f"{long}\nonly here\n\nshort", f"{long}, \nother\n\nShort!", None, "", "!!!\n???", long]
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(_rows(texts), DOCS)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "other\n", None, "", texts[4], ""]
    assert rows[1].n_chars == len("other\n") and sorted(rows[1].removed) == [0, 3] and rows[0].removed is None


def test_edited_lines_count_as_repeats(spark):
    pairs = [(_words(s, 200), _words(s + 500, 1)) for s in range(20)]
    texts = [" ".join(w) for w, _ in pairs] + [" ".join([*w[:90], *x, *w[91:]]) for w, x in pairs]
    removed = lines.repeated_lines(spark.createDataFrame(_rows(texts), DOCS)).collect()
    assert all(r.doc_id >= 20 for r in removed) and len(removed) >= 16


@pytest.mark.parametrize("changed", [0.05, 0.1, 0.2])
def test_short_edited_lines_are_found(spark, changed):
    draw, texts, edited = random.Random(6), [], []
    for seed in range(400):
        words = _words(seed, draw.randint(10, 50))
        texts.append(" ".join(words))
        for at in draw.sample(range(len(words)), int(changed * len(words))):
            words[at] = "changed" + str(at)
        edited.append(" ".join(words))
    removed = lines.repeated_lines(spark.createDataFrame(_rows(texts + edited), DOCS)).collect()
    assert all(r.doc_id >= 400 for r in removed) and len(removed) >= 396


def test_lines_with_only_a_phrase_in_common_are_not_compared(spark, monkeypatch):
    # Made-up lines of 80 words that share their first three; only the last two are similar.
    texts = [" ".join(["same", "first", "words", *_words(300 + i, 77)]) for i in range(12)]
    texts.append(" ".join([*texts[-1].split()[:-2], "changed", "end"]))
    compared, rows, stored, compare = [], {}, graph.stored, lines.edit_similarity

    def count_rows(df, name):
        table = stored(df, name)
        if {"bucket", "node"} <= set(table.columns):
            rows[name] = rows.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(graph, "stored", count_rows)
    monkeypatch.setattr(lines, "edit_similarity", lambda pairs, table: compared.append(pairs.count()) or compare(pairs, table))
    monkeypatch.setattr(lines, "sampled_runs", lambda hashes: F.slice(hashes, 1, 3))
    removed = lines.repeated_lines(spark.createDataFrame(_rows(texts), DOCS)).collect()
    assert len(removed) == 1 and removed[0].removed == [0]
    assert sum(compared) == 1
    assert sum(rows.values()) == 2 * 3 * len(texts)  # the members of all buckets are not written again in each turn


def test_rows_without_an_id_of_their_own_keep_their_lines(spark):
    texts = ["same\none", "two\nsame", "three\nfour", "five\nsix", "five\nsix"]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t, "en", "s", len(t), "") for t in texts], DOCS)
        left = [x for r in lines.drop_repeated_lines(docs).collect() for x in r.text.split("\n") if x]
        assert sorted(left) == ["five", "four", "one", "same", "six", "three", "two"]


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * draw.normal(size=(60, 16)), base[:3]])
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf")] * 16]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(bad)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    found, true = np.array([rows[i].n_links for i in range(len(vectors))]), near.sum(1) - 1
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()  # filters may miss a pair, and never add one
    assert all(rows[i].component_id == i and rows[i].n_links == 0 and rows[i].kept for i in range(1000, 1006))
    assert rows[150].component_id == 0 and not rows[150].kept


@pytest.mark.parametrize("vectors", [2_000, 200_000, 20_000_000])
def test_near_vectors_share_a_filter_at_every_table_size(vectors):
    draw = np.random.default_rng(8)
    a, b = draw.normal(size=(2, 400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    size = near_vectors.code_size(vectors)
    passed = [near_vectors.passed_filters(v, size) for v in (a, b)]
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(*passed)]) >= 0.97


def test_fingerprints_react_to_edits(spark):
    texts = [" ".join(_words(s, 400)) for s in range(4)] + ["", "é🙂 x"]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(_rows(texts), DOCS)).collect()}
    for i, text in enumerate(texts):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert all(0.4 < rows[i].near_edited < 0.8 and rows[i].near_next < 0.1 for i in range(3))


def test_quality_learns_from_compression(spark):
    good, bad = [" ".join(_words(s, 80)) for s in range(60)], [" ".join(_words(s, 4) * 20) for s in range(60)]
    docs = spark.createDataFrame(_rows([*good, *bad, None, ""]), DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")).where("doc_id % 3 > 0 and doc_id < 120")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i < 60) for i in range(0, 120, 3)]
    assert sum(right) >= 38 and all(0 <= s <= 1 for s in scores.values())
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_languages_need_letters(spark):
    texts = [" ".join(_words(s, 60, "abcde")) for s in range(30)] + [" ".join(_words(s, 60, "vwxyz")) for s in range(30)] + ["", None, "12 34"]
    docs = spark.createDataFrame([(i, t, "aa" if i < 30 else "zz", None if i % 7 else "s", 0, "") for i, t in enumerate(texts)], DOCS)
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.lit(None).alias("declared"), F.lit(None).alias("suffix"), F.col("source").alias("host"))
    found = {r.id: r.language for r in language.identify(rows, language.fit_letters(docs)).collect()}
    assert found == {i: "aa" if i < 30 else "zz" if i < 60 else language.OTHER for i in range(63)}
    assert language.drop_unknown_languages(docs).count() == 60


def test_lists_count_as_they_were_at_the_time(spark):
    def at(month: int, day: int = 1) -> dt.datetime:
        return dt.datetime(2025, month, day)

    # Made-up list changes and captures.
    entries = [("bad.example", "ads", at(2), True), ("bad.example", "ads", at(5), False), ("x.bad.example", "malware", at(4), True), (None, "ads", at(1), True)]
    urls = ["http://x.bad.example/a", "https://u@BAD.example:8/", "http://notbad.example/", None, "nonsense"]
    captures = [(i, u, t) for i, u in enumerate(urls) for t in (at(1, 31), at(2), at(4, 30), at(5), None)]
    rows = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                    spark.createDataFrame(entries, "domain string, list string, changed_at timestamp, listed boolean")).collect()
    assert len(rows) == 25
    blocked = {(r.page_id, r.fetched_at): r.lists for r in rows if r.blocked}
    assert blocked == {(0, at(2)): ["ads"], (0, at(4, 30)): ["ads", "malware"], (0, at(5)): ["malware"], (1, at(2)): ["ads"], (1, at(4, 30)): ["ads"]}


def _sketch(text: str) -> set[str]:
    words = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in re.split("[ \n\r\t\x0b\x0c]+", text.lower()) if w]
    runs = []
    for i in range(max(1, len(words) - 4)):
        run = 42
        for word in words[i:i + 5]:
            run = xxhash.xxh64(word.to_bytes(8, "little"), seed=run).intdigest()
        runs.append(run >> 1)
    return {f"{h:X}" for h in runs if h < 1 << 60} | {f"{min(runs):X}"}


def test_fingerprints_equal_a_plain_computation(spark):
    """Odd rows included: shared and missing ids, repeated, empty and null texts, and columns with clashing names."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices("aé bc Def gh\n ij kl mn op".split(" "), k=k)) for k in (0, 1, 4, 5, 6, 30, 200, 3000, 40, 41, 200)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, texts[5], "x", 1), (4, texts[5], "x", 1), (None, None, "x", 1), (None, texts[6], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sketch string, range int")
    got = fingerprints.fingerprint_edits(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    first = {i: t for i, t in enumerate(texts)}
    for r in got:
        if r.doc_id not in (3, 4, 10, None):  # these are followed by one of several rows
            text, after = first[r.doc_id], first[r.doc_id + 1]
            cut = len(text) // 4
            edited = text[:len(text) - cut] + after[:cut]
            own, other, new = _sketch(text), _sketch(after), _sketch(edited)
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert (set(r.fingerprint.split(",")), set(r.edited_fingerprint.split(","))) == (own, new)
            assert r.near_edited == pytest.approx(len(own & new) / len(own | new))
            assert r.near_next == pytest.approx(len(own & other) / len(own | other))
            assert r.from_sources == pytest.approx(len(new & (own | other)) / len(new))
    assert Counter(r.n_chars for r in got) == Counter(len(r[1] or "") for r in rows)
    assert fingerprints.fingerprint_edits(docs.limit(0)).collect() == []


def test_sketches_merge_and_show_a_short_text_in_a_long_one(spark):
    draw = random.Random(4)
    parts = [" ".join(str(draw.randrange(10 ** 6)) for _ in range(n)) for n in (300, 20_000)]
    frame = spark.createDataFrame([(*parts, " ".join(parts))], "short string, long string, both string")
    for column in ("short", "long", "both"):
        frame = fingerprints.with_sketch(frame, column, f"{column}_sketch")
    row = frame.withColumn("merged", F.array_union("short_sketch", "long_sketch")).select(
        fingerprints.containment("short_sketch", "both_sketch"), fingerprints.containment("short_sketch", "long_sketch"),
        fingerprints.likeness("merged", "both_sketch"), fingerprints.likeness("short_sketch", "both_sketch")).first()
    assert row[0] > 0.99 and row[1] == 0 and row[2] > 0.99 and row[3] < 0.05
