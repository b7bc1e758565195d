"""Repeated strings and near duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus_pipeline import one_of_similar, without_repeats
from tradejot.llm import jaccard_join
from tradejot.llm.suffix_dedup import remove_repeats


def _odd_texts(rng):
    base = "".join(rng.choice("ab ") for _ in range(60))
    kinds = [
        lambda: None, lambda: "", lambda: "a" * rng.randint(1, 90), lambda: "abc" * rng.randint(1, 40),
        lambda: base[rng.randint(0, 30) :], lambda: "".join(rng.choice("ab") for _ in range(80)),
        lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 60))) + base + "".join(rng.choice("xy") for _ in range(9)),
    ]
    return [rng.choice(kinds)() for _ in range(40)]


@pytest.mark.parametrize("anchor", [5, 10, 15])
def test_removes_exactly_the_repeated_bytes(spark, anchor):
    rows = [(i if i % 7 else None, text, 7) for i, text in enumerate(_odd_texts(random.Random(anchor)))]
    rows += rows[:3]
    texts = [(text or "").encode() for _, text, _ in rows]
    starts = Counter(t[i : i + 20] for t in texts for i in range(len(t) - 19))
    want = []
    for (key, text, _), t in zip(rows, texts, strict=True):
        covered = [any(starts[t[i : i + 20]] > 1 for i in range(max(0, p - 19), min(p, len(t) - 20) + 1)) for p in range(len(t))]
        want.append((key or -1, text or "", bytes(b for b, out in zip(t, covered, strict=True) if not out)))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans int"), window=20, anchor=anchor)
    assert sorted((r.doc_id or -1, r.text or "", bytes(r.kept)) for r in got.collect()) == sorted(want)


def _groups(rows, words, percent):
    sets = {}
    for key, text in rows:
        found = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets[key] = grams
    low = {k: k for k in sets}
    keys = sorted(sets)
    for _ in keys:
        before = dict(low)
        for i, a in enumerate(keys):
            for b in keys[i + 1 :]:
                both = len(sets[a] & sets[b])
                if both and low[a] != low[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    old, new = max(low[a], low[b]), min(low[a], low[b])
                    low = {k: new if v == old else v for k, v in low.items()}
        if low == before:
            break
    return {k: (len(sets[k]), low[k]) for k in sets}


@pytest.mark.parametrize(("common", "block", "percent", "words"), [(256, 1024, 90, 3), (4, 16, 80, 5)])
def test_groups_near_copies(spark, monkeypatch, common, block, percent, words):
    monkeypatch.setattr(jaccard_join, "_COMMON", common)
    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 30, 90, 200, 1500]))] for _ in range(8)]
    shared = [rng.choice(vocabulary) for _ in range(40)]
    rows = []
    for i in range(250):
        text = list(rng.choice(bases[:3] if i % 2 else bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 8])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i, " ".join(text + (shared if i % 3 == 0 else []))))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE "), (1005, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, words, percent).collect()}
    assert got == _groups(rows, words, percent)


def test_one_copy_survives_both_dedup_stages(spark, tmp_path):
    rng = random.Random(2)
    a, b, c, d = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " end"), (3, d), (4, None), (4, "")]
    docs = spark.createDataFrame([(*row, "en", "web", 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents")
    one_of_similar(spark, spark.read.parquet(f"{tmp_path}/documents"), "").write.parquet(f"{tmp_path}/kept")
    kept = spark.read.parquet(f"{tmp_path}/kept")
    assert kept.count() == 6
    left = without_repeats(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, b), (1, a), (2, c), (3, d)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    assert jaccard_join.similar_groups(empty).count() == 0


def test_texts_that_share_an_id_keep_their_links(spark):
    words = [f"w{i}" for i in range(120)]
    one, two, other = " ".join(words[:60]), " ".join(words[60:]), " ".join(words[30:90])
    rows = [(1, one), (1, two), (2, one + " x"), (3, two + " y"), (4, other), (4, other), (None, one), (5, None), (5, "")]
    table = spark.createDataFrame([(*r, 1, "id") for r in rows], "doc_id long, text string, ver int, component_id string").repartition(3)
    got = sorted(((r.id, r.component_id) for r in jaccard_join.similar_groups(table).collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (None, 1), (5, 5), (5, 5)], key=str)
