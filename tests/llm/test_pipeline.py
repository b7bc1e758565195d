"""The corpus pipeline as a whole. The documents are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, weight int, size string, token_ids string"


def _documents():
    draw = random.Random(5)
    words = {"en": ["the", "house", "with", "river", "think"], "de": ["das", "Häuser", "über", "nicht", "schön"]}
    texts = [(lang, " ".join(draw.choices(words[lang], k=draw.randint(5, 80))) + f" {i}") for i in range(60) for lang in words]
    texts += [texts[0]] * 3 + [("en", None), (None, ""), ("en", "12 34")]
    return [(i, text, lang, draw.choice(["a", "b", None]), len(text or ""), 1, "x", "y") for i, (lang, text) in enumerate(texts)]


def test_all_stages(spark, tmp_path):
    rows = _documents()
    for name, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, SCHEMA).repartition(3).write.parquet(str(tmp_path / name / "documents.parquet"))
        out = corpus_pipeline.run(spark, str(tmp_path / name))
        assert {"doc_id", "lang", "source", "token_ids", "exact"} <= set(out.columns)
        found = out.collect()
        assert all(r.exact for r in found) and bool(found) == bool(kept)
        assert not {r.doc_id for r in found} & {len(rows) - 1, len(rows) - 2, len(rows) - 3}


def test_cutting_keeps_replacement_characters(spark):
    shared = "é" * 100
    rows = [(1, "a � " + shared + "ü b", "en", "a", 1), (2, "c " + shared + "û d", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.text for r in without_repeats(spark, docs, "").collect()} == {"a � b", "c d"}
