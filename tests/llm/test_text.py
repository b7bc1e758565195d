"""Tokens, languages, quality, mixing, URLs and chats. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tradejot.llm import byte_bpe, language_id, quality_classifier, source_mix, tool_chat, url_filter


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.multilingual_ranks()


def test_tokens_equal_those_of_the_library(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, parts = random.Random(5), [" ", "  ", "\n", "a", "the,", "\t", "'s", "1", "é", " ", "²", "日本", "🙂"]
    texts = ["", None, "a" * 3000, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    in_turn = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    for tokens in (in_turn, byte_bpe.encode_and_decode(docs.withColumn("decoded", F.lit(1)), ranks)):
        for row in tokens.collect():
            assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
            assert bytes(row.decoded) == (row.text or "").encode()


def test_edits_mend_only_what_changed(ranks):
    encoder, rng = byte_bpe.PrefixEncoder(ranks), random.Random(0)
    for _ in range(500):
        data = bytes(rng.choice(b"abcdethe in\xc3\xa9 ") for _ in range(rng.randint(1, 40)))
        last = encoder.extend(data, [b""])
        start = rng.randint(0, len(data))
        end, new = rng.randint(start, len(data)), bytes(rng.choice(b"abthe ") for _ in range(rng.randint(0, 5)))
        changed, mended = encoder.edit(data, last, start, end, new)
        assert mended == encoder.extend(changed, [b""])


def test_language_of_held_out_documents(spark, sf_dir):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language_id.predicted_languages(spark, sf_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.97
    network = language_id.ByteNetwork([])
    docs = spark.createDataFrame([(None,), ("12 !",)], "text string")
    assert {r.x.lang for r in docs.select(language_id.identify_language(F.col("text"), network).alias("x")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    known, metadata = docs.join(labels, "doc_id").withColumnRenamed("quality", "label"), ["lang", "source"]
    model = quality_classifier.co_train(known, F.when(F.col("doc_id") % 3 > 0, F.col("label")), metadata)
    scored = quality_classifier.score_quality(known.filter("doc_id % 3 = 0"), model, metadata).collect()
    assert np.mean([r.keep == (r.label == 1) for r in scored]) > 0.95


def test_quality_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", "en", "a", 9), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = quality_classifier.scored_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(1, None, None, None, True), (2, None, None, None, True)]


def test_features_need_no_package_on_the_workers(tmp_path):
    made = cloudpickle.dumps((quality_classifier.metadata_features, quality_classifier.text_features))
    code = "import pickle, sys; m, t = pickle.load(sys.stdin.buffer); assert m(('x', 5)).sum() == 2 and t(b'a b').any(); assert 'tradejot' not in sys.modules"
    subprocess.run([sys.executable, "-c", code], input=made, check=True, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""})


def test_views_teach_each_other_on_all_documents(spark):
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(30))
    bad = lambda: "".join(rng.choice("0123456789#$%&") for _ in range(150))
    rows = [(text(), source, label) for _ in range(100) for text, source, label in ((good, "a", 1), (bad, "b", 0))]
    rows += [(text(), source, None) for _ in range(200) for text, source in ((good, "c"), (bad, "d"))]
    table = lambda found: spark.createDataFrame(found, "text string, source string, label int")
    copied = table(rows).filter("label is null").orderBy(F.xxhash64("text")).first()
    docs = table(rows + [(copied.text, "e", None)] * 4000)
    model = quality_classifier.co_train(docs, F.col("label"), ["source"])
    scored = quality_classifier.score_quality(table([("", "c", None), ("", "d", None)]), model, ["source"]).collect()
    by_source = {r.source: r.by_metadata for r in scored}
    assert by_source["c"] > 0.9 and by_source["d"] < 0.1


def test_mix_comes_near_its_targets(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").unionByName(
        spark.createDataFrame([(-1, None, "en", None, 0), (-2, "one two", "en", None, 0), (-3, "", "en", "none", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    )
    rows = source_mix.mix_sources(docs, source_mix.repeating_weights(docs)).collect()
    sums, longest = defaultdict(lambda: [0, 0, 0.0]), defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        sums[r.source][0] += r["size"]
        sums[r.source][1] += r["size"] * r.copies
        sums[r.source][2] = r.target
        longest[r.source] = max(longest[r.source], r["size"])
    assert sum(t for _, _, t in sums.values()) == pytest.approx(sum(s for s, _, _ in sums.values()))
    for source, (size, taken, target) in sums.items():
        assert target <= 3 * size and abs(taken - target) <= longest[source], source


def test_documents_are_drawn_as_often_as_preferred(spark):
    # Made-up documents of 10 words each; some of the preferences reach the limit of copies.
    rows = [(i, " ".join(["w"] * 10), "a" if i < 60 else None, float(1 + i % 4 * (20 if i < 4 else 1))) for i in range(90)]
    docs = spark.createDataFrame([*rows, (99, None, "a", 1.0)], "doc_id long, text string, source string, weight double")
    weights = spark.createDataFrame([("a", 1.0), (None, 2.0)], "source string, weight double")
    taken = defaultdict(list)
    for seed in range(10):
        mixed = source_mix.mix_sources(docs, weights, most=2.0, seed=seed, preference=F.col("weight")).collect()
        for r in mixed:
            taken[r.doc_id].append(r.copies)
        for source, target in (("a", 300), (None, 600)):
            words = sum(r.copies * r.size for r in mixed if r.source == source)
            assert abs(words - target) <= 10 and {round(r.target) for r in mixed if r.source == source} == {target}
    assert max(map(max, taken.values())) <= 2 and sum(taken[99]) == 0
    by_weight = lambda w: np.mean([np.mean(taken[r[0]]) for r in rows if 4 <= r[0] < 60 and r[3] == w])
    assert all(np.mean(taken[i]) == 2 for i in (1, 2, 3))
    assert by_weight(4) == pytest.approx(4 * by_weight(1), rel=0.5) and by_weight(2) == pytest.approx(2 * by_weight(1), rel=0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_judged_urls_equal_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tables}/pages.parquet')")
    got = sorted(map(repr, map(tuple, url_filter.judged_pages(spark, tables).collect())))
    assert got == sorted(map(repr, con.execute(url_filter.JUDGED_PAGES).fetchall()))


def test_odd_urls(spark):
    urls = [None, "no scheme", "http://WWW.Example.com/en/x?y", "http://example.com", "http://a.net/es/", "http://xnet/es/#a", "http://net/es/://b"]
    pages = spark.createDataFrame([(u, "old") for u in [*urls, urls[2]]], "url string, rule string")
    rows = url_filter.judge_urls(pages, spark.sql(url_filter.DEFAULT_RULES)).collect()
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 8 and got == {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        urls[2]: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), urls[3]: ("example.com", "", None, "allow"),
        urls[4]: ("a.net", "/es/", "net/es/", "block"), urls[5]: ("xnet", "/es/", None, "allow"),
        urls[6]: ("net", "/es/://b", "net/es/", "block"),
    }


def test_chat_links_results_to_calls(spark):
    call = lambda i, name, arguments: (i, name, arguments)
    rows = [
        (1, 0, "tool", "found", None, "b"),
        (1, 1, "user", None, None, None),
        (1, 2, "assistant", "wait", [call("a", "add", '{"y":1,"x":2}'), call("b", "add", '{"x":"2"}'), call("c", "sub", "{")], None),
        (1, 3, "tool", "3", None, "a"),
        (1, 4, "tool", "?", None, "z"),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"
    )
    schemas = {"add": {"type": "object", "required": ["y"], "properties": {"x": {"type": "integer"}}}}
    got = sorted(tool_chat.format_chats(messages, schemas).collect(), key=lambda r: (r.turn, r.step))
    assert [json.loads(r.line)["content"] for r in got] == ["", "wait", "3", "found", "?"]
    assert got[1].problems == [
        "b: arguments.y: missing", "b: arguments.x: not of type integer", "c: arguments are not JSON", "c: no result"
    ]
    assert got[4].problems == ["z: no such call"]
    assert got[1].line.startswith('{"content":"wait","role":"assistant","tool_calls":[{"arguments":{"x":2,"y":1},"id":"a"')


CHAT = "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"


def test_nested_calls_logged_out_of_order(spark):
    # Made up: each result makes the next call, and stands before it in the log.
    rows = [(1, 20 - i, "tool", str(i), [(f"c{i + 1}", "t", "{}")], f"c{i}") for i in range(1, 12)]
    rows += [(1, 30, "assistant", "0", [("c1", "t", "{}"), ("d", "t", "{}")], None), (1, 5, "tool", "late", None, "d"), (1, 4, "tool", "early", None, "d")]
    rows += [(1, 40, "user", "end", None, None), (2, 1, "tool", "x", [("a", "t", "{}")], "b"), (2, 0, "tool", "y", [("b", "t", "{}")], "a"), (2, 0, "tool", "z", None, "b")]
    got = tool_chat.format_chats(spark.createDataFrame(rows, CHAT).repartition(3), {"t": {}}).collect()
    texts = lambda conv: [json.loads(r.line)["content"] for r in sorted(got, key=lambda r: (r.turn, r.step)) if r.conv_id == conv]
    assert texts(1) == [*map(str, range(12)), "early", "late", "end"]
    assert sorted(texts(2)) == ["x", "y", "z"]
    assert [r.problems for r in got if r.conv_id == 2] == [["calls lead back to this message"]] * 3
    assert tool_chat.format_chats(spark.createDataFrame([], CHAT), {}).count() == 0


def test_odd_arguments_are_problems_not_failures(spark):
    arguments = ['{"x":1e999}', "[" * 100_000 + "]" * 100_000, '"\\ud800"', '{"x":1.0}', '{"x":null}', '{"x":true}', None]
    rows = [(i, 0, "assistant", None, [("c", "t", a)], None) for i, a in enumerate(arguments)]
    schemas = {"t": {"type": "object", "properties": {"x": {"type": ["integer", "null"]}}}}
    got = {r.conv_id: r.problems[0] for r in tool_chat.format_chats(spark.createDataFrame(rows, CHAT), schemas).collect()}
    not_json, no_result = "c: arguments are not JSON", "c: no result"
    assert got == {0: not_json, 1: not_json, 2: not_json, 3: no_result, 4: no_result, 5: "c: arguments.x: not of type integer or null", 6: no_result}
