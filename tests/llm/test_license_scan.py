"""Licence notices against a plain search, and licence expressions by hand. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tradejot.llm.license_scan import BASE_PHRASES, evaluate, license_findings, licensed_documents, read_expression


def _places(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, p) for p in BASE_PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_places_equal_a_plain_search(spark):
    draw = random.Random(7)
    pieces = ["CC", "by", "cc-by", "General", "PUBLIC", "license", "All", "rights\n", "reserved.", "été", "É", "by_cc", "x", "\x7f", "4.0", "��"]
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "cc by", "cc by cc by", "accc by", "cc bye", "All rights reserved " * 30_000]
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    got = table.select("doc_id", license_findings(F.col("text")).alias("f")).collect()
    for row in got:
        base = sorted((x.word, x.phrase) for x in row.f.notices if x.phrase in BASE_PHRASES)
        assert (row.f.n_words, base) == _places(texts[row.doc_id])


@pytest.mark.parametrize(
    "text, tokens, restriction",
    [
        ("MIT", "mit", 0.1),
        ("MIT OR GPL-2.0-only", "mit or gpl-2.0-only", 0.1),
        ("MIT AND GPL-2.0-only", "mit and gpl-2.0-only", 0.7),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", "gpl-2.0-only with classpath-exception-2.0 and mit", 0.5),
        ("MIT OR AGPL-3.0 AND LGPL-3.0", "mit or agpl-3.0 and lgpl-3.0", 0.1),
        ("(MIT OR AGPL-3.0) AND LGPL-3.0 */", "( mit or agpl-3.0 ) and lgpl-3.0", 0.5),
        ("((CC-BY-NC-4.0 or GPL-3.0+", "( ( cc-by-nc-4.0 or gpl-3.0+", 0.7),
        ("MIT AND", "mit", 0.1),
        ("MIT) OR GPL", "mit", 0.1),
        ("somebody knows", "somebody", 0.5),
        ("OR MIT", "", None),
        ("", "", None),
    ],
)
def test_expressions(text, tokens, restriction):
    assert read_expression(text) == tokens.split()
    if restriction is not None:
        assert evaluate(read_expression(text)) == restriction


def test_tags_labels_and_restriction(spark):
    texts = {
        "é\n// SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib\nint x;": (["apache-2.0", "mit", "zlib"], 0.1),
        "SPDX-License-Identifier:\nMIT": ([], 0.0),
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": (["gpl-2.0-only"], 0.5),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.5),
        "MIT License. All rights reserved.": (["mit", "reserved"], 1.0),
        "Nothing here": ([], 0.0),
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", license_findings(F.col("text")).alias("f")).collect():
        assert (row.f.labels, row.f.restriction) == texts[row.text], row.text


def test_documents_table(spark, tmp_path):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, None), (3, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:8] for r in licensed_documents(spark, str(tmp_path)).collect()}
    assert got[1] == (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0) and got[3] == (1, 0, None, None, "", "", 0.0)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    assert licensed_documents(spark, str(tmp_path / "none")).count() == 0
