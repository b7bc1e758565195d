"""Find licence notices in texts and say how restrictive they are.

A text is read as words: runs of letters, digits and bytes beyond ASCII, with
A-Z lower-cased. One Aho-Corasick automaton over the words finds all notice
phrases at once, overlapping ones too, and the words of identifier tags. The
licence expression after a tag (``MIT OR GPL-2.0-only WITH
Classpath-exception-2.0``) is evaluated with two stacks: ``with`` binds
tighter than ``and``, and ``and`` tighter than ``or``.

The restriction goes from 0 (any use) to 1 (all rights reserved). Of licences
joined by ``and`` the strictest counts, of those joined by ``or`` the freest, and
an exception makes a licence at most half restrictive. A text is as restrictive
as its strictest notice or expression; a phrase inside a longer one, such as the
GPL's inside the LGPL's, doesn't count for that. Texts without notices have 0.
Null and empty texts have no words and no notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases whose places documents are counted by, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Other notices.
PHRASES = BASE_PHRASES | {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "no part of this publication may be reproduced": "reserved",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAGS = ("spdx license identifier",)
# How restrictive a licence is; one of a longer name counts as the longest name here that it starts with.
RESTRICTIONS = {
    "0bsd": 0.0, "apache": 0.1, "bsd": 0.1, "cc0": 0.0, "isc": 0.1, "mit": 0.1, "unlicense": 0.0, "zlib": 0.1,
    "cc-by": 0.2, "cc-by-sa": 0.6, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5, "gpl": 0.7, "agpl": 0.8, "reserved": 1.0,
}
UNKNOWN = 0.5

FINDINGS = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, "
    "expressions array<struct<word: bigint, expression: string, restriction: double>>, labels array<string>, restriction double"
)

_JOINS = {"or": (1, min), "and": (2, max), "with": (3, lambda licence, exception: min(licence, UNKNOWN))}
_TOKEN = re.compile(r"[ \t]*([()]|[0-9A-Za-z][0-9A-Za-z.+:-]*)")


def restriction_of(name: str) -> float:
    while name and name not in RESTRICTIONS:
        name = name.rpartition("-")[0]
    return RESTRICTIONS.get(name, UNKNOWN)


def read_expression(text: str, at: int = 0) -> list[str]:
    """The tokens of the licence expression that starts at ``at``; it ends where the next token doesn't fit."""
    tokens, depth = [], 0
    while found := _TOKEN.match(text, at):
        token, at = found[1].lower().rstrip("."), found.end()
        wants_name = not tokens or tokens[-1] in _JOINS or tokens[-1] == "("
        if token == ")" and not depth or wants_name == (token in _JOINS or token == ")"):
            break
        depth += (token == "(") - (token == ")")
        tokens.append(token)
    while tokens and (tokens[-1] in _JOINS or tokens[-1] == "("):
        tokens.pop()
    return tokens


def evaluate(tokens: list[str]) -> float:
    """The restriction of a licence expression; brackets left open close at its end."""
    values, waiting = [], []

    def join_down_to(strength: int) -> None:
        while waiting and waiting[-1] != "(" and _JOINS[waiting[-1]][0] >= strength:
            second, first = values.pop(), values.pop()
            values.append(_JOINS[waiting.pop()][1](first, second))

    for token in tokens:
        if token in _JOINS:
            join_down_to(_JOINS[token][0])
            waiting.append(token)
        elif token == "(":
            waiting.append(token)
        elif token == ")":
            join_down_to(0)
            waiting.pop()
        else:
            values.append(restriction_of(token))
    while waiting:
        join_down_to(0)
        if waiting:
            waiting.pop()
    return values[0]


def _names(tokens: list[str]) -> list[str]:
    """The licences of an expression, without exceptions."""
    return [t for before, t in zip(["", *tokens], tokens) if t not in _JOINS and t not in "()" and before != "with"]


def _to_words() -> bytes:
    """For ``bytes.translate``: lower-cases A-Z and turns ASCII that is no letter or digit into spaces."""
    return bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """Finds phrases, with their label, and tags, with None, between spaces; a byte of the text is a character."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, **dict.fromkeys(TAGS)}.items():
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan(text: bytes, automaton: ahocorasick.Automaton, to_words: bytes) -> dict:
    spaced = text.translate(to_words)
    words = spaced.split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found, word, at = [], 0, 0
    for end, (phrase, label) in automaton.iter(line):
        word, at = word + line.count(" ", at, end), end
        found.append((word - phrase.count(" ") - 1, word, phrase, label))
    found.sort(key=lambda x: (x[0], -x[1]))
    notices, expressions, names, worst, covered = [], [], set(), 0.0, 0
    ends = [m.end() for m in re.finditer(rb"[^ ]+", spaced)] if any(x[3] is None for x in found) else []
    for first, end, phrase, label in found:
        if label is None:
            value = re.compile(rb"[ \t:=\"']*").match(text, ends[end - 1]).end()
            line_end = text.find(b"\n", value)
            tokens = read_expression(text[value : line_end if line_end >= 0 else None].decode("utf-8", "replace"))
            if tokens:
                expressions.append({"word": first, "expression": " ".join(tokens), "restriction": evaluate(tokens)})
                names.update(_names(tokens))
            continue
        notices.append({"word": first, "phrase": phrase, "label": label})
        names.add(label)
        if end > covered:
            worst, covered = max(worst, restriction_of(label)), end
    return {
        "n_words": len(words), "notices": notices, "expressions": expressions, "labels": sorted(names),
        "restriction": max([worst, *(x["restriction"] for x in expressions)]),
    }


def license_findings(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Notices, licence expressions, labels and restriction of each text, as a struct.

    ``phrases`` maps lower-case words, joined by single spaces, to a label.
    ``word`` is where a finding starts, counted from 0.
    """

    @F.arrow_udf(FINDINGS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, to_words = _automaton(phrases), _to_words()
        place = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])
        expression = pa.struct([("word", pa.int64()), ("expression", pa.string()), ("restriction", pa.float64())])
        kind = pa.struct([
            ("n_words", pa.int64()), ("notices", pa.list_(place)), ("expressions", pa.list_(expression)),
            ("labels", pa.list_(pa.string())), ("restriction", pa.float64()),
        ])
        for batch in batches:
            yield pa.array((_scan(x.as_py(), automaton, to_words) for x in batch), kind)

    return scan(F.coalesce(text, F.lit("")).cast("binary"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document: places of the base phrases, labels and restriction."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = documents.select("doc_id", license_findings(F.col("text")).alias("found"))
    base = F.filter("found.notices", lambda x: x["phrase"].isin(*BASE_PHRASES))
    at = F.transform("base", lambda x: x["word"])
    return found.withColumn("base", base).select(
        "doc_id",
        "found.n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda x: x["label"]))), ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        F.col("found.restriction").alias("score"),
        F.col("found.expressions").alias("expressions"),
    )
