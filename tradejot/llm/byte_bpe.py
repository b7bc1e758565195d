"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

In the BPE encoding of a byte string, the encoding of every prefix ends with
one particular token, and the tokens before it are the encoding of the prefix
that is left. So one token per prefix, ``last[i]``, holds the encodings of all
prefixes at once. ``last[i]`` is the only token that ends at ``i`` and is
compatible with the last token of the prefix before it: BPE leaves the two side
by side. Appending bytes extends the list, and after an edit only the entries
near it change.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.llm.text_hash import small_batches
from tradejot.llm.workers import tidy

#: How the texts are split before encoding; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_INNER_SPACE = re.compile(r"\s \s|\s \Z")
_KEPT = 150_000  # words and pieces that a worker remembers at most, of each
_PAIRS = 500_000  # the same for token pairs; most texts use fewer
_WORD = 64  # longer ones are not remembered


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual rank file of a tokenizer folder, by default ``TOKENIZER_DIR``."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


class PrefixEncoder:
    """Encodes byte strings with the tokens of ``ranks``; lower ranks merge first.

    ``parts`` has the two tokens that BPE merges into each longer token. Ranks
    must rise from parts to wholes, as those of trained vocabularies do.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self._pieces: dict[bytes, bytes] = {}
        self._after: defaultdict[bytes, dict[bytes, bool]] = defaultdict(dict)
        self._pairs = 0
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for token in sorted(ranks, key=ranks.get):
            for i in range(1, len(token)):
                left, right = token[:i], token[i:]
                if self._made(left) and self._made(right) and self._apart(left, right, ranks[token]):
                    self.parts[token] = left, right
                    break

    def _made(self, token: bytes) -> bool:
        """Whether BPE can arrive at this token by merging bytes."""
        return token in self.parts or len(token) == 1 and token in self.ranks

    def _apart(self, left: bytes, right: bytes, before: int) -> bool:
        """Whether BPE forms both of these neighbours before it merges anything across their border.

        Only merges of ranks under ``before`` count. The merges that made the
        two are undone, the latest first: the one of higher rank, and among
        equals the one on the right. At every step a merge across the border
        would have had to come later than the one just undone.
        """
        rank, parts, none = self.ranks.get, self.parts, len(self.ranks)
        while rank(left + right, none) >= before:
            own = rank(left) if left in parts else -1
            other = rank(right) if right in parts else -1
            if own == other == -1:
                return True
            if own > other:
                before, left = own, parts[left][1]
            else:
                before, right = other + 1, parts[right][0]
        return False

    def _compatible(self, left: bytes, right: bytes) -> bool:
        """Whether plain BPE leaves these two tokens side by side; at a start, ``left`` is empty."""
        self._pairs += 1
        if self._pairs > _PAIRS:
            self._after.clear()
            self._pairs = 1
        known = self._made(right) and (not left or self._apart(left, right, len(self.ranks)))
        self._after[left][right] = known
        return known

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Add the last tokens of the prefixes of ``data`` that ``last`` lacks.

        ``last[i]`` belongs to the prefix of ``i`` bytes; start with ``[b""]``.
        """
        ranks, after = self.ranks, self._after
        for end in range(len(last), len(data) + 1):
            start = end
            while start and end - start < self.longest:
                start -= 1
                token = data[start:end]
                if token in ranks:
                    known = after[last[start]].get(token)
                    if known or known is None and self._compatible(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token encodes byte {data[end - 1]}")
        return last

    def edit(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:end]`` by ``new`` and mend the last tokens.

        Entries before the edit stay. After it they are found anew until as many
        in a row as the longest token has bytes are what they were; from there
        on nothing can differ.
        """
        shift = len(new) - (end - start)
        changed = data[:start] + new + data[end:]
        mended, equal = last[: start + 1], 0
        while len(mended) <= len(changed) and equal < self.longest:
            at = len(mended)
            self.extend(changed[:at], mended)
            equal = equal + 1 if at >= start + len(new) and mended[at] == last[at - shift] else 0
        return changed, mended + last[len(mended) - shift :]

    def ids(self, last: list[bytes]) -> list[int]:
        """Walk back from the end: the token ids of the whole string."""
        found, at = [], len(last) - 1
        while at:
            found.append(self.ranks[last[at]])
            at -= len(last[at])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece. A piece that is a token is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        return self.ids(self.extend(data, [b""]))

    def packed(self, data: bytes) -> bytes:
        """The same ids as little-endian unsigned 32-bit integers; short pieces are remembered."""
        found = self._pieces.get(data)
        if found is None:
            found = b"".join([i.to_bytes(4, "little") for i in self.encode(data)])
            if len(self._pieces) >= _KEPT:
                self._pieces.clear()
            if len(data) < _WORD:
                self._pieces[data] = found
        return found


class TextEncoder(dict):
    """Encodes whole texts, and keeps the ids of words seen before.

    A word is what stands between two spaces, with the space before it. No match
    of the split pattern crosses the start of one, except in runs of white space
    that have a space inside; texts with those are split as a whole. The keys of
    this dictionary are words without their space.
    """

    def __init__(self, ranks: dict[bytes, int], split: str):
        super().__init__()
        self.encoder, self.split = PrefixEncoder(ranks), regex.compile(split)

    def _ids(self, text: str) -> bytes:
        packed = self.encoder.packed
        return b"".join([packed(piece.encode()) for piece in self.split.findall(text)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _KEPT:
            self.clear()
        found = self._ids(" " + word)
        if len(word) < _WORD:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if _INNER_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Add ``token_ids``: binary, the ids as little-endian unsigned 32-bit integers.

    A null text has no tokens. The ranks are a vocabulary of fixed size, sent to
    the executors once. An existing column of that name is replaced.
    """
    # A worker keeps the value between tasks, so the encoder put there serves them all.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    @F.pandas_udf("binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        if "encoder" not in own:
            own["encoder"] = TextEncoder(own["ranks"], split)
        for texts in parts:
            yield pd.Series([own["encoder"].encode(text or "") for text in texts], dtype=object)

    return docs.withColumn("token_ids", encode(text_col))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the token ids stand for; null ids give none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: data for data, rank in shared.value.items()}
        for ids in parts:
            yield pd.Series(
                [b"".join(map(token.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in ids], dtype=object
            )

    return docs.withColumn("decoded", decode(ids_col))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as the two functions above do, in one pass.

    So a worker holds one vocabulary for both, and the results of a few hundred texts at a time.
    """
    docs = docs.drop("token_ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("token_ids binary, decoded binary")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "encoder" not in own:
            own["encoder"] = TextEncoder(own["ranks"], split)
            own["tokens"] = {rank: data for data, rank in own["ranks"].items()}
        encode, token = own["encoder"].encode, own["tokens"].__getitem__
        for batch in small_batches(batches):
            ids = [encode(text.as_py() or "") for text in batch[text_col]]
            decoded = [b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids]
            columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(tidy(rows), schema)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and SHA-256 digests of ids and decoded bytes of every document."""
    ranks = multilingual_ranks()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
