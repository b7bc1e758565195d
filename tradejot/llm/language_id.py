"""Recognise the language of texts with a small byte convolutional network.

The network sees windows of bytes: an embedding of each byte, filters several
bytes wide, the greatest answer of each filter, and a softmax over languages.
It is trained with numpy on a bounded sample of labelled texts and then applied
to every window of every text, in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.operators.ranking import top_n_per_key

_WINDOW = 128
_WIDTHS = (2, 3, 4)
_BATCH = 256


class ByteNetwork:
    """``embed`` 256 bytes, ``filters`` over the widest window, ``out`` to the classes."""

    def __init__(self, classes: list[str], seed: int = 0, size: int = 8, filters: int = 16):
        random = np.random.default_rng(seed)
        self.classes, wide, count = classes, max(_WIDTHS), filters * len(_WIDTHS)
        # A narrow filter is a wide one whose last bytes do not count.
        self.mask = np.repeat([[w > i for w in _WIDTHS] for i in range(wide)], filters, axis=1).repeat(size, axis=0)
        self.weights = {
            "embed": random.normal(0, 0.5, (256, size)),
            "filters": random.normal(0, 0.3, (wide * size, count)) * self.mask,
            "bias": np.zeros(count),
            "out": random.normal(0, 0.1, (count, len(classes))),
            "out_bias": np.zeros(len(classes)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of each window, embedded, and each filter's answers to them."""
        size, wide = self.weights["embed"].shape[1], max(_WIDTHS)
        embedded = self.weights["embed"][windows].reshape(len(windows), -1)
        grams = np.lib.stride_tricks.sliding_window_view(embedded, wide * size, axis=1)[:, ::size]
        return grams, grams.reshape(-1, wide * size) @ self.weights["filters"]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        grams, answers = self._pool(windows)
        best = answers.reshape(len(windows), grams.shape[1], -1).max(1)
        return self._softmax(np.maximum(best + self.weights["bias"], 0))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        grams, answers = self._pool(windows)
        answers = answers.reshape(len(windows), grams.shape[1], -1)
        at = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0] + self.weights["bias"], 0)
        wrong = self._softmax(pooled)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        back = (wrong @ self.weights["out"].T) * (pooled > 0)
        chosen = grams[np.arange(len(windows))[:, None], at]  # the n-gram that each filter liked best
        size, wide = self.weights["embed"].shape[1], max(_WIDTHS)
        to_bytes = (back[:, :, None] * self.weights["filters"].T).reshape(-1, size)
        embed = np.zeros_like(self.weights["embed"])
        np.add.at(embed, windows[np.arange(len(windows))[:, None, None], at[:, :, None] + np.arange(wide)].ravel(), to_bytes)
        return {
            "embed": embed,
            "filters": np.einsum("nf,nfk->kf", back, chosen) * self.mask,
            "bias": back.sum(0),
            "out": pooled.T @ wrong,
            "out_bias": wrong.sum(0),
        }

    def train(self, windows: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches of 64 windows."""
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(passes):
            order = random.permutation(len(labels))
            for i in range(0, len(order), 64):
                own, step = order[i : i + 64], step + 1
                for k, g in self._gradients(windows[own], labels[own]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (
                        rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    ).astype(np.float32)


def byte_windows(text: bytes) -> np.ndarray:
    """Cut a whole text into windows of equal length; the last is filled with spaces."""
    step = _WINDOW - max(_WIDTHS) + 1  # so that no n-gram is lost between windows
    count = max(1, -(-(len(text) - _WINDOW + step) // step))
    filled = np.full((count - 1) * step + _WINDOW, 32, np.uint8)
    filled[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(filled, _WINDOW)[::step]


def train_network(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500, seed: int = 0
) -> ByteNetwork:
    """Train on one window from each of at most ``per_language`` labelled texts of a language.

    Texts without a label or a letter are left out. The sample is drawn by a
    hash of the text, so it is the same at every run.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), text_col), F.greatest(F.length(text_col) - _WINDOW, F.lit(1)))
    sample = top_n_per_key(
        docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
            F.col(lang_col).alias("lang"),
            F.substring(text_col, place.cast("int") + 1, F.lit(_WINDOW)).alias("part"),
            F.xxhash64(text_col).alias("draw"),
        ),
        ["lang"],
        [F.col("draw"), F.col("part")],
        per_language,
        "_rank",
    ).collect()
    sample.sort(key=lambda r: (r.lang, r.draw, r.part))
    classes = sorted({r.lang for r in sample})
    network = ByteNetwork(classes, seed)
    if sample:
        windows = np.stack([byte_windows(r.part.encode()[:_WINDOW])[0] for r in sample])
        network.train(windows, np.array([classes.index(r.lang) for r in sample]), seed=seed)
    return network


def identify_language(text: Column, network: ByteNetwork) -> Column:
    """A struct (lang, score) for each text: the language its windows point to on average.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the network was trained on nothing.
    """

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            sums = np.zeros((len(texts), len(network.classes)))
            held, owner, waiting = [], [], 0

            def score() -> None:
                windows, own = np.concatenate(held), np.concatenate(owner)
                for i in range(0, len(windows), _BATCH):
                    np.add.at(sums, own[i : i + _BATCH], network.probabilities(windows[i : i + _BATCH]))

            for i, value in enumerate(texts):
                held.append(byte_windows((value or "").encode()))
                owner.append(np.full(len(held[-1]), i))
                waiting += len(held[-1])
                if waiting >= 16 * _BATCH or i == len(texts) - 1:
                    score()
                    held, owner, waiting = [], [], 0
            best = sums.argmax(1)
            yield pd.DataFrame(
                {"lang": np.array(network.classes, object)[best], "score": sums.max(1) / np.maximum(sums.sum(1), 1e-9)}
            )

    # Marked so that a filter on the answer doesn't make Spark run the network twice.
    predict = predict.asNondeterministic()
    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not network.classes:
        return nothing
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a third by id hash never trains the network."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_language(F.col("text"), train_network(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
