"""Judge the quality of documents by co-training two views.

One classifier sees the text, the other only the metadata. Over some rounds
each scores all unlabelled documents, and the ones it is sure of teach the
other. Only the rows that a fit takes are bounded: a sample of distinct texts,
drawn anew each round. The calibrated answers are then combined and every
document is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradejot.llm.tables import stored
from tradejot.llm.text_hash import word_hashes

_BUCKETS = 256
_VIEWS = ["_text_view", "_metadata_view"]


def text_features(text: bytes) -> np.ndarray:
    """Shares of byte kinds, how words repeat, and hashed shares of byte pairs, of the whole text."""
    data = np.frombuffer(text, np.uint8)
    size = max(len(data), 1)
    kinds = np.bincount(data, minlength=256)
    words = word_hashes(data)
    own = [
        kinds[65:91].sum() / size,
        kinds[97:123].sum() / size,
        kinds[48:58].sum() / size,
        (kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / size,
        kinds[10] / size,
        len(np.unique(words)) / max(len(words), 1),
        np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0,
        min(size / max(len(words), 1), 50) / 10,
        np.log1p(len(words)) / 10,
    ]
    pairs = np.bincount((data[:-1].astype(np.int64) * 31 + data[1:]) % _BUCKETS, minlength=_BUCKETS)
    return np.concatenate((own, np.sqrt(pairs / size)))


def metadata_features(values: tuple) -> np.ndarray:
    """Hashed names and values; numbers count by their magnitude."""
    found = np.zeros(_BUCKETS)
    for i, value in enumerate(values):
        if isinstance(value, (int, float, np.number)) and value == value:
            value = int(np.log2(abs(value) + 1))
        found[crc32(f"{i}={value}".encode()) % _BUCKETS] += 1
    return found


class Logistic:
    """Logistic regression with a ridge penalty, fitted by Newton's method."""

    def __init__(self, penalty: float):
        self.penalty = penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x = self._design(x)
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], self.penalty)
        ridge[-1] = 1e-6
        for _ in range(15):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (y - p) - ridge * self.weights
            self.weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), slope)
        return self

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack(((x - self.mean) / self.scale, np.ones(len(x))))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._design(x) @ self.weights, -30, 30)


class CoTrained:
    """The models of the two views, and how their answers combine on documents that taught neither."""

    def __init__(self, models: list[Logistic], views: list[np.ndarray], label: np.ndarray):
        self.models = models
        self.calibrated = [Logistic(1.0).fit(m.logit(x)[:, None], label) for m, x in zip(models, views, strict=True)]
        self.combined = Logistic(1.0).fit(self._answers(views), label)

    def _answers(self, views: list[np.ndarray]) -> np.ndarray:
        raw = (m.logit(x)[:, None] for m, x in zip(self.models, views, strict=True))
        return np.column_stack([c.logit(x) for c, x in zip(self.calibrated, raw, strict=True)])

    def probability(self, views: list[np.ndarray]) -> np.ndarray:
        """Columns: by text, by metadata, combined."""
        answers = self._answers(views)
        return 1 / (1 + np.exp(-np.column_stack((answers, self.combined.logit(answers)))))


def _described(docs: DataFrame, metadata: list[str], text_col: str) -> DataFrame:
    """Add the features of both views as bytes; a null text counts as empty."""

    @F.pandas_udf(f"{_VIEWS[0]} binary, {_VIEWS[1]} binary")
    def describe(parts: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for text, values in parts:
            values = values.astype(object).where(values.notna(), None).itertuples(index=False, name=None)
            found = [text_features((x or "").encode()) for x in text], map(metadata_features, values)
            yield pd.DataFrame({name: [x.astype(np.float32).tobytes() for x in own] for name, own in zip(_VIEWS, found, strict=True)})

    described = docs.withColumn("_views", describe(text_col, F.struct(*metadata)))
    return described.withColumns({name: F.col("_views")[name] for name in _VIEWS}).drop("_views")


def _matrix(view: Iterable[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float32) for x in view]).astype(np.float64)


def _drawn(rows: DataFrame, most: int, seed: int, columns: list[str]) -> list[Row]:
    """``_draw``, ``_label`` and ``columns`` of at most so many distinct texts, drawn by a hash of ``_draw``."""
    part = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_draw"), 48)
    upto, found = -1, 0
    for upto, count in sorted(rows.select("_draw").distinct().groupBy(part).count().collect()):
        found += count
        if found >= most:
            break
    texts = rows.filter(part <= upto).groupBy("_draw", part.alias("_part")).agg(F.min(F.struct("_label", *columns)).alias("_row"))
    return texts.select("_part", "_draw", "_row.*").orderBy("_part", "_draw").limit(most).collect()


def _learn(docs: DataFrame, labelled: int, taught: int, rounds: int = 3, sure: float = 0.97) -> CoTrained | None:
    """Co-train on stored rows of ``_draw`` (a hash of the text), ``_label`` and both views."""
    docs = docs.filter("_draw is not null")
    known = _drawn(docs.filter("_label in (0, 1)"), labelled, 0, _VIEWS)
    label, held = np.array([r["_label"] for r in known]), np.arange(len(known)) % 4 == 0
    if min(len(set(label[held].tolist())), len(set(label[~held].tolist()))) < 2:
        return None
    views, texts = [_matrix(r[name] for r in known) for name in _VIEWS], np.array([r["_draw"] for r in known])

    def taught_by(teacher: Logistic, view: str) -> Column:
        """The label that the teacher is sure of, else -1. Texts of the labelled sample are left alone."""

        @F.pandas_udf("int")
        def answer(draw: pd.Series, own: pd.Series) -> pd.Series:
            logit = teacher.logit(_matrix(own))
            clear = (np.abs(logit) >= np.log(sure / (1 - sure))) & ~np.isin(draw, texts)
            return pd.Series(np.where(clear, logit > 0, -1))

        return answer("_draw", view)

    free = docs.filter("_label is null").drop("_label")
    models = [Logistic(10.0).fit(x[~held], label[~held]) for x in views]
    for step in range(rounds):
        before, models = models, []
        for own, name in enumerate(_VIEWS):
            lessons = free.withColumn("_label", taught_by(before[1 - own], _VIEWS[1 - own])).filter("_label >= 0")
            rows = _drawn(lessons, taught, step + 1, [name])
            x = np.concatenate([views[own][~held], *([_matrix(r[name] for r in rows)] if rows else [])])
            models.append(Logistic(10.0).fit(x, np.append(label[~held], [r["_label"] for r in rows])))
    return CoTrained(models, [x[held] for x in views], label[held])


def _draw(text_col: str) -> Column:
    return F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).alias("_draw")


def co_train(
    docs: DataFrame, label: Column, metadata: list[str], text_col: str = "text", labelled: int = 3000, taught: int = 3000
) -> CoTrained | None:
    """Train on labelled documents (0 or 1) and on all that have no label (null).

    A fit takes at most ``labelled`` labelled texts and ``taught`` of those that
    the other view is sure of. Returns None unless both labels are among the
    labelled ones, often enough to calibrate (8 labelled texts).
    """
    docs = _described(docs.withColumn("_label", label.cast("int")), metadata, text_col)
    return _learn(stored(docs.select(_draw(text_col), "_label", *_VIEWS), "quality-views"), labelled, taught)


def _scored(described: DataFrame, model: CoTrained) -> DataFrame:
    names = ["by_text", "by_metadata", "quality"]

    @F.pandas_udf("by_text double, by_metadata double, quality double")
    def score(text: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.probability([_matrix(text), _matrix(metadata)]), columns=names)

    scored = described.withColumn("_scored", score(*_VIEWS)).withColumns({n: F.col("_scored")[n] for n in names})
    return scored.withColumn("keep", F.col("quality") >= 0.5).drop("_scored", *_VIEWS)


def score_quality(docs: DataFrame, model: CoTrained, metadata: list[str], text_col: str = "text") -> DataFrame:
    """Add ``by_text``, ``by_metadata``, ``quality`` (probabilities) and ``keep`` to every document.

    A null text counts as empty. Existing columns of these names are replaced.
    """
    return _scored(_described(docs, metadata, text_col), model)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document, learning from ``labels``.

    Unless these hold texts of both qualities, nothing can be learnt: scores are null and all documents stay.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").cast("int").alias("_label"))
    described = _described(docs, ["lang", "source", "n_chars"], "text").select("doc_id", _draw("text"), *_VIEWS)
    described = stored(described.join(labels, F.col("doc_id") == F.col("_id"), "left").drop("_id"), "quality-views")
    model = _learn(described, labelled=3000, taught=3000)
    if model is None:
        unknown = F.lit(None).cast("double")
        return described.select("doc_id", *(unknown.alias(c) for c in ("by_text", "by_metadata", "quality")), F.lit(True).alias("keep"))
    return _scored(described, model).select("doc_id", "by_text", "by_metadata", "quality", "keep")
