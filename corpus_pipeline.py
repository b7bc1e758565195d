"""Prepare a text corpus for training: five stages over the table ``documents``.

Each stage takes what the one before it kept; ``run`` writes every stage as
Parquet to the session's shared checkpoint folder and reads it back.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.llm.byte_bpe import encode_and_decode, multilingual_ranks
from tradejot.llm.jaccard_join import similar_groups
from tradejot.llm.language_id import identify_language, train_network
from tradejot.llm.source_mix import mix_sources, repeating_weights
from tradejot.llm.suffix_dedup import remove_repeats
from tradejot.llm.tables import stored


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _in_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand at a time, not ten thousand as Spark does by default.

    Both sides keep buffers as large as the largest batch they ever saw.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without a recognisable language, and name the language of the rest."""
    _in_small_batches(spark)
    found = identify_language(F.col("text"), train_network(docs))
    named = docs.withColumn("_found", found).filter("_found.lang <> 'und'")
    return named.withColumn("lang", F.col("_found.lang")).select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row, of the smallest id, of each group of near duplicates.

    Rows are told apart by their place in the files that ``docs`` is read from,
    since ids may be null or repeated.
    """
    _in_small_batches(spark)
    rows = docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    groups = similar_groups(rows, words=5, percent=80, id_col="_row").withColumnRenamed("id", "_row")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(smallest.alias("_kept"))
    return rows.join(kept.select("_kept._row").hint("shuffle_hash"), "_row", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut strings of 200 bytes that the corpus repeats; drop texts of which nothing is left."""
    _in_small_batches(spark)

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array((x.as_py().decode("utf-8", "ignore") for x in kept), pa.string())

    text = F.when(F.size("spans") > 0, whole_characters("kept")).otherwise(F.col("text"))
    cut = remove_repeats(docs).withColumn("text", text)
    return cut.filter(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their weights; a document taken twice is there twice."""
    taken = mix_sources(docs, repeating_weights(docs)).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts as token ids; ``exact`` tells that they decode to the same bytes."""
    _in_small_batches(spark)
    tokens = encode_and_decode(docs, multilingual_ranks())
    return tokens.withColumn("exact", F.col("decoded") == F.col("text").cast("binary")).drop("decoded", "text")


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_similar),
    ("suffix-array dedup", without_repeats),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
