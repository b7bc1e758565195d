"""Ingest landed response pages as a stream into typed tables, each page once.

The stream keeps the set of response ids it has seen in checkpointed state
(``dropDuplicates``), so a page landed twice passes once, and a restart
resumes from the checkpoint. Each micro-batch is validated and scanned with
the same batch code as the table jobs; its rows are written under
``batch_id=<micro-batch id>`` with overwrite, so a retried micro-batch
replaces its own output instead of adding to it.

No watermark bounds the de-duplication state: a page may land days late and
must still count, so the state holds every response id (a long per page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.sources import landed as ld


def unique_pages(landed_stream: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    pages = landed_stream if feeds is None else landed_stream.filter(F.col("feed").isin(*feeds))
    return pages.dropDuplicates(["response_id"])


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of that batch."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def executions_ingester(fills_path: str, quarantine_path: str):
    """A ``foreachBatch`` function: typed fills to ``fills_path``, bad pages to quarantine."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(ld.scan_executions(batch), fills_path, batch_id)
            bad = ld.failing_pages(batch)
            write_batch_partition(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return ingest


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
