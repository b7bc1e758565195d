"""Streaming jobs over the stored tables read as file streams.

Each job starts a Structured Streaming query with a checkpoint under its
folder, runs it to the end of the available input (``availableNow``; in
production the same query runs with a five-minute processing-time trigger),
and returns the job's current output as a DataFrame. Calling a job again
with the same folder restarts from the checkpoint: input already processed
is not processed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradejot.operators import positions as ps
from tradejot.session import run_folder
from tradejot.sources import landed as ld
from tradejot.sources.tables import read_table
from tradejot.streaming.common import run_until_caught_up, stream_table
from tradejot.streaming.emit_on_change import LOG as VERSION_LOG
from tradejot.streaming.emit_on_change import emit_on_change, emitted_versions
from tradejot.streaming.ingest import executions_ingester, read_batches, unique_pages
from tradejot.streaming.journal import JournalStream
from tradejot.streaming.positions import current_snapshot_table, snapshot_merger
from tradejot.streaming.spot_orders import FILL_VERSIONS, ORDER_LOG, current_orders, fill_versions, fills_by_order, rolled_up

FIVE_MINUTES = "5 minutes"


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, spark: SparkSession, continuous: bool = False) -> StreamingQuery:
    """Start a query that keeps its state on the executors' disks instead of in their memory."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return (writer.trigger(processingTime=FIVE_MINUTES) if continuous else writer.trigger(availableNow=True)).start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def stream_emit_on_change(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emitted trade versions of every key, from trade_state read as a stream."""
    base = folder or run_folder(spark, "emit-on-change")
    versions = stream_table(spark, root, "trade_state", max_files_per_trigger)
    q = _start(
        emit_on_change(versions)
        .writeStream.format("parquet")
        .option("path", f"{base}/versions")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append"),
        spark,
    )
    run_until_caught_up(q)
    return emitted_versions(spark.read.schema(VERSION_LOG).parquet(f"{base}/versions"))


def stream_open_positions(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open positions of every account's newest positions poll, kept current by a stream."""
    base = folder or run_folder(spark, "open-positions")
    table = current_snapshot_table(spark, f"{base}/current")
    rows = stream_table(spark, root, "position_snapshots", max_files_per_trigger)
    q = _start(
        rows.writeStream.foreachBatch(snapshot_merger(table)).option(
            "checkpointLocation", f"{base}/checkpoint"
        ),
        spark,
    )
    run_until_caught_up(q)
    return ps.open_positions(table.current())


def stream_spot_orders(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The spot order rollup maintained from spot fills read as a stream."""
    base = folder or run_folder(spark, "spot-orders")
    for query in start_spot_orders(spark, root, base, max_files_per_trigger, continuous=False):
        run_until_caught_up(query)
    return current_orders(spark.read.schema(ORDER_LOG).parquet(f"{base}/orders"))


def start_spot_orders(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None, continuous: bool = True
) -> Iterator[StreamingQuery]:
    """Start the two streams of the rollup; the second reads what the first has passed on."""

    def started(rows: DataFrame, name: str, to_log: Callable[[DataFrame, int], DataFrame]) -> StreamingQuery:
        def append(batch: DataFrame, batch_id: int) -> None:
            to_log(batch, batch_id).write.mode("append").parquet(f"{folder}/{name}")

        writer = rows.writeStream.outputMode("update").foreachBatch(append)
        return _start(writer.option("checkpointLocation", f"{folder}/checkpoint-{name}"), spark, continuous)

    spark.createDataFrame([], FILL_VERSIONS).write.mode("append").parquet(f"{folder}/fills")
    fills = stream_table(spark, root, "spot_fills", max_files_per_trigger)
    yield started(fill_versions(fills), "fills", lambda batch, _: batch)
    versions = spark.readStream.schema(FILL_VERSIONS).parquet(f"{folder}/fills")
    yield started(fills_by_order(versions), "orders", rolled_up)


FILLS_COLUMNS = [
    "response_id", "rec_pos", "account_id", "contract_type", "symbol", "side", "exec_type",
    "exec_price", "exec_qty", "closed_size", "fill_time",
]


def stream_executions_ingest(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed fills table fed by landed execution pages, each page once."""
    base = folder or run_folder(spark, "executions-ingest")
    pages = unique_pages(stream_table(spark, root, "landed_responses", max_files_per_trigger), ["executions"])
    q = _start(
        pages.writeStream.foreachBatch(executions_ingester(f"{base}/fills", f"{base}/quarantine")).option(
            "checkpointLocation", f"{base}/checkpoint"
        ),
        spark,
    )
    run_until_caught_up(q)
    empty = ld.scan_executions(read_table(spark, root, "landed_responses").limit(0))
    schema = T.StructType(list(empty.schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        fills = read_batches(spark, f"{base}/fills", schema)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        fills = empty
    return fills.select(*FILLS_COLUMNS)


def start_journal(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None, continuous: bool = True
) -> StreamingQuery:
    """Start the journal stream: every five minutes until it is stopped, or once over what has landed."""
    job = JournalStream(spark, folder, read_table(spark, root, "trade_state"))
    pages = unique_pages(stream_table(spark, root, "landed_responses", max_files_per_trigger))
    writer = pages.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{folder}/checkpoint")
    return _start(writer, spark, continuous)


def stream_journal(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The journal kept current from landed polls of all four feeds; each entry and exit once."""
    base = folder or run_folder(spark, "journal-stream")
    run_until_caught_up(start_journal(spark, root, base, max_files_per_trigger, continuous=False))
    return JournalStream(spark, base, read_table(spark, root, "trade_state")).journal()
