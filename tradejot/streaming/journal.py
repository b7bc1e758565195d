"""Keep the journal current from landed polls, emitting each new entry once.

Every micro-batch (one five-minute trigger in production):

1. the new pages (de-duplicated by response id in checkpointed state) are
   validated and scanned into typed logs: positions, executions, spot fills,
   and exits from closed-PnL records that no earlier batch logged; each is
   partitioned by micro-batch id;
2. for the accounts that landed pages in this batch, the batch journal plan
   runs over everything logged so far: latest positions snapshot, current
   version of every fill, latest opening trade / latest BUY order, minus
   what the stored state and earlier journal batches already hold;
3. the new entries and their state records are committed as journal batch
   ``batch_id``. A retried micro-batch overwrites its own batch; a later one
   compares against it, so no entry is emitted twice across restarts.

Landed executions carry no fill id, so a fill is identified by a hash of the
fields that describe it and its number among the equal ones of its poll; a
re-sent fill hashes the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.operators.pnl import closed_trade_journal
from tradejot.plans.journal_batch import journal_table, read_journal_log, run_journal_batch
from tradejot.schemas import PERP_EXECUTIONS, POSITION_SNAPSHOTS, SPOT_FILLS
from tradejot.sources import landed as ld
from tradejot.streaming.ingest import write_batch_partition


EXITS = T.StructType(
    [
        T.StructField("pnl_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exit_price", T.DoubleType()),
        T.StructField("exit_date", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("exchange", T.StringType()),
    ]
)


def _poll_start(poll_ts, page) -> F.Column:
    """Pages of one poll land a second apart; page 1 marks the poll."""
    return F.timestamp_seconds(F.unix_seconds(poll_ts) - (page - 1))


def executions_from_scan(scanned: DataFrame) -> DataFrame:
    """Scanned landed fills in the shape of the stored executions table."""
    fields = [
        "account_id", "contract_type", "order_id", "symbol", "side", "exec_type",
        "fill_time", "cross_seq", "exec_price", "exec_qty",
    ]
    equal = Window.partitionBy(*fields, _poll_start(F.col("poll_ts"), F.col("page"))).orderBy("page", "rec_pos")
    return scanned.withColumn("number", F.row_number().over(equal)).select(
        F.xxhash64(*fields, "number").alias("exec_id"),
        "account_id",
        "contract_type",
        "symbol",
        "side",
        "order_id",
        F.lit(None).cast(T.StringType()).alias("order_link_id"),
        F.lit(None).cast(T.StringType()).alias("order_type"),
        "exec_type",
        "cross_seq",
        "exec_price",
        "exec_qty",
        "exec_value",
        "exec_fee",
        F.lit(None).cast(T.DoubleType()).alias("fee_rate"),
        "closed_size",
        F.when(F.col("contract_type") == "inverse", F.col("fill_time")).alias("exec_time"),
        F.when(F.col("contract_type") == "usdt_perp", F.col("fill_time")).alias("trade_time"),
        _poll_start(F.col("poll_ts"), F.col("page")).alias("poll_ts"),
    )


def positions_from_pages(pages: DataFrame) -> DataFrame:
    """Scanned positions in the shape of the stored snapshots table."""
    scanned = ld.scan_positions(pages)
    return scanned.select(
        "account_id",
        "contract_type",
        "poll_ts",
        "entry_pos",
        "symbol",
        "side",
        F.col("size").cast(T.DecimalType(19, 8)).alias("size"),
        F.col("position_value").cast(T.StringType()).alias("position_value"),
        F.lit(None).cast(T.StringType()).alias("entry_price"),
        F.lit(None).cast(T.StringType()).alias("leverage"),
        F.lit(None).cast(T.DoubleType()).alias("unrealised_pnl"),
        F.lit(None).cast(T.BooleanType()).alias("is_isolated"),
    )


def spot_from_scan(scanned: DataFrame) -> DataFrame:
    return scanned.select(
        "entry_id", "trade_id", "order_id", "account_id", "user_id", "product_id", "side",
        "price", "size", "commission", "sequence_timestamp",
        F.lit(None).cast(T.StringType()).alias("trade_type"),
        "liquidity_indicator", "size_in_quote", "poll_ts",
    )


def pnl_from_scan(scanned: DataFrame) -> DataFrame:
    """Scanned closed-PnL records as the exit journal reads them; one without an id is known by its fields."""

    def field(name: str) -> F.Column:
        return F.try_element_at(F.col("fields"), F.lit(name))

    return scanned.select(
        F.coalesce(ld.text_long(field("id")), F.xxhash64(F.to_json("fields"))).alias("pnl_id"),
        "account_id",
        "symbol",
        field("side").alias("side"),
        ld.text_number(field("avg_exit_price")).alias("avg_exit_price"),
        ld.text_long(field("created_at")).alias("created_at"),
        ld.text_number(field("closed_pnl")).alias("closed_pnl"),
        "poll_ts",
    )


class JournalStream:
    """Folders of one journal stream: typed logs, journal table and quarantine."""

    def __init__(self, spark: SparkSession, root: str, stored_state: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored_state = stored_state

    @property
    def journal_path(self) -> str:
        return f"{self.root}/journal"

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_log(self, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self._log(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], full)
            raise

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(
                executions_from_scan(ld.scan_executions(batch)), self._log("executions"), batch_id
            )
            write_batch_partition(positions_from_pages(batch), self._log("positions"), batch_id)
            write_batch_partition(spot_from_scan(ld.scan_spot_fills(batch)), self._log("spot_fills"), batch_id)
            earlier = self._read_log("exits", EXITS).filter(F.col("batch_id") < batch_id)
            exits = closed_trade_journal(pnl_from_scan(ld.scan_closed_pnl(batch)))
            write_batch_partition(exits.join(earlier, "pnl_id", "left_anti"), self._log("exits"), batch_id)
            bad = ld.failing_pages(batch)
            write_batch_partition(bad, self._log("quarantine"), batch_id)
            accounts = batch.select("account_id").distinct()
            run_ts = batch.agg(F.max("poll_ts")).first()[0] or dt.datetime.now(dt.timezone.utc)
            self._add_entries(accounts, batch_id, run_ts)
        finally:
            batch.unpersist()

    def _add_entries(self, accounts: DataFrame, batch_id: int, run_ts: dt.datetime) -> None:
        def mine(name: str, schema: T.StructType) -> DataFrame:
            # Adaptive execution broadcasts the trigger's account list when its
            # measured size is small and shuffles both sides otherwise.
            return self._read_log(name, schema).drop("batch_id").join(accounts, "account_id", "left_semi")

        run_journal_batch(
            self.spark,
            mine("executions", PERP_EXECUTIONS),
            mine("positions", POSITION_SNAPSHOTS),
            mine("spot_fills", SPOT_FILLS),
            self.stored_state,
            self.journal_path,
            batch_id,
            run_ts,
        )

    def journal(self) -> DataFrame:
        """Entries of opened trades and exits of closed ones, each with its batch."""
        entries = journal_table(read_journal_log(self.spark, self.journal_path))
        return entries.unionByName(self._read_log("exits", EXITS), allowMissingColumns=True)
