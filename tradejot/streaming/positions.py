"""Keep every account's latest positions snapshot current as polls land.

Each micro-batch merges its rows into the current-snapshot table: per
(account_id, contract_type) the rows of the greatest ``poll_ts`` seen so far
win, so a poll that lands late replaces the snapshot only if it is newer.
The current table holds one response per account and contract type, so
rewriting it per batch costs the size of the open book, not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.operators.positions import ENTRY_KEY, SNAPSHOT_KEY
from tradejot.schemas import POSITION_SNAPSHOTS
from tradejot.streaming.common import VersionedTable


def merge_snapshots(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the newest poll per (account_id, contract_type), copies once."""
    both = current.unionByName(rows)
    newest = both.groupBy(*SNAPSHOT_KEY).agg(F.max("poll_ts").alias("poll_ts"))
    return both.join(newest, [*SNAPSHOT_KEY, "poll_ts"], "left_semi").dropDuplicates(ENTRY_KEY)


def snapshot_merger(table: VersionedTable):
    """A ``foreachBatch`` function that merges each micro-batch into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(table.latest_before(batch_id))
        table.commit(merge_snapshots(previous, batch.select(*POSITION_SNAPSHOTS.fieldNames())), batch_id)

    return merge


def current_snapshot_table(spark, root: str) -> VersionedTable:
    return VersionedTable(spark, root, POSITION_SNAPSHOTS)
