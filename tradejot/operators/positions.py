"""Position snapshots: the latest positions response and what is open in it.

A positions poll returns every entry of an account and contract type; the
latest snapshot is the set of rows with the greatest ``poll_ts`` for that
(account_id, contract_type). ``position_value`` arrives as text ('0', '0.00',
'0E-8', '-0.5', '', padded, exponent notation); an entry is open when the
trimmed text parses as a number above 0. Numbers are compared as numbers, so
'0.00' is not open.

The latest snapshot is found with a small aggregate (one row per account and
contract type) joined back on (account_id, contract_type, poll_ts), which
keeps the big side's shuffle spread over poll times instead of piling a
whale account into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradejot.functions.numbers import parse_number
from tradejot.operators.ranking import latest_per_key

SNAPSHOT_KEY = ["account_id", "contract_type"]
ENTRY_KEY = ["account_id", "contract_type", "poll_ts", "entry_pos"]


SNAPSHOT_COLUMNS = ["account_id", "contract_type", "poll_ts", "entry_pos", "symbol", "side", "position_value"]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of each (account_id, contract_type)'s newest poll, copies once, parsed.

    Rows equal in (account_id, contract_type, entry_pos, poll_ts) are copies,
    so a ``distinct`` over the needed columns removes them with a hash
    aggregate (and reads only those columns).
    """
    newest = snapshots.groupBy(*SNAPSHOT_KEY).agg(F.max("poll_ts").alias("poll_ts"))
    rows = snapshots.select(*SNAPSHOT_COLUMNS).join(newest, [*SNAPSHOT_KEY, "poll_ts"], "left_semi")
    return (
        rows.distinct()
        .withColumn("position_value_raw", F.col("position_value"))
        .withColumn("position_value", parse_number(F.col("position_value_raw")))
        .withColumn("is_open", F.coalesce(F.col("position_value") > 0, F.lit(False)))
    )


def latest_position_snapshot(snapshots: DataFrame) -> DataFrame:
    return latest_snapshot(snapshots).select(
        "account_id", "contract_type", "poll_ts", "entry_pos", "symbol", "side",
        "position_value", "is_open",
    )


def open_entries(snapshots: DataFrame, symbol: str | None = None) -> DataFrame:
    """Open entries of the latest snapshot, optionally of one symbol."""
    rows = latest_snapshot(snapshots).filter("is_open")
    if symbol is not None:
        rows = rows.filter(F.col("symbol") == symbol)
    return rows


def open_positions(snapshots: DataFrame, symbol: str | None = None) -> DataFrame:
    return open_entries(snapshots, symbol).select(
        "account_id", "contract_type", "poll_ts", "entry_pos", "symbol", "side", "position_value"
    )


def open_instruments(snapshots: DataFrame) -> DataFrame:
    """Distinct (account_id, contract_type, symbol) with at least one open entry."""
    return open_entries(snapshots).select("account_id", "contract_type", "symbol").distinct()


def position_per_symbol(snapshots: DataFrame) -> DataFrame:
    """The open entry that comes last in the response, per symbol."""
    rows = open_entries(snapshots)
    top = latest_per_key(rows, ["account_id", "contract_type", "symbol"], [F.col("entry_pos").desc()])
    return top.select(
        "account_id", "contract_type", "symbol", "side", "entry_pos", "poll_ts", "position_value"
    )


def open_symbols(snapshots: DataFrame) -> DataFrame:
    """Sorted distinct open symbols per (account_id, contract_type)."""
    return open_entries(snapshots).groupBy(*SNAPSHOT_KEY).agg(
        F.sort_array(F.collect_set("symbol")).alias("symbols")
    )


def open_exposure(snapshots: DataFrame) -> DataFrame:
    return open_entries(snapshots).groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("open_entries"),
        F.sum(F.col("position_value")).alias("exposure"),
    )


def coerce_numeric(snapshots: DataFrame) -> DataFrame:
    """Text number columns parsed as DOUBLE, the raw value text kept."""
    return snapshots.select(*ENTRY_KEY, "position_value", "entry_price", "leverage").distinct().select(
        "account_id",
        "contract_type",
        "poll_ts",
        "entry_pos",
        parse_number(F.col("position_value")).alias("position_value"),
        parse_number(F.col("entry_price")).alias("entry_price"),
        parse_number(F.col("leverage")).alias("leverage"),
        F.col("position_value").alias("position_value_raw"),
    )


def position_changes(snapshots: DataFrame) -> DataFrame:
    """'opened' / 'closed' events per instrument from consecutive polls that list it.

    One row per (instrument, poll) comes out of a partial aggregation; the
    window then runs over polls, whose number per instrument grows with time,
    not with accounts or fills.
    """
    key = ["account_id", "contract_type", "symbol"]
    # Copies cannot change a maximum, so no de-duplication is needed first.
    per_poll = (
        snapshots.withColumn("_open", F.coalesce(parse_number(F.col("position_value")) > 0, F.lit(False)))
        .groupBy(*key, "poll_ts")
        .agg(F.max("_open").alias("_open"))
    )
    prev = F.lag("_open").over(Window.partitionBy(*key).orderBy("poll_ts"))
    return (
        per_poll.withColumn("_prev", prev)
        .withColumn(
            "event",
            F.when(F.col("_open") & ~F.coalesce(F.col("_prev"), F.lit(False)), "opened").when(
                ~F.col("_open") & F.coalesce(F.col("_prev"), F.lit(False)), "closed"
            ),
        )
        .filter(F.col("event").isNotNull())
        .select(*key, "poll_ts", "event")
    )
