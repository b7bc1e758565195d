"""Exits of logged entries, and how the setups behind the entries pay.

An entry is ended by the first closed-PnL record of its account, asset and side
at or after its time. Entries and exits go down one time axis, newest first, and
the exit met last is the one that follows. The axis is cut into ranges, so that
an account with very many entries is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.functions.times import parse_iso_instant
from tradejot.operators.pages import decoded_journal
from tradejot.operators.pnl import closed_trade_journal
from tradejot.operators.ranking import running


def first_at_or_after(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event: Sequence[str], tie: str
) -> DataFrame:
    """``rows`` with ``event``: the columns ``event`` of the earliest event with equal keys at or after ``time``.

    Among events of one time that with the least ``tie`` counts. Rows that no
    event follows are left out; null keys equal nothing.
    """
    known = " and ".join(f"{k} is not null" for k in [*keys, time])
    found = F.struct(time, tie, *(c for c in event if c != tie))
    both = rows.filter(known).withColumn("_asks", F.lit(1)).unionByName(
        events.filter(known).select(*keys, time, found.alias("_event"), F.lit(0).alias("_asks")), allowMissingColumns=True
    )
    order = [F.col(time).desc(), F.col("_asks").asc()]
    met = running(both, keys, order, {"event": ("min", F.col("_event"))})
    return met.filter("_asks = 1 and event is not null").drop("_asks", "_event")


def exits_of(decoded: DataFrame, records: DataFrame) -> DataFrame:
    """The exit that followed each decoded journal page with an asset, a side and a readable entry date."""
    entries = decoded.filter("asset is not null and side in ('Long', 'Short')").select(
        "page_id", "account_id", "asset", "side", "entry_date", parse_iso_instant(F.col("entry_date")).alias("at")
    )
    exits = closed_trade_journal(records).withColumn("at", parse_iso_instant(F.col("exit_date")))
    columns = ["pnl_id", "exit_price", "exit_date", "pnl"]
    found = first_at_or_after(entries, exits, ["account_id", "asset", "side"], "at", columns, "pnl_id")
    return found.select("page_id", "account_id", "asset", "side", "entry_date", *(f"event.{c}" for c in columns))


def journal_exits(pages: DataFrame, records: DataFrame) -> DataFrame:
    return exits_of(decoded_journal(pages), records)


def setup_performance(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Entries, exits, wins, losses, win rate and mean R multiple by account and tag.

    A page counts once under each of its tags. An exit without a result, or of
    exactly 0, is neither a win nor a loss.
    """
    decoded = decoded_journal(pages)
    results = exits_of(decoded, records).select("page_id", F.coalesce("pnl", F.lit(0.0)).alias("result"))
    tagged = decoded.select("page_id", "account_id", "r_multiple", F.explode(F.array_distinct("tags")).alias("tag"))
    setups = tagged.filter("tag is not null").join(results, "page_id", "left").groupBy("account_id", "tag").agg(
        F.count("*").alias("entries"),
        F.count("result").alias("exits"),
        F.count_if(F.col("result") > 0).alias("wins"),
        F.count_if(F.col("result") < 0).alias("losses"),
        F.avg("r_multiple").alias("mean_r"),
    )
    rate = F.try_divide(F.col("wins").cast("double"), F.col("wins") + F.col("losses"))
    return setups.select("account_id", "tag", "entries", "exits", "wins", "losses", rate.alias("win_rate"), "mean_r")
