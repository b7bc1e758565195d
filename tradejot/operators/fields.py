"""Journal field steps applied to every fill of both venues.

A journal entry is built from a few column steps: the trade time as
``yyyy-MM-dd`` and ``HH:mm:ss`` in UTC with fractions of a second dropped,
date and time joined with ``T``, the price rounded half-up to five places and
the side as ``Long`` or ``Short``. The trade is logged under a state key made
of a venue prefix and the instrument. The journal jobs apply these steps to
one trade per instrument; the jobs here apply each step to every current fill,
so any trade's journal fields can be checked before it reaches the journal.

Both venues are first brought into one shape (``venue_fills``): the current
version of each fill, its venue, id, instrument, side, price and time in epoch
seconds. Each step is then a narrow projection, so the plans stay a scan, the
per-fill de-duplication and one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.numbers import round_half_up
from tradejot.functions.records import derivatives_state_key, side_label, spot_state_key
from tradejot.functions.times import utc_clock_of_epoch, utc_date_of_epoch, utc_iso_of_epoch
from tradejot.operators.fills import supported_fills
from tradejot.operators.spot import typed_spot_fills

DERIVATIVES = "derivatives"
SPOT = "spot"

# The side text each venue uses for a buy; any other value is a short.
LONG_SIDE = {DERIVATIVES: "Buy", SPOT: "BUY"}

FILL_KEY = ["account_id", "venue", "fill_id", "instrument"]


def venue_fills(executions: DataFrame, spot_fills: DataFrame) -> DataFrame:
    """Current fills of both venues: venue, fill id, instrument, side, price, epoch seconds.

    Derivatives fills of contract types the journal cannot handle have no
    time and are left out; spot fills whose text does not parse keep nulls.
    """
    d = supported_fills(executions).select(
        "account_id",
        F.lit(DERIVATIVES).alias("venue"),
        F.col("exec_id").cast(T.StringType()).alias("fill_id"),
        F.col("symbol").alias("instrument"),
        "side",
        F.col("exec_price").alias("price"),
        F.col("fill_time").alias("fill_epoch"),
    )
    s = typed_spot_fills(spot_fills).select(
        "account_id",
        F.lit(SPOT).alias("venue"),
        F.col("entry_id").alias("fill_id"),
        F.col("product_id").alias("instrument"),
        "side",
        "price",
        F.unix_seconds("fill_ts").alias("fill_epoch"),
    )
    return d.unionByName(s)


def format_date_time(fills: DataFrame) -> DataFrame:
    """UTC date (``yyyy-MM-dd``) and time of day (``HH:mm:ss``) of each fill, no fraction."""
    return fills.select(
        *FILL_KEY,
        utc_date_of_epoch(F.col("fill_epoch")).cast(T.StringType()).alias("trade_date"),
        utc_clock_of_epoch(F.col("fill_epoch")).alias("trade_time"),
    )


def entry_date(fills: DataFrame) -> DataFrame:
    """The journal's Entry Date of each fill: date and time joined with ``T``."""
    return fills.select(*FILL_KEY, utc_iso_of_epoch(F.col("fill_epoch")).alias("entry_date"))


def entry_price(fills: DataFrame) -> DataFrame:
    """The journal's Entry Price of each fill: its price rounded half-up to five places."""
    return fills.select(*FILL_KEY, "price", round_half_up(F.col("price"), 5).alias("entry_price"))


def side_labels(fills: DataFrame) -> DataFrame:
    """The journal's Side of each fill: ``Long`` for the venue's buy text, else ``Short``."""
    label = F.when(
        F.col("venue") == DERIVATIVES, side_label(F.col("side"), LONG_SIDE[DERIVATIVES])
    ).otherwise(side_label(F.col("side"), LONG_SIDE[SPOT]))
    return fills.select(*FILL_KEY, "side", label.alias("side_label"))


def state_keys(fills: DataFrame) -> DataFrame:
    """The state key of every instrument each account has traded, once per instrument.

    The distinct is a hash aggregate with a map-side partial step, so each
    task ships at most one row per key it saw.
    """
    key = F.when(F.col("venue") == DERIVATIVES, derivatives_state_key(F.col("instrument"))).otherwise(
        spot_state_key(F.col("instrument"))
    )
    return fills.select("account_id", "venue", "instrument", key.alias("state_key")).distinct()
