"""Spot fills and spot orders.

Spot fills arrive with every field as text. A fill's current version is its
row with the greatest ``poll_ts``. Price and size must be plain decimal text
(trimmed), the timestamp ISO-8601 UTC ending in ``Z``; fills that do not
parse, or have no side, are quarantined rather than guessed at.

A spot order is the group (account_id, order_id, product_id, side, UTC date):
an order that crosses midnight becomes two rows. Its price is the unweighted
mean of its fill prices, computed in decimal and rounded half-up to 5 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.numbers import is_plain_decimal, parse_decimal
from tradejot.functions.times import parse_iso_utc, utc_clock_of_ts, utc_date_of_ts
from tradejot.operators.matching import first_in_first_out
from tradejot.operators.ranking import latest_per_key, position_in_order, top_n_per_key
from tradejot.schemas import AMOUNT, PRICE

ORDER_KEY = ["account_id", "order_id", "product_id", "side", "trade_date"]
ORDER_COLUMNS = [*ORDER_KEY, "price", "size", "commission", "first_ts"]


def current_spot_fills(fills: DataFrame) -> DataFrame:
    """One row per entry_id: the version from the newest poll."""
    return latest_per_key(fills, ["entry_id"], [F.col("poll_ts").desc()])


def typed_spot_fills(fills: DataFrame) -> DataFrame:
    """Current fills with parsed columns and the first column that failed (or null)."""
    return parsed_spot_fills(current_spot_fills(fills))


def parsed_spot_fills(fills: DataFrame) -> DataFrame:
    """The same for every row as it landed. A commission may lack or not parse, but must fit its type."""
    t = fills.select(
        "entry_id",
        "account_id",
        "order_id",
        "product_id",
        "side",
        F.col("price").alias("price_raw"),
        F.col("size").alias("size_raw"),
        F.col("commission").alias("commission_raw"),
        F.col("sequence_timestamp"),
        "poll_ts",
        parse_decimal(F.col("price"), PRICE).alias("price"),
        parse_decimal(F.col("size"), AMOUNT).alias("size"),
        parse_decimal(F.col("commission"), AMOUNT).alias("commission"),
        parse_iso_utc(F.col("sequence_timestamp")).alias("fill_ts"),
    )
    failure = (
        F.when(F.col("price").isNull(), "price")
        .when(F.col("size").isNull(), "size")
        .when(F.col("fill_ts").isNull(), "sequence_timestamp")
        .when(F.col("commission").isNull() & is_plain_decimal(F.col("commission_raw")), "commission")
    )
    return t.withColumn("failed_column", failure)


def cast_fill_amounts(fills: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed spot fills; those that do not parse go to ``quarantine_path`` when given."""
    t = typed_spot_fills(fills)
    if quarantine_path is not None:
        t.filter(F.col("failed_column").isNotNull()).select(
            "entry_id", "account_id", "poll_ts", "failed_column",
            "price_raw", "size_raw", "commission_raw", "sequence_timestamp",
        ).write.mode("overwrite").parquet(quarantine_path)
    return t.filter(F.col("failed_column").isNull()).select(
        "entry_id", "account_id", "order_id", "product_id", "side",
        "price", "size", "commission", "fill_ts",
    )


def iso_date_time(fills: DataFrame) -> DataFrame:
    """Each fill's ISO text as a timestamp, UTC date and UTC time of day."""
    cur = current_spot_fills(fills).select(
        "entry_id", parse_iso_utc(F.col("sequence_timestamp")).alias("fill_ts")
    )
    return cur.select(
        "entry_id",
        "fill_ts",
        utc_date_of_ts(F.col("fill_ts")).alias("fill_date"),
        F.when(F.col("fill_ts").isNotNull(), utc_clock_of_ts(F.col("fill_ts"))).alias("fill_time"),
    )


def usable_spot_fills(fills: DataFrame) -> DataFrame:
    """Parsed fills that can join an order: price, size, time and side present."""
    return (
        typed_spot_fills(fills)
        .filter(F.col("failed_column").isNull() & F.col("side").isNotNull())
        .withColumn("trade_date", utc_date_of_ts(F.col("fill_ts")))
    )


def rollup_spot_orders(usable: DataFrame) -> DataFrame:
    """Group usable fills into per-day orders (partial aggregation on the map side)."""
    return usable.groupBy(*ORDER_KEY).agg(
        F.round(F.avg("price"), 5).cast(T.DoubleType()).alias("price"),
        F.sum("size").cast(T.DoubleType()).alias("size"),
        F.sum("commission").cast(T.DoubleType()).alias("commission"),
        F.min("fill_ts").alias("first_ts"),
    )


def spot_orders(fills: DataFrame) -> DataFrame:
    return rollup_spot_orders(usable_spot_fills(fills)).select(*ORDER_COLUMNS)


def filter_spot_side(fills: DataFrame, side: str = "BUY") -> DataFrame:
    return spot_orders(fills).filter(F.col("side") == side)


def traded_products(fills: DataFrame) -> DataFrame:
    """Distinct (account_id, product_id) with a parsed BUY fill."""
    return (
        usable_spot_fills(fills)
        .filter(F.col("side") == "BUY")
        .select("account_id", "product_id")
        .distinct()
    )


def newest_order() -> list[F.Column]:
    """Newest first by first fill, then order_id, then trade date."""
    return [F.col("first_ts").desc(), F.col("order_id").desc(), F.col("trade_date").desc()]


def latest_buy_orders(orders: DataFrame) -> DataFrame:
    """Newest BUY order per (account_id, product_id), judged by its first fill."""
    buys = orders.filter(F.col("side") == "BUY")
    return latest_per_key(buys, ["account_id", "product_id"], newest_order())


def latest_spot_order(fills: DataFrame) -> DataFrame:
    return latest_buy_orders(spot_orders(fills)).select(
        "account_id", "product_id", "order_id", "trade_date", "price", "size", "commission", "first_ts"
    )


def order_recency_index(fills: DataFrame) -> DataFrame:
    """0-based place of each order in its account's newest-first list, both sides."""
    orders = spot_orders(fills)
    order = [*newest_order(), F.col("side").asc()]
    placed = position_in_order(orders, order, "_place", groups=["account_id"])
    return placed.select(
        "account_id", "order_id", "product_id", "side", "trade_date",
        (F.col("_place") - 1).alias("idx"),
    )


def spot_orders_newest_first(fills: DataFrame) -> DataFrame:
    """All spot orders newest first over the whole table, and numbered so."""
    orders = spot_orders(fills)
    order = [*newest_order(), F.col("side").asc(), F.col("account_id").asc()]
    return position_in_order(orders, order, "place").select(*ORDER_COLUMNS, "place")


def recent_spot_orders(fills: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest BUY orders of each account (a top-n report)."""
    buys = spot_orders(fills).filter(F.col("side") == "BUY")
    top = top_n_per_key(buys, ["account_id"], newest_order(), n, "rnk")
    return top.select(
        "account_id", F.col("rnk").cast("int").alias("rnk"), "order_id", "product_id",
        "trade_date", "price", "size", "first_ts",
    )


def spot_realized_gains(fills: DataFrame) -> DataFrame:
    """What each sale gained over the oldest coins still held, with both sides' commissions.

    One row per SELL fill; the part of a sale that no earlier purchase covers
    has neither cost nor gain. A null commission counts as 0.
    """
    traded = cast_fill_amounts(fills).filter("side in ('BUY', 'SELL') and size > 0")
    none = F.lit(0).cast(AMOUNT)
    legs = traded.withColumns({
        "opened": F.when(F.col("side") == "BUY", F.col("size")).otherwise(none),
        "closed": F.when(F.col("side") == "SELL", F.col("size")).otherwise(none),
    })
    info = ["entry_id", "price", "size", "commission"]
    matched = first_in_first_out(legs, ["account_id", "product_id"], ["fill_ts", "entry_id"], info)

    def number(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast(T.DoubleType()), F.lit(0.0))

    def value(side: str, sign: int) -> F.Column:
        share = number(f"{side}.commission") / number(f"{side}.size")
        return number("qty") * (number(f"{side}.price") + sign * share)

    sums = matched.groupBy(F.col("c.entry_id").alias("entry_id")).agg(
        F.sum("qty").alias("matched"), F.sum(value("o", 1)).alias("cost"), F.sum(value("c", -1)).alias("proceeds")
    )
    return traded.filter("side = 'SELL'").join(sums, "entry_id", "left").select(
        "entry_id", "account_id", "product_id", F.col("fill_ts").alias("sold_at"), "size",
        F.coalesce(F.col("matched").cast(AMOUNT), none).alias("matched_size"),
        number("cost").alias("cost"), (number("proceeds") - number("cost")).alias("gain"),
    )
