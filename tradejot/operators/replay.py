"""Replay the spot journal poll by poll.

Question: had the five-minute loop run after every poll, which entries would
it have emitted? At each distinct poll time P the loop sees, per fill, the
newest version landed by P (unparseable versions leave the fill out), rolls
fills into per-day orders, takes per (account_id, product_id) the latest BUY
order (greatest first fill, then order_id, then date), and emits it when its
(order_id, trade_date, price, size) differs from the key's previous emission.

Recomputing every poll from scratch costs polls x fills. Instead:

1. Polls are numbered 1..T. Each fill version is live on [its poll, the
   fill's next version) - a per-fill window over a handful of rows.
2. Each order's value is constant between its own change points, so the
   order is cut into snapshots, each live on an interval of poll numbers,
   with its first fill, mean price and size (a join within one order).
3. "Latest order of a key at poll t" is the maximum over the snapshots live
   at t. Each snapshot interval is split into at most two aligned blocks per
   level of a binary tree over 1..2^40 (the dyadic decomposition); the maximum
   per (key, block) is a grouped max of a struct, aggregated map-side. A
   poll's answer is the max over the blocks that contain it - one per level.
   Everything is equi-joins and partial aggregations, so a key holding a
   third of the rows is spread over many tasks.
4. Emissions compare each change point's answer with the previous one of the
   key (a window over the key's change points, at most one per poll).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.numbers import parse_decimal
from tradejot.functions.times import parse_iso_utc, utc_date_of_ts
from tradejot.operators.ranking import position_in_order
from tradejot.schemas import AMOUNT, PRICE

END = 1 << 40  # exclusive end of "live until now"
KEY = ["account_id", "product_id"]
ORDER = [*KEY, "order_id", "trade_date"]


def _versions(fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = fills.select(
        "entry_id", "account_id", "product_id", "order_id", "side", "price", "size",
        "sequence_timestamp", "poll_ts",
    ).distinct()
    polls = position_in_order(
        rows.select("poll_ts").distinct(), [F.col("poll_ts").asc()], "t"
    )
    price = parse_decimal(F.col("price"), PRICE)
    size = parse_decimal(F.col("size"), AMOUNT)
    ts = parse_iso_utc(F.col("sequence_timestamp"))
    typed = rows.join(polls, "poll_ts").select(
        "entry_id", "account_id", "product_id", "order_id", "side", "t",
        price.alias("price"), size.alias("size"), ts.alias("fill_ts"),
    )
    nxt = F.lead("t").over(Window.partitionBy("entry_id").orderBy("t"))
    live = typed.withColumn("end_t", F.coalesce(nxt, F.lit(END).cast(T.LongType())))
    usable_buy = (
        F.col("price").isNotNull() & F.col("size").isNotNull() & F.col("fill_ts").isNotNull()
        & (F.col("side") == "BUY")
    )
    buys = live.filter(usable_buy).withColumn("trade_date", utc_date_of_ts(F.col("fill_ts")))
    return buys, polls


def _order_snapshots(buys: DataFrame) -> DataFrame:
    """Per order, its value on each interval between its change points."""
    cps = (
        buys.select(*ORDER, F.col("t").alias("c"))
        .unionByName(buys.select(*ORDER, F.col("end_t").alias("c")))
        .filter(F.col("c") < END)
        .distinct()
    )
    nxt = F.lead("c").over(Window.partitionBy(*ORDER).orderBy("c"))
    cps = cps.withColumn("c_end", F.coalesce(nxt, F.lit(END).cast(T.LongType())))
    v = buys.select(*ORDER, "t", "end_t", "price", "size", "fill_ts")
    live = cps.join(v, ORDER).filter((F.col("t") <= F.col("c")) & (F.col("c") < F.col("end_t")))
    snaps = live.groupBy(*ORDER, "c", "c_end").agg(
        F.sum("price").alias("_psum"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("size").alias("_size"),
        F.min("fill_ts").alias("first_ts"),
    )
    value = F.struct(
        F.col("first_ts"),
        F.col("order_id"),
        F.col("trade_date"),
        F.round(F.col("_psum") / F.col("_n"), 5).cast(T.DoubleType()).alias("price"),
        F.col("_size").cast(T.DoubleType()).alias("size"),
    )
    return snaps.select(*KEY, F.col("c").alias("a"), F.col("c_end").alias("b"), value.alias("v"))


def _blocks(intervals: DataFrame, levels: int) -> DataFrame:
    """Split each [a, b) into maximal aligned blocks (level k, index j)."""
    width = F.expr("shiftleft(1L, k)")
    j1 = F.expr("shiftright(a + shiftleft(1L, k) - 1, k)")
    j2 = F.expr("shiftright(b, k)") - 1
    per_level = intervals.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("k"))
    cand = per_level.select("*", F.explode(F.array_distinct(F.array(j1, j2))).alias("j"))

    def inside(level_width: Column, idx: Column) -> Column:
        return (idx * level_width >= F.col("a")) & ((idx + 1) * level_width <= F.col("b"))

    keep = inside(width, F.col("j")) & ~inside(width * 2, F.expr("shiftright(j, 1)"))
    return cand.filter(keep).select(*KEY, "k", "j", "v")


def journal_replay(fills: DataFrame) -> DataFrame:
    buys, polls = _versions(fills)
    snaps = _order_snapshots(buys)
    # What is live until now is live until after the last poll, so the tree need not reach further.
    end = (polls.agg(F.max("t")).first()[0] or 0) + 1
    levels = end.bit_length()
    known = snaps.withColumn("b", F.least("b", F.lit(end)))
    best_in_block = _blocks(known, levels).groupBy(*KEY, "k", "j").agg(F.max("v").alias("v"))
    points = (
        snaps.select(*KEY, F.col("a").alias("t"))
        .unionByName(snaps.select(*KEY, F.col("b").alias("t")))
        .filter(F.col("t") < END)
        .distinct()
    )
    probes = points.select(
        *KEY, "t", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("k")
    ).withColumn("j", F.expr("shiftright(t, k)"))
    latest = probes.join(best_in_block, [*KEY, "k", "j"]).groupBy(*KEY, "t").agg(F.max("v").alias("v"))
    shown = F.struct(
        F.col("v.order_id"), F.col("v.trade_date"), F.col("v.price"), F.col("v.size")
    )
    prev = F.lag(shown).over(Window.partitionBy(*KEY).orderBy("t"))
    emitted = latest.withColumn("_shown", shown).withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_shown"))
    )
    return emitted.join(polls, "t").select(
        "account_id", "product_id", "poll_ts",
        F.col("v.order_id").alias("order_id"),
        F.col("v.trade_date").alias("trade_date"),
        F.col("v.price").alias("price"),
        F.col("v.size").alias("size"),
    )
