"""Activity, fee, funding and market reports over derivatives fills.

All of these are grouped aggregations with partial (map-side) aggregation,
so a whale account costs one partial row per map task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.times import utc_date_of_epoch, utc_date_of_ts
from tradejot.operators.fills import current_fills, supported_fills
from tradejot.operators.pnl import current_pnl
from tradejot.operators.spot import current_spot_fills, spot_realized_gains


def _trades(executions: DataFrame) -> DataFrame:
    return supported_fills(executions).filter(F.col("exec_type") == "Trade")


def account_activity(executions: DataFrame) -> DataFrame:
    t = _trades(executions)
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct(F.when(F.col("order_id") != "", F.col("order_id"))).alias("order_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("fill_time").alias("first_fill_time"),
        F.max("fill_time").alias("last_fill_time"),
    )


def account_daily_fees(executions: DataFrame) -> DataFrame:
    t = _trades(executions).withColumn("utc_day", utc_date_of_epoch(F.col("fill_time")))
    return t.groupBy("account_id", "contract_type", "utc_day").agg(
        F.sum("exec_fee").cast(T.DoubleType()).alias("fees"),
        F.sum("exec_value").cast(T.DoubleType()).alias("volume"),
        F.count(F.lit(1)).alias("fills"),
    )


def funding_payments(executions: DataFrame) -> DataFrame:
    f = supported_fills(executions).filter(F.col("exec_type") == "Funding")
    f = f.withColumn("utc_day", utc_date_of_epoch(F.col("fill_time")))
    return f.groupBy("account_id", "contract_type", "symbol", "utc_day").agg(
        F.sum("exec_fee").cast(T.DoubleType()).alias("funding"),
        F.count(F.lit(1)).alias("settlements"),
    )


def fill_price_quantiles(executions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of fill prices per symbol and day.

    ``percentile_approx`` keeps a bounded sketch per group on each map task and
    merges the sketches, so no group is ever gathered whole.
    """
    t = _trades(executions).withColumn("utc_day", utc_date_of_epoch(F.col("fill_time")))
    q = F.percentile_approx(F.col("exec_price").cast(T.DoubleType()), [0.5, 0.95], accuracy)
    return (
        t.groupBy("symbol", "utc_day")
        .agg(F.count(F.lit(1)).alias("fills"), q.alias("_q"))
        .select("symbol", "utc_day", "fills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_active_accounts(executions: DataFrame, bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per symbol and day.

    Sketches of 2^14 registers count small groups exactly, so that one hash
    collision does not push a group of few accounts out of the error bound.
    """
    t = _trades(executions).withColumn("utc_day", utc_date_of_epoch(F.col("fill_time")))
    return t.groupBy("symbol", "utc_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", bits)).cast(T.DoubleType()).alias("accounts_est")
    )


def unknown_instruments(
    executions: DataFrame, snapshots: DataFrame, spot_fills: DataFrame, instruments: DataFrame
) -> DataFrame:
    """(source, contract_type, symbol) seen in the data but not listed as trading.

    Counts are aggregated first, so only one row per distinct instrument meets
    the reference list.
    """
    fills = current_fills(executions).groupBy("contract_type", "symbol").agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("source", F.lit("executions"))
    pos = (
        snapshots.select("account_id", "contract_type", "entry_pos", "poll_ts", "symbol")
        .distinct()
        .groupBy("contract_type", "symbol")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("source", F.lit("positions"))
    )
    spot = (
        current_spot_fills(spot_fills)
        .groupBy(F.col("product_id").alias("symbol"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("contract_type", F.lit("spot"))
        .withColumn("source", F.lit("spot_fills"))
    )
    trading = instruments.filter(F.col("status") == "Trading").select("contract_type", "symbol").distinct()
    seen = fills.unionByName(pos).unionByName(spot)
    missing = seen.join(
        trading,
        (seen["contract_type"] == trading["contract_type"]) & (seen["symbol"] == trading["symbol"]),
        "left_anti",
    )
    return missing.select("source", "contract_type", "symbol", "row_count")


def account_daily_result(records: DataFrame, executions: DataFrame, spot_fills: DataFrame) -> DataFrame:
    """What each account made per UTC day over both venues, in dollars: closed PnL, funding and spot gains.

    Amounts of inverse contracts are in the coin and become dollars at the price
    of their own row. Paid funding lowers the result. A part without rows is 0.
    """
    def dollars(amount: str, price: str) -> F.Column:
        value, inverse = F.col(amount).cast(T.DoubleType()), F.col("contract_type") == "inverse"
        return F.coalesce(F.when(inverse, value * F.col(price).cast(T.DoubleType())).otherwise(value), F.lit(0.0))

    funding = supported_fills(executions).filter("exec_type = 'Funding'")
    parts = [
        current_pnl(records).select("account_id", utc_date_of_epoch(F.col("created_at")).alias("utc_day"), dollars("closed_pnl", "avg_exit_price").alias("pnl")),
        funding.select("account_id", utc_date_of_epoch(F.col("fill_time")).alias("utc_day"), (-dollars("exec_fee", "exec_price")).alias("funding")),
        spot_realized_gains(spot_fills).select("account_id", utc_date_of_ts(F.col("sold_at")).alias("utc_day"), F.col("gain").alias("spot_gain")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    days = rows.filter("utc_day is not null").groupBy("account_id", "utc_day").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("pnl", "funding", "spot_gain"))
    )
    return days.withColumn("net_result", F.col("pnl") + F.col("funding") + F.col("spot_gain"))
