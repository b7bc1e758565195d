"""Latest-version, top-n and position-in-order helpers.

``latest_per_key`` and ``top_n_per_key`` use ``row_number`` with a filter on
the rank. Spark plans that as a window group limit, which keeps only the
top rows per key on the map side before the shuffle, so a hot key ships at
most n rows per map task instead of all of its rows.

``position_in_order`` numbers rows 1..n in a total order, overall or per
group, without a window over one partition: the rows are range-partitioned
on the sort key (a hot group is split across many tasks), numbered inside each
task, and shifted by the row counts of the tasks before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def position_in_order(
    df: DataFrame,
    order: Sequence[Column],
    out_col: str,
    groups: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based place of each row in ``order`` within its group.

    Without groups the rows also come back in that order, and need no other sort.
    ``order`` must be a total order (break every tie), so the numbering is
    deterministic. The numbered rows are checkpointed to the session's
    checkpoint folder so that the count pass and the numbering pass see the
    same task layout, even after an executor is lost.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_task", F.shiftright("_mid", _ID_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1)))
    )
    # One row per (task, group): bounded by tasks + groups, never by rows.
    per_task = numbered.groupBy("_task", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not groups:
        # Without groups the offsets table has one row per task: a proven bound.
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets.select("_task", *groups, "_offset", "_first"), ["_task", *groups])
    return joined.withColumn(
        out_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_mid", "_task", "_pos", "_offset", "_first")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: dict[str, tuple[str, Column]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates over the key's rows up to this one.

    ``columns`` maps a new column to ``sum``, ``min`` or ``max`` and what it is
    taken of. ``order`` must be a total order within a key. Rows are
    range-partitioned on (keys, order), so a hot key is cut into many tasks;
    each task aggregates its own slice and adds the slices before it (one small
    row per task and key).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (
        df.withColumns({f"_of_{c}": value for c, (_, value) in columns.items()})
        .repartitionByRange(n, *sort_cols)
        .withColumn("_task", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    one = {"sum": F.sum, "min": F.min, "max": F.max}
    two = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + b, "min": F.least, "max": F.greatest}
    upto = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranged.groupBy("_task", *keys).agg(*(one[how](f"_of_{c}").alias(c) for c, (how, _) in columns.items()))
    offsets = slices.select("_task", *keys, *(one[how](c).over(before).alias(f"_before_{c}") for c, (how, _) in columns.items()))
    local = ranged.withColumns({c: one[how](f"_of_{c}").over(upto) for c, (how, _) in columns.items()})
    # Both parts of a total keep one type, since a wider decimal would lose its last places.
    kinds = {c: local.schema[c].dataType for c in columns}
    return (
        local.join(offsets, ["_task", *keys])
        .withColumns({c: two[how](F.col(f"_before_{c}").cast(kinds[c]), F.col(c)) for c, (how, _) in columns.items()})
        .drop("_task", *(f"{x}_{c}" for c in columns for x in ("_of", "_before")))
    )
