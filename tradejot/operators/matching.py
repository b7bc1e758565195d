"""First-in-first-out matching of what closes a holding to what opened it.

Only what was opened before can be closed: where the closed total runs ahead of
the opened one, the excess closes something that the history lacks and matches
nothing.

Laid end to end in time order, opened quantities form intervals on a quantity
axis and so do the closed ones without the excess. Every end point of an
interval ends one match: between the opening and the closing interval that lie
at or after it. So there are at most as many matches as legs. All quantities
stay decimals, and running values are computed on range-partitioned slices, so
that a hot holding spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradejot.operators.ranking import running


def first_in_first_out(legs: DataFrame, holding: Sequence[str], order: Sequence[str], info: Sequence[str]) -> DataFrame:
    """One row per match: ``holding``, ``qty``, and the two legs' ``info`` as ``o`` (opening) and ``c`` (closing).

    A leg has either ``opened`` or ``closed`` above 0. ``order`` names the columns
    that put the legs of a holding in time order; the last one is the leg's id.
    """
    in_time = [F.col(c).asc() for c in order]
    legs = running(legs, holding, in_time, {"_opened": ("sum", F.col("opened")), "_closed": ("sum", F.col("closed"))})
    ahead = F.col("_closed") - F.col("_opened")
    legs = running(
        legs, holding, in_time,
        {"_excess": ("max", ahead), "_excess_before": ("max", ahead - F.col("closed") + F.col("opened"))},
    )
    is_open = F.col("opened") > 0
    excess, before = (F.greatest(F.col(c), F.lit(0)) for c in ("_excess", "_excess_before"))
    intervals = legs.select(
        *holding, *dict.fromkeys([*info, order[-1]]), is_open.alias("is_open"),
        F.when(is_open, F.col("_opened") - F.col("opened")).otherwise(F.col("_closed") - F.col("closed") - before).alias("low"),
        F.when(is_open, F.col("_opened")).otherwise(F.col("_closed") - excess).alias("high"),
    ).filter("high > low")

    # Going down the axis, the interval met last on each side is the one at or after a point.
    own = F.struct("high", "low", *info)
    met = running(
        intervals, holding, [F.col("high").desc(), F.col("is_open").asc(), F.col(order[-1]).asc()],
        {"o": ("min", F.when(F.col("is_open"), own)), "c": ("min", F.when(~F.col("is_open"), own))},
    )
    qty = F.least("o.high", "c.high") - F.greatest("o.low", "c.low")
    return met.filter("o is not null and c is not null").select(*holding, qty.alias("qty"), "o", "c").filter("qty > 0")
