"""Comparison of logged-trade records and journal labels.

A logged trade is stored as ``MAP<STRING,STRING>``. A new candidate counts as
already logged when, for every key of the candidate, the stored record holds
that key with equal text. Null equals null; a missing key, or null against a
value, is a change; stored keys the candidate lacks are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DERIVATIVES_KEY_PREFIX = "BYBIT_"
SPOT_KEY_PREFIX = "CB_"


def record_matches(candidate: Column, stored: Column) -> Column:
    """True when ``stored`` holds every key of ``candidate`` with equal text.

    A null ``stored`` (nothing logged yet) never matches.
    """
    return F.coalesce(
        F.forall(
            F.map_keys(candidate),
            lambda k: F.map_contains_key(stored, k)
            & F.try_element_at(candidate, k).eqNullSafe(F.try_element_at(stored, k)),
        )
        & stored.isNotNull(),
        F.lit(False),
    )


def side_label(side: Column, long_value: str) -> Column:
    """'Long' when side is exactly ``long_value``; anything else, null too, is 'Short'."""
    return F.when(F.coalesce(side == F.lit(long_value), F.lit(False)), "Long").otherwise("Short")


def derivatives_state_key(symbol: Column) -> Column:
    return F.concat(F.lit(DERIVATIVES_KEY_PREFIX), symbol)


def spot_state_key(product_id: Column) -> Column:
    return F.concat(F.lit(SPOT_KEY_PREFIX), product_id)
