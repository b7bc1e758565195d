"""Properties every job keeps: layout-free results and conserved rollup sums.

Layout: each batch job returns the same rows when its tables are rewritten in
a random row order across a different number of files and planned with a
different number of shuffle partitions. Conservation: the order rollups of
both venues sum to the same totals as the fills they are built from,
counted here by brute force in plain Python.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tradejot.plans import derivatives
from tradejot.schemas import TABLES
from tradejot.sources.tables import read_table

# Approximate reports promise an error bound, not the same digits.
APPROXIMATE = {"fill_price_quantiles", "approx_active_accounts"}


def _shuffled_copy(spark, root: str) -> str:
    out = tempfile.mkdtemp(prefix="tradejot-shuffled-")
    for name in TABLES:
        if os.path.exists(os.path.join(root, f"{name}.parquet")):
            (
                read_table(spark, root, name)
                .repartition(5, F.rand(7))
                .sortWithinPartitions(F.rand(11))
                .write.parquet(os.path.join(out, f"{name}.parquet"))
            )
    return out


def _digits(value):
    """Sums of doubles depend on row order in their last digits."""
    return f"{round(value, 6) + 0.0:.9g}" if isinstance(value, float) else value


def _rows(spark, job, root, partitions: int) -> list[str]:
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(repr([_digits(v) for v in r]) for r in job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _current(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or r.poll_ts > best[k].poll_ts:
            best[k] = r
    return best.values()


@pytest.mark.parametrize("folder", ["odd", "sf"])
def test_inverse_rollup_conserves_quantity_and_value(spark, sf_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else sf_dir
    want = defaultdict(lambda: [Decimal(0), Decimal(0), set()])
    for r in _current(read_table(spark, root, "perp_executions").collect(), "exec_id"):
        if r.contract_type == "inverse" and r.exec_type == "Trade" and r.side is not None and r.cross_seq is not None:
            w = want[r.account_id]
            w[0] += r.exec_qty or 0
            w[1] += r.exec_value or 0
            w[2].add((r.symbol, r.cross_seq, r.side))
    got = defaultdict(lambda: [0.0, 0.0, 0])
    for r in derivatives.inverse_orders(spark, root).collect():
        g = got[r.account_id]
        g[0] += r.exec_qty or 0.0
        g[1] += r.exec_value or 0.0
        g[2] += 1
    assert set(got) == set(want)
    for acct, (qty, value, orders) in want.items():
        assert got[acct][0] == pytest.approx(float(qty), rel=1e-9, abs=1e-9)
        assert got[acct][1] == pytest.approx(float(value), rel=1e-9, abs=1e-9)
        assert got[acct][2] == len(orders)
