"""Approximate reports within their error bounds; journal page round trips; plan shape."""

from __future__ import annotations

import inspect
import json
import os
import pytest
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tradejot.operators.fills import supported_fills
from tradejot.plans import derivatives, fields, reports
from tradejot.sources.tables import read_table


def _groups(spark, root):
    fills = supported_fills(read_table(spark, root, "perp_executions")).filter(F.col("exec_type") == "Trade")
    by = defaultdict(list)
    for r in fills.select("symbol", "fill_time", "exec_price", "account_id").collect():
        by[(r.symbol, r.fill_time // 86400)].append((float(r.exec_price), r.account_id))
    return by


def _nearest_rank(sorted_vals, q):
    n = len(sorted_vals)
    return sorted_vals[max(0, min(n - 1, math.ceil(q * n) - 1))]


def test_price_quantiles_within_allowed_error(spark, sf_dir):
    by = _groups(spark, sf_dir)
    got = reports.fill_price_quantiles(spark, sf_dir).collect()
    assert len(got) == len(by)
    for r in got:
        vals = sorted(p for p, _ in by[(r.symbol, r.utc_day.toordinal() - 719163)])
        assert r.fills == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = _nearest_rank(vals, max(q - 0.01, 0.0)), _nearest_rank(vals, min(q + 0.01, 1.0))
            assert lo <= v <= hi


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_active_accounts_within_five_percent(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    by = _groups(spark, folder)
    for r in reports.approx_active_accounts(spark, folder).collect():
        exact = len({a for _, a in by[(r.symbol, r.utc_day.toordinal() - 719163)]})
        assert abs(r.accounts_est - exact) <= 0.05 * exact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(df) -> list[set[str]]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            out.append(set(leaf.requiredSchema().fieldNames()))
    return out


def test_scans_read_only_needed_columns(spark, sf_dir):
    for cols in _scanned_columns(derivatives.open_positions(spark, sf_dir)):
        assert not cols & {"unrealised_pnl", "leverage", "entry_price", "is_isolated", "size"}
    for cols in _scanned_columns(derivatives.select_symbols(spark, sf_dir)):
        assert not cols & {"order_link_id", "exec_price", "fee_rate", "exec_fee"}
