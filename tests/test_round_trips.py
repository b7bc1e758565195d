"""Round trips against a plain first-in-first-out matcher written in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque
from decimal import Decimal

from tradejot.operators.fills import supported_fills
from tradejot.operators.round_trips import round_trip_trades
from tradejot.schemas import PERP_EXECUTIONS
from tradejot.sources.tables import read_table


def fifo(rows):
    """Brute force: per position, a queue of open lots consumed by closes in fill order."""
    out = {}
    by_pos = defaultdict(list)
    for r in rows:
        if r["exec_type"] != "Trade" or r["side"] not in ("Buy", "Sell") or r["fill_time"] is None:
            continue
        by_pos[(r["account_id"], r["contract_type"], r["symbol"])].append(r)
    for pos, fills in by_pos.items():
        fills.sort(key=lambda r: (r["fill_time"], r["exec_id"]))
        for direction, open_side in (("long", "Buy"), ("short", "Sell")):
            lots = deque()
            for r in fills:
                if r["side"] == open_side:
                    if r["exec_qty"] > r["closed_size"]:
                        lots.append([r, r["exec_qty"] - r["closed_size"]])
                    continue
                need = r["closed_size"]
                while need > 0 and lots:
                    take = min(need, lots[0][1])
                    out[(*pos, direction, lots[0][0]["exec_id"], r["exec_id"])] = float(take)
                    lots[0][1] -= take
                    need -= take
                    if lots[0][1] == 0:
                        lots.popleft()
    return out


def _run(spark, execs):
    got = round_trip_trades(execs).collect()
    rows = [r.asDict() for r in supported_fills(execs).collect()]
    want = fifo(rows)
    have = {
        (r.account_id, r.contract_type, r.symbol, r.direction, r.open_exec_id, r.close_exec_id): r.qty
        for r in got
    }
    assert set(have) == set(want)
    for k, q in want.items():
        assert abs(have[k] - q) <= 1e-9 * max(1.0, q)
    return got


def test_matches_fifo_on_table(spark, sf_dir):
    got = _run(spark, read_table(spark, sf_dir, "perp_executions"))
    assert got


def test_partial_close_and_reopen(spark):
    d = Decimal
    # Made-up fills of one usdt_perp position: open 3, open 2, close 4, flip.
    rows = [
        (1, 7, "usdt_perp", "BTCUSDT", "Buy", "o1", None, "Limit", "Trade", None, d("100"), d("3"), d("300"), d("0"), 0.0, d("0"), None, 10, None),
        (2, 7, "usdt_perp", "BTCUSDT", "Buy", "o2", None, "Limit", "Trade", None, d("110"), d("2"), d("220"), d("0"), 0.0, d("0"), None, 20, None),
        (3, 7, "usdt_perp", "BTCUSDT", "Sell", "o3", None, "Limit", "Trade", None, d("120"), d("4"), d("480"), d("0"), 0.0, d("4"), None, 30, None),
        (4, 7, "usdt_perp", "BTCUSDT", "Sell", "o4", None, "Limit", "Trade", None, d("130"), d("3"), d("390"), d("0"), 0.0, d("1"), None, 40, None),
        (5, 7, "usdt_perp", "BTCUSDT", "Buy", "o5", None, "Limit", "Funding", None, d("130"), d("3"), d("390"), d("0"), 0.0, d("3"), None, 45, None),
        (6, 7, "usdt_perp", "BTCUSDT", "Buy", "o6", None, "Limit", "Trade", None, d("90"), d("2"), d("180"), d("0"), 0.0, d("2"), None, 50, None),
    ]
    polled = [r[:-1] + (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),) for r in rows]
    execs = spark.createDataFrame(polled, PERP_EXECUTIONS)
    got = {(r.open_exec_id, r.close_exec_id): (r.qty, r.realized, r.holding_s) for r in _run(spark, execs)}
    assert got[(1, 3)] == (3.0, 60.0, 20)
    assert got[(2, 3)] == (1.0, 10.0, 10)
    assert got[(2, 4)] == (1.0, 20.0, 20)
    # the Sell of fill 4 opened 2 short, which fill 6 closes at 90
    assert got[(4, 6)] == (2.0, 80.0, 10)
    assert not any(k[1] == 5 for k in got)


def test_close_without_earlier_open_matches_nothing(spark):
    # Made-up fills: close 5, open 5 at a total beyond 1e8, close a single smallest lot.
    d, when = Decimal, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def fill(i, side, qty, closed):
        return (i, 7, "usdt_perp", "BTCUSDT", side, f"o{i}", None, "Limit", "Trade", None, d("100"), d(qty), d("1"), d("0"), 0.0, d(closed), None, 10 * i, when)

    rows = [
        fill(1, "Sell", "5", "5"), fill(2, "Buy", "900000000", "0"), fill(3, "Sell", "900000000", "900000000"),
        fill(4, "Buy", "0.00000001", "0"), fill(5, "Sell", "7", "7"), fill(6, "Buy", "5", "0"), fill(7, "Sell", "5", "5"),
    ]
    got = {(r.open_exec_id, r.close_exec_id): r.qty for r in _run(spark, spark.createDataFrame(rows, PERP_EXECUTIONS))}
    assert got == {(2, 3): 9e8, (4, 5): 1e-8, (6, 7): 5.0}
