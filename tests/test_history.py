"""Jobs over whole histories: against DuckDB, against plain Python, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F
from tradejot.functions.times import parse_iso_instant
from tradejot.operators.excursions import trade_excursions
from tradejot.operators.exits import first_at_or_after
from tradejot.operators.page_properties import column_names, journal_properties, property_kinds, property_table
from tradejot.operators.pnl import closed_pnl_curve
from tradejot.operators.round_trips import round_trip_trades, trade_fills
from tradejot.operators.spot import cast_fill_amounts, spot_realized_gains
from tradejot.schemas import JOURNAL_PAGES
from tradejot.sources.tables import read_table


def test_first_event_at_or_after(spark):
    rows = [(i, k, t) for i, (k, t) in enumerate([("a", 1), ("a", 5), ("a", 6), ("a", 9), ("b", 1), (None, 1), ("a", None), ("a", 5)])]
    events = [(7, "a", 5, "late id"), (3, "a", 5, "tie"), (1, "a", 8, None), (2, "c", 1, "x"), (4, None, 3, "x"), (5, "b", 0, "x")]
    got = first_at_or_after(
        spark.createDataFrame(rows, "row int, key string, at int"),
        spark.createDataFrame(events, "id int, key string, at int, note string"), ["key"], "at", ["id", "note"], "id",
    )
    assert sorted((r.row, r.event.id, r.event.note) for r in got.collect()) == [(0, 3, "tie"), (1, 3, "tie"), (2, 1, None), (7, 3, "tie")]


def test_iso_instants(spark):
    want = {
        "2025-01-02": "2025-01-02 00:00:00", "2025-01-02T03:04": "2025-01-02 03:04:00", "2025-01-02T03:04:05Z": "2025-01-02 03:04:05",
        "2025-01-02T03:04:05.1234567+02:00": "2025-01-02 01:04:05.123456", "2025-01-02T03:04:05-0130": "2025-01-02 04:34:05",
        "2025-01-02T03+01": None, "2025-02-30": None, "2025-01-02 03:04:05": None, "": None, "2025-01-02\n": None,
    }
    table = spark.createDataFrame([(t,) for t in [*want, None]], "text string")
    got = {r[0]: r[1] for r in table.select("text", parse_iso_instant(F.col("text")).cast("string")).collect()}
    assert got == want | {None: None}


def test_curve_takes_symbols_only(spark, sf_dir):
    records = read_table(spark, sf_dir, "closed_pnl_records")
    one = closed_pnl_curve(records, "BTCUSD")
    many = closed_pnl_curve(records, ["ETHUSDT", "BTCUSD", "BTCUSD"]).filter("symbol = 'BTCUSD'")
    assert one.count() == many.count() > 0
    for wrong in (None, 5, {"BTCUSD"}, [1]):
        with pytest.raises(TypeError):
            closed_pnl_curve(records, wrong)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_spot_gains_match_a_plain_queue(spark, sf_dir, odd_dir, folder):
    fills = read_table(spark, sf_dir if folder == "sf" else odd_dir, "spot_fills")
    rows = [r for r in cast_fill_amounts(fills).collect() if r.side in ("BUY", "SELL") and r.size > 0]
    held, want = defaultdict(deque), {}
    for r in sorted(rows, key=lambda r: (r.fill_ts, r.entry_id)):
        lots = held[r.account_id, r.product_id]
        if r.side == "BUY":
            lots.append([r, r.size])
            continue
        left, cost, gain = r.size, 0.0, 0.0
        while left and lots:
            buy, rest = lots[0]
            taken = min(left, rest)
            own = float(taken) * (float(buy.price) + float(buy.commission or 0) / float(buy.size))
            cost += own
            gain += float(taken) * (float(r.price) - float(r.commission or 0) / float(r.size)) - own
            left, lots[0][1] = left - taken, rest - taken
            if not lots[0][1]:
                lots.popleft()
        want[r.entry_id] = (r.size - left, cost, gain)
    got = {r.entry_id: r for r in spot_realized_gains(fills).collect()}
    assert set(got) == set(want) and any(m for m, _, _ in want.values())
    for k, (matched, cost, gain) in want.items():
        assert got[k].matched_size == matched
        assert (got[k].cost, got[k].gain) == pytest.approx((cost, gain), rel=1e-9, abs=1e-6)


def _pages(spark, *properties):
    pages = [
        (f"p{i}", 1, "db", None, None, False, json.dumps({"properties": p})) for i, p in enumerate(properties)
    ]
    return spark.createDataFrame(pages, JOURNAL_PAGES)


def test_properties_of_any_name(spark, sf_dir):
    own = {
        "Mood": {"type": "select", "select": {"name": "calm"}}, "mood": {"type": "number", "number": 2},
        "page_id": {"type": "checkbox", "checkbox": True}, "Score ,;{}": {"type": "formula", "formula": {"type": "number", "number": 1.5}},
        "When": {"type": "formula", "formula": {"type": "date", "date": {"start": "2025-01-01"}}},
        "Name": {"type": "title", "title": []}, "Link": {"type": "url", "url": "x"}, "None": {"type": "select", "select": None},
        "Tags": {"type": "multi_select", "multi_select": [{"name": "b"}, {"name": "a"}]},
    }
    pages = _pages(spark, own, {"mood": {"type": "string", "string": "Ä "}}, {})
    got = {(r.page_id, r.property): tuple(r)[3:] for r in journal_properties(pages).collect()}
    assert got == {
        ("p0", "Mood"): ("select", "calm", None, None, None), ("p0", "mood"): ("number", None, 2.0, None, None),
        ("p0", "page_id"): ("checkbox", None, None, True, None), ("p0", "Score ,;{}"): ("formula", None, 1.5, None, None),
        ("p0", "When"): ("formula", "2025-01-01", None, None, None), ("p0", "Name"): ("title", "error", None, None, None),
        ("p0", "Link"): ("url", "unsupported", None, None, None), ("p0", "None"): ("select", None, None, None, None),
        ("p0", "Tags"): ("multi_select", None, None, None, ["b", "a"]), ("p1", "mood"): ("string", "Ä ", None, None, None),
    }
    assert journal_properties(pages, ["mood", "absent"]).count() == 2


def test_property_table_has_the_columns_asked_for(spark, tmp_path):
    pages = _pages(
        spark, {"Mood": {"type": "number", "number": 1}, "mood": {"type": "number", "number": 2}},
        {"Mood": {"type": "number", "number": None}, "mood": {"type": "string", "string": "so so"}}, {},
    )
    kinds = property_kinds(pages)
    assert kinds == {"Mood": "number", "mood": "text"} and property_kinds(pages, ["absent"]) == {"absent": "text"}
    property_table(pages, kinds | {"page_id": "boolean"}).write.parquet(str(tmp_path / "table"))
    back = spark.read.parquet(str(tmp_path / "table"))
    assert back.columns == ["page_id", "account_id", "Mood", "mood (2)", "page_id (2)"]
    assert sorted(map(tuple, back.collect())) == [("p0", 1, 1.0, "2.0", None), ("p1", 1, None, "so so", None), ("p2", 1, None, None, None)]
    assert column_names(["A", "a", "a (2)"]) == {"A": "A", "a": "a (2)", "a (2)": "a (2) (2)"}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_excursions_equal_a_search_of_all_prices(spark, sf_dir, odd_dir, folder):
    executions = read_table(spark, sf_dir if folder == "sf" else odd_dir, "perp_executions")
    market = defaultdict(list)
    for r in trade_fills(executions).collect():
        market[r.contract_type, r.symbol].append((r.fill_time, r.exec_price))
    trades = {(r.open_exec_id, r.close_exec_id): r for r in round_trip_trades(executions).collect()}
    got = trade_excursions(executions).collect()
    assert len(got) == len(trades)
    for r in got:
        t = trades[r.open_exec_id, r.close_exec_id]
        prices = [p for at, p in market[t.contract_type, t.symbol] if t.entry_time <= at <= t.exit_time]
        ends = (min(prices), max(prices)) if t.direction == "long" else (max(prices), min(prices))
        assert (r.worst_price, r.best_price, r.side) == (*ends, t.direction.title())
        assert r.against == pytest.approx(abs(float(ends[0]) - t.entry_price) / t.entry_price) and r.in_favour >= 0
