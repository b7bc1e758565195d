"""Hand-made edge cases for rollups, ranking, parsing, change detection and codecs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.functions.records import record_matches
from tradejot.functions.times import parse_iso_utc
from tradejot.operators import orders as od
from tradejot.operators import positions as ps
from tradejot.operators import spot as sp
from tradejot.operators.fills import late_fills, select_symbols, supported_fills
from tradejot.operators.journal import derivatives_entries_of, page_requests
from tradejot.operators.pnl import current_pnl, pnl_union
from tradejot.schemas import PERP_EXECUTIONS, POSITION_SNAPSHOTS, SPOT_FILLS
from tradejot.sources.tables import read_table

UTC = dt.timezone.utc
POLL = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _execs(spark, contract_type, rows):
    out = []
    for exec_id, cross_seq, side, exec_type, price, qty, value, closed, t in rows:
        out.append((
            exec_id, 1, contract_type, "BTCUSD", side, f"o{cross_seq}", None, "Limit", exec_type,
            cross_seq, D(price), D(qty), D(value), D("0.0001"), 0.0006, D(closed),
            t if contract_type == "inverse" else None, t if contract_type == "usdt_perp" else None, POLL,
        ))
    return spark.createDataFrame(out, PERP_EXECUTIONS)


E1 = [
    (1, 1, "Buy", "Trade", "20000", "100", "0.005", "0", 100),
    (2, 2, "Sell", "Trade", "21000", "21", "0.001", "0", 200),
    (3, 1, "Buy", "Trade", "25000", "100", "0.004", "0", 300),
    (4, 3, "Sell", "Trade", "24000", "24", "0.001", "0", 400),
    (5, 3, "Sell", "Trade", "24000", "48", "0.002", "48", 401),
    (6, 4, "Buy", "Funding", "26000", "26", "0.001", "0", 500),
]


def _latest_entry(spark, contract_type):
    fills = supported_fills(_execs(spark, contract_type, E1))
    latest = od.latest_opening_trade_of(od.opening_trades_of(fills))
    return derivatives_entries_of(latest).collect()


def test_inverse_order_ranked_by_newest_fill_stamped_with_oldest(spark):
    (row,) = _latest_entry(spark, "inverse")
    assert (row.side, row.entry_price, row.entry_date) == ("Long", 22222.22222, "1970-01-01T00:01:40")


def test_one_closing_fill_removes_its_whole_order(spark):
    opening = od.opening_orders_of(supported_fills(_execs(spark, "inverse", E1)))
    assert sorted(r.cross_seq for r in opening.collect()) == [1, 2]


def test_linear_fills_are_not_rolled_up(spark):
    (row,) = _latest_entry(spark, "usdt_perp")
    assert (row.side, row.entry_price, row.entry_date) == ("Short", 24000.0, "1970-01-01T00:06:40")


def test_zero_value_order_has_null_price(spark):
    rows = [(1, 9, "Buy", "Trade", "100", "1", "0", "0", 10), (2, 9, "Buy", "Trade", "100", "1", "0", "0", 20)]
    (row,) = od.order_rollup(supported_fills(_execs(spark, "inverse", rows))).collect()
    assert row._price is None


def _spot(spark, rows):
    out = [
        (f"e{i}", str(i), oid, 1, "u", "BTC-USD", side, price, size, comm, ts, "FILL", "TAKER", False, POLL)
        for i, (oid, side, price, size, comm, ts) in enumerate(rows)
    ]
    return spark.createDataFrame(out, SPOT_FILLS)


def test_spot_order_across_midnight_is_two_rows_with_unweighted_mean(spark):
    fills = _spot(spark, [
        ("A", "BUY", "100", "1", "0.1", "2025-01-01T23:58:00Z"),
        ("A", "BUY", "200", "3", None, "2025-01-01T23:59:00.5Z"),
        ("A", "BUY", "300", "2", "n/a", "2025-01-02T00:01:00.123456789Z"),
    ])
    rows = {r.trade_date.isoformat(): r for r in sp.spot_orders(fills).collect()}
    assert (rows["2025-01-01"].price, rows["2025-01-01"].size, rows["2025-01-01"].commission) == (150.0, 4.0, 0.1)
    assert (rows["2025-01-02"].price, rows["2025-01-02"].size, rows["2025-01-02"].commission) == (300.0, 2.0, None)
    (latest,) = sp.latest_spot_order(fills).collect()
    assert latest.trade_date == dt.date(2025, 1, 2)


def test_bad_spot_text_is_quarantined(spark, tmp_path):
    fills = _spot(spark, [
        ("A", "BUY", " 1.5 ", "1", "0", "2025-01-01T00:00:00Z"),
        ("B", "BUY", "NaN", "1", "0", "2025-01-01T00:00:00Z"),
        ("C", "BUY", "1,234.50", "1", "0", "2025-01-01T00:00:00Z"),
        ("D", "BUY", "1", "", "0", "2025-01-01T00:00:00Z"),
        ("E", "BUY", "1", "1", "0", "2025-01-01 00:00:00"),
        ("F", "BUY", "1.123456789", "1", "0", "2025-01-01T00:00:00.1Z"),
    ])
    good = {r.order_id: r for r in sp.cast_fill_amounts(fills, str(tmp_path / "q")).collect()}
    assert set(good) == {"A", "F"}
    assert good["F"].price == D("1.12345679")
    bad = {r.entry_id: r.failed_column for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert sorted(bad.values()) == ["price", "price", "sequence_timestamp", "size"]


def test_iso_fractions_parse_and_truncate(spark):
    df = spark.createDataFrame(
        [("2025-01-15T10:30:45Z",), ("2025-01-15T10:30:45.1Z",), ("2025-01-15T10:30:45.123456Z",),
         ("2025-01-15T10:30:45.123456789Z",), ("2025-02-30T10:30:45Z",), ("x",)], "s string")
    got = [r.ts for r in df.select(F.unix_micros(parse_iso_utc(F.col("s"))).alias("ts")).collect()]
    base = 1736937045 * 1_000_000
    assert got == [base, base + 100000, base + 123456, base + 123456, None, None]


def _snap(spark, values):
    rows = [
        (1, "inverse", POLL, i, sym, "Buy", D("1"), v, "1", "1", 0.0, False)
        for i, (sym, v) in enumerate(values)
    ]
    rows.append((1, "inverse", POLL - dt.timedelta(minutes=5), 0, "OLD", "Buy", D("1"), "5", "1", "1", 0.0, False))
    return spark.createDataFrame(rows, POSITION_SNAPSHOTS)


def test_position_values_compare_as_numbers(spark):
    snaps = _snap(spark, [("A", "0.5"), ("B", " 12.5 "), ("C", "0"), ("D", "-1"), ("E", "0.00"),
                          ("F", "0E-8"), ("G", ""), ("H", None), ("I", "1.2345e+03"), ("A", "2")])
    got = {(r.symbol, r.entry_pos): r.position_value for r in ps.open_positions(snaps).collect()}
    assert got == {("A", 0): 0.5, ("B", 1): 12.5, ("I", 8): 1234.5, ("A", 9): 2.0}
    per_symbol = {r.symbol: r.entry_pos for r in ps.position_per_symbol(snaps).collect()}
    assert per_symbol == {"A": 9, "B": 1, "I": 8}


def test_record_matching_rule(spark):
    cases = [
        ({"a": "1"}, None, False),
        ({"a": "1"}, {"a": "1"}, True),
        ({"a": "2"}, {"a": "1"}, False),
        ({"a": "1"}, {"a": "1", "b": "2"}, True),
        ({"a": "1", "b": None}, {"a": "1"}, False),
        ({"a": None}, {"a": None}, True),
        ({"a": None}, {"a": "1"}, False),
    ]
    m = T.MapType(T.StringType(), T.StringType())
    schema = T.StructType([T.StructField("c", m), T.StructField("s", m), T.StructField("want", T.BooleanType())])
    df = spark.createDataFrame(cases, schema)
    got = [r.ok == r.want for r in df.select(record_matches(F.col("c"), F.col("s")).alias("ok"), "want").collect()]
    assert all(got)


def _page(pid, props, archived=False, edited=POLL):
    body = json.dumps({"object": "page", "id": pid, "properties": props})
    return (pid, 1, "db1", POLL, edited, archived, body)


def test_page_request_encoding(spark):
    fills = supported_fills(_execs(spark, "inverse", E1))
    entries = derivatives_entries_of(od.latest_opening_trade_of(od.opening_trades_of(fills)))
    entries = entries.select("account_id", "exchange", "asset", "name", "entry_price", "entry_date", "side", "market")
    entries = entries.unionByName(spark.createDataFrame(
        [(1, "Bybit", "ETHUSD", "trade", None, None, "Short", "Cryptocurrency")], entries.schema))
    accounts = spark.createDataFrame([(1, "db1")], "account_id long, journal_database_id string")
    got = {r.asset: json.loads(r.request) for r in page_requests(entries, accounts).collect()}
    assert got["BTCUSD"] == {
        "parent": {"database_id": "db1"},
        "properties": {
            "Name": {"title": [{"text": {"content": "trade"}}]},
            "Asset": {"select": {"name": "BTCUSD"}},
            "Entry Price": {"number": 22222.22222},
            "Entry Date": {"date": {"start": "1970-01-01T00:01:40"}},
            "Side": {"select": {"name": "Long"}},
            "Market": {"select": {"name": "Cryptocurrency"}},
            "Exchange": {"select": {"name": "Bybit"}},
        },
    }
    assert got["ETHUSD"]["properties"]["Entry Price"] == {"number": None}
    assert got["ETHUSD"]["properties"]["Entry Date"] == {"date": {"start": None}}


def test_open_position_without_opening_trade_gives_no_entry(spark):
    from tradejot.operators.journal import derivatives_candidates

    execs = _execs(spark, "inverse", [(1, 1, "Buy", "Trade", "1", "1", "1", "1", 10)])
    snaps = spark.createDataFrame([(1, "inverse", POLL, 0, "BTCUSD", "Buy", D("1"), "5", "1", "1", 0.0, False)],
                                  POSITION_SNAPSHOTS)
    assert derivatives_candidates(execs, snaps).count() == 0


def test_callers_choose_execution_types_and_symbols(spark, sf_dir):
    execs = _execs(spark, "inverse", E1)
    assert [r.cross_seq for r in od.inverse_orders(execs, "Funding").collect()] == [4]
    assert sorted(r.cross_seq for r in od.orders_with_price(execs).collect()) == [1, 2, 3]
    with pytest.raises(TypeError):
        select_symbols(execs, ("BTCUSD",))
    records = read_table(spark, sf_dir, "closed_pnl_records")
    of_symbol = pnl_union(records, symbols=["BTCUSD"])
    assert of_symbol.count() == current_pnl(records).filter("symbol = 'BTCUSD'").count() > 0


def test_a_fill_is_late_by_a_fraction_of_a_second(spark):
    execs = _execs(spark, "inverse", E1[:1])
    landed = [execs.withColumn("poll_ts", F.timestamp_micros(F.lit(us))) for us in (700_000_000, 700_500_000)]
    assert late_fills(landed[0]).count() == 0
    assert [r.delay_s for r in late_fills(landed[1]).collect()] == [600]
    assert late_fills(landed[1].union(landed[0])).count() == 0


def test_commission_must_fit_its_type(spark):
    # Made-up fills: a commission may be missing or unreadable, but not too large.
    rows = [{"entry_id": c or "none", "price": "1", "size": "1", "commission": c, "sequence_timestamp": "2025-01-01T00:00:00Z"}
            for c in (None, "n/a", "0.5", "9" * 20)]
    fills = spark.createDataFrame(rows, SPOT_FILLS)
    assert {r.entry_id for r in sp.cast_fill_amounts(fills).collect()} == {"none", "n/a", "0.5"}
    assert sp.typed_spot_fills(fills).filter("failed_column = 'commission'").count() == 1
