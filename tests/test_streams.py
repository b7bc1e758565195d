"""Streaming jobs equal their batch jobs however the input lands, and survive restarts.

Each test copies a table into a folder of several files, written one after
another (out of time order where that matters), and streams it one file per
micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradejot.operators import positions as ps
from tradejot.operators import spot as sp
from tradejot.plans import streams
from tradejot.schemas import SPOT_FILLS, TRADE_STATE
from tradejot.sources.tables import read_table

from compare import assert_same_rows, spark_rows


def land_in_pieces(df, folder, name, column, pieces=4, order=None, repeat=None):
    """Write ``df`` as ``pieces`` files split on ``column``, in the given piece order."""
    tiles = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(column)))
    target = f"{folder}/{name}.parquet"
    for i in order or range(1, pieces + 1):
        tiles.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(target)
    if repeat:
        tiles.filter(F.col("_piece") == repeat).drop("_piece").coalesce(1).write.mode("append").parquet(target)
    return folder


def _same(a, b, keys):
    cols = keys + [c for c in a.columns if c not in keys]
    assert_same_rows(spark_rows(a.select(*cols)), spark_rows(b.select(*cols)), key_width=len(keys))


def test_open_positions_stream_equals_batch(spark, sf_dir, tmp_path):
    snaps = read_table(spark, sf_dir, "position_snapshots")
    src = land_in_pieces(snaps, str(tmp_path / "in"), "position_snapshots", "poll_ts", order=[4, 1, 3, 2])
    out = str(tmp_path / "out")
    got = streams.stream_open_positions(spark, src, folder=out, max_files_per_trigger=1)
    _same(got, ps.open_positions(snaps), ["account_id", "contract_type", "entry_pos"])
    again = streams.stream_open_positions(spark, src, folder=out, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_spot_order_stream_counts_late_fills_once(spark, sf_dir, tmp_path):
    fills = read_table(spark, sf_dir, "spot_fills")
    src = land_in_pieces(fills, str(tmp_path / "in"), "spot_fills", "poll_ts", order=[2, 4, 1, 3], repeat=2)
    out = str(tmp_path / "out")
    got = streams.stream_spot_orders(spark, src, folder=out, max_files_per_trigger=1)
    _same(got, sp.spot_orders(fills), ["account_id", "order_id", "product_id", "side", "trade_date"])
    again = streams.stream_spot_orders(spark, src, folder=out, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_spot_order_stream_follows_fills_to_other_orders(spark, tmp_path):
    # Made-up fills: the second poll moves fill b to another order and spoils the only fill of order 3.
    def fill(entry, order, minute, price="2.0", side="BUY"):
        return {"entry_id": entry, "order_id": order, "account_id": 1, "product_id": "BTC-USD", "side": side, "price": price, "size": "1",
                "sequence_timestamp": "2025-01-01T00:00:00Z", "poll_ts": dt.datetime(2025, 1, 1, 0, minute)}

    polls = [[fill("a", "1", 0), fill("b", "1", 0, "4.0"), fill("c", "3", 0)], [fill("b", "2", 5, "4.0"), fill("c", "3", 5, "n/a")], [fill("a", "1", 3, "9")]]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for poll in polls:
        spark.createDataFrame(poll, SPOT_FILLS).coalesce(1).write.mode("append").parquet(f"{src}/spot_fills.parquet")
        got = streams.stream_spot_orders(spark, src, folder=out)
        _same(got, sp.spot_orders(read_table(spark, src, "spot_fills")), ["account_id", "order_id", "product_id", "side", "trade_date"])
    assert {(r.order_id, r.price) for r in got.collect()} == {("1", 9.0), ("2", 4.0)}


def _versions(spark, folder, records, start=0):
    # Made-up state versions of one key.
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "CB_BTC-USD", rec, base + dt.timedelta(minutes=start + i)) for i, rec in enumerate(records)]
    df = spark.createDataFrame(rows, TRADE_STATE)
    for i in range(len(rows)):
        df.filter(F.col("saved_ts") == rows[i][3]).coalesce(1).write.mode("append").parquet(f"{folder}/trade_state.parquet")


def test_emit_on_change_is_not_dedup_and_survives_restart(spark, tmp_path):
    x, y = {"order_id": "1", "side": "BUY"}, {"order_id": "2", "side": "BUY"}
    src = str(tmp_path / "in")
    _versions(spark, src, [x, x, y, x])
    out = str(tmp_path / "out")
    got = streams.stream_emit_on_change(spark, src, folder=out, max_files_per_trigger=1)
    assert [r.record["order_id"] for r in got.orderBy("saved_ts").collect()] == ["1", "2", "1"]
    one_batch = streams.stream_emit_on_change(spark, src, folder=str(tmp_path / "out2"))
    assert sorted(spark_rows(one_batch)) == sorted(spark_rows(got))
    # After a restart, X again emits nothing; a record with a key the last one
    # lacks is a change.
    _versions(spark, src, [x], start=10)
    after = streams.stream_emit_on_change(spark, src, folder=out, max_files_per_trigger=1)
    assert after.count() == 3
    _versions(spark, src, [{"order_id": "1", "side": "BUY", "extra": "z"}], start=20)
    after = streams.stream_emit_on_change(spark, src, folder=out, max_files_per_trigger=1)
    assert after.count() == 4


def test_emit_on_change_does_not_depend_on_landing_order(spark, tmp_path):
    # Made-up state versions: the third differs, and one lands twice.
    x, y = {"order_id": "1", "side": "BUY"}, {"order_id": "2", "side": "BUY"}
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "CB_BTC-USD", rec, base + dt.timedelta(minutes=i)) for i, rec in enumerate([x, x, y, x, x])]
    rows += [(None, "CB_BTC-USD", x, base), (None, "CB_BTC-USD", y, base + dt.timedelta(minutes=1))]
    want = [(None, 0), (None, 1), (1, 0), (1, 2), (1, 3)]
    landings = [([0, 1, 2, 3, 4, 5, 6], 1), ([6, 4, 3, 0, 2, 1, 5, 3], 3), ([3, 5, 0, 6, 4, 1, 1, 2], None)]
    for n, (order, files) in enumerate(landings):
        src = str(tmp_path / f"in{n}")
        for i in order:
            one = spark.createDataFrame([rows[i]], TRADE_STATE)
            one.coalesce(1).write.mode("append").parquet(f"{src}/trade_state.parquet")
        for _ in range(2):  # a restart adds nothing
            got = streams.stream_emit_on_change(
                spark, src, folder=str(tmp_path / f"out{n}"), max_files_per_trigger=files
            )
            found = got.selectExpr("account_id", "minute(saved_ts) AS m").orderBy("account_id", "m").collect()
            assert [tuple(r) for r in found] == want, (order, files)


def test_emit_on_change_on_table_matches_sequential_rule(spark, sf_dir, tmp_path):
    state = read_table(spark, sf_dir, "trade_state")
    got = streams.stream_emit_on_change(spark, sf_dir, folder=str(tmp_path / "out"))
    rows = sorted(
        {(r.account_id, r.state_key, r.saved_ts): r.record for r in state.collect()}.items(),
        key=lambda kv: kv[0],
    )
    want, last = set(), {}
    for (acc, key, ts), rec in rows:
        prev = last.get((acc, key))
        if prev is None or not all(k in prev and prev[k] == v for k, v in rec.items()):
            want.add((acc, key, ts))
            last[(acc, key)] = rec
    assert {(r.account_id, r.state_key, r.saved_ts) for r in got.collect()} == want
