"""Journal field steps on hand-made fills of both venues.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tradejot.operators import fields as fd
from tradejot.schemas import PERP_EXECUTIONS, SPOT_FILLS

UTC = dt.timezone.utc
POLL = dt.datetime(2025, 1, 1, tzinfo=UTC)
LATER = dt.datetime(2025, 1, 2, tzinfo=UTC)


def _fills(spark):
    execs = [
        # exec_id, contract_type, side, price, exec_time, trade_time, poll
        (1, "inverse", "Buy", "100.000025", 86399, None, POLL),
        (2, "usdt_perp", "buy", "0.123454", None, 0, POLL),
        (3, "usdt_perp", None, "7", None, 1_700_000_000, POLL),
        (4, "options", "Buy", "1", 5, 5, POLL),
        # Fill 1 landed twice; the newer poll is the version that counts.
        (1, "inverse", "Sell", "100.000025", 86399, None, LATER),
    ]
    rows = [
        (i, 1, ct, "BTCUSD", side, "o", None, "Limit", "Trade", 1, D(p), D("1"), D("1"), D("0"), 0.0, D("0"),
         et, tt, poll)
        for i, ct, side, p, et, tt, poll in execs
    ]
    spot = [
        ("e1", "1", "A", 1, "u", "ETH-USD", "BUY", "2.000005", "1", "0", "2025-03-04T05:06:07.999999Z",
         "FILL", "TAKER", False, POLL),
        ("e2", "2", "A", 1, "u", "ETH-USD", "Buy", "x", "1", "0", "not a time", "FILL", "TAKER", False, POLL),
    ]
    return fd.venue_fills(spark.createDataFrame(rows, PERP_EXECUTIONS), spark.createDataFrame(spot, SPOT_FILLS))


def _by_id(df):
    return {(r.venue, r.fill_id): r for r in df.collect()}


def test_fields_of_every_current_fill(spark):
    fills = _fills(spark)
    dates = _by_id(fd.format_date_time(fills))
    assert set(dates) == {("derivatives", "1"), ("derivatives", "2"), ("derivatives", "3"), ("spot", "e1"), ("spot", "e2")}
    assert (dates["derivatives", "1"].trade_date, dates["derivatives", "1"].trade_time) == ("1970-01-01", "23:59:59")
    assert (dates["spot", "e1"].trade_date, dates["spot", "e1"].trade_time) == ("2025-03-04", "05:06:07")
    assert (dates["spot", "e2"].trade_date, dates["spot", "e2"].trade_time) == (None, None)
    entry = _by_id(fd.entry_date(fills))
    assert entry["derivatives", "3"].entry_date == "2023-11-14T22:13:20"
    assert entry["derivatives", "2"].entry_date == "1970-01-01T00:00:00"


def test_prices_round_half_up_on_the_decimal_value(spark):
    prices = _by_id(fd.entry_price(_fills(spark)))
    assert prices["derivatives", "1"].entry_price == 100.00003
    assert prices["derivatives", "2"].entry_price == 0.12345
    assert prices["spot", "e1"].entry_price == 2.00001
    assert prices["spot", "e2"].entry_price is None


def test_side_labels_are_case_sensitive_and_null_is_short(spark):
    labels = {k: r.side_label for k, r in _by_id(fd.side_labels(_fills(spark))).items()}
    assert labels == {
        ("derivatives", "1"): "Short",
        ("derivatives", "2"): "Short",
        ("derivatives", "3"): "Short",
        ("spot", "e1"): "Long",
        ("spot", "e2"): "Short",
    }


def test_one_state_key_per_traded_instrument(spark):
    keys = sorted((r.venue, r.state_key) for r in fd.state_keys(_fills(spark)).collect())
    assert keys == [("derivatives", "BYBIT_BTCUSD"), ("spot", "CB_ETH-USD")]
