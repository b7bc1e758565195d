"""Reports over whole histories as plain SQL for DuckDB, to cross-check the Spark jobs."""

from __future__ import annotations

from tradejot.operators.duckdb_sql import (
    CLOSED_TRADE_JOURNAL,
    CONTRACT_UNION,
    DECODE_JOURNAL,
    FILTER_SPOT_SIDE,
    UNIFIED_JOURNAL,
    iso_of_epoch_sql,
)

_EXITS = f"""WITH decoded AS ({DECODE_JOURNAL}), closed AS ({CLOSED_TRADE_JOURNAL}),
exits AS (
  SELECT d.page_id, account_id, asset, side, d.entry_date, c.pnl_id, c.exit_price, c.exit_date, c.pnl
  FROM decoded d JOIN closed c USING (account_id, asset, side)
  WHERE side IN ('Long', 'Short') AND TRY_CAST(c.exit_date AS TIMESTAMPTZ) >= TRY_CAST(d.entry_date AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY d.page_id ORDER BY c.exit_date, c.pnl_id) = 1
)"""

JOURNAL_EXITS = f"{_EXITS} SELECT * FROM exits"

SETUP_PERFORMANCE = f"""{_EXITS}
SELECT account_id, tag, COUNT(*) AS entries, COUNT(pnl_id) AS exits,
       COUNT(*) FILTER (pnl > 0) AS wins, COUNT(*) FILTER (pnl < 0) AS losses,
       COUNT(*) FILTER (pnl > 0) / NULLIF(COUNT(*) FILTER (pnl <> 0), 0) AS win_rate, AVG(r_multiple) AS mean_r
FROM (SELECT page_id, account_id, r_multiple, unnest(list_distinct(tags)) AS tag FROM decoded)
LEFT JOIN (SELECT page_id, pnl_id, pnl FROM exits) USING (page_id)
GROUP BY account_id, tag"""

JOURNAL_BACKFILL = f"""WITH decoded AS ({DECODE_JOURNAL}), opened AS ({CONTRACT_UNION}), bought AS ({FILTER_SPOT_SIDE}),
trades AS (
  SELECT account_id, 'Bybit' AS exchange, symbol AS asset, CAST(tie AS VARCHAR) AS trade_ref,
         CASE WHEN side = 'Buy' THEN 'Long' ELSE 'Short' END AS side, {iso_of_epoch_sql("entry_time")} AS entry_date,
         ROUND(exec_price, 5) AS entry_price
  FROM opened
  UNION ALL
  SELECT account_id, 'Coinbase', product_id, order_id, 'Long', strftime(timezone('UTC', first_ts), '%Y-%m-%dT%H:%M:%S'), price
  FROM bought
)
SELECT t.account_id, exchange, asset, trade_ref, side, entry_date, journal_database_id AS database_id, 'trade' AS name,
       entry_price, 'Cryptocurrency' AS market
FROM trades t JOIN trader_accounts a ON a.account_id = t.account_id
WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE d.account_id = t.account_id AND d.asset = t.asset
                  AND d.entry_date = t.entry_date AND lower(trim(d.exchange, ' \t\n\r')) = lower(t.exchange))"""

PAGE_REQUESTS_ROUNDTRIP = f"""WITH entries AS ({UNIFIED_JOURNAL})
SELECT e.account_id, exchange, asset, journal_database_id AS database_id, name, entry_price, entry_date, side, market
FROM entries e JOIN trader_accounts a ON a.account_id = e.account_id"""

CLOSED_PNL_CURVE = """WITH records AS (
  SELECT pnl_id, account_id, contract_type, symbol, created_at, closed_pnl FROM closed_pnl_records
  WHERE symbol IN (SELECT symbol FROM instruments WHERE contract_type IN ('inverse', 'usdt_perp'))
  QUALIFY row_number() OVER (PARTITION BY pnl_id ORDER BY poll_ts DESC) = 1
),
curve AS (
  SELECT *, SUM(coalesce(closed_pnl, 0)) OVER (PARTITION BY account_id, contract_type, symbol ORDER BY created_at, pnl_id) AS running_pnl
  FROM records
)
SELECT *, greatest(0, MAX(running_pnl) OVER (PARTITION BY account_id, contract_type, symbol ORDER BY created_at, pnl_id)) - running_pnl AS drawdown
FROM curve"""

FORCED_CLOSE_ORDERS = """WITH fills AS (
  SELECT * FROM perp_executions QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY poll_ts DESC) = 1
)
SELECT account_id, exec_type, symbol, cross_seq, side, CAST(SUM(closed_size) AS DOUBLE) AS closed_size,
       CAST(SUM(exec_fee) AS DOUBLE) AS exec_fee, CAST(SUM(exec_qty) AS DOUBLE) AS exec_qty,
       CAST(SUM(exec_value) AS DOUBLE) AS exec_value, MIN(exec_time) AS exec_time,
       ROUND(CAST(SUM(exec_price * exec_value) AS DOUBLE) / NULLIF(CAST(SUM(exec_value) AS DOUBLE), 0), 5) AS exec_price
FROM fills
WHERE contract_type = 'inverse' AND exec_type IN ('AdlTrade', 'BustTrade') AND side IS NOT NULL AND cross_seq IS NOT NULL
GROUP BY account_id, exec_type, symbol, cross_seq, side"""

MISSING_FILLS = """WITH entries AS (
  SELECT DISTINCT ON (account_id, contract_type, poll_ts, entry_pos) * FROM position_snapshots
),
polls AS (
  SELECT account_id, contract_type, symbol, poll_ts AS to_ts,
         SUM(CASE side WHEN 'Buy' THEN size WHEN 'Sell' THEN -size ELSE 0 END) AS net
  FROM entries GROUP BY ALL
),
pairs AS (
  SELECT *, lag(to_ts) OVER w AS from_ts, net - lag(net) OVER w AS size_change
  FROM polls WINDOW w AS (PARTITION BY account_id, contract_type, symbol ORDER BY to_ts)
),
fills AS (
  SELECT account_id, contract_type, symbol, CASE side WHEN 'Buy' THEN exec_qty ELSE -exec_qty END AS qty,
         CASE contract_type WHEN 'inverse' THEN exec_time ELSE trade_time END AS fill_time
  FROM (SELECT * FROM perp_executions QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY poll_ts DESC) = 1)
  WHERE exec_type = 'Trade' AND side IN ('Buy', 'Sell') AND contract_type IN ('inverse', 'usdt_perp')
),
changes AS (
  SELECT p.account_id, p.contract_type, p.symbol, from_ts, to_ts, size_change, coalesce(SUM(qty), 0) AS filled
  FROM pairs p LEFT JOIN fills f ON f.account_id = p.account_id AND f.contract_type = p.contract_type AND f.symbol = p.symbol
       AND fill_time > epoch_us(from_ts) / 1e6 AND fill_time <= epoch_us(to_ts) / 1e6
  WHERE from_ts IS NOT NULL GROUP BY ALL
)
SELECT *, size_change - filled AS missing FROM changes WHERE size_change <> filled"""
