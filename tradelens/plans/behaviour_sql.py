"""Plain SQL statements of what the jobs in ``behaviour`` return, for DuckDB."""

from __future__ import annotations

from tradelens.plans.report_sql import _NUMBER_SHAPE, _SO, _TIME_SHAPE, CURRENT_TRADES_CTE

PERFORMANCE_CUBE_SQL = f"""WITH {CURRENT_TRADES_CTE},
t AS (SELECT *, strftime(closed_at, '%Y-%m') AS month FROM current_trades)
SELECT grouping(account_id) = 0 AS by_account, grouping(symbol) = 0 AS by_symbol, grouping(month) = 0 AS by_month,
  account_id, symbol, month, count(*) AS trades, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) AS pnl,
  count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (pnl < 0) AS losses,
  CAST(coalesce(sum(pnl) FILTER (pnl > 0), 0) AS DECIMAL(18,2)) AS win_pnl,
  CAST(coalesce(sum(pnl) FILTER (pnl < 0), 0) AS DECIMAL(18,2)) AS loss_pnl, count(*) FILTER ({_SO}) AS stopouts
FROM t GROUP BY CUBE (account_id, symbol, month)"""

# The most is open at the start of a day or at a moment when some trade opens.
OPEN_EXPOSURE_BY_DAY_SQL = f"""WITH {CURRENT_TRADES_CTE},
t AS (SELECT row_number() OVER () AS id, account_id, opened_at, closed_at, coalesce(position_size, 0) AS lots
      FROM current_trades WHERE closed_at > opened_at),
d AS (SELECT *, unnest(generate_series(date_trunc('day', opened_at)::TIMESTAMP, closed_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t),
m AS (SELECT DISTINCT account_id, day, greatest(opened_at, day) AS at FROM d),
l AS (SELECT m.account_id, m.day, m.at, count(*) AS n, sum(d.lots) AS lots FROM m JOIN d
      ON d.account_id = m.account_id AND d.day = m.day AND d.opened_at <= m.at AND d.closed_at > m.at GROUP BY ALL),
o AS (SELECT account_id, day, count(*) FILTER (closed_at > day + INTERVAL 1 DAY) AS n FROM d GROUP BY ALL)
SELECT l.account_id, CAST(l.day AS DATE) AS date, max(l.n) AS max_open_trades, CAST(max(l.lots) AS DECIMAL(20,8)) AS max_open_lots,
  any_value(o.n) AS overnight_trades FROM l JOIN o USING (account_id, day) GROUP BY l.account_id, l.day"""

TRADING_AFTER_STOPOUTS_SQL = f"""WITH {CURRENT_TRADES_CTE},
t AS (SELECT *, EXISTS (SELECT 1 FROM current_trades s WHERE s.account_id = c.account_id AND s.closed_at < c.opened_at
        AND s.closed_at >= c.opened_at - INTERVAL 1 HOUR AND s.stop_loss = s.exit_price) AS after_stopout
      FROM current_trades c WHERE opened_at IS NOT NULL)
SELECT account_id, after_stopout, count(*) AS trades, CAST(sum(position_size) AS DOUBLE) / count(position_size) AS avg_size,
  100.0 * count(*) FILTER (pnl > 0) / count(*) AS win_rate, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) AS total_pnl,
  CAST(sum(pnl) AS DOUBLE) / count(pnl) AS avg_pnl FROM t GROUP BY account_id, after_stopout"""

STOPOUT_IMPACT_BY_RULE_SQL = f"""WITH {CURRENT_TRADES_CTE},
t AS (SELECT account_id, pnl, 'price' AS rule, {_SO} AS hit FROM current_trades UNION ALL
      SELECT account_id, pnl, 'reason', coalesce(lower(trim(close_reason)) IN ('sl', 'so'), false) FROM current_trades)
SELECT account_id, rule, count(*) FILTER (hit) AS stopouts, 100.0 * count(*) FILTER (hit) / count(*) AS stopout_pct,
  CAST(coalesce(sum(pnl) FILTER (NOT hit), 0) AS DECIMAL(18,2)) AS pnl_without_stopouts,
  CAST(coalesce(sum(pnl) FILTER (hit), 0) AS DECIMAL(18,2)) AS stopout_impact FROM t GROUP BY account_id, rule"""

INSTRUMENT_PERFORMANCE_SQL = f"""WITH {CURRENT_TRADES_CTE},
t AS (SELECT c.account_id, upper(CASE WHEN w.symbol LIKE '%.m' THEN w.symbol[:-3] WHEN w.symbol LIKE '%m' THEN w.symbol[:-2] ELSE w.symbol END)
        AS instrument, c.symbol, c.pnl FROM winners w JOIN current_trades c ON c.account_id = w.account_id AND c.trade_id = w.ticket)
SELECT instrument, count(DISTINCT account_id) AS accounts, count(*) AS trades, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) AS pnl,
  100.0 * count(*) FILTER (pnl > 0) / count(*) AS win_rate, count(*) FILTER (instrument <> symbol) AS recoded_trades
FROM t GROUP BY instrument"""


def _bad_time(c: str) -> str:
    parsed = f"try_cast(replace(replace({c}, '.', '-'), 'T', ' ') AS TIMESTAMP)"
    return f"coalesce({c} <> '' AND (NOT regexp_full_match({c}, '{_TIME_SHAPE}') OR {parsed} IS NULL), false)"


LOAD_WITH_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT account_id, ticket, source_file, ingested_at, '{reason}' AS reason FROM broker_trades_raw WHERE {fault}" for reason, fault in {
        "no_ticket": "ticket IS NULL", "bad_time": f"{_bad_time('opening_time_utc')} OR {_bad_time('closing_time_utc')}",
        "no_close_time": "coalesce(closing_time_utc, '') = ''",
        "no_pnl": f"NOT coalesce(regexp_full_match(profit, '{_NUMBER_SHAPE}') AND try_cast(profit AS DECIMAL(18,2)) IS NOT NULL, false)"}.items())
