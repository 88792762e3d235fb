"""Plain SQL statements of what ``corrections`` and ``backtests`` return, for DuckDB."""

from __future__ import annotations

from tradelens.plans.report_sql import CANONICAL_TRADES_AS_OF_SQL, CURRENT_TRADES_CTE

REPORT_CORRECTIONS_SQL = f"""WITH {CURRENT_TRADES_CTE},
reported AS ({CANONICAL_TRADES_AS_OF_SQL}),
n AS (SELECT account_id, trade_id, strftime(closed_at, '%Y-%m') AS month, pnl FROM current_trades),
r AS (SELECT account_id, trade_id, strftime(closed_at, '%Y-%m') AS month, pnl FROM reported),
marked AS (SELECT n.account_id, n.trade_id, n.month AS new_month, r.month AS old_month, r.trade_id IS NULL AS late,
    r.trade_id IS NOT NULL AND (n.pnl IS DISTINCT FROM r.pnl OR n.month IS DISTINCT FROM r.month) AS changed
  FROM n LEFT JOIN r USING (account_id, trade_id)),
touched AS (SELECT account_id, new_month AS month, trade_id, late, changed FROM marked WHERE late OR changed
  UNION SELECT account_id, old_month, trade_id, late, changed FROM marked WHERE changed),
t AS (SELECT account_id, month, count(*) FILTER (late) AS late_trades, count(*) FILTER (changed) AS changed_trades
  FROM touched WHERE month < '2024-07' GROUP BY ALL)
SELECT t.account_id, t.month,
  CAST(coalesce((SELECT sum(pnl) FROM r WHERE r.account_id = t.account_id AND r.month = t.month), 0) AS DECIMAL(18,2)) AS reported_pnl, late_trades,
  CAST(coalesce((SELECT sum(pnl) FROM n JOIN marked m USING (account_id, trade_id) WHERE m.late AND n.account_id = t.account_id AND n.month = t.month), 0) AS DECIMAL(18,2)) AS late_pnl,
  changed_trades,
  CAST(coalesce((SELECT sum(pnl) FROM n JOIN marked m USING (account_id, trade_id) WHERE m.changed AND n.account_id = t.account_id AND n.month = t.month), 0)
    - coalesce((SELECT sum(pnl) FROM r JOIN marked m USING (account_id, trade_id) WHERE m.changed AND r.account_id = t.account_id AND r.month = t.month), 0) AS DECIMAL(18,2)) AS changed_pnl,
  CAST(coalesce((SELECT sum(pnl) FROM n WHERE n.account_id = t.account_id AND n.month = t.month), 0) AS DECIMAL(18,2)) AS current_pnl
FROM t"""

TRADE_EXCURSIONS_SQL = f"""WITH {CURRENT_TRADES_CTE},
q AS (SELECT symbol, opened_at AS at, entry_price AS price FROM current_trades UNION ALL SELECT symbol, closed_at, exit_price FROM current_trades),
t AS (SELECT *, lower(trim(side)) = 'buy' AS buy FROM current_trades WHERE lower(trim(side)) IN ('buy', 'sell') AND entry_price IS NOT NULL AND opened_at <= closed_at)
SELECT account_id, trade_id, count(*) AS quotes,
  CAST(CASE WHEN any_value(buy) THEN any_value(entry_price) - min(price) ELSE max(price) - any_value(entry_price) END AS DECIMAL(20,8)) AS adverse_move,
  CAST(CASE WHEN any_value(buy) THEN max(price) - any_value(entry_price) ELSE any_value(entry_price) - min(price) END AS DECIMAL(20,8)) AS favourable_move
FROM t JOIN q ON q.symbol = t.symbol AND q.at BETWEEN t.opened_at AND t.closed_at AND q.price IS NOT NULL GROUP BY account_id, trade_id"""
