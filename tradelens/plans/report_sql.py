"""Plain SQL statements of what the trade reports return.

Each constant is a complete query over the input tables registered as views
under their own names (``broker_trades_raw``, ``trading_accounts``). They use
single global windows, the simplest correct formulation, and the tests run
them in DuckDB to check the distributed Spark plans row for row.
"""

from __future__ import annotations

_RAW_ORDER = [
    "opening_time_utc", "closing_time_utc", "type", "lots", "symbol", "opening_price",
    "closing_price", "stop_loss", "take_profit", "commission", "swap", "profit",
    "close_reason", "broker", "source_type", "source_file",
]

_TIME_SHAPE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"|[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_NUMBER_SHAPE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _time(c: str) -> str:
    norm = f"replace(replace({c}, '.', '-'), 'T', ' ')"
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
            f"WHEN regexp_full_match({c}, '{_TIME_SHAPE}') AND try_cast({norm} AS TIMESTAMP) IS NOT NULL "
            f"THEN try_cast({norm} AS TIMESTAMP) ELSE error('malformed time') END")


def _num(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER_SHAPE}') THEN try_cast({c} AS {t}) END"


_ORDER = ", ".join(["ingested_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in _RAW_ORDER])

# Common table expression: current_trades, the latest delivery per account and ticket, typed.
CURRENT_TRADES_CTE = f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ticket ORDER BY {_ORDER}) AS rn
    FROM broker_trades_raw WHERE ticket IS NOT NULL) WHERE rn = 1
),
current_trades AS (
  SELECT account_id, ticket AS trade_id,
    {_time('opening_time_utc')} AS opened_at,
    {_time('closing_time_utc')} AS closed_at,
    lower(type) AS side,
    upper(replace(symbol, 'm', '')) AS symbol,
    {_num('lots', 'DECIMAL(20,8)')} AS position_size,
    {_num('opening_price', 'DECIMAL(20,8)')} AS entry_price,
    {_num('closing_price', 'DECIMAL(20,8)')} AS exit_price,
    {_num('stop_loss', 'DECIMAL(20,8)')} AS stop_loss,
    {_num('take_profit', 'DECIMAL(20,8)')} AS take_profit,
    {_num('commission', 'DECIMAL(18,2)')} AS commission,
    {_num('swap', 'DECIMAL(18,2)')} AS swap,
    {_num('profit', 'DECIMAL(18,2)')} AS pnl,
    close_reason, broker, source_type, source_file, ingested_at
  FROM winners
)"""

_SO = "(stop_loss IS NOT NULL AND exit_price IS NOT NULL AND stop_loss = exit_price)"
_WIN = "count(CASE WHEN pnl > 0 THEN 1 END)"
_LOSS = "count(CASE WHEN pnl < 0 THEN 1 END)"
_MONEY_SUM = "CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2))"
_MEAN_WIN = "avg(CASE WHEN pnl > 0 THEN CAST(pnl AS DOUBLE) END)"
_MEAN_LOSS = "avg(CASE WHEN pnl < 0 THEN CAST(pnl AS DOUBLE) END)"

CURRENT_TRADES_SQL = f"WITH {CURRENT_TRADES_CTE} SELECT * FROM current_trades"

DAILY_MART_WITH_STOPOUTS_CTE = f"""{CURRENT_TRADES_CTE},
day_rows AS (
  SELECT account_id, CAST(closed_at AS DATE) AS date, {_MONEY_SUM} AS pnl,
    count(*) AS trade_count, {_WIN} AS win_trades, {_LOSS} AS loss_trades,
    count(CASE WHEN {_SO} THEN 1 END) AS stopout_count
  FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2
),
daily_mart AS (
  SELECT account_id, date, pnl, trade_count, win_trades, loss_trades,
    CAST(sum(pnl) OVER (PARTITION BY account_id ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative_pnl,
    trade_count > 40 AS overtrading, stopout_count
  FROM day_rows
)"""

DAILY_MART_WITH_STOPOUTS_SQL = f"WITH {DAILY_MART_WITH_STOPOUTS_CTE} SELECT * FROM daily_mart"

FIRMWIDE_DAILY_MART_SQL = f"""WITH {CURRENT_TRADES_CTE},
day_rows AS (
  SELECT CAST(closed_at AS DATE) AS date, {_MONEY_SUM} AS pnl,
    count(*) AS trade_count, {_WIN} AS win_trades, {_LOSS} AS loss_trades,
    count(CASE WHEN {_SO} THEN 1 END) AS stopout_count
  FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1
)
SELECT date, pnl, trade_count, win_trades, loss_trades,
  CAST(sum(pnl) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
    AS cumulative_pnl,
  trade_count > 40 AS overtrading, stopout_count
FROM day_rows"""


def _curve_cte(partition: str, order: str) -> str:
    return f"""{CURRENT_TRADES_CTE},
curve0 AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (
      {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum
  FROM current_trades
),
curve AS (
  SELECT *, CAST(cum AS DECIMAL(18,2)) AS cum_pnl,
    CAST(CASE WHEN cum IS NOT NULL THEN max(cum) OVER (
      {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
      AS DECIMAL(18,2)) AS peak
  FROM curve0
)"""


ACCOUNT_CURVE_CTE = _curve_cte("PARTITION BY account_id", "closed_at ASC NULLS LAST, trade_id")
FIRM_CURVE_CTE = _curve_cte("", "closed_at ASC NULLS LAST, account_id, trade_id")

TRADE_DRAWDOWN_SERIES_SQL = f"""WITH {ACCOUNT_CURVE_CTE}
SELECT account_id, trade_id, closed_at, cum_pnl, peak, CAST(cum_pnl - peak AS DECIMAL(18,2)) AS drawdown
FROM curve"""

FIRMWIDE_DRAWDOWN_SQL = f"""WITH {FIRM_CURVE_CTE}
SELECT account_id, trade_id, closed_at, cum_pnl, peak, CAST(cum_pnl - peak AS DECIMAL(18,2)) AS drawdown
FROM curve"""

_HEADLINE = f"""count(*) AS trades, {_MONEY_SUM} AS total_pnl,
    100.0 * {_WIN} / count(*) AS win_rate, {_MEAN_WIN} AS avg_win, {_MEAN_LOSS} AS avg_loss,
    CAST(min(cum_pnl - peak) AS DECIMAL(18,2)) AS max_drawdown"""

PERFORMANCE_SUMMARY_SQL = f"""WITH {ACCOUNT_CURVE_CTE}
SELECT account_id, {_HEADLINE} FROM curve GROUP BY account_id"""

FIRMWIDE_PERFORMANCE_SUMMARY_SQL = f"""WITH {FIRM_CURVE_CTE}
SELECT count(*) AS trades, {_MONEY_SUM} AS total_pnl,
  CASE WHEN count(*) > 0 THEN 100.0 * {_WIN} / count(*) END AS win_rate,
  {_MEAN_WIN} AS avg_win, {_MEAN_LOSS} AS avg_loss,
  CAST(min(cum_pnl - peak) AS DECIMAL(18,2)) AS max_drawdown
FROM curve"""

ACCOUNT_LEADERBOARD_SQL = f"""WITH {ACCOUNT_CURVE_CTE},
summary AS (SELECT account_id, {_HEADLINE} FROM curve GROUP BY account_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_pnl DESC, account_id) AS INTEGER) AS rank, *
           FROM summary)
SELECT rank, account_id, total_pnl, trades, win_rate, max_drawdown FROM ranked WHERE rank <= 100"""

PERFORMANCE_SLICE_SQL = f"""WITH {CURRENT_TRADES_CTE},
sliced AS (
  SELECT * FROM current_trades
  WHERE symbol IN ('XAUUSD', 'EURUSD')
    AND closed_at >= TIMESTAMP '2024-01-01 00:00:00' AND closed_at < TIMESTAMP '2024-07-01 00:00:00'
),
c0 AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (PARTITION BY account_id
      ORDER BY closed_at, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_pnl
  FROM sliced
),
curve AS (
  SELECT *, CASE WHEN cum_pnl IS NOT NULL THEN max(cum_pnl) OVER (PARTITION BY account_id
      ORDER BY closed_at, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS peak
  FROM c0
)
SELECT account_id, {_HEADLINE} FROM curve GROUP BY account_id"""

DRAWDOWN_EPISODES_SQL = f"""WITH {ACCOUNT_CURVE_CTE},
rows_ AS (
  SELECT account_id, trade_id, closed_at, cum_pnl - peak AS dd,
    row_number() OVER (PARTITION BY account_id ORDER BY closed_at ASC NULLS LAST, trade_id) AS pos
  FROM curve WHERE cum_pnl IS NOT NULL
),
seg AS (
  SELECT *, sum(CASE WHEN dd = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY account_id ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM rows_
),
ep AS (
  SELECT account_id, s, min(pos) AS first_pos, count(*) AS trades, min(dd) AS depth
  FROM seg WHERE dd < 0 GROUP BY account_id, s
)
SELECT ep.account_id,
  CAST(row_number() OVER (PARTITION BY ep.account_id ORDER BY ep.s) AS INTEGER) AS episode_no,
  f.closed_at AS start_time,
  (SELECT t.closed_at FROM seg t WHERE t.account_id = ep.account_id AND t.s = ep.s AND t.dd = ep.depth
     ORDER BY t.pos LIMIT 1) AS trough_time,
  CAST(ep.depth AS DECIMAL(18,2)) AS depth, ep.trades,
  r.closed_at AS recovered_at
FROM ep
JOIN seg f ON f.account_id = ep.account_id AND f.pos = ep.first_pos
LEFT JOIN seg r ON r.account_id = ep.account_id AND r.s = ep.s + 1 AND r.dd = 0"""

LOSING_STREAKS_SQL = f"""WITH {CURRENT_TRADES_CTE},
closed AS (
  SELECT account_id, trade_id, closed_at, pnl,
    sum(CASE WHEN pnl < 0 THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY closed_at, trade_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM current_trades WHERE closed_at IS NOT NULL
),
runs AS (
  SELECT account_id, run, count(*) AS len, min(closed_at) AS s, max(closed_at) AS e, sum(pnl) AS p
  FROM closed WHERE pnl < 0 GROUP BY account_id, run
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY len DESC, run) AS k
                 FROM runs) WHERE k = 1
)
SELECT a.account_id, coalesce(b.len, 0) AS max_streak, b.s AS streak_start, b.e AS streak_end,
  CAST(b.p AS DECIMAL(18,2)) AS streak_pnl
FROM (SELECT DISTINCT account_id FROM closed) a LEFT JOIN best b USING (account_id)"""

SMOOTHED_EQUITY_CURVE_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE}
SELECT account_id, date, cumulative_pnl,
  CASE WHEN count(*) OVER w = 5 THEN avg(CAST(cumulative_pnl AS DOUBLE)) OVER w END AS smooth_equity
FROM daily_mart
WINDOW w AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

RISK_TIMELINE_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE}
SELECT account_id, date, cumulative_pnl AS equity,
  CAST(cumulative_pnl - max(cumulative_pnl) OVER (PARTITION BY account_id ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS drawdown,
  trade_count, loss_trades, stopout_count
FROM daily_mart"""

REGIME_SUMMARY_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE}
SELECT account_id, overtrading, count(*) AS days, avg(CAST(pnl AS DOUBLE)) AS avg_pnl,
  avg(CAST(trade_count AS DOUBLE)) AS avg_trades,
  100.0 * count(CASE WHEN stopout_count > 0 THEN 1 END) / count(*) AS stopout_rate
FROM daily_mart GROUP BY account_id, overtrading"""

REGIME_AVERAGE_PNL_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE}
SELECT account_id, overtrading, avg(CAST(pnl AS DOUBLE)) AS avg_pnl
FROM daily_mart GROUP BY account_id, overtrading"""

OVERTRADING_THRESHOLD_SWEEP_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE},
thresholds AS (SELECT CAST(t AS INTEGER) AS threshold FROM range(10, 101, 10) r(t))
SELECT threshold, trade_count > threshold AS overtrading, count(*) AS days,
  avg(CAST(pnl AS DOUBLE)) AS avg_pnl, avg(CAST(trade_count AS DOUBLE)) AS avg_trades,
  100.0 * count(CASE WHEN stopout_count > 0 THEN 1 END) / count(*) AS stopout_rate
FROM daily_mart, thresholds GROUP BY 1, 2"""

DAILY_PNL_DISTRIBUTION_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE}
SELECT CAST(floor(pnl / 50) AS BIGINT) AS bucket, CAST(floor(pnl / 50) * 50 AS DECIMAL(18,2)) AS bucket_low,
  count(*) AS days
FROM daily_mart GROUP BY 1, 2"""

STOPOUT_IMPACT_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, {_MONEY_SUM} AS actual_pnl,
  CAST(coalesce(sum(CASE WHEN NOT {_SO} THEN pnl END), 0) AS DECIMAL(18,2)) AS pnl_without_stopouts,
  CAST(coalesce(sum(CASE WHEN {_SO} THEN pnl END), 0) AS DECIMAL(18,2)) AS stopout_impact
FROM current_trades GROUP BY account_id"""

STOPOUT_FREQUENCY_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, count(*) AS trades, count(CASE WHEN {_SO} THEN 1 END) AS stopouts,
  100.0 * count(CASE WHEN {_SO} THEN 1 END) / count(*) AS stopout_pct
FROM current_trades GROUP BY account_id"""

STOPOUTS_BY_SYMBOL_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, symbol, count(*) AS n
FROM current_trades WHERE {_SO} AND symbol IS NOT NULL GROUP BY account_id, symbol
ORDER BY account_id, n DESC, symbol"""

SYMBOL_DISTRIBUTION_SQL = f"""WITH {CURRENT_TRADES_CTE},
g AS (SELECT account_id, symbol, count(*) AS trades, {_MONEY_SUM} AS pnl
      FROM current_trades GROUP BY account_id, symbol)
SELECT account_id, symbol, trades,
  100.0 * trades / sum(trades) OVER (PARTITION BY account_id) AS pct_of_trades, pnl
FROM g"""

WIN_LOSS_ASYMMETRY_SQL = f"""WITH {CURRENT_TRADES_CTE},
g AS (SELECT account_id, {_MEAN_WIN} AS avg_win, {_MEAN_LOSS} AS avg_loss
      FROM current_trades GROUP BY account_id)
SELECT account_id, avg_win, avg_loss, avg_win / abs(avg_loss) AS win_loss_ratio FROM g"""

SIDE_PERFORMANCE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, trim(side) AS side, count(*) AS trades, {_MONEY_SUM} AS pnl,
  100.0 * {_WIN} / count(*) AS win_rate, count(CASE WHEN {_SO} THEN 1 END) AS stopouts
FROM current_trades GROUP BY 1, 2"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, CAST(hour(closed_at) AS INTEGER) AS hour, count(*) AS trades, {_MONEY_SUM} AS pnl,
  100.0 * {_WIN} / count(*) AS win_rate
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

MONTHLY_PERFORMANCE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, strftime(closed_at, '%Y-%m') AS month, count(*) AS trades, {_MONEY_SUM} AS pnl,
  {_WIN} AS win_trades, {_LOSS} AS loss_trades, 100.0 * {_WIN} / count(*) AS win_rate,
  count(CASE WHEN {_SO} THEN 1 END) AS stopouts
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

HOLDING_TIME_PROFILE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id,
  CASE WHEN pnl > 0 THEN 'win' WHEN pnl < 0 THEN 'loss' WHEN pnl = 0 THEN 'flat' ELSE 'unknown' END AS outcome,
  count(*) AS trades,
  avg(epoch_us(closed_at) - epoch_us(opened_at)) / 60000000.0 AS avg_holding_minutes
FROM current_trades GROUP BY 1, 2"""

NET_PNL_AFTER_COSTS_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, {_MONEY_SUM} AS gross_pnl,
  CAST(coalesce(sum(commission), 0) AS DECIMAL(18,2)) AS commission,
  CAST(coalesce(sum(swap), 0) AS DECIMAL(18,2)) AS swap,
  CAST(coalesce(sum(pnl), 0) + coalesce(sum(commission), 0) + coalesce(sum(swap), 0) AS DECIMAL(18,2))
    AS net_pnl
FROM current_trades GROUP BY account_id"""

ACCOUNT_ACTIVITY_SPAN_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, min(closed_at) AS first_close, max(closed_at) AS last_close,
  count(DISTINCT CAST(closed_at AS DATE)) AS active_days, count(*) AS trades
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY account_id"""

STOPOUT_REASON_AGREEMENT_SQL = f"""WITH {CURRENT_TRADES_CTE},
k AS (SELECT account_id, {_SO} AS p, coalesce(lower(trim(close_reason)) IN ('sl', 'so'), false) AS r
      FROM current_trades)
SELECT account_id, count(CASE WHEN p THEN 1 END) AS price_stopouts,
  count(CASE WHEN r THEN 1 END) AS reason_stopouts, count(CASE WHEN p AND r THEN 1 END) AS both,
  count(CASE WHEN p AND NOT r THEN 1 END) AS price_only, count(CASE WHEN r AND NOT p THEN 1 END) AS reason_only
FROM k GROUP BY account_id"""

SYMBOL_DAILY_ACTIVITY_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT CAST(closed_at AS DATE) AS date, symbol, count(*) AS trades, count(DISTINCT account_id) AS accounts,
  {_MONEY_SUM} AS pnl, count(CASE WHEN {_SO} THEN 1 END) AS stopouts
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

CLASSIFY_CLOSE_REASON_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, trade_id, close_reason, CASE WHEN {_SO} THEN 'so' ELSE 'normal' END AS derived_reason
FROM current_trades"""

STOPOUT_TRADES_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, trade_id, closed_at, symbol, stop_loss, exit_price, pnl FROM current_trades WHERE {_SO}"""

LOSING_TRADES_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, trade_id, closed_at, symbol, pnl FROM current_trades WHERE pnl < 0"""

BROKER_PERFORMANCE_SQL = f"""WITH {CURRENT_TRADES_CTE},
acc AS (SELECT account_id, lower(regexp_replace(trim(broker), '\\s+', ' ', 'g')) AS broker FROM trading_accounts)
SELECT a.broker, count(DISTINCT t.account_id) AS accounts, count(*) AS trades,
  CAST(coalesce(sum(t.pnl), 0) AS DECIMAL(18,2)) AS total_pnl,
  100.0 * count(CASE WHEN t.pnl > 0 THEN 1 END) / count(*) AS win_rate,
  count(CASE WHEN t.stop_loss IS NOT NULL AND t.exit_price IS NOT NULL AND t.stop_loss = t.exit_price
             THEN 1 END) AS stopouts
FROM current_trades t LEFT JOIN acc a USING (account_id) GROUP BY a.broker"""

APPROX_DAILY_ACTIVE_ACCOUNTS_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT CAST(closed_at AS DATE) AS date, count(DISTINCT account_id) AS active_accounts
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1"""

ACCOUNT_TRADES_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, trade_id, opened_at, closed_at, side, symbol, position_size, entry_price, exit_price,
  stop_loss, take_profit, commission, swap, pnl, close_reason, broker, source_type, source_file
FROM current_trades WHERE account_id = 1000001"""

UPSERT_CANONICAL_TRADES_SQL = CURRENT_TRADES_SQL

CANONICAL_TRADES_AS_OF_SQL = CURRENT_TRADES_SQL.replace(
    "FROM broker_trades_raw WHERE ticket IS NOT NULL",
    "FROM broker_trades_raw WHERE ticket IS NOT NULL AND ingested_at < TIMESTAMP '2024-07-01 00:00:00'")

BUILD_CANONICAL_SQL = f"""SELECT account_id, ticket AS trade_id,
    {_time('opening_time_utc')} AS opened_at,
    {_time('closing_time_utc')} AS closed_at,
    lower(type) AS side,
    upper(replace(symbol, 'm', '')) AS symbol,
    {_num('lots', 'DECIMAL(20,8)')} AS position_size,
    {_num('opening_price', 'DECIMAL(20,8)')} AS entry_price,
    {_num('closing_price', 'DECIMAL(20,8)')} AS exit_price,
    {_num('stop_loss', 'DECIMAL(20,8)')} AS stop_loss,
    {_num('take_profit', 'DECIMAL(20,8)')} AS take_profit,
    {_num('commission', 'DECIMAL(18,2)')} AS commission,
    {_num('swap', 'DECIMAL(18,2)')} AS swap,
    {_num('profit', 'DECIMAL(18,2)')} AS pnl,
    close_reason, broker, source_type, source_file
FROM broker_trades_raw"""

PUBLISH_LAYERS_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT strftime(closed_at, '%Y-%m') AS close_month, count(*) AS trades, {_MONEY_SUM} AS pnl
FROM current_trades GROUP BY 1"""

LAYER_CONTROL_TOTALS_SQL = f"""WITH {DAILY_MART_WITH_STOPOUTS_CTE},
canonical AS ({BUILD_CANONICAL_SQL})
SELECT 'raw' AS layer, count(*) AS rows, 19 AS columns, CAST(NULL AS DECIMAL(18,2)) AS total_pnl
  FROM broker_trades_raw
UNION ALL SELECT 'canonical', count(*), 18, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) FROM canonical
UNION ALL SELECT 'current', count(*), 19, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) FROM current_trades
UNION ALL SELECT 'daily_mart', count(*), 9, CAST(coalesce(sum(pnl), 0) AS DECIMAL(18,2)) FROM daily_mart"""

WEEKDAY_PERFORMANCE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, CAST(isodow(closed_at) AS INTEGER) AS weekday, count(*) AS trades, {_MONEY_SUM} AS pnl,
  100.0 * {_WIN} / count(*) AS win_rate
FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

_NEAR = ("(stop_loss > 0 AND exit_price IS NOT NULL AND stop_loss <> exit_price "
         "AND abs(exit_price - stop_loss) <= stop_loss * 0.0005)")

SLIPPED_STOPOUTS_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, count(CASE WHEN {_SO} THEN 1 END) AS exact_stopouts,
  count(CASE WHEN {_NEAR} THEN 1 END) AS slipped_stopouts,
  CAST(coalesce(sum(CASE WHEN {_NEAR} THEN pnl END), 0) AS DECIMAL(18,2)) AS slipped_pnl
FROM current_trades GROUP BY account_id"""

COST_DRAG_BY_SYMBOL_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id, symbol, count(*) AS trades, {_MONEY_SUM} AS gross_pnl,
  CAST(coalesce(sum(commission), 0) + coalesce(sum(swap), 0) AS DECIMAL(18,2)) AS costs,
  CAST(coalesce(sum(pnl), 0) + coalesce(sum(commission), 0) + coalesce(sum(swap), 0) AS DECIMAL(18,2))
    AS net_pnl
FROM current_trades GROUP BY account_id, symbol"""

TRADE_SIZE_PROFILE_SQL = f"""WITH {CURRENT_TRADES_CTE}
SELECT account_id,
  CASE WHEN position_size IS NULL THEN 'unknown' WHEN position_size < 0.05 THEN 'micro'
       WHEN position_size < 0.5 THEN 'small' WHEN position_size < 2.0 THEN 'standard' ELSE 'large' END
    AS size_band,
  count(*) AS trades, {_MONEY_SUM} AS pnl, avg(CAST(pnl AS DOUBLE)) AS avg_pnl,
  100.0 * {_WIN} / count(*) AS win_rate
FROM current_trades GROUP BY 1, 2"""

STOPOUT_DAY_RUNS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
days AS (
  SELECT account_id, CAST(closed_at AS DATE) AS date, {_MONEY_SUM} AS pnl, count(CASE WHEN {_SO} THEN 1 END) AS stopouts
  FROM current_trades WHERE closed_at IS NOT NULL GROUP BY 1, 2
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date)
    - row_number() OVER (PARTITION BY account_id, stopouts > 0 ORDER BY date) AS run FROM days
)
SELECT account_id, min(date) AS run_start, max(date) AS run_end, count(*) AS days,
  CAST(sum(stopouts) AS BIGINT) AS stopouts, {_MONEY_SUM} AS pnl
FROM marked WHERE stopouts > 0 GROUP BY account_id, run
"""

ACCOUNT_CURRENCY_NORMALIZED_PNL_SQL = f"""
WITH {CURRENT_TRADES_CTE},
priced AS (
  SELECT t.account_id, a.base_currency, t.pnl, (
    SELECT r.rate FROM exchange_rates r WHERE r.currency = a.base_currency AND r.date <= CAST(t.closed_at AS DATE)
    ORDER BY r.date DESC, r.rate_id DESC LIMIT 1) AS rate
  FROM current_trades t LEFT JOIN trading_accounts a ON a.account_id = t.account_id
)
SELECT account_id, base_currency, count(*) AS trades, {_MONEY_SUM} AS pnl,
  CAST(round(sum(CAST(pnl AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(18,8))), 2) AS DECIMAL(18,2)) AS pnl_usd,
  count(CASE WHEN pnl IS NOT NULL AND rate IS NULL THEN 1 END) AS unconverted_trades
FROM priced GROUP BY 1, 2
"""
