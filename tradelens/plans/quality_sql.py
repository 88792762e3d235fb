"""Plain SQL statements of what the data-quality checks return.

Run in DuckDB over the input tables registered under their own names; the
tests compare them with the Spark jobs.
"""

from tradelens.plans.report_sql import _NUMBER_SHAPE, _time

CHECK_UNIQUE_TICKETS_SQL = """
SELECT account_id, ticket, count(*) AS n FROM broker_trades_raw
WHERE ticket IS NOT NULL GROUP BY account_id, ticket HAVING count(*) > 1"""

CHECK_NOT_NULL_CLOSE_TIME_SQL = """
SELECT * FROM broker_trades_raw WHERE closing_time_utc IS NULL OR closing_time_utc = ''"""

_NUMERIC = ["lots", "opening_price", "closing_price", "stop_loss", "take_profit", "commission", "swap",
            "profit"]

NUMERIC_COERCION_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM broker_trades_raw "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{_NUMBER_SHAPE}') GROUP BY {c}"
    for c in _NUMERIC)

DELIVERY_QUALITY_BY_ACCOUNT_SQL = f"""
WITH d AS (
  SELECT *, epoch_us(ingested_at) - epoch_us({_time('closing_time_utc')}) AS delay
  FROM broker_trades_raw
),
t AS (
  SELECT account_id, ticket, count(*) AS n FROM broker_trades_raw GROUP BY account_id, ticket
),
x AS (SELECT account_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM broker_trades_raw) GROUP BY 1)
SELECT d.account_id, count(*) AS rows,
  count(CASE WHEN ticket IS NULL THEN 1 END) AS null_ticket_rows,
  count(*) - max(x.distinct_rows) AS exact_repeat_rows,
  (SELECT count(*) FROM t WHERE t.account_id = d.account_id AND t.ticket IS NOT NULL AND t.n > 1)
    AS redelivered_tickets,
  count(CASE WHEN delay > CAST(604800000000 AS BIGINT) THEN 1 END) AS late_rows,
  max(delay) / 3600000000.0 AS max_delay_hours
FROM d JOIN x USING (account_id) GROUP BY d.account_id"""

ORPHAN_ACCOUNT_ROWS_SQL = """
SELECT account_id, count(*) AS rows, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at
FROM broker_trades_raw WHERE account_id NOT IN (SELECT account_id FROM trading_accounts)
GROUP BY account_id"""

_VERSION = ["account_id", "ticket", "opening_time_utc", "closing_time_utc", "type", "lots", "symbol",
            "opening_price", "closing_price", "stop_loss", "take_profit", "commission", "swap", "profit",
            "close_reason", "broker", "source_type", "source_file"]
_ORDER = ", ".join(["ingested_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in _VERSION[2:]])

RESTATEMENT_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, ticket ORDER BY {_ORDER}) AS rn
  FROM broker_trades_raw WHERE ticket IS NOT NULL
),
v AS (SELECT DISTINCT {", ".join(_VERSION)} FROM broker_trades_raw WHERE ticket IS NOT NULL)
SELECT r.account_id, r.ticket, count(*) AS deliveries,
  (SELECT count(*) FROM v WHERE v.account_id = r.account_id AND v.ticket = r.ticket) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  max(CASE WHEN rn = 1 THEN profit END) AS current_profit
FROM r GROUP BY r.account_id, r.ticket
HAVING (SELECT count(*) FROM v WHERE v.account_id = r.account_id AND v.ticket = r.ticket) >= 2"""

SYMBOL_NORMALIZATION_MAP_SQL = """
SELECT symbol AS raw_symbol, upper(replace(symbol, 'm', '')) AS symbol, count(*) AS rows
FROM broker_trades_raw WHERE symbol IS NOT NULL GROUP BY 1"""
