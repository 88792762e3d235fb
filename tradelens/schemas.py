"""Column names and types shared by every layer."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(20, 8)

# The fourteen fields of a broker history export, in their usual order.
EXPORT_FIELDS = [
    "ticket", "opening_time_utc", "closing_time_utc", "type", "lots", "symbol",
    "opening_price", "closing_price", "stop_loss", "take_profit", "commission",
    "swap", "profit", "close_reason",
]

# Lineage columns that the collector adds to each delivered row.
LINEAGE_FIELDS = ["broker", "source_type", "source_file"]

# broker_trades_raw: account, the export fields, lineage, arrival time.
RAW_COLUMNS = ["account_id", *EXPORT_FIELDS, *LINEAGE_FIELDS, "ingested_at"]

# Raw numeric fields and the canonical column each one becomes.
PRICE_FIELDS = {
    "lots": "position_size",
    "opening_price": "entry_price",
    "closing_price": "exit_price",
    "stop_loss": "stop_loss",
    "take_profit": "take_profit",
}
MONEY_FIELDS = {"commission": "commission", "swap": "swap", "profit": "pnl"}
NUMERIC_FIELDS = [*PRICE_FIELDS, *MONEY_FIELDS]

CANONICAL_COLUMNS = [
    "account_id", "trade_id", "opened_at", "closed_at", "side", "symbol",
    "position_size", "entry_price", "exit_price", "stop_loss", "take_profit",
    "commission", "swap", "pnl", "close_reason", "broker", "source_type",
    "source_file",
]

# Canonical trades plus the arrival time of the winning delivery.
CURRENT_COLUMNS = [*CANONICAL_COLUMNS, "ingested_at"]

STATEMENT_FIELDS = [
    "ticket", "open_time", "type", "size", "symbol", "open_price", "sl", "tp",
    "close_time", "close_price", "commission", "swap", "pnl",
]
STATEMENT_PRICES = ["size", "open_price", "sl", "tp", "close_price"]
STATEMENT_MONEY = ["commission", "swap", "pnl"]

LEDGER_COLUMNS = ["account_id", "open_time", "close_time", "symbol", "pnl"]

# Names a ledger-style export uses for the export fields.
LEDGER_RENAMES = {
    "opening_time_utc": "open_time",
    "closing_time_utc": "close_time",
    "profit": "pnl",
}

DAILY_MART_COLUMNS = [
    "account_id", "date", "pnl", "trade_count", "win_trades", "loss_trades",
    "cumulative_pnl", "overtrading",
]

# Trades per day above which a day counts as overtrading.
OVERTRADING_THRESHOLD = 40
