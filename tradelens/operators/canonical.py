"""Typing broker rows into canonical trades, and choosing the current version.

The collector delivers a closed trade more than once: exact repeats, and
later restatements with corrected swap and profit. The *current* trade of an
``(account_id, ticket)`` is its latest delivery; deliveries that arrive at the
same instant are ordered by their columns in table order, null lowest, so
exact repeats collapse and the choice never depends on partitioning.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import (
    BROKER_TIME, EXPORT_TIME, normalize_side, normalize_symbol, parse_time_lenient, parse_time_strict, to_decimal,
)
from tradelens.schemas import (
    CANONICAL_COLUMNS, CURRENT_COLUMNS, MONEY, MONEY_FIELDS, PRICE, PRICE_FIELDS,
    RAW_COLUMNS,
)


# Canonical time columns and the raw fields they are read from.
TIMES = {"opened_at": "opening_time_utc", "closed_at": "closing_time_utc"}

# Deliveries that one task sorts at a time, about 100 MB.
ROWS_A_TASK = 250_000


def canonical_columns(strict: bool = True) -> list:
    """Expressions that type raw broker fields into the canonical schema.

    A malformed time fails the job, unless ``strict`` is off: then it is null, and the spellings of export files are read.
    """
    def time(name):
        return parse_time_strict(name, name) if strict else parse_time_lenient(name, EXPORT_TIME)

    exprs = [
        F.col("account_id").cast("bigint").alias("account_id"),
        F.col("ticket").alias("trade_id"),
        time("opening_time_utc").alias("opened_at"),
        time("closing_time_utc").alias("closed_at"),
        normalize_side("type").alias("side"),
        normalize_symbol("symbol").alias("symbol"),
    ]
    exprs += [to_decimal(raw, PRICE).alias(out) for raw, out in PRICE_FIELDS.items()]
    exprs += [to_decimal(raw, MONEY).alias(out) for raw, out in MONEY_FIELDS.items()]
    exprs += [F.col(c) for c in ("close_reason", "broker", "source_type", "source_file")]
    return exprs


def build_canonical(raw: DataFrame) -> DataFrame:
    """Type every raw row into the 18 canonical columns, dropping none.

    A single projection: no shuffle, and it fuses with the scan. A malformed
    non-empty time fails the job rather than silently becoming null.
    """
    return raw.select(*canonical_columns())


def delivery_order() -> list:
    """Latest ingested_at first, then the greatest row in table order, null lowest."""
    rest = [c for c in RAW_COLUMNS if c not in ("account_id", "ticket", "ingested_at")]
    return [F.col("ingested_at").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]]


def dealt_by_trade(deliveries: DataFrame, rows: int) -> DataFrame:
    """``deliveries``, ``rows`` in number, dealt out by account and ticket.

    A session's number of shuffle partitions is fixed, so large tables get more: a task then
    sorts about ``ROWS_A_TASK`` rows at most, and needs neither more memory nor spills as tables grow.
    """
    needed = ceil(rows / ROWS_A_TASK)
    if needed > int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return deliveries.repartition(needed, "account_id", "ticket")
    return deliveries.repartition("account_id", "ticket")


def latest_deliveries(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """One raw row per (account_id, ticket): the delivery that wins.

    Rows without a ticket cannot be matched to a trade and are ignored. The
    rows of each key are ranked by :func:`delivery_order` and the first is
    kept: one shuffle keyed by account and ticket (so a hot account spreads
    over many tasks) and one sort within each partition. The rows are dealt out first, since
    Spark would otherwise also sort them before the shuffle, which drops few rows and spills many.
    ``rows`` is the number of deliveries, or more, if already known.
    """
    w = Window.partitionBy("account_id", "ticket").orderBy(*delivery_order())
    dealt = dealt_by_trade(raw.filter(F.col("ticket").isNotNull()), raw.count() if rows is None else rows)
    ranked = dealt.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).select(*RAW_COLUMNS)


def type_deliveries(latest: DataFrame) -> DataFrame:
    """Canonical trades of the rows that :func:`latest_deliveries` returned."""
    return latest.select(*canonical_columns(), "ingested_at")


def with_times(latest: DataFrame) -> DataFrame:
    """``latest`` with its times parsed, to be stored; the raw time fields keep only text that is malformed."""
    parsed = latest.withColumns({name: parse_time_lenient(raw, BROKER_TIME) for name, raw in TIMES.items()})
    return parsed.withColumns({raw: F.when(F.col(name).isNull() & (F.col(raw) != ""), F.col(raw)) for name, raw in TIMES.items()})


def type_timed_deliveries(timed: DataFrame) -> DataFrame:
    """Canonical trades of the rows that :func:`with_times` returned; a malformed time fails whoever reads it."""
    typed = dict(zip(CURRENT_COLUMNS, [*canonical_columns(), F.col("ingested_at")]))
    return timed.select(*[F.coalesce(name, column).alias(name) if name in TIMES else column for name, column in typed.items()])


def current_trades(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """The current canonical trades: winners of :func:`latest_deliveries`, typed."""
    return type_deliveries(latest_deliveries(raw, rows))


def current_trades_as_of(raw: DataFrame, cutoff) -> DataFrame:
    """Current trades as they stood when only rows ingested before ``cutoff`` existed."""
    cutoff_col = F.lit(cutoff).cast("timestamp_ntz")
    return current_trades(raw.filter(F.col("ingested_at") < cutoff_col))


__all__ = [
    "CANONICAL_COLUMNS", "CURRENT_COLUMNS", "build_canonical", "canonical_columns",
    "current_trades", "current_trades_as_of", "latest_deliveries", "type_deliveries",
]
