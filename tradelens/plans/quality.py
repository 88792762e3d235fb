"""Data-quality checks and delivery audits over the collector's broker rows.

A check returns the offending rows; no rows means it passes. Every check
is a grouped aggregation (partial aggregation first) or a filter, so it
scales with the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.cleaning import is_plain_number, normalize_symbol, parse_time_strict
from tradelens.plans.reports import raw_rows
from tradelens.schemas import NUMERIC_FIELDS, RAW_COLUMNS
from tradelens.sources.tables import read_table


def check_unique_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """(account_id, ticket, n) for tickets delivered in more than one row."""
    raw = raw_rows(spark, folder).filter(F.col("ticket").isNotNull())
    counts = raw.groupBy("account_id", "ticket").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") > 1)


def check_not_null_close_time(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without a closing time (null or empty text), repeats kept."""
    raw = raw_rows(spark, folder)
    c = F.col("closing_time_utc")
    return raw.filter(c.isNull() | (c == ""))


def numeric_coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw numeric texts that are not plain numbers, per column, with row counts.

    The eight columns are unpivoted with ``stack`` and filtered in the same
    stage, so only failing values reach the aggregation.
    """
    raw = raw_rows(spark, folder)
    pairs = ", ".join(f"'{c}', `{c}`" for c in NUMERIC_FIELDS)
    long = raw.selectExpr(f"stack({len(NUMERIC_FIELDS)}, {pairs}) AS (column_name, raw_value)")
    failing = long.filter(F.col("raw_value").isNotNull() & ~is_plain_number("raw_value"))
    return failing.groupBy("column_name", "raw_value").agg(F.count("*").alias("rows"))


def delivery_quality_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: rows, null tickets, exact repeats, redelivered tickets, late arrivals.

    Three aggregations, each reducing the next: distinct rows with their
    multiplicity, then tickets, then accounts.
    """
    raw = raw_rows(spark, folder)
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("_n"))
    closed = parse_time_strict("closing_time_utc", "closing_time_utc")
    delay_us = F.expr("timestampdiff(MICROSECOND, _closed, ingested_at)")
    with_delay = distinct_rows.withColumn("_closed", closed).withColumn("_delay", delay_us)
    late = F.col("_delay") > F.lit(7 * 24 * 3600 * 1_000_000)
    per_ticket = with_delay.groupBy("account_id", "ticket").agg(
        F.sum("_n").alias("_rows"),
        F.count("*").alias("_distinct"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("_late"),
        F.max("_delay").alias("_max_delay"),
    )
    per_account = per_ticket.groupBy("account_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("ticket").isNull(), F.col("_rows")).otherwise(0)).alias("null_ticket_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeat_rows"),
        F.count_if(F.col("ticket").isNotNull() & (F.col("_rows") > 1)).alias("redelivered_tickets"),
        F.sum("_late").alias("late_rows"),
        (F.max("_max_delay").cast("double") / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )
    return per_account.select(
        "account_id", *[F.col(c).cast("bigint").alias(c) for c in
                        ("rows", "null_ticket_rows", "exact_repeat_rows", "redelivered_tickets", "late_rows")],
        "max_delay_hours")


def orphan_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts delivering trades that are missing from the account directory.

    Rows are reduced to one per account before the anti-join, so the join
    only sees as many rows as there are accounts.
    """
    per_account = raw_rows(spark, folder).groupBy("account_id").agg(
        F.count("*").alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    known = read_table(spark, folder, "trading_accounts").select("account_id")
    return per_account.join(known, on="account_id", how="left_anti")


def restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trades delivered in two or more distinct versions, and the valid profit now.

    A version is a row's values apart from ingested_at. Rows are first
    grouped by version, then by ticket, so repeats of one version count once.
    """
    raw = raw_rows(spark, folder).filter(F.col("ticket").isNotNull())
    version_cols = [c for c in RAW_COLUMNS if c != "ingested_at"]
    rest = [c for c in version_cols if c not in ("account_id", "ticket")]
    versions = raw.groupBy(*version_cols).agg(
        F.count("*").alias("_n"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"))
    winner = F.struct(F.col("_last"), *[F.col(c) for c in rest])
    per_ticket = versions.groupBy("account_id", "ticket").agg(
        F.sum("_n").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.max(winner).alias("_w"))
    return per_ticket.filter(F.col("versions") >= 2).select(
        "account_id", "ticket", F.col("deliveries").cast("bigint"), F.col("versions").cast("bigint"),
        "first_ingested_at", "last_ingested_at", F.col("_w.profit").alias("current_profit"))


def symbol_normalization_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw symbol spelling, its cleaned instrument code and its row count."""
    raw = raw_rows(spark, folder).filter(F.col("symbol").isNotNull())
    counts = raw.groupBy(F.col("symbol").alias("raw_symbol")).agg(F.count("*").alias("rows"))
    return counts.select("raw_symbol", normalize_symbol("raw_symbol").alias("symbol"), "rows")
