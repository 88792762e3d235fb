"""One record per trade over all sources.

The collector, the brokers' exports and e-mailed statements report many trades two
or three times. A trade is its account and ticket: never its times or amounts, since
different trades can share these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.canonical import canonical_columns
from tradelens.operators.history import TradeHistory
from tradelens.operators.statements import statements_as_canonical
from tradelens.plans.ledger import checked_exports, combined_rows
from tradelens.plans.reports import current
from tradelens.plans.statements import statement_trades
from tradelens.schemas import CANONICAL_COLUMNS
from tradelens.sources.tables import layer_path, new_version, read_table, write_layer


def newest_first(sources: list[DataFrame]) -> DataFrame:
    """One row per account and ticket, whole, from the first of ``sources`` that holds it.

    The sources have the canonical columns and ``modified``, the time of the file. Within one,
    the latest file counts, then the greatest path, then the greatest row. ``inputs`` is the number of sources
    that hold the trade. Rows without a ticket are left out. One aggregation by account and
    ticket does it all, so a busy account is spread over many tasks.
    """
    values = [c for c in CANONICAL_COLUMNS if c not in ("account_id", "trade_id")]
    rows = None
    for rank, source in enumerate(sources):
        ranked = source.filter("trade_id IS NOT NULL").select(
            "account_id", "trade_id", F.lit(1 << rank).alias("_source"),
            F.struct(F.lit(-rank).alias("rank"), "modified", F.col("source_file").alias("file"), *values).alias("_row"))
        rows = ranked if rows is None else rows.unionByName(ranked)
    # Dealt out first: few trades repeat within a task, so sorting them there too would only cost spills.
    best = rows.repartition("account_id", "trade_id").groupBy("account_id", "trade_id").agg(F.max("_row").alias("_row"), F.bit_or("_source").alias("_sources"))
    return best.select("account_id", "trade_id", *[f"_row.{c}" for c in values], F.bit_count("_sources").cast("bigint").alias("inputs"))


def file_times(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, table).select(F.col("path").alias("source_file"), F.col("modification_time").alias("modified"))


def all_source_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The trade book's rows: current trades first, then exports, then statements."""
    collected = current(spark, folder).select(*CANONICAL_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("modified"))
    exported = combined_rows(spark, folder, checked_exports(spark, folder)).select(*canonical_columns(strict=False))
    exported = exported.filter("closed_at IS NOT NULL AND pnl IS NOT NULL")
    mailed = statements_as_canonical(statement_trades(spark, folder))
    return newest_first([collected,
                         exported.join(file_times(spark, folder, "broker_export_files"), "source_file", "left"),
                         mailed.join(file_times(spark, folder, "statement_mail"), "source_file", "left")])


def consolidated_trade_book(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical record per account and ticket across collector rows, exports and statements, written as a layer."""
    return write_layer(all_source_trades(spark, folder), layer_path(spark, folder, "trade_book"))


def backfill_trade_history(spark: SparkSession, folder: str) -> DataFrame:
    """Start a history with the current trades, and add those that only exports and statements hold.

    Returns each account's days that gained trades, with what they gained and their row of the daily mart afterwards.
    """
    history = TradeHistory(spark, new_version(layer_path(spark, folder, "trade_history")), current(spark, folder))
    added = history.add_missing(consolidated_trade_book(spark, folder), "backfill").withColumnsRenamed({"account_id": "_account", "date": "_date"})
    same = F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("date") == F.col("_date"))
    return history.mart().join(added, same).select(
        "account_id", "date", "added_trades", "added_pnl", "trade_count", "pnl", "cumulative_pnl", "overtrading", "stopout_count")
