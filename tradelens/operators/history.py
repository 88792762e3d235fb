"""A store of trades with its daily mart, which later finds can be added to.

Both are kept in months (see :mod:`tradelens.operators.months`). An addition rewrites only
the mart's months that it touches, and no stored trade. Running totals are applied when the mart is read, so those
of later days follow by themselves. The mart's months are replaced before the trades are added:
a job stopped in between finds the same trades missing again and repeats both steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.cleaning import money_sum
from tradelens.operators import daily as D
from tradelens.operators.months import MonthlyTable
from tradelens.schemas import CANONICAL_COLUMNS
from tradelens.sources.tables import stored

UNDATED = "none"


class TradeHistory:
    """Canonical trades, one per account and ticket, and their daily mart below ``path``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, trades: DataFrame):
        """``trades`` gives the columns' types and fills a store that is still empty."""
        dated = trades.select(*CANONICAL_COLUMNS, F.coalesce(F.date_format("closed_at", "yyyy-MM"), F.lit(UNDATED)).alias("month"))
        self.trades = MonthlyTable(spark, f"{path}/trades", dated.schema, "month")
        self.days = MonthlyTable(spark, f"{path}/days", self.day_rows(dated).schema, "month")
        if not self.trades.log():
            self.replace(dated, "first")

    def day_rows(self, dated: DataFrame) -> DataFrame:
        days = D.daily_rollup(dated.filter(F.col("month") != UNDATED), ["account_id"])
        return days.withColumn("month", F.date_format("date", "yyyy-MM"))

    def replace(self, dated: DataFrame, batch: str) -> None:
        self.days.replace(self.day_rows(dated), batch)
        self.trades.replace(dated, batch)

    def mart(self) -> DataFrame:
        """The daily mart with stop-outs of all stored trades."""
        return D.flag_overtrading(D.with_equity(self.days.read().drop("month"), ["account_id"]))

    def add_missing(self, trades: DataFrame, batch: str) -> DataFrame:
        """Add those of ``trades`` whose account and ticket the store lacks; stored ones never change.

        Returns the days that gained trades: ``account_id``, ``date``, ``added_trades`` and ``added_pnl``.
        """
        known = self.trades.read().select(F.col("account_id").alias("_account"), F.col("trade_id").alias("_trade"))
        same = F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("trade_id") == F.col("_trade"))
        month = F.coalesce(F.date_format("closed_at", "yyyy-MM"), F.lit(UNDATED)).alias("month")
        # Keys alone are compared with the stored ones; whole rows are read only for those that are missing.
        keys = trades.select("account_id", "trade_id").join(known, same, "left_anti")
        missing = stored(keys.toDF("_account", "_trade"), "missing-keys")
        found = F.col("account_id").eqNullSafe(F.col("_account")) & F.col("trade_id").eqNullSafe(F.col("_trade"))
        new = stored(trades.select(*CANONICAL_COLUMNS, month).join(missing, found, "left_semi"), "missing-trades")
        months = [row.month for row in new.select("month").distinct().collect()]
        if months:
            self.days.replace(self.day_rows(self.trades.read(months).unionByName(new)), batch)
            self.trades.add(new, batch)
        return new.filter(F.col("month") != UNDATED).groupBy("account_id", D.trading_date().alias("date")).agg(
            F.count("*").alias("added_trades"), money_sum("pnl").alias("added_pnl"))
