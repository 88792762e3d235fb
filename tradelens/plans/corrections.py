"""How results that were already reported have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.cleaning import money_sum
from tradelens.plans.canonical import canonical_trades_as_of
from tradelens.plans.reports import current


def report_corrections(spark: SparkSession, folder: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Per account and month before ``cutoff``, what was reported then, what counts now, and why they differ.

    A late trade was delivered after the cutoff. A changed one was delivered again with another
    PnL or month. Both states are reduced to month and PnL of each trade before they meet.
    """
    def state(trades, name):
        return trades.select("account_id", "trade_id", F.struct(F.date_format("closed_at", "yyyy-MM").alias("month"), "pnl").alias(name))

    both = state(current(spark, folder), "now").join(state(canonical_trades_as_of(spark, folder, cutoff), "then"), ["account_id", "trade_id"], "left")
    now, then = F.col("now"), F.col("then")
    late = then.isNull()
    changed = ~late & ~now.eqNullSafe(then)
    same_month = then.month.eqNullSafe(now.month)

    def entry(month, reported, valid):
        return F.struct(month.alias("month"), reported.alias("reported"), valid.alias("valid"))

    nothing = F.lit(None).cast("decimal(18,2)")
    entries = F.when(late | same_month, F.array(entry(now.month, then.pnl, now.pnl))).otherwise(
        F.array(entry(then.month, then.pnl, nothing), entry(now.month, nothing, now.pnl)))
    rows = both.select("account_id", late.alias("late"), changed.alias("changed"), F.inline(entries)).filter(F.col("month") < cutoff[:7])
    found = rows.groupBy("account_id", "month").agg(
        money_sum("reported").alias("reported_pnl"), F.count_if("late").alias("late_trades"), money_sum(F.when(F.col("late"), F.col("valid"))).alias("late_pnl"),
        F.count_if("changed").alias("changed_trades"), money_sum(F.when(F.col("changed"), F.coalesce("valid", F.lit(0)) - F.coalesce("reported", F.lit(0)))).alias("changed_pnl"),
        money_sum("valid").alias("current_pnl"))
    return found.filter("late_trades + changed_trades > 0")
