"""Daily marts: one row per group and calendar day of the close.

The daily table has at most one row per account per calendar day, so its
windows (running equity, smoothing, peaks) are bounded by the calendar and
stay small however many trades there are.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import exact_mean, is_loss, is_stopout, is_win, money_sum, percent
from tradelens.schemas import MONEY, OVERTRADING_THRESHOLD


def trading_date(ts: str = "closed_at"):
    """The calendar day on which a trade closed."""
    return F.col(ts).cast("date")


def daily_rollup(trades: DataFrame, by: Sequence[str] = (), *, time_col: str = "closed_at",
                 count_col: str | None = None, stopouts: bool = True,
                 stop_col: str = "stop_loss", exit_col: str = "exit_price") -> DataFrame:
    """Per group and day: PnL sum, trade count, wins, losses (and stop-outs).

    ``count_col=None`` counts every trade of the day, null PnL included;
    ``count_col='pnl'`` counts only trades with a PnL, as the ledger mart
    does. Trades without a close time have no day and are left out.
    """
    by = list(by)
    counted = F.count("*") if count_col is None else F.count(count_col)
    aggs = [
        money_sum("pnl").alias("pnl"),
        counted.alias("trade_count"),
        F.count_if(is_win("pnl")).alias("win_trades"),
        F.count_if(is_loss("pnl")).alias("loss_trades"),
    ]
    if stopouts:
        aggs.append(F.count_if(is_stopout(stop_col, exit_col)).alias("stopout_count"))
    return (
        trades.filter(F.col(time_col).isNotNull())
        .groupBy(*by, trading_date(time_col).alias("date"))
        .agg(*aggs)
    )


def with_equity(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative_pnl: the running sum of day PnL, no opening balance."""
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_pnl", F.sum("pnl").over(w).cast(MONEY))


def flag_overtrading(daily: DataFrame, threshold: int = OVERTRADING_THRESHOLD) -> DataFrame:
    """overtrading is true when the day's trade count is strictly above the threshold."""
    return daily.withColumn("overtrading", F.col("trade_count") > F.lit(threshold))


def daily_mart(trades: DataFrame, by: Sequence[str] = ("account_id",), *, stopouts: bool = True,
               count_col: str | None = None, time_col: str = "closed_at",
               stop_col: str = "stop_loss", exit_col: str = "exit_price",
               threshold: int = OVERTRADING_THRESHOLD) -> DataFrame:
    """The daily performance mart, with or without stop-out counts."""
    by = list(by)
    daily = daily_rollup(trades, by, time_col=time_col, count_col=count_col, stopouts=stopouts,
                         stop_col=stop_col, exit_col=exit_col)
    daily = flag_overtrading(with_equity(daily, by), threshold)
    cols = [*by, "date", "pnl", "trade_count", "win_trades", "loss_trades", "cumulative_pnl",
            "overtrading"]
    if stopouts:
        cols.append("stopout_count")
    return daily.select(*cols)


def smoothed_equity(daily: DataFrame, by: Sequence[str] = ("account_id",), n: int = 5) -> DataFrame:
    """Trailing mean of cumulative_pnl over ``n`` rows (not calendar days).

    The first ``n - 1`` rows of each group have no full frame and get null.
    """
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(-(n - 1), 0)
    c = F.col("cumulative_pnl")
    return daily.withColumn(
        "smooth_equity",
        F.when(F.count(c).over(w) == n, F.sum(c).over(w).cast("double") / F.lit(float(n))))


def risk_timeline(daily: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """End-of-day equity and its drawdown from the highest equity so far."""
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *by, "date",
        F.col("cumulative_pnl").alias("equity"),
        (F.col("cumulative_pnl") - F.max("cumulative_pnl").over(w)).cast(MONEY).alias("drawdown"),
        "trade_count", "loss_trades", "stopout_count",
    )


def regime_summary(daily: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Compare overtrading days with normal days, unweighted by trades."""
    return daily.groupBy(*by, "overtrading").agg(
        F.count("*").alias("days"),
        exact_mean(F.col("pnl")).alias("avg_pnl"),
        exact_mean(F.col("trade_count")).alias("avg_trades"),
        percent(F.count_if(F.col("stopout_count") > 0), F.count("*")).alias("stopout_rate"),
    )


def regime_average_pnl(daily: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Mean day PnL on overtrading days and on normal days."""
    return daily.groupBy(*by, "overtrading").agg(exact_mean(F.col("pnl")).alias("avg_pnl"))


def threshold_sweep(daily: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Regime comparison for several overtrading thresholds at once.

    Account-days are first reduced to one row per distinct trade count, so
    the fan-out over thresholds touches a table no larger than the largest
    day, however many days there are.
    """
    per_count = daily.groupBy("trade_count").agg(
        F.count("*").alias("_days"),
        F.sum("pnl").alias("_pnl"),
        F.count_if(F.col("stopout_count") > 0).alias("_so_days"),
    )
    swept = per_count.withColumn(
        "threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    over = F.col("trade_count") > F.col("threshold")
    grouped = swept.groupBy("threshold", over.alias("overtrading")).agg(
        F.sum("_days").alias("days"),
        F.sum("_pnl").alias("_pnl"),
        F.sum(F.col("trade_count") * F.col("_days")).alias("_trades"),
        F.sum("_so_days").alias("_so_days"),
    )
    return grouped.select(
        F.col("threshold").cast("int"), "overtrading", F.col("days").cast("bigint"),
        F.try_divide(F.col("_pnl").cast("double"), F.col("days").cast("double")).alias("avg_pnl"),
        F.try_divide(F.col("_trades").cast("double"), F.col("days").cast("double")).alias("avg_trades"),
        percent(F.col("_so_days"), F.col("days")).alias("stopout_rate"),
    )


def pnl_histogram(daily: DataFrame, width: int = 50) -> DataFrame:
    """Count days per fixed-width PnL bucket; bucket = floor(pnl / width)."""
    bucket = F.floor(F.col("pnl") / F.lit(width)).cast("bigint")
    return daily.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("days")).select(
        "bucket", (F.col("bucket") * F.lit(width)).cast(MONEY).alias("bucket_low"), "days")


def daily_stopout_counts(trades: DataFrame, by: Sequence[str] = ("account_id",),
                         stop_col: str = "stop_loss", exit_col: str = "exit_price") -> DataFrame:
    """Stop-outs per group and day, for the days that have any."""
    from tradelens.functions.cleaning import is_stopout
    by = list(by)
    return (trades.filter(is_stopout(stop_col, exit_col) & F.col("closed_at").isNotNull())
            .groupBy(*by, trading_date("closed_at").alias("date")).agg(F.count("*").alias("n")))


def attach_stopout_counts(daily: DataFrame, counts: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Left lookup of the day's stop-outs; days without any get 0.

    Both sides hold at most one row per group and day, so this join is
    keyed on small tables; :func:`daily_rollup` computes the same count in
    its own aggregation when the trades are at hand.
    """
    by = list(by)
    return (daily.join(counts, on=[*by, "date"], how="left")
            .withColumn("stopout_count", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")).drop("n"))
