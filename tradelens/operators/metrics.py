"""Headline metrics and per-group breakdowns of closed trades.

Every metric is one grouped aggregation with partial (map-side)
aggregation, so skewed groups are combined before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import (
    exact_mean, is_loss, is_stopout, is_win, money_sum, percent, trimmed_side,
)
from tradelens.operators.equity import joined_falls, stretches
from tradelens.schemas import MONEY


def performance_summary(trades: DataFrame, by: Sequence[str] = ("account_id",),
                        tie: Sequence[str] = ("trade_id",)) -> DataFrame:
    """Trades, total PnL, win rate, average win and loss, maximum drawdown.

    The win rate divides by all trades, zero and missing PnL included. The
    drawdown is measured after every trade along the close-time order, from summaries of stretches of it.
    """
    by, pnl = list(by), F.col("pnl")
    pieces = stretches(trades.select(*dict.fromkeys([*by, *tie, "closed_at", "pnl"])), by, tie,
                       F.count("*").alias("trades"), F.count_if(is_win(pnl)).alias("wins"), F.count_if(is_loss(pnl)).alias("losses"),
                       F.sum(F.when(is_win(pnl), pnl)).alias("won"), F.sum(F.when(is_loss(pnl), pnl)).alias("lost"))

    def mean(total, n):
        return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))

    return joined_falls(pieces, by).groupBy(*by).agg(
        F.coalesce(F.sum("trades"), F.lit(0)).alias("trades"), money_sum("total").alias("total_pnl"),
        percent(F.sum("wins"), F.sum("trades")).alias("win_rate"), mean("won", "wins").alias("avg_win"),
        mean("lost", "losses").alias("avg_loss"), F.min("fall").cast(MONEY).alias("max_drawdown"))


def leaderboard(summary: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by total PnL (ties by account id), ranked 1, 2, ...

    ``top`` is the report's length: a top-k sort keeps the best rows of each
    partition and merges them, and only those are ranked.
    """
    order = [F.col("total_pnl").desc(), F.col("account_id").asc()]
    best = summary.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "account_id", "total_pnl", "trades", "win_rate", "max_drawdown")


def win_loss_asymmetry(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    pnl = F.col("pnl")
    agg = trades.groupBy(*by).agg(
        exact_mean(F.when(is_win(pnl), pnl)).alias("avg_win"),
        exact_mean(F.when(is_loss(pnl), pnl)).alias("avg_loss"),
    )
    return agg.withColumn("win_loss_ratio", F.try_divide(F.col("avg_win"), F.abs(F.col("avg_loss"))))


def stopout_impact(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Actual PnL, PnL of the other trades, and the stop-outs' own PnL."""
    so = is_stopout()
    return trades.groupBy(*by).agg(
        money_sum("pnl").alias("actual_pnl"),
        money_sum(F.when(~so, F.col("pnl"))).alias("pnl_without_stopouts"),
        money_sum(F.when(so, F.col("pnl"))).alias("stopout_impact"),
    )


def stopout_frequency(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    return trades.groupBy(*by).agg(
        F.count("*").alias("trades"),
        F.count_if(is_stopout()).alias("stopouts"),
    ).withColumn("stopout_pct", percent(F.col("stopouts"), F.col("trades")))


def stopouts_by_symbol(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Stop-outs per instrument, most frequent first within each group."""
    by = list(by)
    return (trades.filter(is_stopout() & F.col("symbol").isNotNull())
            .groupBy(*by, "symbol").agg(F.count("*").alias("n"))
            .orderBy(*by, F.col("n").desc(), F.col("symbol")))


def symbol_distribution(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Trades, share of the group's trades and PnL per instrument.

    The share comes from a window over the already grouped rows, which hold
    one row per instrument.
    """
    by = list(by)
    grouped = trades.groupBy(*by, "symbol").agg(
        F.count("*").alias("trades"), money_sum("pnl").alias("pnl"))
    total = F.sum("trades").over(Window.partitionBy(*by))
    return grouped.select(*by, "symbol", "trades",
                          percent(F.col("trades"), total).alias("pct_of_trades"), "pnl")


def outcome_breakdown(trades: DataFrame, key, by: Sequence[str] = ("account_id",),
                      stopouts: bool = True) -> DataFrame:
    """Trades, PnL, win rate (and stop-outs) per group and ``key``."""
    aggs = [
        F.count("*").alias("trades"),
        money_sum("pnl").alias("pnl"),
        percent(F.count_if(is_win()), F.count("*")).alias("win_rate"),
    ]
    if stopouts:
        aggs.append(F.count_if(is_stopout()).alias("stopouts"))
    return trades.groupBy(*by, key).agg(*aggs)


def side_performance(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    return outcome_breakdown(trades, trimmed_side("side").alias("side"), by)


def hour_of_day_profile(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    closed = trades.filter(F.col("closed_at").isNotNull())
    return outcome_breakdown(closed, F.hour("closed_at").cast("int").alias("hour"), by,
                             stopouts=False)


def monthly_performance(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    closed = trades.filter(F.col("closed_at").isNotNull())
    month = F.date_format("closed_at", "yyyy-MM").alias("month")
    return closed.groupBy(*by, month).agg(
        F.count("*").alias("trades"),
        money_sum("pnl").alias("pnl"),
        F.count_if(is_win()).alias("win_trades"),
        F.count_if(is_loss()).alias("loss_trades"),
        F.count_if(is_stopout()).alias("stopouts"),
    ).select(*by, "month", "trades", "pnl", "win_trades", "loss_trades",
             percent(F.col("win_trades"), F.col("trades")).alias("win_rate"), "stopouts")


def outcome_label():
    pnl = F.col("pnl")
    return (F.when(pnl > 0, "win").when(pnl < 0, "loss").when(pnl == 0, "flat")
            .otherwise("unknown"))


def holding_time_profile(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Mean holding time in minutes for winning, losing, flat and unknown trades."""
    micros = F.expr("timestampdiff(MICROSECOND, opened_at, closed_at)")
    minutes = micros.cast("double") / F.lit(60_000_000.0)
    return trades.groupBy(*by, outcome_label().alias("outcome")).agg(
        F.count("*").alias("trades"),
        F.avg(minutes).alias("avg_holding_minutes"),
    )


def net_pnl_after_costs(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    agg = trades.groupBy(*by).agg(
        money_sum("pnl").alias("gross_pnl"),
        money_sum("commission").alias("commission"),
        money_sum("swap").alias("swap"),
    )
    return agg.withColumn(
        "net_pnl", (F.col("gross_pnl") + F.col("commission") + F.col("swap")).cast(MONEY))


def activity_span(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    closed = trades.filter(F.col("closed_at").isNotNull())
    return closed.groupBy(*by).agg(
        F.min("closed_at").alias("first_close"),
        F.max("closed_at").alias("last_close"),
        F.count_distinct(F.col("closed_at").cast("date")).alias("active_days"),
        F.count("*").alias("trades"),
    )


def stopout_reason_agreement(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Stop-outs by price equality against stop-outs the broker reports."""
    price = is_stopout()
    reason = F.coalesce(F.lower(F.trim(F.col("close_reason"))).isin("sl", "so"), F.lit(False))
    return trades.groupBy(*by).agg(
        F.count_if(price).alias("price_stopouts"),
        F.count_if(reason).alias("reason_stopouts"),
        F.count_if(price & reason).alias("both"),
        F.count_if(price & ~reason).alias("price_only"),
        F.count_if(reason & ~price).alias("reason_only"),
    )


def symbol_daily_activity(trades: DataFrame) -> DataFrame:
    closed = trades.filter(F.col("closed_at").isNotNull())
    return closed.groupBy(F.col("closed_at").cast("date").alias("date"), "symbol").agg(
        F.count("*").alias("trades"),
        F.count_distinct("account_id").alias("accounts"),
        money_sum("pnl").alias("pnl"),
        F.count_if(is_stopout()).alias("stopouts"),
    )


def filter_by_outcome(trades: DataFrame, outcome: str) -> DataFrame:
    """Wins (pnl > 0), losses (pnl < 0), flat (pnl = 0) or unknown (null pnl) trades."""
    return trades.filter(outcome_label() == F.lit(outcome))


def sort_chronologically(df: DataFrame, time_col: str = "closed_at",
                         tie: Sequence[str] = ("account_id", "trade_id")) -> DataFrame:
    """Ascending by time, missing times last, then the tie-breakers: a total order."""
    return df.orderBy(F.col(time_col).asc_nulls_last(), *[F.col(c).asc() for c in tie])


def weekday_performance(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Trades, PnL and win rate per ISO weekday of the close (1 = Monday ... 7 = Sunday)."""
    closed = trades.filter(F.col("closed_at").isNotNull())
    weekday = (F.weekday(F.col("closed_at").cast("date")) + 1).cast("int").alias("weekday")
    return outcome_breakdown(closed, weekday, by, stopouts=False)


def slipped_stopouts(trades: DataFrame, by: Sequence[str] = ("account_id",),
                     tolerance: float = 0.0005) -> DataFrame:
    """Stops that filled near, but not at, the stop loss, beside exact stop-outs.

    A slipped stop has a positive stop loss and an exit within ``tolerance``
    (a fraction of the stop price) of it without being equal; price-equality
    stop-out counts miss these trades.
    """
    sl, px = F.col("stop_loss"), F.col("exit_price")
    near = F.coalesce((sl > 0) & px.isNotNull() & (sl != px)
                      & (F.abs(px - sl) <= sl * F.lit(tolerance)), F.lit(False))
    return trades.groupBy(*by).agg(
        F.count_if(is_stopout()).alias("exact_stopouts"),
        F.count_if(near).alias("slipped_stopouts"),
        money_sum(F.when(near, F.col("pnl"))).alias("slipped_pnl"),
    )


def cost_drag_by_symbol(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Per instrument: gross PnL, commission plus swap, and the net result after them."""
    grouped = trades.groupBy(*by, "symbol").agg(
        F.count("*").alias("trades"),
        money_sum("pnl").alias("gross_pnl"),
        (F.coalesce(F.sum("commission"), F.lit(0)) + F.coalesce(F.sum("swap"), F.lit(0))).alias("_costs"),
    )
    return grouped.select(
        *by, "symbol", "trades", "gross_pnl", F.col("_costs").cast(MONEY).alias("costs"),
        (F.col("gross_pnl") + F.col("_costs")).cast(MONEY).alias("net_pnl"))


# Position-size bands in lots: upper bounds (exclusive) and their names.
SIZE_BANDS = [(0.05, "micro"), (0.5, "small"), (2.0, "standard")]


def size_band(c: str = "position_size"):
    size = F.col(c)
    band = F.when(size.isNull(), F.lit("unknown"))
    for upper, name in SIZE_BANDS:
        band = band.when(size < F.lit(upper), F.lit(name))
    return band.otherwise(F.lit("large"))


def trade_size_profile(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Trades, PnL, mean PnL and win rate per position-size band."""
    return trades.groupBy(*by, size_band().alias("size_band")).agg(
        F.count("*").alias("trades"),
        money_sum("pnl").alias("pnl"),
        exact_mean(F.col("pnl")).alias("avg_pnl"),
        percent(F.count_if(is_win()), F.count("*")).alias("win_rate"),
    )
