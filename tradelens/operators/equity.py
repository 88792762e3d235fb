"""Trade-level equity curves, drawdown, drawdown episodes and losing streaks.

All of them are running totals along each account's (or the whole book's)
close-time sequence and use the two-level scan of
:mod:`tradelens.operators.sequence`, so no account, however active, lands
in a single task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.sequence import PIECE, in_order, running_count, running_sum
from tradelens.schemas import MONEY
from tradelens.sources.tables import stored


def close_order(by: Sequence[str], tie: Sequence[str] = ("trade_id",)) -> list[Column]:
    """Close time (nulls last), then the tie-breakers as text."""
    return [F.col("closed_at").asc_nulls_last(), *[F.col(c).asc() for c in tie]]


def trade_equity_curve(trades: DataFrame, by: Sequence[str] = ("account_id",),
                       tie: Sequence[str] = ("trade_id",), first: str | None = None) -> DataFrame:
    """Key columns, closed_at and pnl of every trade, with cum_pnl, peak and drawdown after it.

    cum_pnl is the running PnL (null on a trade without PnL, resuming after
    it); peak is the highest cum_pnl so far, starting at the first value
    rather than 0; drawdown = cum_pnl - peak is never positive.

    The trades are cut into pieces along the full order (column ``piece``), so neither a
    busy account nor a single busy timestamp lands in one task. ``first`` names a column that never falls
    along the order; pieces then follow it across accounts.
    """
    by, period = list(by), [first] if first else []
    order = close_order(by, tie)
    rows = in_order(trades.select(*dict.fromkeys([*period, *by, *tie, "closed_at", "pnl"])), [*period, *by], order)
    curve = running_sum(rows, by, order, "pnl", F.col(PIECE), out="cum_pnl", peak="peak")
    return with_drawdown(curve)


def with_drawdown(curve: DataFrame) -> DataFrame:
    return (curve.withColumn("cum_pnl", F.col("cum_pnl").cast(MONEY))
            .withColumn("peak", F.col("peak").cast(MONEY))
            .withColumn("drawdown", (F.col("cum_pnl") - F.col("peak")).cast(MONEY)))


def continued(curve: DataFrame, before: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """``curve`` as it goes on from an earlier one, whose ``total`` PnL and ``high``est level ``before`` holds for each group."""
    if by:
        joined = curve.join(before, list(by), "left")
    else:
        total, high = before.first()
        joined = curve.withColumn("total", F.lit(total).cast(MONEY)).withColumn("high", F.lit(high).cast(MONEY))
    start = F.coalesce("total", F.lit(0))
    moved = joined.withColumn("peak", F.when(F.col("peak").isNotNull(), F.greatest(F.col("peak") + start, "high")))
    return with_drawdown(moved.withColumn("cum_pnl", F.col("cum_pnl") + start)).drop("total", "high")


def stretches(trades: DataFrame, by: Sequence[str] = ("account_id",), tie: Sequence[str] = ("trade_id",),
              *totals: Column) -> DataFrame:
    """Sum up stretches of the close-time order, so that drawdown needs no stored curve.

    Each row describes one stretch by itself: ``total`` PnL, the ``high`` and ``low`` of its running PnL, and ``fall``, the
    deepest drop below its own high; plus ``totals``. Stretches are even shares of the whole
    order (column ``piece``), so a busy account or a busy moment is spread over many tasks.
    """
    by = list(by)
    order = close_order(by, tie)
    dealt = trades.repartitionByRange(*[F.col(c) for c in by], *order).withColumn(PIECE, F.spark_partition_id())
    return summed_up(dealt, by, order, *totals)


def summed_up(dealt: DataFrame, by: Sequence[str], order: Sequence[Column], *totals: Column) -> DataFrame:
    """One row for each ``piece`` of each group, as :func:`stretches` describes them; ``order`` holds within a piece."""
    so_far = Window.partitionBy(*by, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    run = dealt.withColumn("_run", F.when(F.col("pnl").isNotNull(), F.sum("pnl").over(so_far)))
    run = run.withColumn("_high", F.max("_run").over(so_far))
    return run.groupBy(*by, PIECE).agg(
        F.coalesce(F.sum("pnl"), F.lit(0)).alias("total"), F.max("_run").alias("high"), F.min("_run").alias("low"),
        F.min(F.col("_run") - F.col("_high")).alias("fall"), *totals)


def joined_falls(pieces: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """``pieces`` with ``fall`` measured from the highest level of all stretches up to each one."""
    earlier = Window.partitionBy(*by).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("_start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    placed = placed.withColumn("_peak", F.max(F.col("_start") + F.col("high")).over(earlier))
    return placed.withColumn("fall", F.least("fall", F.col("_start") + F.col("low") - F.col("_peak"))).drop("_start", "_peak")


def drawdown_episodes(curve: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Each run of consecutive under-water trades, with depth, trough and recovery.

    Over the rows with a cum_pnl, every row at its peak (drawdown 0) starts
    a new segment; the under-water rows of a segment form one episode, and
    the row that starts the next segment is its recovery.
    """
    by = list(by)
    order = close_order(by)
    rows = curve.filter(F.col("cum_pnl").isNotNull()).select(*by, "trade_id", "closed_at", "drawdown", PIECE)
    rows = stored(running_count(rows, by, order, F.col("drawdown") == 0, F.col(PIECE), out="_seg"), "segments")
    sort_key = F.struct(F.col("closed_at").isNull(), F.col("closed_at"), F.col("trade_id"))
    under = rows.filter(F.col("drawdown") < 0)
    episodes = under.groupBy(*by, "_seg").agg(
        F.min(sort_key).alias("_first"),
        F.min(F.struct(F.col("drawdown"), sort_key.alias("k"))).alias("_trough"),
        F.count("*").alias("trades"),
    )
    recoveries = rows.filter(F.col("drawdown") == 0).select(
        *by, (F.col("_seg") - 1).alias("_seg"), F.col("closed_at").alias("recovered_at"))
    episodes = episodes.join(recoveries, on=[*by, "_seg"], how="left")
    numbered = running_count(episodes, by, [F.col("_seg")], F.lit(True),
                             F.floor(F.col("_seg") / F.lit(4096)), out="episode_no")
    return numbered.select(
        *by, F.col("episode_no").cast("int"),
        F.col("_first.closed_at").alias("start_time"),
        F.col("_trough.k.closed_at").alias("trough_time"),
        F.col("_trough.drawdown").cast(MONEY).alias("depth"),
        F.col("trades").cast("bigint"), "recovered_at",
    )


def losing_streaks(trades: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Longest run of consecutive losing trades per group, its span and cost.

    Trades without a close time are left out. Every trade that is not a
    loss (zero, positive or missing PnL) ends a run, so the running count of
    such trades labels the runs. Pass a curve to use its pieces; plain trades are cut into pieces first.
    """
    by = list(by)
    order = close_order(by)
    closed = trades.filter(F.col("closed_at").isNotNull())
    if PIECE not in closed.columns:
        closed = in_order(closed.select(*by, "trade_id", "closed_at", "pnl"), by, order)
    not_loss = ~F.coalesce(F.col("pnl") < 0, F.lit(False))
    labelled = running_count(closed, by, order, not_loss, F.col(PIECE), out="_run")
    key = F.struct(F.col("closed_at"), F.col("trade_id"))
    runs = labelled.filter(F.col("pnl") < 0).groupBy(*by, "_run").agg(
        F.count("*").alias("_len"),
        F.min(key).alias("_start"),
        F.max(key).alias("_end"),
        F.sum("pnl").alias("_pnl"),
    )
    best = runs.groupBy(*by).agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"),
                       F.col("_end").alias("end"), F.col("_pnl").alias("pnl"))).alias("_best"))
    accounts = closed.select(*by).distinct()
    return accounts.join(best, on=by, how="left").select(
        *by,
        F.coalesce(-F.col("_best.neg_len"), F.lit(0)).cast("bigint").alias("max_streak"),
        F.col("_best.start.closed_at").alias("streak_start"),
        F.col("_best.end.closed_at").alias("streak_end"),
        F.col("_best.pnl").cast(MONEY).alias("streak_pnl"),
    )
