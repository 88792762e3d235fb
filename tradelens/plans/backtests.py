"""What would have happened: pauses after stop-outs, other orders of the same trades, and how far the market moved around each trade."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.cleaning import is_stopout, money_sum, trimmed_side
from tradelens.operators.equity import joined_falls, stretches
from tradelens.operators.luck import random_drawdowns
from tradelens.operators.metrics import performance_summary
from tradelens.operators.ranges import BLOCK_BITS, ranges_within
from tradelens.plans.reports import current
from tradelens.schemas import MONEY, PRICE
from tradelens.sources.tables import stored


def pause_starts(trades: DataFrame, limits: Sequence[int]) -> DataFrame:
    """When each account's day reaches each of ``limits`` stop-outs: ``account_id``, ``stopout_limit``, ``day`` and ``pause``.

    A trade that a pause prevents has no stop-out either. Within a day that changes nothing, as
    such a stop-out would close after the pause began. But one held overnight may
    have been prevented on the day it was opened, so days are worked out again until
    nothing changes; a day only depends on earlier ones.
    """
    closed = trades.filter(is_stopout() & F.col("closed_at").isNotNull() & F.coalesce(F.col("opened_at") <= F.col("closed_at"), F.lit(True)))
    closed = closed.select("account_id", "opened_at", "closed_at", F.to_date("opened_at").alias("opened"), F.to_date("closed_at").alias("day"))
    overnight = F.coalesce(F.col("opened") < F.col("day"), F.lit(False))
    each = F.explode(F.array(*[F.lit(limit) for limit in limits])).alias("stopout_limit")
    nth = F.row_number().over(Window.partitionBy("account_id", "day").orderBy("closed_at"))
    within = stored(closed.filter(~overnight).withColumn("_n", nth).filter(F.col("_n") <= max(limits))
                    .select("account_id", "day", "closed_at", each), "stopouts")
    held = stored(closed.filter(overnight).select("*", each), "held-stopouts")
    starts, state = None, None
    while True:
        kept = held if starts is None else held.join(
            starts.select("account_id", "stopout_limit", F.col("day").alias("opened"), "pause"), ["account_id", "stopout_limit", "opened"], "left"
        ).filter("pause IS NULL OR opened_at <= pause")
        both = within.unionByName(kept.select(within.columns))
        nth = F.row_number().over(Window.partitionBy("account_id", "stopout_limit", "day").orderBy("closed_at"))
        starts = stored(both.withColumn("_n", nth).filter("_n = stopout_limit").select(
            "account_id", "stopout_limit", "day", F.col("closed_at").alias("pause")), "pauses")
        before, state = state, starts.agg(F.count("*"), F.sum(F.xxhash64(*starts.columns).cast("decimal(38,0)"))).first()
        if state == before:
            return starts


def stopout_pause_backtest(spark: SparkSession, folder: str, limits: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Each account's results had it opened no more trades on a day after one, two or three stop-outs."""
    trades = current(spark, folder)
    each = F.explode(F.array(*[F.lit(limit) for limit in limits])).alias("stopout_limit")
    rows = trades.select("account_id", "trade_id", "opened_at", "closed_at", "pnl", F.to_date("opened_at").alias("day"), each)
    rows = rows.join(pause_starts(trades, limits), ["account_id", "stopout_limit", "day"], "left")
    skipped = F.coalesce(F.col("opened_at") > F.col("pause"), F.lit(False))
    # A trade without PnL leaves the drawdown as it is, and so does one that never happened.
    replayed = rows.select("account_id", "stopout_limit", "trade_id", "closed_at", skipped.alias("skipped"),
                           F.when(skipped, F.col("pnl")).alias("missed"), F.when(~skipped, F.col("pnl")).alias("pnl"))
    by = ["account_id", "stopout_limit"]
    pieces = stretches(replayed, by, ["trade_id"], F.count_if("skipped").alias("skipped"), F.count("*").alias("trades"), F.sum("missed").alias("missed"))
    return joined_falls(pieces, by).groupBy(*by).agg(
        (F.sum("trades") - F.sum("skipped")).alias("kept_trades"), F.sum("skipped").alias("skipped_trades"),
        money_sum("total").alias("kept_pnl"), money_sum("missed").alias("skipped_pnl"), F.min("fall").cast(MONEY).alias("max_drawdown"))


def drawdown_luck(trades: DataFrame, **settings: int) -> DataFrame:
    """Each account's maximum drawdown beside those of random orders of its trades.

    ``deeper_share`` is the share of orders that fall at least as deep as the real one, ``typical_drawdown`` their
    median. Trades without PnL are left out. ``settings`` go to :func:`random_drawdowns`.
    """
    known = trades.filter("pnl IS NOT NULL").select("account_id", "trade_id", "closed_at", "pnl")
    actual = performance_summary(known).select("account_id", "trades", "max_drawdown")
    as_deep = F.size(F.filter("depths", lambda depth: depth <= F.col("max_drawdown")))
    return random_drawdowns(known, **settings).join(actual, "account_id").select(
        "account_id", "trades", "max_drawdown", (as_deep / F.size("depths")).alias("deeper_share"),
        F.element_at("depths", F.ceil(F.size("depths") / 2).cast("int")).alias("typical_drawdown"))


def drawdown_luck_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, how many random orders of its trades fall as deep as the real one; few mean that losses cluster."""
    return drawdown_luck(current(spark, folder))


def seconds(time: str):
    """Whole seconds since 1970 on the clock that ``time`` shows, whatever the session's time zone."""
    days = F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return ((days * 24 + F.hour(time)) * 60 + F.minute(time)) * 60 + F.second(time)


def price_ranges(spans: DataFrame, quotes: DataFrame) -> DataFrame:
    """Number, lowest and highest of a symbol's quotes within each span, both ends included.

    ``spans`` has ``symbol``, ``start`` and ``end``, ``quotes`` has ``symbol``, ``at`` and ``price``, all in whole seconds. A symbol's
    time is cut into blocks of twelve days. A span is looked up in each block it touches, mostly one, so no symbol is
    gathered in one task, and a block has at most one summed-up quote a second, however many trades there are.
    """
    block = lambda time: F.shiftright(time, BLOCK_BITS)
    moments = quotes.groupBy("symbol", "at").agg(F.count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"))
    parts = spans.filter("start <= end").withColumn("block", F.explode(F.sequence(block("start"), block("end"))))
    price = moments.schema["low"].dataType
    schema = T.StructType([*spans.schema.fields, T.StructField("n", T.LongType()), T.StructField("low", price), T.StructField("high", price)])
    found = moments.withColumn("block", block("at")).groupBy("symbol", "block").cogroup(parts.groupBy("symbol", "block")).applyInArrow(ranges_within, schema)
    return found.groupBy(*spans.columns).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def trade_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """For each trade, how far the market moved against it and in its favour while it was open.

    The entries and exits of all accounts' trades serve as the market's quotes.
    """
    trades = current(spark, folder).select("account_id", "trade_id", trimmed_side("side").alias("side"), "symbol", "entry_price", "exit_price",
                                           seconds("opened_at").alias("start"), seconds("closed_at").alias("end"))
    quotes = trades.select("symbol", F.inline(F.array(F.struct(F.col("start").alias("at"), F.col("entry_price").alias("price")),
                                                      F.struct(F.col("end").alias("at"), F.col("exit_price").alias("price"))))).dropna()
    spans = trades.filter("side IN ('buy', 'sell') AND symbol IS NOT NULL AND entry_price IS NOT NULL AND start <= end").drop("exit_price")
    below, above = F.col("entry_price") - F.col("low"), F.col("high") - F.col("entry_price")
    buy = F.col("side") == "buy"
    return price_ranges(spans, quotes).select(
        "account_id", "trade_id", F.col("n").alias("quotes"), F.when(buy, below).otherwise(above).cast(PRICE).alias("adverse_move"),
        F.when(buy, above).otherwise(below).cast(PRICE).alias("favourable_move"))
