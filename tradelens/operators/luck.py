"""Whether an account's drawdown is deeper than chance explains.

The same trades in another order have another maximum drawdown. If few random
orders fall as deep as the real one, the losses came in clusters.

Drawing whole orders of a busy account would gather all its trades in one task,
again and again. Instead its trades are dealt at random into pieces a few times,
and each piece is summed up in random order. Any order of
the pieces is then a random order of all trades, so each dealing gives many
orders from a few thousand summaries. Small accounts have about one trade a piece.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.equity import summed_up
from tradelens.operators.sequence import PIECE
from tradelens.schemas import MONEY

AT_ONCE = 64


def reordered_falls(total: np.ndarray, high: np.ndarray, low: np.ndarray, fall: np.ndarray, orders: int, seed: int) -> np.ndarray:
    """Maximum drawdown of each of ``orders`` random orders of the pieces that the arrays describe.

    A few dozen random orders are each applied to pieces mixed anew a few times. Any two of the results are
    independent, so a share of them is as exact as with orders drawn one by one, which takes far longer.
    """
    rng, found = np.random.default_rng(seed), []
    drawn = rng.permuted(np.tile(np.arange(len(total)), (min(orders, AT_ONCE), 1)), axis=1)
    # Where each piece is as one trade, its total says all.
    single = (total == high).all() and (total == low).all() and not fall.any()
    for first in range(0, orders, AT_ONCE):
        at, mixed = drawn[:orders - first], rng.permutation(len(total))
        each = total[mixed][at]
        end = np.cumsum(each, axis=1)
        if single:
            found.append((end - np.maximum.accumulate(end, axis=1)).min(axis=1))
            continue
        start = end - each
        peak = np.maximum.accumulate(start + high[mixed][at], axis=1)
        between = (start + low[mixed][at])[:, 1:] - peak[:, :-1]
        found.append(np.minimum(between.min(axis=1, initial=0), fall.min()))
    return np.concatenate(found)


def random_drawdowns(trades: DataFrame, dealings: int = 8, orders: int = 512, pieces: int = 4096) -> DataFrame:
    """``account_id`` and ``depths``: the maximum drawdowns of ``dealings * orders`` random orders of each account's trades, ascending.

    ``trades`` has ``account_id``, ``trade_id`` and ``pnl`` without nulls. A trade's places follow from its key, not from
    its times, so repeated runs agree. With the usual settings a share of orders has a standard error of about 0.01.
    """
    dealt = trades.select("account_id", "trade_id", "pnl", F.explode(F.sequence(F.lit(1), F.lit(dealings))).alias("dealing"))
    place = F.xxhash64("dealing", "account_id", "trade_id")
    dealt = dealt.withColumn("place", F.xxhash64(F.lit("order"), place)).withColumn(PIECE, F.pmod(place, F.lit(pieces)))
    sums = summed_up(dealt, ["account_id", "dealing"], [F.col("place"), F.col("trade_id")])
    cents = [(F.col(c) * 100).cast("long").alias(c) for c in ("total", "high", "low", "fall")]

    def reorder(key, pdf):
        falls = [reordered_falls(*(dealing[c].to_numpy() for c in ("total", "high", "low", "fall")), orders, zlib.crc32(repr((*key, number)).encode()))
                 for number, dealing in pdf.sort_values(["dealing", PIECE]).groupby("dealing")]
        return type(pdf)({"account_id": pdf["account_id"].iloc[:1], "cents": [np.sort(np.concatenate(falls))]})

    found = sums.select("account_id", "dealing", PIECE, *cents).groupBy("account_id").applyInPandas(reorder, "account_id long, cents array<long>")
    return found.select("account_id", F.transform("cents", lambda c: (c.cast("decimal(18,0)") / 100).cast(MONEY)).alias("depths"))
