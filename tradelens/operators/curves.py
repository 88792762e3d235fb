"""Stored equity curves that go on from where the trades changed.

A curve is kept in months. Each month's label holds a checksum of all trades up to its end, so a stored
month is right exactly as long as its label is. New or corrected
trades mostly close in the last months: these alone are ordered and summed again,
starting from the totals of the months before. Unchanged trades cost one scan.
"""

from __future__ import annotations

from hashlib import sha1
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.equity import continued, trade_equity_curve
from tradelens.operators.months import MonthlyTable
from tradelens.operators.sequence import PIECE
from tradelens.schemas import MONEY

CURVE = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("trade_id", T.StringType()), T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("pnl", MONEY), T.StructField("cum_pnl", MONEY), T.StructField("peak", MONEY), T.StructField("drawdown", MONEY),
    T.StructField("stretch", T.StringType()), T.StructField("label", T.StringType())])


def month_labels(trades: DataFrame) -> dict[str, str]:
    """Each close month (``none`` last) with its label, from one pass that adds up hashes."""
    content = F.sum(F.xxhash64("account_id", "trade_id", "closed_at", "pnl").cast("decimal(38,0)"))
    labels, state = {}, ""
    for month, n, total in sorted(trades.groupBy("month").agg(F.count("*"), content).collect()):
        state = sha1(f"{state} {month} {n} {total}".encode()).hexdigest()
        labels[month] = f"{month}-{state[:20]}"
    return labels


def stored_curve(trades: DataFrame, path: str, by: Sequence[str] = ("account_id",), tie: Sequence[str] = ("trade_id",)) -> DataFrame:
    """The equity curve of ``trades``, as :func:`~tradelens.operators.equity.trade_equity_curve` gives it, kept at ``path``.

    Months that are stored already are read; the others are computed and added.
    """
    month = F.coalesce(F.date_format("closed_at", "yyyy-MM"), F.lit("none"))
    trades = trades.select("account_id", "trade_id", "closed_at", "pnl", month.alias("month"))
    table = MonthlyTable(trades.sparkSession, path, CURVE, "label")
    labels = month_labels(trades)
    known = {label for entry in table.log() for label in entry.months}
    new = {month: label for month, label in labels.items() if label not in known}
    if new:
        curve = trade_equity_curve(trades.filter(F.col("month").isin(list(new))), by, tie, first="month")
        kept = [label for label in labels.values() if label in known]
        if kept:
            before = table.read(kept).groupBy(*by).agg(F.sum("pnl").alias("total"), F.max("peak").alias("high"))
            curve = continued(curve, before, by)
        label = F.create_map(*[F.lit(text) for pair in new.items() for text in pair])[F.col("month")]
        rows = curve.withColumn("label", label).withColumn("stretch", F.concat("label", F.format_string("-%08d", PIECE)))
        table.replace(rows.select(*CURVE.names), ",".join(new.values()))
    return table.read(list(labels.values())).withColumnRenamed("stretch", PIECE).drop("label")
