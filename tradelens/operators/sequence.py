"""Running totals over long ordered sequences without a single hot task.

A trade-level equity curve orders every trade of an account (or of the whole
book) in one sequence. A plain window partitioned by account sends a hot
account, or with no key the entire table, to one task. Here the rows are first
dealt out in order into pieces of even size (:func:`in_order`), and the running
total is computed per level:

1. within each piece, a window running sum and running maximum;
2. on the table of piece totals, the sum of all earlier pieces (the
   offset) and the highest level reached in earlier pieces;

and the levels are joined back. Pieces are cut along the full order, so rows that
tie on one timestamp, or have none, are split like any others. Results equal the
single-window answer on every row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.tables import stored

PIECE = "piece"


def in_order(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Store the rows in order and add ``piece``, a number that never falls along it.

    The pieces are stored because a second computation could cut them elsewhere.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in by], *order)
    return stored(ranged.withColumn(PIECE, F.spark_partition_id()), "in-order")


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str,
                bucket: Column, out: str = "cum", peak: str | None = None) -> DataFrame:
    """Add the running sum of ``value`` (and optionally its running maximum).

    ``order`` must be a total order within each ``by`` group and ``bucket``
    a non-decreasing function of it. Null values add nothing; the running
    sum is null on a null value's own row and resumes after it. The running
    maximum is taken over non-null rows only, so it starts at the first value
    rather than at 0.
    """
    by = list(by)
    v = F.col(value)
    local = df.withColumn("_b", bucket)
    w1 = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = local.withColumn("_lc", F.sum(v).over(w1))
    if peak:
        local = local.withColumn("_lp", F.max(F.when(v.isNotNull(), F.col("_lc"))).over(w1))

    aggs = [F.sum(v).alias("_tot")]
    if peak:
        aggs.append(F.max(F.when(v.isNotNull(), F.col("_lc"))).alias("_hi"))
    buckets = local.groupBy(*by, "_b").agg(*aggs)
    w2 = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_off", F.coalesce(F.sum("_tot").over(w2), F.lit(0)))
    keep = [*by, "_b", "_off"]
    if peak:
        buckets = buckets.withColumn("_pp", F.max(F.col("_off") + F.col("_hi")).over(w2))
        keep.append("_pp")

    joined = local.join(buckets.select(*keep), on=[*by, "_b"], how="inner")
    result = joined.withColumn(out, F.when(v.isNotNull(), F.col("_off") + F.col("_lc")))
    drop = ["_b", "_lc", "_off"]
    if peak:
        result = result.withColumn(
            peak, F.when(v.isNotNull(), F.greatest(F.col("_pp"), F.col("_off") + F.col("_lp"))))
        drop += ["_lp", "_pp"]
    return result.drop(*drop)


def running_count(df: DataFrame, by: Sequence[str], order: Sequence[Column], flag: Column,
                  bucket: Column, out: str) -> DataFrame:
    """Add the running number of rows (this one included) where ``flag`` holds."""
    counted = df.withColumn("_flag", F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    return running_sum(counted, by, order, "_flag", bucket, out=out).drop("_flag")
