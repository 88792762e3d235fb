"""Merging batches of broker deliveries into a stored current-trades table.

The stored table holds one row per (account_id, ticket): the winning raw
delivery (kept for exact tie-breaking) and its typed canonical columns. It is
partitioned by the close month a key had when first stored, so a batch
rewrites only the months it touches: the months of its new keys and the
home months of the keys it updates. Merging keeps the greatest delivery, so
it is associative, commutative and idempotent: batches may come in any
order, and a replayed batch changes nothing. Changed months and the batch's name
are committed together (see :mod:`tradelens.operators.months`), so a job stopped
at any point resumes without losing or repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.cleaning import BROKER_TIME, parse_time_lenient
from tradelens.operators.canonical import canonical_columns, dealt_by_trade, delivery_order
from tradelens.operators.months import MonthlyTable
from tradelens.schemas import CURRENT_COLUMNS, RAW_COLUMNS

MONTH = "close_month"
NULL_MONTH = "none"


def close_month(raw_close: str = "closing_time_utc"):
    """yyyy-MM of a raw close time, or 'none' when it has none."""
    ts = parse_time_lenient(raw_close, BROKER_TIME)
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(NULL_MONTH))


def stored_form_with_home(winners: DataFrame) -> DataFrame:
    """Raw winners as stored: raw columns, typed columns and the key's home month."""
    typed = [e.alias(f"t_{n}") for e, n in zip(canonical_columns(), CURRENT_COLUMNS)]
    return winners.select(
        *RAW_COLUMNS, *typed, F.col("ingested_at").alias("t_ingested_at"),
        F.coalesce(F.col("_home"), close_month()).alias(MONTH))


def current_view(stored: DataFrame) -> DataFrame:
    """The current canonical trades held by a stored table."""
    return stored.select(*[F.col(f"t_{c}").alias(c) for c in CURRENT_COLUMNS])


class TradeStore:
    """A stored current-trades table at ``path`` with its commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MonthlyTable(spark, path, self.schema(), MONTH)

    def schema(self) -> T.StructType:
        """The stored schema, so the month partition is always read as text."""
        fields = [T.StructField("account_id", T.LongType())]
        fields += [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:-1]]
        fields += [T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("_home", T.StringType())]
        empty = self.spark.createDataFrame([], T.StructType(fields))
        return stored_form_with_home(empty).schema

    def stored(self, months: list[str] | None = None) -> DataFrame:
        return self.table.read(months)

    def committed(self) -> set[str]:
        """Names of the batches already merged."""
        return self.table.batches()

    def replaced_months(self, incoming: DataFrame) -> list:
        """For stored trades that ``incoming`` delivers again: their ``home`` months and the months they ``closed`` in."""
        known = self.stored().join(incoming.select("account_id", "ticket"), ["account_id", "ticket"], "left_semi")
        return known.select(F.col(MONTH).alias("home"), F.date_format("t_closed_at", "yyyy-MM").alias("closed")).distinct().collect()

    def merge(self, batch_raw: DataFrame, batch: str, homes: list[str] | None = None) -> None:
        """Merge one batch of raw rows, unless the commit log says it is done.

        ``homes`` are the home months of the keys it updates, if already looked up. A key keeps the month partition it was first stored in, even if a
        restatement changes its close time, so partitions only ever have
        rows replaced and never need deleting.
        """
        if batch in self.committed():
            return
        if batch_raw.filter(F.col("ticket").isNotNull()).isEmpty():
            self.table.note(batch)
            return
        # Ranked once, together with the stored rows.
        incoming = batch_raw.filter(F.col("ticket").isNotNull()).select(*RAW_COLUMNS, F.lit(None).cast("string").alias("_home"))
        if homes is None:
            homes = [r.home for r in self.replaced_months(incoming)]
        arrived = dict(incoming.groupBy(close_month()).count().collect())
        kept = self.stored(sorted({*homes, *arrived})).select(*RAW_COLUMNS, F.col(MONTH).alias("_home"))
        union = dealt_by_trade(kept.unionByName(incoming), kept.count() + sum(arrived.values()))
        # One sort per key: rank the deliveries and carry the stored home month.
        w = Window.partitionBy("account_id", "ticket").orderBy(*delivery_order())
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = (union.withColumn("_rank", F.row_number().over(w))
                  .withColumn("_home", F.max("_home").over(whole)))
        winners = ranked.filter(F.col("_rank") == 1).select(*RAW_COLUMNS, "_home")
        self.table.replace(stored_form_with_home(winners), batch)

    def current(self) -> DataFrame:
        return current_view(self.stored())
