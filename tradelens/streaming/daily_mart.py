"""A per-account daily mart kept current while broker rows stream in.

Each micro-batch of raw deliveries is merged into the stored current-trades
table (:class:`tradelens.operators.upsert.TradeStore`), then the mart days
of the calendar months it touched are recomputed from the stored trades and
written over those month partitions. A restated trade that moves to another
day touches both months, and late rows simply touch an old month, so no row
is ever dropped for lateness. Running totals are applied when the mart is
read; the stored part holds one row per account and day and is rewritten
only for touched months.

The months a batch touches are saved before the merge, so a batch replayed
after a failure finds them even though its merge already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators import daily as D
from tradelens.operators.canonical import latest_deliveries, type_deliveries
from tradelens.operators.months import MonthlyTable
from tradelens.operators.upsert import TradeStore
from tradelens.schemas import RAW_COLUMNS

MART_MONTH = "month"
DAYS = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("pnl", T.DecimalType(18, 2)), T.StructField("trade_count", T.LongType()),
    T.StructField("win_trades", T.LongType()), T.StructField("loss_trades", T.LongType()),
    T.StructField("stopout_count", T.LongType()), T.StructField(MART_MONTH, T.StringType())])


def within_months(col: str, months: list[str]):
    """``col`` falls in one of the yyyy-MM ``months``, as ranges Parquet can prune on."""
    cond = F.lit(False)
    for m in sorted(months):
        year, month = (int(x) for x in m.split("-"))
        nxt = f"{year + month // 12:04d}-{month % 12 + 1:02d}"
        start = F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{nxt}-01 00:00:00").cast("timestamp_ntz")
        cond = cond | ((F.col(col) >= start) & (F.col(col) < end))
    return cond


def raw_schema() -> T.StructType:
    fields = [T.StructField("account_id", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:-1]]
    fields.append(T.StructField("ingested_at", T.TimestampNTZType()))
    return T.StructType(fields)


class DailyMartStore:
    """Stored trades, the stored daily rows and the per-batch touched months under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trades = TradeStore(spark, f"{self.root}/current")
        self.days = MonthlyTable(spark, f"{self.root}/days", DAYS, MART_MONTH)
        self.touched = MonthlyTable(spark, f"{self.root}/touched", T.StructType([T.StructField("m", T.StringType())]), "m")

    def apply(self, batch_raw: DataFrame, batch: str) -> None:
        """Merge one batch and bring the days of the months it touches up to date."""
        incoming = latest_deliveries(batch_raw).persist()
        try:
            months = next((entry.months for entry in self.touched.log() if entry.batch == batch), None)
            homes = None
            if months is None:
                replaced = self.trades.replaced_months(incoming)
                homes = [r.home for r in replaced]
                new = type_deliveries(incoming).select(F.date_format("closed_at", "yyyy-MM")).distinct().collect()
                months = sorted({*(r.closed for r in replaced), *(r[0] for r in new)} - {None})
                self.touched.note(batch, months=months)
            self.trades.merge(incoming, batch, homes)
        finally:
            incoming.unpersist()
        if not months:
            return
        trades = self.trades.current()
        days = D.daily_rollup(trades.filter(within_months("closed_at", months)), ["account_id"],
                              stopouts=True)
        days = days.withColumn(MART_MONTH, F.date_format("date", "yyyy-MM"))
        # One placeholder row per touched month, so a month left without
        # trades still has its partition replaced.
        marks = self.spark.createDataFrame([(m,) for m in months], f"{MART_MONTH} string")
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in days.schema.fields
                 if f.name != MART_MONTH]
        rows = days.unionByName(marks.select(*empty, MART_MONTH))
        self.days.replace(rows.select(*DAYS.names), batch)

    def mart(self) -> DataFrame:
        """The daily mart with stop-outs: stored days plus running totals and the flag."""
        days = self.days.read().filter(F.col("account_id").isNotNull())
        marted = D.flag_overtrading(D.with_equity(days, ["account_id"]))
        return marted.select("account_id", "date", "pnl", "trade_count", "win_trades", "loss_trades",
                             "cumulative_pnl", "overtrading", "stopout_count")


def maintain_daily_mart(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Stream the raw rows landing in ``landing`` into the mart stored under ``root``.

    Runs until every landed file is processed (available-now trigger) and
    returns the mart. The stream's checkpoint and the stores' commit logs
    make a restart resume where it stopped. Batches are named by the id that the checkpoint gives
    the stream, so a new checkpoint over an existing store reads everything again, and loses nothing.
    """
    store = DailyMartStore(spark, root)
    stream = (spark.readStream.schema(raw_schema()).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.read.schema("id string").json(f"{checkpoint}/metadata").first().id
        store.apply(batch_df, f"{stream_id}-{batch_id}")

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.mart()
