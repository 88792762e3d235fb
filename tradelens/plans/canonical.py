"""Jobs that build, merge, publish and serve the canonical trade tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.cleaning import money_sum
from tradelens.operators import canonical as C
from tradelens.operators import daily as D
from tradelens.operators.upsert import TradeStore
from tradelens.plans.reports import current, raw_rows
from tradelens.schemas import CANONICAL_COLUMNS, CURRENT_COLUMNS
from tradelens.sources.tables import layer_path, new_version, write_layer

log = logging.getLogger(__name__)


def build_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row typed into the canonical schema, written as the canonical layer.

    Repeats and restatements are kept. A malformed time fails the job before
    the layer is replaced.
    """
    canonical = C.build_canonical(raw_rows(spark, folder))
    return write_layer(canonical, layer_path(spark, folder, "canonical"))


def batch_label(unit: str = "quarter"):
    """Calendar period of ingested_at that names a batch: 'yyyy', 'yyyy-Qn' or 'yyyy-MM'."""
    at = F.col("ingested_at")
    if unit == "year":
        return F.year(at).cast("string")
    if unit == "month":
        return F.date_format(at, "yyyy-MM")
    if unit == "quarter":
        return F.concat(F.year(at).cast("string"), F.lit("-Q"), F.quarter(at).cast("string"))
    raise ValueError(f"unknown batch unit: {unit}")


def ingestion_batches(raw: DataFrame, unit: str = "quarter") -> dict[str, str]:
    """Each calendar period of ingestion with a name that changes when its rows do."""
    label = F.coalesce(batch_label(unit), F.lit("undated"))
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    found = raw.groupBy(label.alias("label")).agg(F.count("*").alias("n"), content.alias("content")).collect()
    return {r.label: f"{r.label}:{r.n}:{r.content}" for r in sorted(found)}


def upsert_canonical_trades(spark: SparkSession, folder: str, unit: str = "year") -> DataFrame:
    """Merge the raw rows into the stored trades table batch by batch, in ingestion order.

    Batches already in the store's commit log are skipped, so a stopped job
    resumes where it left off, and re-running the whole job changes nothing. A
    period that has gained rows since is merged again, which is harmless for its old rows.
    """
    raw = raw_rows(spark, folder)
    store = TradeStore(spark, layer_path(spark, folder, "current_trades"))
    label = batch_label(unit)
    for period, batch in ingestion_batches(raw, unit).items():
        rows = F.col("ingested_at").isNull() if period == "undated" else label == F.lit(period)
        store.merge(raw.filter(rows), batch)
    return store.current()


def canonical_trades_as_of(spark: SparkSession, folder: str,
                           cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """The current trades as they stood when only rows ingested before ``cutoff`` existed."""
    return C.current_trades_as_of(raw_rows(spark, folder), cutoff).select(*CURRENT_COLUMNS)


def publish_layers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the current trades partitioned by close month and return the manifest.

    Publishing again replaces the dataset. Trades without a close time go
    to the null partition.
    """
    target = target or layer_path(spark, folder, "published/current_trades")
    trades = current(spark, folder).withColumn("close_month", F.date_format("closed_at", "yyyy-MM"))
    published = write_layer(trades, target, ["close_month"])
    return published.groupBy("close_month").agg(
        F.count("*").alias("trades"), money_sum("pnl").alias("pnl"))


def materialize_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` below ``path`` and point the external catalog table ``name`` to it.

    The table changes at once, after the rows are complete, so a reader finds either the old
    rows or the new ones. Only a change of columns needs a new table.
    """
    spark = df.sparkSession
    version = new_version(path)
    df.write.parquet(version)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    return spark.catalog.createTable(name, path=version, source="parquet", schema=df.schema)


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Keep a query over catalog tables as a view in the catalog, for later sessions too, and return its rows."""
    spark.sql(f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {sql}")
    return spark.table(name)


def account_trades(spark: SparkSession, folder: str, account: int = 1000001) -> DataFrame:
    """All current trades of one account, through a named view over the stored table."""
    table = "tradelens_canonical_trades"
    materialize_table(current(spark, folder).select(*CANONICAL_COLUMNS), table,
                      layer_path(spark, folder, "tables/canonical_trades"))
    return materialize_view(spark, f"tradelens_account_{int(account)}_trades",
                            f"SELECT * FROM {table} WHERE account_id = {int(account)}")


def counted(df: DataFrame, name: str, with_pnl: bool = True) -> tuple[DataFrame, Observation]:
    """``df``, whose rows and PnL Spark counts as they pass through the next write."""
    seen = Observation(name)
    totals = [F.count(F.lit(1)).alias("rows"), *([money_sum("pnl").alias("total_pnl")] if with_pnl else [])]
    return df.observe(seen, *totals), seen


def layer_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and total PnL of each processed layer, counted while the layers are written."""
    raw, in_raw = counted(raw_rows(spark, folder), "raw", with_pnl=False)
    canonical, in_canonical = counted(C.build_canonical(raw), "canonical")
    write_layer(canonical, layer_path(spark, folder, "canonical"))
    trades, in_current = counted(current(spark, folder), "current")
    trades = write_layer(trades, layer_path(spark, folder, "current"))
    mart, in_mart = counted(D.daily_mart(trades, ["account_id"]), "daily_mart")
    write_layer(mart, layer_path(spark, folder, "daily_mart_with_stopouts"), sort_by=["account_id", "date"])
    layers = {"raw": (raw, in_raw), "canonical": (canonical, in_canonical), "current": (trades, in_current), "daily_mart": (mart, in_mart)}
    totals = [(name, seen.get["rows"], len(rows.columns), seen.get.get("total_pnl")) for name, (rows, seen) in layers.items()]
    return spark.createDataFrame(totals, "layer string, rows long, columns int, total_pnl decimal(18,2)")
