"""The data sets behind the dashboard, rebuilt from one state of the trades and switched together.

Each refresh writes its data sets to new folders. One small table, written last, names
these folders. Readers go through it, so they see all data sets of a refresh or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import daily as D
from tradelens.operators import metrics as M
from tradelens.operators.curves import stored_curve
from tradelens.plans.reports import ACCOUNT, CURVE_COLUMNS, current
from tradelens.sources.tables import layer_path, new_version, read_layer, write_layer


def dashboard_data_sets(trades: DataFrame, curves: str) -> dict[str, DataFrame]:
    """Headline metrics, smoothed equity, drawdown, regimes and stop-outs of ``trades``; ``curves`` is where equity curves are kept."""
    days = D.daily_mart(trades, ACCOUNT)
    return {
        "performance_summary": M.performance_summary(trades, ACCOUNT),
        "smoothed_equity_curve": D.smoothed_equity(days, ACCOUNT).select("account_id", "date", "cumulative_pnl", "smooth_equity"),
        "trade_drawdown_series": stored_curve(trades, curves).select(*CURVE_COLUMNS),
        "regime_average_pnl": D.regime_average_pnl(days, ACCOUNT),
        "stopouts_by_symbol": M.stopouts_by_symbol(trades, ACCOUNT),
    }


def publish_together(data_sets: dict[str, DataFrame], path: str) -> DataFrame:
    """Store ``data_sets`` and make them the current ones at ``path``, all at once: name, rows and accounts of each.

    If one fails, the earlier ones stay as they were.
    """
    spark = next(iter(data_sets.values())).sparkSession
    version, published = new_version(f"{path}/data"), []
    for name, rows in data_sets.items():
        rows.write.parquet(f"{version}/{name}")
        counts = spark.read.parquet(f"{version}/{name}").agg(F.count("*"), F.count_distinct("account_id")).first()
        published.append((name, *counts, f"{version}/{name}"))
    contents = spark.createDataFrame(published, "dataset string, rows long, accounts long, folder string").coalesce(1)
    return write_layer(contents, f"{path}/contents").drop("folder")


def published_data_set(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The current rows of one data set published at ``path``."""
    found = read_layer(spark, f"{path}/contents").filter(F.col("dataset") == name).first()
    return spark.read.parquet(found.folder)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all data sets of the dashboard and publish them together."""
    data_sets = dashboard_data_sets(current(spark, folder), layer_path(spark, folder, "curves/accounts"))
    return publish_together(data_sets, layer_path(spark, folder, "dashboard"))
