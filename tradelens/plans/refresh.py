"""The scheduled nightly flow: ledger, daily mart, publish, register.

Steps run in order and each one reads what the previous one stored, so a
failure stops the flow and leaves the layers already published in place.
Every write makes a new version of its layer, so re-running on the same input
gives the same layers and a failure leaves the earlier ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.canonical import materialize_table, materialize_view
from tradelens.plans.ledger import build_ledger, ledger_daily_mart
from tradelens.sources.tables import layer_path, write_layer

log = logging.getLogger(__name__)


def publish_partitioned(df: DataFrame, target: str, month_of: str) -> DataFrame:
    """Store ``df`` as the newest version at ``target``, partitioned by the yyyy-MM of ``month_of``."""
    return write_layer(df.withColumn("month", F.date_format(F.col(month_of), "yyyy-MM")), target, ["month"])


def nightly_refresh(spark: SparkSession, folder: str, publish_root: str | None = None) -> DataFrame:
    """Rebuild the ledger and the daily mart, publish both, register the mart.

    The mart is registered as the table ``tradelens_daily_mart`` and the view
    ``tradelens_overtrading_days`` (its overtrading days).
    """
    publish_root = publish_root or layer_path(spark, folder, "published")
    ledger = build_ledger(spark, folder)
    mart = write_layer(ledger_daily_mart(ledger), layer_path(spark, folder, "daily_mart"),
                       sort_by=["account_id", "date"])
    publish_partitioned(ledger, f"{publish_root}/ledger", "close_time")
    publish_partitioned(mart, f"{publish_root}/daily_mart", "date")
    table = materialize_table(mart, "tradelens_daily_mart", layer_path(spark, folder, "tables/daily_mart"))
    materialize_view(spark, "tradelens_overtrading_days",
                     "SELECT * FROM tradelens_daily_mart WHERE overtrading")
    log.info("nightly refresh: ledger and daily mart rebuilt and published to %s", publish_root)
    return table
