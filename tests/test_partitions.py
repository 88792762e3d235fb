"""Tables that outgrow the session's number of shuffle partitions."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tradelens.operators.canonical import latest_deliveries
from tradelens.operators.upsert import MONTH, TradeStore
from tradelens.schemas import RAW_COLUMNS


@pytest.fixture
def deliveries(spark):
    """600,000 deliveries of as many trades in 100 accounts, in a session with one shuffle partition."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    known = {"account_id": F.col("id") % 100, "ticket": F.col("id").cast("string"), "profit": F.lit("1.00"),
             "closing_time_utc": F.lit("2024-01-02 10:00:00"), "ingested_at": F.lit("2024-01-03 00:00:00").cast("timestamp_ntz")}
    yield spark.range(600_000).select(*[known.get(c, F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS])
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows_by_task(df, task):
    return [n for _, n in df.groupBy(task.alias("task")).count().collect()]


def test_a_merge_gives_no_task_a_large_batch_whole(spark, scratch, deliveries):
    store = TradeStore(spark, os.path.join(scratch, f"large-batch-{uuid.uuid4().hex}"))
    store.merge(deliveries, "one")
    found = rows_by_task(store.stored().filter(F.col(MONTH) == "2024-01"), F.col("_metadata.file_path"))
    assert sum(found) == 600_000 and max(found) < 250_000


def test_a_large_table_is_ranked_in_more_tasks_than_the_session_names(deliveries):
    found = rows_by_task(latest_deliveries(deliveries), F.spark_partition_id())
    assert sum(found) == 600_000 and max(found) < 250_000
