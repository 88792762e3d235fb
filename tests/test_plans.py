"""Plan shape: pushdown, no single-task trade windows, Python only for e-mail decoding."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelens.operators.canonical import build_canonical, current_trades, latest_deliveries
from tradelens.operators.equity import trade_equity_curve
from tradelens.plans.book import newest_first
from tradelens.plans import reports as R
from tradelens.sources.mailbox import decode_bodies


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_curves_never_use_one_partition(spark, sample_dirs):
    folder = sample_dirs["sf0.001"]
    for job in (R.trade_drawdown_series, R.performance_summary, R.drawdown_episodes, R.losing_streaks):
        assert "SinglePartition" not in physical(job(spark, folder)), job.__name__


def test_firmwide_curve_is_split_in_pieces(spark, sample_dirs):
    trades = R.current(spark, sample_dirs["sf0.001"])
    # The trades are shuffled by piece; only the table of pieces is global.
    assert "hashpartitioning(_b" in physical(trade_equity_curve(trades, [], ["account_id", "trade_id"]))


def test_a_kept_curve_is_only_read(spark, sample_dirs):
    for job in (R.trade_drawdown_series, R.firmwide_drawdown):
        plan = physical(job(spark, sample_dirs["sf0.001"]))
        assert "FileScan" in plan and not any(step in plan for step in ("Exchange", "Sort", "Window"))


def test_filters_reach_the_scan(spark, sample_dirs):
    plan = physical(latest_deliveries(R.raw_rows(spark, sample_dirs["sf0.001"])))
    assert "PushedFilters: [IsNotNull(ticket)]" in plan


def test_reports_read_only_their_columns_and_rank_nothing(spark, sample_dirs):
    plan = physical(R.stopout_frequency(spark, sample_dirs["sf0.001"]))
    assert "ReadSchema: struct<account_id:bigint,closing_price:string,stop_loss:string>" in plan
    assert "Window" not in plan and "row_number" not in plan


def test_reports_follow_a_changed_table(spark, sample_dirs, scratch):
    folder = f"{scratch}/growing"
    raw = R.raw_rows(spark, sample_dirs["sf0.001"])
    early = "ingested_at < timestamp_ntz'2024-01-01 00:00:00'"
    for rows, mode in ((raw.filter(early), "error"), (raw.filter(f"NOT {early}"), "append")):
        rows.write.mode(mode).parquet(f"{folder}/broker_trades_raw.parquet")
        so_far = spark.read.parquet(f"{folder}/broker_trades_raw.parquet")
        assert sorted(R.current(spark, folder).collect(), key=str) == sorted(current_trades(so_far).collect(), key=str)


def test_ties_and_missing_times_are_split_evenly(spark):
    # Made-up trades: most close at one moment, or at none.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for common in ("timestamp_ntz'2024-03-04 08:15:00'", "CAST(NULL AS timestamp_ntz)"):
            trades = spark.range(4000).selectExpr(
                "1L AS account_id", "CAST(id AS string) AS trade_id", "CAST(id % 7 - 3 AS decimal(18,2)) AS pnl",
                f"IF(id % 10 = 0, timestamp_ntz'2024-01-01 00:00:00', {common}) AS closed_at")
            curve = trade_equity_curve(trades)
            sizes = [r["count"] for r in curve.groupBy("piece").count().collect()]
            assert len(sizes) >= 6 and max(sizes) < 1200
            last = curve.orderBy(F.desc_nulls_first("closed_at"), F.desc("trade_id")).first()
            assert last.cum_pnl == sum(i % 7 - 3 for i in range(4000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_trades_are_dealt_out_before_they_are_sorted(spark, sample_dirs):
    raw = R.raw_rows(spark, sample_dirs["sf0.001"])
    dated = build_canonical(raw).withColumn("modified", F.lit(None).cast("timestamp_ntz"))
    for df in (latest_deliveries(raw), newest_first([dated])):
        plan = physical(df)
        assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]


def test_times_are_parsed_once_and_malformed_ones_still_fail(spark, sample_dirs, scratch):
    assert "closed_at:timestamp_ntz" in physical(R.account_activity_span(spark, sample_dirs["sf0.001"]))
    raw = R.raw_rows(spark, sample_dirs["sf0.001"]).limit(5)
    # A time made up for the test.
    raw.withColumn("closing_time_utc", F.lit("soon")).write.parquet(f"{scratch}/malformed/broker_trades_raw.parquet")
    assert R.stopout_frequency(spark, f"{scratch}/malformed").count() > 0
    with pytest.raises(Exception, match="malformed closing_time_utc"):
        R.account_activity_span(spark, f"{scratch}/malformed").collect()


def test_mail_is_decoded_a_few_messages_at_a_time():
    # Messages made up for the test.
    bodies = list(decode_bodies.func(iter([pa.array([b"Subject: x\n\nhello", None] * 100)])))
    assert sum(map(len, bodies)) == 200 and max(map(len, bodies)) < 100
    assert bodies[0][:2].to_pylist() == [{"content_type": "text/plain", "body": "hello"}, {"content_type": None, "body": None}]
