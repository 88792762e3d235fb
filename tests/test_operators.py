"""Small operators on hand-made trades, and layers of files."""

import os

from pyspark.sql import functions as F

from tradelens.operators import daily as D
from tradelens.operators import metrics as M

# Made-up trades for the tests below.
ROWS = [
    (1, "101", "2024-03-04 09:00:00", "2000", "2000", "-10"),
    (1, "102", "2024-03-04 10:00:00", "0", "2010", "30"),
    (1, "103", "2024-03-04 10:00:00", "1.08", "1.09", "-5"),
    (1, "104", "2024-03-05 11:00:00", None, None, None),
    (1, "105", "2024-03-06 12:00:00", "1990", "1990", "-40"),
    (1, "106", "2024-03-07 13:00:00", "0", "1.10", "0"),
    (1, "107", "2024-03-11 14:00:00", "1.11", "1.11", "10"),
    (1, "108", "2024-03-12 23:59:59", "0", "2050", "50"),
]


def trades(spark):
    df = spark.createDataFrame(ROWS, "account_id bigint, trade_id string, closed_at string, "
                                     "stop_loss string, exit_price string, pnl string")
    return df.select(
        "account_id", "trade_id", F.col("closed_at").cast("timestamp_ntz").alias("closed_at"),
        F.col("stop_loss").cast("decimal(20,8)").alias("stop_loss"),
        F.col("exit_price").cast("decimal(20,8)").alias("exit_price"),
        F.col("pnl").cast("decimal(18,2)").alias("pnl"))


def test_hand_computed_mart(spark):
    mart = {r["date"].isoformat(): r for r in D.daily_mart(trades(spark)).collect()}
    assert [mart[d]["cumulative_pnl"] for d in sorted(mart)] == [15, 15, -25, -25, -15, 35]
    assert [mart[d]["stopout_count"] for d in sorted(mart)] == [1, 0, 1, 0, 1, 0]
    assert mart["2024-03-05"]["trade_count"] == 1 and mart["2024-03-05"]["pnl"] == 0
    smooth = {r["date"].isoformat(): r["smooth_equity"] for r in D.smoothed_equity(D.daily_mart(trades(spark))).collect()}
    assert smooth["2024-03-11"] == -7.0 and smooth["2024-03-12"] == -3.0 and smooth["2024-03-07"] is None


def test_hand_computed_summary(spark):
    s = M.performance_summary(trades(spark)).first()
    assert s["total_pnl"] == 35 and s["win_rate"] == 37.5 and s["avg_win"] == 30.0
    assert abs(s["avg_loss"] - (-55 / 3)) < 1e-12 and s["max_drawdown"] == -45
    impact = M.stopout_impact(trades(spark)).first()
    assert impact["stopout_impact"] == -40 and impact["pnl_without_stopouts"] == 75


def test_attach_stopout_counts_equals_fused_count(spark):
    t = trades(spark)
    plain = D.daily_mart(t, stopouts=False)
    joined = D.attach_stopout_counts(plain, D.daily_stopout_counts(t))
    fused = D.daily_mart(t)
    assert sorted(map(tuple, joined.select(*fused.columns).collect())) == sorted(map(tuple, fused.collect()))


def test_filter_by_outcome_and_order(spark):
    t = trades(spark)
    assert {r["trade_id"] for r in M.filter_by_outcome(t, "win").collect()} == {"102", "107", "108"}
    assert {r["trade_id"] for r in M.filter_by_outcome(t, "unknown").collect()} == {"104"}
    ordered = [r["trade_id"] for r in M.sort_chronologically(t).collect()]
    assert ordered == ["101", "102", "103", "104", "105", "106", "107", "108"]


def test_csv_and_parquet_layers_round_trip(spark, scratch):
    from tradelens.sources.tables import read_csv_layer, read_layer, write_csv_layer, write_layer
    t = trades(spark)
    csv_path = os.path.join(scratch, "layers", "trades_csv")
    for _ in range(2):
        write_csv_layer(t, csv_path)
    back = read_csv_layer(spark, csv_path, t.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, t.collect()), key=repr)
    stored = write_layer(t, os.path.join(scratch, "layers", "trades_parquet"))
    again = read_layer(spark, os.path.join(scratch, "layers", "trades_parquet"), t.schema)
    assert stored.count() == again.count() == len(ROWS)
