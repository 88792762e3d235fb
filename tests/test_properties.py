"""Properties of the running totals, marts and de-duplication on generated trades."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelens.operators import daily as D
from tradelens.operators import equity as E
from tradelens.operators.canonical import latest_deliveries
from tradelens.schemas import RAW_COLUMNS

BASE = dt.datetime(2024, 3, 4, 9, 0, 0)
SCHEMA = "account_id bigint, trade_id string, closed_at timestamp_ntz, pnl decimal(18,2)"

trade = st.tuples(
    st.integers(1, 3),
    st.integers(0, 40),                        # ticket number
    st.one_of(st.none(), st.integers(0, 300)),  # minutes after BASE; few values, many ties
    st.one_of(st.none(), st.integers(-5000, 5000)),
)


def frame(spark, rows, partitions):
    seen, data = set(), []
    for account, ticket, minute, cents in rows:
        if (account, ticket) in seen:
            continue
        seen.add((account, ticket))
        closed = None if minute is None else BASE + dt.timedelta(minutes=minute // 3, seconds=minute % 3)
        pnl = None if cents is None else Decimal(cents) / 100
        data.append((account, str(ticket), closed, pnl))
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def plain_curve(df, by, tie):
    order = [F.col("closed_at").asc_nulls_last(), *[F.col(c) for c in tie]]
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cum = F.when(F.col("pnl").isNotNull(), F.sum("pnl").over(w))
    out = df.withColumn("c", cum)
    return out.withColumn("p", F.when(F.col("c").isNotNull(), F.max("c").over(w)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trade, min_size=1, max_size=60), partitions=st.integers(1, 5))
def test_two_level_scan_equals_one_window(spark, rows, partitions):
    df = frame(spark, rows, partitions)
    for by, tie in ((["account_id"], ["trade_id"]), ([], ["account_id", "trade_id"])):
        got = {(r["account_id"], r["trade_id"]): (r["cum_pnl"], r["peak"], r["drawdown"])
               for r in E.trade_equity_curve(df, by, tie).collect()}
        want = {(r["account_id"], r["trade_id"]): (r["c"], r["p"], None if r["c"] is None else r["c"] - r["p"])
                for r in plain_curve(df, by, tie).collect()}
        assert got == want
        assert all(d is None or d <= 0 for _, _, d in got.values())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trade, min_size=1, max_size=60))
def test_mart_laws(spark, rows):
    df = frame(spark, rows, 3).withColumn("stop_loss", F.lit(None).cast("decimal(20,8)")).withColumn(
        "exit_price", F.lit(None).cast("decimal(20,8)"))
    mart = D.daily_mart(df, ["account_id"]).collect()
    for r in mart:
        assert r["win_trades"] + r["loss_trades"] <= r["trade_count"]
    totals = {r["account_id"]: r["t"] for r in df.filter(F.col("closed_at").isNotNull())
              .groupBy("account_id").agg(F.coalesce(F.sum("pnl"), F.lit(0)).alias("t")).collect()}
    last = {}
    for r in sorted(mart, key=lambda r: r["date"]):
        last[r["account_id"]] = r["cumulative_pnl"]
    assert last == totals


def test_latest_delivery_is_idempotent(spark, sample_dirs):
    raw = spark.read.parquet(f"{sample_dirs['odd']}/broker_trades_raw.parquet")
    once = latest_deliveries(raw)
    twice = latest_deliveries(once.select(*RAW_COLUMNS).unionByName(raw.select(*RAW_COLUMNS)))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
