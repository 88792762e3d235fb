"""Stored curves that continue, stretch summaries and the dashboard's joint refresh, on made-up trades."""

import datetime as dt
import os
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelens.operators import metrics as M
from tradelens.operators.curves import CURVE, stored_curve
from tradelens.operators.months import MonthlyTable
from tradelens.plans import dashboard
from tradelens.plans.reports import current

SCHEMA = "account_id long, trade_id string, closed_at timestamp_ntz, pnl decimal(18,2), stop_loss int, exit_price int"


def made_trades(n=400):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        closed = None if i % 50 == 0 else start + dt.timedelta(days=rng.randrange(180), hours=rng.choice([0, 9]))
        rows.append((1 if i % 3 else rng.randrange(2, 5), str(i), closed, None if i % 29 == 0 else Decimal(rng.randint(-90, 90)), None, None))
    return rows + [(9, "x", None, None, None, None), (8, "y", start, Decimal(-5), None, None)]


def plain_curve(rows, by):
    """(account, trade, running PnL, peak, drawdown) by walking through the trades in order."""
    out, state = [], {}
    for account, trade, closed, pnl, *_ in sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, *((r[0],) if not by else ()), r[1])):
        key = account if by else 0
        if pnl is None:
            out.append((account, trade, None, None, None))
            continue
        total, peak = state.get(key, (0, None))
        total += pnl
        peak = total if peak is None else max(peak, total)
        state[key] = total, peak
        out.append((account, trade, total, peak, total - peak))
    return sorted(out)


@pytest.mark.parametrize("by,tie", [(["account_id"], ["trade_id"]), ([], ["account_id", "trade_id"])])
def test_a_stored_curve_continues_where_trades_changed(spark, scratch, by, tie):
    path = os.path.join(scratch, "curves", uuid.uuid4().hex)
    table = MonthlyTable(spark, path, CURVE, "label")

    def check(rows):
        got = stored_curve(spark.createDataFrame(rows, SCHEMA).repartition(5), path, by, tie)
        assert sorted((r.account_id, r.trade_id, r.cum_pnl, r.peak, r.drawdown) for r in got.collect()) == plain_curve(rows, by)
        return [sorted(label[:7].rstrip("-") for label in entry.months) for entry in table.log()]

    rows = made_trades()
    everything = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"]
    assert [months[:-1] for months in check(rows)] == [everything] and len(check(rows)) == 1
    late = [*rows, (1, "new", dt.datetime(2024, 5, 3), Decimal(1000), None, None), (7, "first", dt.datetime(2024, 6, 1), Decimal(-1), None, None)]
    assert check(late)[1][:-1] == ["2024-05", "2024-06"]
    assert len(check(rows)) == 2  # the earlier state is still there
    without = [r for r in rows if r[2] is None or r[2].month != 6]
    assert [len(entry) for entry in check(without)[2:]] == [1]
    assert check([])[2:] and stored_curve(spark.createDataFrame([], SCHEMA), path, by, tie).count() == 0


@pytest.mark.parametrize("by,tie", [(["account_id"], ["trade_id"]), ([], ["account_id", "trade_id"])])
def test_summaries_of_stretches_give_the_drawdown(spark, by, tie):
    rows = made_trades()
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep all eight stretches
    try:
        found = {r["account_id"] if by else 0: r for r in M.performance_summary(spark.createDataFrame(rows, SCHEMA), by, tie).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for key, row in found.items():
        mine = [r for r in plain_curve(rows, by) if not by or r[0] == key]
        falls = [r[4] for r in mine if r[4] is not None]
        assert row.max_drawdown == (min(falls) if falls else None) and row.trades == len(mine)


def test_a_failed_refresh_leaves_all_data_sets(spark, sample_dirs, scratch):
    path = os.path.join(scratch, "dashboards", uuid.uuid4().hex)
    trades = current(spark, sample_dirs["sf0.001"])
    curves = f"{path}/curves"
    first = dashboard.dashboard_data_sets(trades, curves)
    told = {r.dataset: (r.rows, r.accounts) for r in dashboard.publish_together(first, path).collect()}

    def now():
        return {name: sorted(map(str, dashboard.published_data_set(spark, path, name).collect())) for name in first}

    old = now()
    assert {name: len(rows) for name, rows in old.items()} == {name: n for name, (n, _) in told.items()}
    changed = dashboard.dashboard_data_sets(trades.filter("account_id % 2 = 0"), curves)
    *_, last = changed
    broken = {**changed, last: changed[last].withColumn("n", F.raise_error(F.lit("made to fail")).cast("long"))}
    with pytest.raises(Exception, match="made to fail"):
        dashboard.publish_together(broken, path)
    assert now() == old
    dashboard.publish_together(changed, path)
    new = now()
    assert all(set(new[name]) < set(old[name]) for name in new if new[name])
    nothing = dashboard.publish_together(dashboard.dashboard_data_sets(trades.limit(0), curves), path).collect()
    assert [(r.rows, r.accounts) for r in nothing] == [(0, 0)] * 5
