"""Corrections and excursions against plain SQL; the pause backtest against a replay trade by trade."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tradelens.plans import backtest_sql as S
from tradelens.plans import backtests as B
from tradelens.plans.corrections import report_corrections
from tradelens.plans.reports import current

from .oracle import assert_same_rows

CASES = {"corrections": (report_corrections, S.REPORT_CORRECTIONS_SQL), "excursions": (B.trade_excursions, S.TRADE_EXCURSIONS_SQL)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sample_dirs, name, dataset):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sample_dirs[dataset]), sql, sample_dirs[dataset])


def replay(trades, limit):
    """Skipped trades of one account, by going through openings and closings in time order."""
    skipped, closes = set(), {}
    moments = [(t.closed_at, 1, t) for t in trades if t.closed_at is not None] + [(t.opened_at, 0, t) for t in trades if t.opened_at is not None]
    for at, is_close, t in sorted(moments, key=lambda m: m[:2]):
        if not is_close:
            if sum(close < at for close in closes.get(at.date(), [])) >= limit:
                skipped.add(t.trade_id)
        elif (t.trade_id not in skipped and t.stop_loss is not None and t.stop_loss == t.exit_price
              and (t.opened_at is None or t.opened_at <= t.closed_at)):
            closes.setdefault(at.date(), []).append(at)
    return skipped


def expected(rows):
    accounts = {}
    for t in rows:
        accounts.setdefault(t.account_id, []).append(t)
    for account, trades in accounts.items():
        for limit in (1, 2, 3):
            skipped = replay(trades, limit)
            total, peak, fall = Decimal(0), None, None
            for t in sorted(trades, key=lambda t: (t.closed_at is None, t.closed_at or 0, t.trade_id)):
                if t.trade_id not in skipped and t.pnl is not None:
                    total += t.pnl
                    peak = total if peak is None else max(peak, total)
                    fall = min(fall or Decimal(0), total - peak)
            missed = sum((t.pnl or 0 for t in trades if t.trade_id in skipped), Decimal(0))
            yield account, limit, len(trades) - len(skipped), len(skipped), total, missed, fall


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_pauses_equal_a_replay(spark, sample_dirs, dataset):
    found = sorted(map(tuple, B.stopout_pause_backtest(spark, sample_dirs[dataset]).collect()))
    assert found == sorted(expected(current(spark, sample_dirs[dataset]).collect()))


def test_pauses_reach_over_nights(spark, monkeypatch):
    """Made-up trades, many of them held overnight, so that a pause prevents stop-outs of later days."""
    rng, start, rows = random.Random(4), dt.datetime(2024, 1, 1), []
    for i in range(600):
        opened = start + dt.timedelta(hours=rng.randrange(24 * 30))
        closed = opened + dt.timedelta(hours=rng.choice([0, 1, 5, 20, 30, 50, -2]))
        rows.append((i % 3, str(i), None if i % 40 == 0 else opened, None if i % 41 == 0 else closed, Decimal(rng.randint(-50, 50)), 5, rng.choice([5, 5, 6])))
    trades = spark.createDataFrame(rows, "account_id long, trade_id string, opened_at timestamp_ntz, closed_at timestamp_ntz, pnl decimal(18,2), "
                                         "stop_loss int, exit_price int")
    monkeypatch.setattr(B, "current", lambda spark, folder: trades)
    assert sorted(map(tuple, B.stopout_pause_backtest(spark, "").collect())) == sorted(expected(trades.collect()))


def test_long_and_crowded_spans_of_quotes(spark):
    """Every count and extreme equals a plain search, for spans of a second up to a year; prices need all their digits."""
    rng, price = random.Random(5), "decimal(20,8)"
    quotes = [(s, rng.randrange(0, 30_000_000, 7), Decimal(rng.randrange(10**19, 10**19 + 999)) / 10**8) for s in "AB" for _ in range(400)]
    spans = [(i, rng.choice("ABC"), start, start + rng.choice([0, 5, 9_000, 2_000_000, 29_000_000])) for i, (_, start, _) in enumerate(quotes)]
    found = B.price_ranges(spark.createDataFrame(spans, "id long, symbol string, start long, end long"),
                           spark.createDataFrame(quotes, f"symbol string, at long, price {price}"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "Generate explode(sequence" in plan  # quotes are never multiplied
    within = {i: [p for s, at, p in quotes if s == symbol and start <= at <= end] for i, symbol, start, end in spans}
    assert {r.id: (r.n, r.low, r.high) for r in found.collect()} == {i: (len(p), min(p), max(p)) for i, p in within.items() if p}
