"""Approximate sketches, ledger marts, reconciliation, regimes and the nightly flow."""

import math
from collections import Counter, defaultdict

import pytest
from tradelens.plans import report_sql as S
from tradelens.plans import reports as R

from . import brute
from .oracle import duckdb_rows


def current_rows(folder):
    cols, rows = duckdb_rows(S.CURRENT_TRADES_SQL, folder)
    return [dict(zip(cols, r)) for r in rows]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_daily_active_accounts(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    exact = defaultdict(set)
    for t in current_rows(folder):
        if t["closed_at"] is not None:
            exact[t["closed_at"].date()].add(t["account_id"])
    got = {r["date"]: r["active_accounts"] for r in R.approx_daily_active_accounts(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, accounts in exact.items():
        assert got[day] >= 1 and abs(got[day] - len(accounts)) <= 0.05 * len(accounts)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_pnl_quantiles(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    values = defaultdict(list)
    for t in current_rows(folder):
        if t["pnl"] is not None:
            values[t["account_id"]].append(t["pnl"])
    got = {r["account_id"]: r for r in R.approx_pnl_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for account, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[account]["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[account][col]]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (account, col)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_symbol_heavy_hitters(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    counts = Counter(t["symbol"] for t in current_rows(folder) if t["symbol"] is not None)
    total = sum(counts.values())
    got = {r["symbol"]: r for r in R.approx_symbol_heavy_hitters(spark, folder).collect()}
    for sym, c in counts.items():
        if c / total >= 0.055:
            assert sym in got
        if c / total < 0.045:
            assert sym not in got
    for sym, r in got.items():
        assert abs(r["count_est"] - counts[sym]) <= 0.005 * total
        assert math.isclose(r["share_est"], r["count_est"] / total)


def ledger_mart(folder):
    days = defaultdict(list)
    for row in brute.ledger(folder):
        if row[2] is not None:
            days[(row[0], row[2].date())].append(row)
    expected, running = [], defaultdict(lambda: 0)
    for (account, day) in sorted(days):
        rows = days[(account, day)]
        pnl = sum((r[4] for r in rows if r[4] is not None), start=0)
        running[account] += pnl
        n = sum(1 for r in rows if r[4] is not None)
        expected.append((account, day, pnl, n, sum(1 for r in rows if r[4] is not None and r[4] > 0),
                         sum(1 for r in rows if r[4] is not None and r[4] < 0), running[account], n > 40))
    return expected
