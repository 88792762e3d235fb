"""Random orders of trades against all orders of small accounts, and against whole orders drawn for a larger one."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from tradelens.plans.backtests import drawdown_luck

SCHEMA = "account_id long, trade_id string, closed_at timestamp_ntz, pnl decimal(18,2)"


def deepest(values):
    total, peak, fall = 0, None, 0
    for value in values:
        total += value
        peak = total if peak is None else max(peak, total)
        fall = min(fall, total - peak)
    return fall


def test_shares_and_medians(spark):
    rng = random.Random(8)
    # Made-up results in whole cents: one trade, no loss, ties, one large loss, and losses in a row.
    accounts = {1: [-500], 2: [100, 0, 250], 3: [-100, -100, 300, 50], 4: [10, 20, -9000, 30, 40, 50], 5: [700, 300, -400, -500, -600, 900, 100]}
    accounts[6] = [rng.randint(1, 900) for _ in range(300)] + [-rng.randint(1, 900) for _ in range(300)]
    accounts[7] = rng.sample(accounts[6], 600)
    day = dt.datetime(2024, 1, 1)
    rows = [(a, str(i), day + dt.timedelta(hours=i), Decimal(v) / 100) for a, values in accounts.items() for i, v in enumerate(values)]
    trades = spark.createDataFrame(rows + [(1, "x", day, None), (8, "y", day, None)], SCHEMA)
    for pieces in (4096, 50):  # with 50, larger accounts have a dozen trades in each piece
        found = {r.account_id: r for r in drawdown_luck(trades, pieces=pieces, dealings=8 if pieces > 50 else 64).collect()}
        assert sorted(found) == sorted(accounts)
        for account, values in accounts.items():
            actual, r = deepest(values), found[account]
            orders = itertools.permutations(values) if len(values) < 8 else (rng.sample(values, len(values)) for _ in range(4000))
            depths = [deepest(order) for order in orders]
            assert (r.trades, r.max_drawdown * 100) == (len(values), actual)
            assert abs(r.deeper_share - sum(d <= actual for d in depths) / len(depths)) < 0.05
            typical = r.typical_drawdown * 100
            assert sum(d <= typical for d in depths) >= 0.45 * len(depths) <= sum(d >= typical for d in depths)
        assert found[1].deeper_share == found[2].deeper_share == 1 and found[6].deeper_share < 0.01
