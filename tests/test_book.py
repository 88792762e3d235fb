"""The trade book of all sources, against the sources themselves and on made-up trades."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests import brute
from tradelens.operators import daily as D
from tradelens.operators.history import TradeHistory
from tradelens.plans.book import backfill_trade_history, consolidated_trade_book, newest_first
from tradelens.plans.reports import current
from tradelens.schemas import CANONICAL_COLUMNS


def made(spark, rows):
    """Made-up trades: account, ticket, pnl, file and its day."""
    data = [(a, t, pnl, f, d and dt.datetime(2024, 1, d)) for a, t, pnl, f, d in rows]
    df = spark.createDataFrame(data, "account_id long, trade_id string, pnl int, source_file string, modified timestamp_ntz")
    return df.select(*[c if c in df.columns else F.lit(None).cast("string").alias(c) for c in CANONICAL_COLUMNS], "modified")


def test_the_first_source_counts_then_the_latest_file(spark):
    collector = made(spark, [(1, "10", 1, "api", None), (1, None, 9, "api", None)])
    exports = made(spark, [(1, "10", 2, "z.csv", 9), (1, "11", 3, "a.csv", 2), (1, "11", 4, "b.csv", 1), (1, "12", 5, "a.csv", 2), (1, "12", 6, "b.csv", 2)])
    mails = made(spark, [(1, "10", 7, "m", 9), (1, "12", 7, "m", 9), (1, "012", 8, "m", 1), (1, "012", None, "m", 1), (2, "10", 8, "m", 1), (1, "13", None, "m", 1)])
    found = newest_first([collector, exports, mails])
    assert sorted((r.account_id, r.trade_id, r.pnl and int(r.pnl), r.source_file, r.inputs) for r in found.collect()) == [
        (1, "012", 8, "m", 1), (1, "10", 1, "api", 3), (1, "11", 3, "a.csv", 1), (1, "12", 6, "b.csv", 2), (1, "13", None, "m", 1), (2, "10", 8, "m", 1)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_the_book_holds_every_trade_once(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    book = {(r.account_id, r.trade_id): r for r in consolidated_trade_book(spark, folder).collect()}
    collected = {(r.account_id, r.trade_id): r for r in current(spark, folder).collect()}
    exported, mailed = {}, {}
    times = {r["path"]: r["modification_time"] for name in ("broker_export_files", "statement_mail") for r in brute.table(folder, name)}
    for r in brute.combined(folder):
        if r[1] is not None and brute.stamp(r[3], brute.EXPORT_TIMES) is not None and brute.number(r[13], 2) is not None:
            exported.setdefault((r[0], r[1]), []).append((times[r[-1]], r[-1], brute.number(r[13], 2)))
    for t in brute.statement_trades(folder):
        mailed.setdefault((t[1], t[2]), []).append((times[t[0]], t[0]))
    assert set(book) == set(collected) | set(exported) | set(mailed)
    for key, row in book.items():
        assert row.inputs == (key in collected) + (key in exported) + (key in mailed)
        if key in collected:
            assert all(row[c] == collected[key][c] for c in CANONICAL_COLUMNS)
        elif key in exported:
            best = max(exported[key])
            assert (row.source_type, row.source_file, row.pnl) == ("broker_csv", best[1], best[2])
        else:
            assert (row.source_type, row.source_file, row.broker) == ("statement_email", max(mailed[key])[1], None)
            assert row.close_reason == ("so" if row.stop_loss is not None and row.stop_loss == row.exit_price else "normal")


@pytest.fixture
def history(spark, sample_dirs, scratch):
    """A store of a sample's current trades, and the trade book."""
    folder, path = sample_dirs["odd"], f"{scratch}/history-{uuid.uuid4().hex}"
    return TradeHistory(spark, path, current(spark, folder)), consolidated_trade_book(spark, folder), path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_backfill_adds_what_is_missing_once(spark, history):
    store, book, path = history
    missing = book.join(store.trades.read(), ["account_id", "trade_id"], "left_anti").count()
    before = store.trades.read().count()
    found = store.add_missing(book, "backfill")
    assert store.trades.read().count() == book.count() == before + missing
    everything = D.daily_mart(book, ["account_id"])
    assert rows(store.mart().select(everything.columns)) == rows(everything)
    assert found.count() > 0 and TradeHistory(spark, path, book).add_missing(book, "again").count() == 0
    assert rows(store.mart().select(everything.columns)) == rows(everything)


def test_a_backfill_leaves_stored_files_as_they_are(history):
    store, book, _ = history
    before = set(store.trades.read().inputFiles())
    store.add_missing(book, "backfill")
    assert before < set(store.trades.read().inputFiles())


def test_a_stopped_backfill_is_taken_up_again(history, monkeypatch):
    store, book, _ = history
    with monkeypatch.context() as stopped:
        stopped.setattr(store.trades, "replace", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.add_missing(book, "stopped")
    store.add_missing(book, "resumed")
    everything = D.daily_mart(book, ["account_id"])
    assert store.trades.read().count() == book.count() and rows(store.mart().select(everything.columns)) == rows(everything)


def test_backfilled_days(spark, sample_dirs):
    folder = sample_dirs["sf0.01"]
    book, known = consolidated_trade_book(spark, folder), current(spark, folder).select("account_id", "trade_id")
    mart = {(r.account_id, r.date): r for r in D.daily_mart(book, ["account_id"]).collect()}
    added = {}
    for r in book.join(known, ["account_id", "trade_id"], "left_anti").filter("closed_at IS NOT NULL").collect():
        added.setdefault((r.account_id, r.closed_at.date()), []).append(r.pnl or 0)
    found = {(r.account_id, r.date): r for r in backfill_trade_history(spark, folder).collect()}
    assert set(found) == set(added)
    for key, r in found.items():
        day = mart[key]
        assert (r.added_trades, r.added_pnl) == (len(added[key]), sum(added[key]))
        assert (r.trade_count, r.pnl, r.cumulative_pnl, r.overtrading, r.stopout_count) == (
            day.trade_count, day.pnl, day.cumulative_pnl, day.overtrading, day.stopout_count)
