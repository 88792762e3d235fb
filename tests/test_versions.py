"""Stored layers and monthly tables through failures, stops and late rows."""

import csv
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tradelens.functions.cleaning import parse_time_lenient, is_plain_number
from tradelens.operators.canonical import current_trades
from tradelens.operators.months import MonthlyTable
from tradelens.plans.canonical import build_canonical, upsert_canonical_trades
from tradelens.plans.reports import raw_rows
from tradelens.sources.mailbox import message_body
from tradelens.sources.tables import layer_path, read_layer


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write(df, folder):
    df.write.mode("overwrite").parquet(f"{folder}/broker_trades_raw.parquet")


def test_rows_that_arrive_later_in_a_merged_year_are_merged(spark, sample_dirs, scratch):
    raw = raw_rows(spark, sample_dirs["sf0.001"]).cache()
    folder = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    write(raw.filter("ingested_at < timestamp_ntz'2024-07-01 00:00:00'"), folder)
    first = upsert_canonical_trades(spark, folder).count()
    write(raw, folder)
    found = upsert_canonical_trades(spark, folder)
    want = current_trades(raw).select(found.columns)
    assert rows(found) == rows(want) and found.count() > first


def test_a_failed_build_keeps_the_earlier_layer(spark, sample_dirs, scratch):
    raw = raw_rows(spark, sample_dirs["sf0.001"])
    folder = os.path.join(scratch, f"failed-{uuid.uuid4().hex}")
    write(raw, folder)
    first = build_canonical(spark, folder).count()
    # A malformed time, made up for the test.
    write(raw.limit(5).withColumn("opening_time_utc", F.lit("soon")), folder)
    with pytest.raises(Exception, match="soon"):
        build_canonical(spark, folder)
    assert read_layer(spark, layer_path(spark, folder, "canonical")).count() == first


def test_a_write_without_its_log_entry_changes_nothing(spark, scratch, monkeypatch):
    table = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "month string, n int")
    store = MonthlyTable(spark, os.path.join(scratch, f"months-{uuid.uuid4().hex}"), table.schema, "month")
    store.replace(table, "one")
    changed = table.filter("n = 2").withColumn("n", F.lit(3))
    with monkeypatch.context() as stop:
        stop.setattr(store, "note", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.replace(changed, "two")
    assert rows(store.read()) == rows(table) and store.batches() == {"one"}
    store.replace(changed, "two")
    assert rows(store.read()) == [("2024-01", 1), ("2024-02", 3)]
    assert rows(store.read(["2024-02"])) == [("2024-02", 3)]


def test_text_after_a_final_line_break_is_not_overlooked(spark):
    row = spark.createDataFrame([("12\n", "2024-03-04 08:15:00\n")], "n string, t string")
    assert tuple(row.select(is_plain_number("n"), parse_time_lenient("t")).first()) == (False, None)


def test_odd_messages_are_decoded():
    # Made-up messages with an unknown marked section and an unusable charset.
    assert "1 2" in message_body(b"Content-Type: text/html\n\n<p>1<![foo[x]]> 2</p>")[1].replace("  ", " ").replace("  ", " ")
    assert message_body(b"Content-Type: text/plain; charset=idna\n\nplain \xff text")[1].startswith("plain")
