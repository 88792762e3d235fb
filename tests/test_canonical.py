"""Canonical layer, batched upsert, as-of view, publishing and serving."""

import os

import pytest
from pyspark.sql import functions as F

from tradelens.sources.tables import read_layer
from tradelens.operators.upsert import TradeStore
from tradelens.plans import canonical as C
from tradelens.plans import report_sql as S
from tradelens.plans.reports import current, raw_rows
from tradelens.schemas import CURRENT_COLUMNS

from .oracle import assert_same_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_build_canonical(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    assert_same_rows(C.build_canonical(spark, folder), S.BUILD_CANONICAL_SQL, folder)


def test_build_canonical_rejects_malformed_time(spark):
    # Made-up delivery with a time in no accepted shape.
    raw = spark.createDataFrame(
        [(1, "7", "2024/03/04 08:00:00", "2024-03-04 09:00:00")],
        "account_id bigint, ticket string, opening_time_utc string, closing_time_utc string")
    for c in ["type", "lots", "symbol", "opening_price", "closing_price", "stop_loss", "take_profit",
              "commission", "swap", "profit", "close_reason", "broker", "source_type", "source_file"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    from tradelens.operators.canonical import build_canonical
    with pytest.raises(Exception, match="malformed"):
        build_canonical(raw).collect()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_upsert_equals_current_trades(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    assert_same_rows(C.upsert_canonical_trades(spark, folder, unit="quarter"),
                     S.UPSERT_CANONICAL_TRADES_SQL, folder)


def test_upsert_any_batch_order_and_replay(spark, sample_dirs, scratch):
    folder = sample_dirs["odd"]
    raw = raw_rows(spark, folder)
    store = TradeStore(spark, os.path.join(scratch, "upsert-reverse"))
    label = C.batch_label("quarter")
    batches = list(C.ingestion_batches(raw, "quarter"))
    for b in reversed(batches):
        store.merge(raw.filter(label == F.lit(b)), b)
    first = sorted(map(tuple, store.current().collect()), key=repr)
    # A replayed batch and a restart over all batches change nothing.
    store.merge(raw.filter(label == F.lit(batches[0])), batches[0])
    store.merge(raw.filter(label == F.lit(batches[0])), "replay-" + batches[0])
    again = sorted(map(tuple, store.current().collect()), key=repr)
    assert first == again
    expected = sorted(map(tuple, current(spark, folder).select(*CURRENT_COLUMNS)
                          .filter(F.col("ingested_at").isNotNull()).collect()), key=repr)
    assert first == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_canonical_trades_as_of(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    assert_same_rows(C.canonical_trades_as_of(spark, folder), S.CANONICAL_TRADES_AS_OF_SQL, folder)


def test_as_of_after_everything_equals_current(spark, sample_dirs):
    folder = sample_dirs["odd"]
    late = sorted(map(tuple, C.canonical_trades_as_of(spark, folder, "2999-01-01 00:00:00").collect()),
                  key=repr)
    now = sorted(map(tuple, current(spark, folder).collect()), key=repr)
    assert late == now


def test_publish_layers(spark, sample_dirs, scratch):
    folder = sample_dirs["odd"]
    target = os.path.join(scratch, "published")
    for _ in range(2):
        manifest = C.publish_layers(spark, folder, target)
    assert_same_rows(manifest, S.PUBLISH_LAYERS_SQL, folder)
    back = read_layer(spark, target).drop("close_month").select(*CURRENT_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, current(spark, folder).collect()), key=repr)


def test_account_trades(spark, sample_dirs):
    folder = sample_dirs["sf0.001"]
    assert_same_rows(C.account_trades(spark, folder), S.ACCOUNT_TRADES_SQL, folder)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_layer_control_totals(spark, sample_dirs, dataset):
    folder = sample_dirs[dataset]
    assert_same_rows(C.layer_control_totals(spark, folder), S.LAYER_CONTROL_TOTALS_SQL, folder)


def test_upsert_job_resumes_after_a_stop(spark, sample_dirs, scratch):
    folder = sample_dirs["odd"]
    saved = spark.conf.get("tradelens.storage.dir")
    spark.conf.set("tradelens.storage.dir", os.path.join(scratch, "resume-storage"))
    try:
        from tradelens.sources.tables import layer_path
        raw = raw_rows(spark, folder)
        store = TradeStore(spark, layer_path(spark, folder, "current_trades"))
        batches = C.ingestion_batches(raw, "quarter")
        period, first = next(iter(batches.items()))
        # A run that stopped after its first batch left this behind.
        store.merge(raw.filter(C.batch_label("quarter") == F.lit(period)), first)
        assert store.committed() == {first}
        result = C.upsert_canonical_trades(spark, folder, unit="quarter")
        assert_same_rows(result, S.UPSERT_CANONICAL_TRADES_SQL, folder)
        assert store.committed() == set(batches.values())
    finally:
        spark.conf.set("tradelens.storage.dir", saved)
