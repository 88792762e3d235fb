"""Exposure, after-loss, rule, instrument, subtotal and quarantine jobs against plain SQL."""

import pytest
from tradelens.plans import behaviour as B
from tradelens.plans import behaviour_sql as S
from tradelens.sources.tables import layer_path, read_layer

from .oracle import assert_same_rows

CASES = {
    "performance_cube": (B.performance_cube, S.PERFORMANCE_CUBE_SQL),
    "open_exposure_by_day": (B.open_exposure_by_day, S.OPEN_EXPOSURE_BY_DAY_SQL),
    "trading_after_stopouts": (B.trading_after_stopouts, S.TRADING_AFTER_STOPOUTS_SQL),
    "stopout_impact_by_rule": (B.stopout_impact_by_rule, S.STOPOUT_IMPACT_BY_RULE_SQL),
    "instrument_performance": (B.instrument_performance, S.INSTRUMENT_PERFORMANCE_SQL),
    "load_with_quarantine": (B.load_with_quarantine, S.LOAD_WITH_QUARANTINE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sample_dirs, name, dataset):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sample_dirs[dataset]), sql, sample_dirs[dataset])


def test_bad_times_are_set_aside_and_the_rest_is_stored(spark, sample_dirs, scratch):
    folder = f"{scratch}/quarantine"
    raw = spark.read.parquet(f"{sample_dirs['sf0.001']}/broker_trades_raw.parquet").filter("ticket IS NOT NULL").limit(3)
    # Made-up fault: an impossible date.
    bad = raw.limit(1).selectExpr("* EXCEPT (opening_time_utc, ticket)", "'2024-02-30 10:00:00' AS opening_time_utc", "'1' AS ticket")
    raw.unionByName(bad).write.parquet(f"{folder}/broker_trades_raw.parquet")
    assert B.load_with_quarantine(spark, folder).filter("reason = 'bad_time'").select("ticket").collect() == [("1",)]
    assert read_layer(spark, layer_path(spark, folder, "usable_trades")).filter("closed_at IS NULL OR pnl IS NULL OR trade_id = '1'").isEmpty()
