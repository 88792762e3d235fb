"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from tradelens.plans import canonical as C
from tradelens.plans import quality as Q
from tradelens.plans import quality_sql as QS
from tradelens.plans import report_sql as S
from tradelens.plans import reports as R
from .oracle import assert_same_rows

CASES = [
    (R.daily_mart_with_stopouts, S.DAILY_MART_WITH_STOPOUTS_SQL),
    (R.holding_time_profile, S.HOLDING_TIME_PROFILE_SQL),
    (R.hour_of_day_profile, S.HOUR_OF_DAY_PROFILE_SQL),
    (R.monthly_performance, S.MONTHLY_PERFORMANCE_SQL),
    (R.weekday_performance, S.WEEKDAY_PERFORMANCE_SQL),
    (R.firmwide_drawdown, S.FIRMWIDE_DRAWDOWN_SQL),
    (C.canonical_trades_as_of, S.CANONICAL_TRADES_AS_OF_SQL),
    (Q.delivery_quality_by_account, QS.DELIVERY_QUALITY_BY_ACCOUNT_SQL),
]


@pytest.fixture
def other_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_in_another_zone_without_ansi(other_settings, sample_dirs, job, sql):
    folder = sample_dirs["odd"]
    assert_same_rows(job(other_settings, folder), sql, folder)
