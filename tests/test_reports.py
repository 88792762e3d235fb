"""Each trade report equals its plain-SQL statement, run in DuckDB."""

import pytest

from tradelens.plans import report_sql as S
from tradelens.plans import reports as R

from .oracle import assert_same_rows

CASES = {
    "daily_mart_with_stopouts": (R.daily_mart_with_stopouts, S.DAILY_MART_WITH_STOPOUTS_SQL),
    "firmwide_daily_mart": (R.firmwide_daily_mart, S.FIRMWIDE_DAILY_MART_SQL),
    "performance_summary": (R.performance_summary, S.PERFORMANCE_SUMMARY_SQL),
    "firmwide_performance_summary": (R.firmwide_performance_summary, S.FIRMWIDE_PERFORMANCE_SUMMARY_SQL),
    "performance_slice": (R.performance_slice, S.PERFORMANCE_SLICE_SQL),
    "account_leaderboard": (R.account_leaderboard, S.ACCOUNT_LEADERBOARD_SQL),
    "trade_drawdown_series": (R.trade_drawdown_series, S.TRADE_DRAWDOWN_SERIES_SQL),
    "firmwide_drawdown": (R.firmwide_drawdown, S.FIRMWIDE_DRAWDOWN_SQL),
    "drawdown_episodes": (R.drawdown_episodes, S.DRAWDOWN_EPISODES_SQL),
    "losing_streaks": (R.losing_streaks, S.LOSING_STREAKS_SQL),
    "smoothed_equity_curve": (R.smoothed_equity_curve, S.SMOOTHED_EQUITY_CURVE_SQL),
    "risk_timeline": (R.risk_timeline, S.RISK_TIMELINE_SQL),
    "regime_summary": (R.regime_summary, S.REGIME_SUMMARY_SQL),
    "regime_average_pnl": (R.regime_average_pnl, S.REGIME_AVERAGE_PNL_SQL),
    "overtrading_threshold_sweep": (R.overtrading_threshold_sweep, S.OVERTRADING_THRESHOLD_SWEEP_SQL),
    "daily_pnl_distribution": (R.daily_pnl_distribution, S.DAILY_PNL_DISTRIBUTION_SQL),
    "stopout_impact": (R.stopout_impact, S.STOPOUT_IMPACT_SQL),
    "stopout_frequency": (R.stopout_frequency, S.STOPOUT_FREQUENCY_SQL),
    "symbol_distribution": (R.symbol_distribution, S.SYMBOL_DISTRIBUTION_SQL),
    "win_loss_asymmetry": (R.win_loss_asymmetry, S.WIN_LOSS_ASYMMETRY_SQL),
    "side_performance": (R.side_performance, S.SIDE_PERFORMANCE_SQL),
    "hour_of_day_profile": (R.hour_of_day_profile, S.HOUR_OF_DAY_PROFILE_SQL),
    "monthly_performance": (R.monthly_performance, S.MONTHLY_PERFORMANCE_SQL),
    "holding_time_profile": (R.holding_time_profile, S.HOLDING_TIME_PROFILE_SQL),
    "net_pnl_after_costs": (R.net_pnl_after_costs, S.NET_PNL_AFTER_COSTS_SQL),
    "account_activity_span": (R.account_activity_span, S.ACCOUNT_ACTIVITY_SPAN_SQL),
    "stopout_reason_agreement": (R.stopout_reason_agreement, S.STOPOUT_REASON_AGREEMENT_SQL),
    "symbol_daily_activity": (R.symbol_daily_activity, S.SYMBOL_DAILY_ACTIVITY_SQL),
    "classify_close_reason": (R.classify_close_reason, S.CLASSIFY_CLOSE_REASON_SQL),
    "stopout_trades": (R.stopout_trades, S.STOPOUT_TRADES_SQL),
    "losing_trades": (R.losing_trades, S.LOSING_TRADES_SQL),
    "broker_performance": (R.broker_performance, S.BROKER_PERFORMANCE_SQL),
    "weekday_performance": (R.weekday_performance, S.WEEKDAY_PERFORMANCE_SQL),
    "slipped_stopouts": (R.slipped_stopouts, S.SLIPPED_STOPOUTS_SQL),
    "cost_drag_by_symbol": (R.cost_drag_by_symbol, S.COST_DRAG_BY_SYMBOL_SQL),
    "stopout_day_runs": (R.stopout_day_runs, S.STOPOUT_DAY_RUNS_SQL),
    "account_currency_normalized_pnl": (R.account_currency_normalized_pnl, S.ACCOUNT_CURRENCY_NORMALIZED_PNL_SQL),
    "trade_size_profile": (R.trade_size_profile, S.TRADE_SIZE_PROFILE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sample_dirs, name, dataset):
    job, sql = CASES[name]
    folder = sample_dirs[dataset]
    assert_same_rows(job(spark, folder), sql, folder)


def test_stopouts_by_symbol_order(spark, sample_dirs):
    folder = sample_dirs["sf0.001"]
    assert_same_rows(R.stopouts_by_symbol(spark, folder), S.STOPOUTS_BY_SYMBOL_SQL, folder, ordered=True)
