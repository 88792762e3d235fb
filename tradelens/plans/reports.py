"""Reports over the current trades of the collector's broker rows.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame. Ranking the deliveries of ``broker_trades_raw`` needs
all its columns, to break ties, so it is done once for each state of the table: the
latest delivery per account and ticket is stored, and every report reads only the
columns it uses from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import is_stopout, money_sum, percent
from tradelens.operators import daily as D
from tradelens.operators import equity as E
from tradelens.operators import metrics as M
from tradelens.operators.canonical import latest_deliveries, type_timed_deliveries, with_times
from tradelens.operators.curves import stored_curve
from tradelens.schemas import MONEY
from tradelens.sources.tables import layer_path, read_layer, read_table, table_state, write_layer

ACCOUNT = ["account_id"]
CURVE_COLUMNS = ["account_id", "trade_id", "closed_at", "cum_pnl", "peak", "drawdown"]


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_trades_raw")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored latest delivery of each trade with its times parsed, brought up to date if the raw table has changed."""
    layer = layer_path(spark, folder, f"timed_deliveries/{table_state(spark, folder, 'broker_trades_raw')}")
    try:
        return read_layer(spark, layer)
    except FileNotFoundError:
        return write_layer(with_times(latest_deliveries(raw_rows(spark, folder))), layer)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current canonical trades of the broker rows in ``folder``."""
    return type_timed_deliveries(latest(spark, folder))


def stopout_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: PnL, counts, running PnL, overtrading and stop-outs."""
    return D.daily_mart(current(spark, folder), ACCOUNT, stopouts=True)


def daily_mart_with_stopouts(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship daily mart, written to its layer (overwriting) and read back."""
    mart = stopout_mart(spark, folder)
    return write_layer(mart, layer_path(spark, folder, "daily_mart_with_stopouts"),
                       sort_by=["account_id", "date"])


def firmwide_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart with stop-outs over all accounts as one book."""
    return D.daily_mart(current(spark, folder), [], stopouts=True)


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.performance_summary(current(spark, folder), ACCOUNT)


def firmwide_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics of all trades as one book, drawdown along one global order."""
    return M.performance_summary(current(spark, folder), [], tie=["account_id", "trade_id"])


def performance_slice(spark: SparkSession, folder: str,
                      symbols=("XAUUSD", "EURUSD"),
                      start: str = "2024-01-01 00:00:00",
                      end: str = "2024-07-01 00:00:00") -> DataFrame:
    """Headline metrics recomputed for chosen instruments and a close-time window.

    The filter runs before the equity curve, so the curve restarts at the
    slice's first trade.
    """
    t = current(spark, folder)
    closed = F.col("closed_at")
    sliced = t.filter(F.col("symbol").isin(*symbols)
                      & (closed >= F.lit(start).cast("timestamp_ntz"))
                      & (closed < F.lit(end).cast("timestamp_ntz")))
    return M.performance_summary(sliced, ACCOUNT)


def account_leaderboard(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    return M.leaderboard(performance_summary(spark, folder), top)


def account_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's trade-level equity curve; only months with changed trades, and later ones, are computed."""
    return stored_curve(current(spark, folder), layer_path(spark, folder, "curves/accounts"))


def trade_drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    return account_curve(spark, folder).select(*CURVE_COLUMNS)


def firmwide_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    curve = stored_curve(current(spark, folder), layer_path(spark, folder, "curves/all"), [], ["account_id", "trade_id"])
    return curve.select(*CURVE_COLUMNS)


def drawdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return E.drawdown_episodes(account_curve(spark, folder), ACCOUNT)


def losing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return E.losing_streaks(account_curve(spark, folder), ACCOUNT)


def smoothed_equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    smooth = D.smoothed_equity(stopout_mart(spark, folder), ACCOUNT)
    return smooth.select("account_id", "date", "cumulative_pnl", "smooth_equity")


def risk_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return D.risk_timeline(stopout_mart(spark, folder), ACCOUNT)


def regime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.regime_summary(stopout_mart(spark, folder), ACCOUNT)


def regime_average_pnl(spark: SparkSession, folder: str) -> DataFrame:
    return D.regime_average_pnl(stopout_mart(spark, folder), ACCOUNT)


def overtrading_threshold_sweep(spark: SparkSession, folder: str,
                                thresholds=tuple(range(10, 101, 10))) -> DataFrame:
    return D.threshold_sweep(stopout_mart(spark, folder), thresholds)


def daily_pnl_distribution(spark: SparkSession, folder: str, width: int = 50) -> DataFrame:
    return D.pnl_histogram(stopout_mart(spark, folder), width)


def stopout_impact(spark: SparkSession, folder: str) -> DataFrame:
    return M.stopout_impact(current(spark, folder), ACCOUNT)


def stopout_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return M.stopout_frequency(current(spark, folder), ACCOUNT)


def stopouts_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return M.stopouts_by_symbol(current(spark, folder), ACCOUNT)


def symbol_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_distribution(current(spark, folder), ACCOUNT)


def win_loss_asymmetry(spark: SparkSession, folder: str) -> DataFrame:
    return M.win_loss_asymmetry(current(spark, folder), ACCOUNT)


def side_performance(spark: SparkSession, folder: str) -> DataFrame:
    return M.side_performance(current(spark, folder), ACCOUNT)


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.hour_of_day_profile(current(spark, folder), ACCOUNT)


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_performance(current(spark, folder), ACCOUNT)


def holding_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.holding_time_profile(current(spark, folder), ACCOUNT)


def net_pnl_after_costs(spark: SparkSession, folder: str) -> DataFrame:
    return M.net_pnl_after_costs(current(spark, folder), ACCOUNT)


def account_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return M.activity_span(current(spark, folder), ACCOUNT)


def stopout_reason_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return M.stopout_reason_agreement(current(spark, folder), ACCOUNT)


def symbol_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return M.symbol_daily_activity(current(spark, folder))


def classify_close_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Label every current trade 'so' (closed at its stop loss) or 'normal'."""
    t = current(spark, folder)
    return t.select("account_id", "trade_id", "close_reason",
                    F.when(is_stopout(), "so").otherwise("normal").alias("derived_reason"))


def stopout_trades(spark: SparkSession, folder: str) -> DataFrame:
    t = current(spark, folder)
    return t.filter(is_stopout()).select(
        "account_id", "trade_id", "closed_at", "symbol", "stop_loss", "exit_price", "pnl")


def losing_trades(spark: SparkSession, folder: str) -> DataFrame:
    t = current(spark, folder)
    return t.filter(F.col("pnl") < 0).select("account_id", "trade_id", "closed_at", "symbol", "pnl")


def broker_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance per broker of the account directory.

    Trades are first reduced to one row per account, so the join with the
    directory sees one row per account on each side however skewed the
    trades are; the per-broker totals are then sums of the account rows.
    Broker names are trimmed, runs of spaces collapsed and lower-cased, so
    spellings of one broker agree; accounts missing from the directory form
    the null broker.
    """
    accounts = read_table(spark, folder, "trading_accounts").select(
        "account_id",
        F.lower(F.trim(F.regexp_replace(F.col("broker"), r"\s+", " "))).alias("_broker"))
    per_account = current(spark, folder).groupBy("account_id").agg(
        F.count("*").alias("_trades"),
        F.sum("pnl").alias("_pnl"),
        F.count_if(F.coalesce(F.col("pnl") > 0, F.lit(False))).alias("_wins"),
        F.count_if(is_stopout()).alias("_stopouts"),
    )
    joined = per_account.join(accounts, on="account_id", how="left")
    return joined.groupBy(F.col("_broker").alias("broker")).agg(
        F.count_distinct("account_id").alias("accounts"),
        F.sum("_trades").alias("trades"),
        money_sum("_pnl").alias("total_pnl"),
        percent(F.sum("_wins"), F.sum("_trades")).alias("win_rate"),
        F.sum("_stopouts").alias("stopouts"),
    )


def approx_daily_active_accounts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts closing a trade each day."""
    t = current(spark, folder).filter(F.col("closed_at").isNotNull())
    return t.groupBy(F.col("closed_at").cast("date").alias("date")).agg(
        F.approx_count_distinct("account_id", rsd).alias("active_accounts"))


def approx_pnl_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per account, Greenwald-Khanna estimates of the 5th, 50th and 95th PnL percentiles.

    The sketches merge across partitions, so a hot account is summarised
    in pieces; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    t = current(spark, folder).filter(F.col("pnl").isNotNull())
    q = F.percentile_approx("pnl", [0.05, 0.5, 0.95], accuracy)
    agg = t.groupBy("account_id").agg(F.count("pnl").alias("n"), q.alias("_q"))
    return agg.select("account_id", "n", *[F.col("_q")[i].cast(MONEY).alias(name)
                                           for i, name in enumerate(["p05", "p50", "p95"])])


def approx_symbol_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Instruments carrying at least ``share`` of all trades, with their counts.

    Each task combines its own counts per instrument before the shuffle
    (the number of instruments is small and does not grow with trades), so
    the counts are exact at the cost of a sketch.
    """
    t = current(spark, folder).filter(F.col("symbol").isNotNull())
    counts = t.groupBy("symbol").agg(F.count("*").alias("count_est"))
    total = F.sum("count_est").over(Window.partitionBy())
    shared = counts.withColumn("share_est", F.col("count_est").cast("double") / total.cast("double"))
    return shared.filter(F.col("share_est") >= F.lit(share)).select("symbol", "count_est", "share_est")


def weekday_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and weekday of the close: trades, PnL and win rate."""
    return M.weekday_performance(current(spark, folder), ACCOUNT)


def slipped_stopouts(spark: SparkSession, folder: str, tolerance: float = 0.0005) -> DataFrame:
    """Per account: exact stop-outs, stops filled within ``tolerance`` of the stop, and their PnL."""
    return M.slipped_stopouts(current(spark, folder), ACCOUNT, tolerance)


def cost_drag_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and instrument: gross PnL, commission and swap costs, net PnL."""
    return M.cost_drag_by_symbol(current(spark, folder), ACCOUNT)


def trade_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and position-size band: trades, PnL, mean PnL and win rate."""
    return M.trade_size_profile(current(spark, folder), ACCOUNT)


def stopout_day_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, runs of consecutive trading days that each had a stop-out.

    Days without trades neither count nor break a run. The windows run over an
    account's days, which the calendar bounds.
    """
    clean = F.count_if(F.col("stopout_count") == 0).over(Window.partitionBy("account_id").orderBy("date"))
    days = stopout_mart(spark, folder).withColumn("_run", clean).filter("stopout_count > 0")
    return days.groupBy("account_id", "_run").agg(
        F.min("date").alias("run_start"), F.max("date").alias("run_end"), F.count("*").alias("days"),
        F.sum("stopout_count").alias("stopouts"), money_sum("pnl").alias("pnl")).drop("_run")


def account_currency_normalized_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, total PnL in its own currency and in US dollars.

    Each trade is converted at the latest rate not after its closing day; of several
    rates for one day the last published counts. Trades are summed by
    account and day first, so only these rows meet the small rate table.
    """
    published = read_table(spark, folder, "exchange_rates").groupBy("currency", "date").agg(
        F.max_by("rate", "rate_id").alias("_rate"))
    accounts = read_table(spark, folder, "trading_accounts").select("account_id", "base_currency")
    days = current(spark, folder).groupBy("account_id", F.to_date("closed_at").alias("_day")).agg(
        F.count("*").alias("_trades"), F.count("pnl").alias("_priced"), F.sum("pnl").alias("_pnl"))
    # One rate for each currency and day, up to the last close.
    last = days.agg(F.max("_day")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("date").over(Window.partitionBy("currency").orderBy("date")), 1), F.greatest("date", F.lit(last).cast("date")))
    rates = published.select(F.col("currency").alias("base_currency"), "_rate", "date", until.alias("_until")).select(
        "base_currency", "_rate", F.explode(F.sequence("date", "_until")).alias("_day"))
    joined = days.join(accounts, "account_id", "left").join(rates, ["base_currency", "_day"], "left")
    return joined.groupBy("account_id", "base_currency").agg(
        F.sum("_trades").alias("trades"), money_sum("_pnl").alias("pnl"),
        F.round(F.sum(F.col("_pnl").cast("decimal(20,2)") * F.col("_rate").cast("decimal(18,8)")), 2).cast(MONEY).alias("pnl_usd"),
        F.sum(F.when(F.col("_rate").isNull(), F.col("_priced")).otherwise(0)).alias("unconverted_trades"))
