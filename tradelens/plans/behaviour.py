"""How trades were held and grouped: exposure, trading after losses, rules compared, subtotals.

Each job takes the Spark session and the folder holding the input tables.
``behaviour_sql`` states in plain SQL what the jobs return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.cleaning import (
    BROKER_TIME, exact_mean, is_loss, is_stopout, is_win, money_sum, normalize_symbol, parse_time_lenient, percent, to_decimal,
)
from tradelens.operators.canonical import current_trades
from tradelens.plans.reports import current, latest, raw_rows
from tradelens.schemas import MONEY, PRICE
from tradelens.sources.tables import layer_path, write_layer


def performance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every combination of account, instrument and close month, with all subtotals.

    Trades are totalled by all three first, so only these few rows are expanded
    into the eight groupings. ``by_account``, ``by_symbol`` and ``by_month`` tell a
    subtotal from a group of trades without that value.
    """
    keys = {"by_account": "account_id", "by_symbol": "symbol", "by_month": "month"}
    counts, sums = ["trades", "wins", "losses", "stopouts"], ["pnl", "win_pnl", "loss_pnl"]
    finest = current(spark, folder).groupBy("account_id", "symbol", F.date_format("closed_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("trades"), F.count_if(is_win()).alias("wins"), F.count_if(is_loss()).alias("losses"),
        F.count_if(is_stopout()).alias("stopouts"), F.sum("pnl").alias("pnl"),
        F.sum(F.when(is_win(), F.col("pnl"))).alias("win_pnl"), F.sum(F.when(is_loss(), F.col("pnl"))).alias("loss_pnl"))
    cube = finest.cube(*keys.values()).agg(
        *[(F.grouping(key) == 0).alias(flag) for flag, key in keys.items()],
        *[F.sum(c).alias(c) for c in counts], *[money_sum(c).alias(c) for c in sums])
    # An empty table has no grand total either.
    return cube.filter("trades > 0").select(*keys, *keys.values(), "trades", "pnl", "wins", "losses", "win_pnl", "loss_pnl", "stopouts")


def open_exposure_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day, the most trades and lots open at one moment, and trades held overnight.

    Each trade opens and closes within every day that it spans. Changes at one
    moment are summed before the running totals, which cover one account's day.
    """
    trades = current(spark, folder).filter("closed_at > opened_at").select(
        "account_id", "opened_at", "closed_at", F.coalesce("position_size", F.lit(0).cast(PRICE)).alias("lots"))
    last = F.to_date(F.col("closed_at") - F.expr("INTERVAL '0.000001' SECOND"))
    days = trades.withColumn("date", F.explode(F.sequence(F.to_date("opened_at"), last)))
    start, end = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    opens = F.struct(F.greatest("opened_at", start).alias("at"), F.lit(1).alias("trades"), F.col("lots").alias("lots"),
                     (F.col("closed_at") > end).cast("int").alias("overnight"))
    closes = F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("trades"), (-F.col("lots")).alias("lots"), F.lit(0).alias("overnight"))
    changes = (days.select("account_id", "date", F.explode(F.when(F.col("closed_at") < end, F.array(opens, closes)).otherwise(F.array(opens))).alias("c"))
               .groupBy("account_id", "date", "c.at").agg(*[F.sum(f"c.{c}").alias(c) for c in ("trades", "lots", "overnight")]))
    so_far = Window.partitionBy("account_id", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select("account_id", "date", "overnight", F.sum("trades").over(so_far).alias("trades"), F.sum("lots").over(so_far).alias("lots"))
    return levels.groupBy("account_id", "date").agg(
        F.max("trades").alias("max_open_trades"), F.max("lots").cast(PRICE).alias("max_open_lots"), F.sum("overnight").alias("overnight_trades"))


def trading_after_stopouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, trades opened within an hour after a stop-out beside all others.

    A stop-out is listed under its clock hour and the next one, so a trade finds
    the last stop-out before it among the rows of one account's hour.
    """
    trades = current(spark, folder)
    hour = lambda at: F.date_trunc("hour", at).cast("timestamp_ntz")
    stops = trades.filter(is_stopout() & F.col("closed_at").isNotNull()).select("account_id", F.col("closed_at").alias("at")).distinct()
    stops = stops.withColumn("hour", F.explode(F.array(hour("at"), hour("at") + F.expr("INTERVAL 1 HOUR")))).withColumn("stop", F.col("at"))
    opened = trades.filter("opened_at IS NOT NULL").select(
        "account_id", F.col("opened_at").alias("at"), hour("opened_at").alias("hour"), "position_size", "pnl", F.lit(True).alias("trade"))
    # Trades sort before stop-outs of the same instant, which therefore don't count.
    before = Window.partitionBy("account_id", "hour").orderBy("at", F.col("trade").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    seen = opened.unionByName(stops, allowMissingColumns=True).withColumn("last", F.max("stop").over(before)).filter("trade")
    recent = F.coalesce(F.col("last") >= F.col("at") - F.expr("INTERVAL 1 HOUR"), F.lit(False))
    return seen.groupBy("account_id", recent.alias("after_stopout")).agg(
        F.count("*").alias("trades"), exact_mean(F.col("position_size")).alias("avg_size"),
        percent(F.count_if(is_win()), F.count("*")).alias("win_rate"), money_sum("pnl").alias("total_pnl"), exact_mean(F.col("pnl")).alias("avg_pnl"))


def stopout_impact_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, what stop-outs cost when found by price and when taken from the broker's reason."""
    rules = {"price": is_stopout(), "reason": F.coalesce(F.lower(F.trim("close_reason")).isin("sl", "so"), F.lit(False))}
    totals = current(spark, folder).groupBy("account_id").agg(F.count("*").alias("trades"), *[x for name, rule in rules.items() for x in (
        F.count_if(rule).alias(f"{name}_n"), money_sum(F.when(~rule, F.col("pnl"))).alias(f"{name}_rest"),
        money_sum(F.when(rule, F.col("pnl"))).alias(f"{name}_cost"))])
    return totals.select("account_id", F.inline(F.array(*[F.struct(
        F.lit(name).alias("rule"), F.col(f"{name}_n").alias("stopouts"), percent(F.col(f"{name}_n"), F.col("trades")).alias("stopout_pct"),
        F.col(f"{name}_rest").alias("pnl_without_stopouts"), F.col(f"{name}_cost").alias("stopout_impact")) for name in rules])))


def instrument_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Results per instrument over all accounts, with only the broker's final 'm' or '.m' removed.

    ``recoded_trades`` counts trades that the canonical symbol, which loses every
    'm', puts under another code. Trades are summed by account first.
    """
    instrument = F.upper(F.regexp_replace("symbol", r"\.?m\z", ""))
    trades = latest(spark, folder).select("account_id", instrument.alias("instrument"), to_decimal("profit", MONEY).alias("pnl"),
                                          (instrument != normalize_symbol("symbol")).alias("recoded"))
    by_account = trades.groupBy("instrument", "account_id").agg(
        F.count("*").alias("trades"), F.sum("pnl").alias("pnl"), F.count_if(is_win()).alias("wins"), F.count_if("recoded").alias("recoded"))
    return by_account.groupBy("instrument").agg(
        F.count("account_id").alias("accounts"), F.sum("trades").alias("trades"), money_sum("pnl").alias("pnl"),
        percent(F.sum("wins"), F.sum("trades")).alias("win_rate"), F.sum("recoded").alias("recoded_trades"))


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the usable trades, set the other deliveries aside and return them with their reasons.

    A row without a ticket, with a malformed time, or without a close time or profit is
    set aside, once per reason, and fails nothing. An earlier usable delivery of the same trade stands.
    """
    bad = lambda c: (F.col(c) != "") & parse_time_lenient(c, BROKER_TIME).isNull()
    faults = {"no_ticket": F.col("ticket").isNull(), "bad_time": bad("opening_time_utc") | bad("closing_time_utc"),
              "no_close_time": F.col("closing_time_utc").isNull() | (F.col("closing_time_utc") == ""),
              "no_pnl": to_decimal("profit", MONEY).isNull()}
    raw = raw_rows(spark, folder)
    checked = raw.withColumn("reasons", F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()])))
    write_layer(current_trades(checked.filter(F.size("reasons") == 0).drop("reasons"), raw.count()), layer_path(spark, folder, "usable_trades"))
    aside = checked.select("account_id", "ticket", "source_file", "ingested_at", F.explode("reasons").alias("reason"))
    return write_layer(aside, layer_path(spark, folder, "quarantined_deliveries"))
