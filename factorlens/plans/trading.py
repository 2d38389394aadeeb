"""Jobs over the single-trade feed: cleaning, bars, lateness and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LATE_AFTER_SECONDS
from ..functions.dates import utc_day
from ..operators.correlation import complete_groups, rank_correlation
from ..operators.quality import repaired_bars
from ..operators.rollup import daily_bars, interval_bars
from ..session import job_dir
from ..sources.sinks import store
from ..sources.trades import TRADE_COLUMNS, dedup_trades, quarantine_trades
from . import common


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return dedup_trades(common.table(spark, root, "trades"))


def trade_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per trade: earliest delivery, normalized side, validity and
    delivery count.  Writes the clean table and the quarantine of invalid trades."""
    out = out_dir or job_dir(spark, "trade_dedup")
    clean = store(spark, clean_trades(spark, root), f"{out}/trades")
    store(spark, quarantine_trades(clean), f"{out}/quarantine")
    return clean


def trade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trades that cannot count toward bars, with the reason."""
    return quarantine_trades(clean_trades(spark, root))


def trade_daily_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily bars per market from clean trades; written partitioned by market."""
    out = out_dir or job_dir(spark, "trade_daily_bars")
    return store(spark, daily_bars(clean_trades(spark, root)), f"{out}/bars", ["market_id"])


def trade_interval_bars(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Bars of ``minutes`` length per market from clean trades."""
    return interval_bars(clean_trades(spark, root), minutes)


def late_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """Per market: messages, trades, exact copies, redeliveries, late trades and the
    largest delay.

    Copies are first counted per distinct row, then per trade, then per market, so a
    message that is delivered many times is counted where it is read.
    """
    trades = common.table(spark, root, "trades")
    distinct_rows = trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_trade = distinct_rows.groupBy("market_id", "trade_id").agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("versions"),
        F.min("recv_ts").alias("first_recv"),
        F.min_by(F.col("trade_ts"), F.col("recv_ts")).alias("trade_ts"),
    )
    delay = F.unix_micros("first_recv") - F.unix_micros("trade_ts")
    late = delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return per_trade.groupBy("market_id").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("messages") - F.col("versions")).cast("long").alias("exact_copies"),
        F.sum(F.col("versions") - 1).cast("long").alias("redeliveries"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, F.floor(delay / F.lit(1_000_000)))).cast("long").alias("max_delay_s"),
    )


def bar_trade_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily bars beside bars rebuilt from trades, per market and day."""
    landed = common.bars(spark, root).select("market_id", "dt", F.col("close").alias("bar_close"), "low", "high", F.col("base_volume").alias("bar_volume"))
    rebuilt = daily_bars(clean_trades(spark, root)).select("market_id", "dt", F.col("close").alias("trade_close"), F.col("base_volume").alias("trade_volume"))
    return landed.join(rebuilt, ["market_id", "dt"]).select(
        "market_id",
        "dt",
        "bar_close",
        "trade_close",
        F.when(F.col("bar_close") != 0, F.lit(100.0) * (F.col("trade_close") - F.col("bar_close")) / F.col("bar_close")).alias("close_diff_pct"),
        "bar_volume",
        "trade_volume",
        ((F.col("trade_close") >= F.col("low")) & (F.col("trade_close") <= F.col("high"))).alias("within_range"),
    )


def order_flow_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman's rho of each market's daily surplus of taker buys with the price change
    of the same day (``lead`` 0) and of the next (``lead`` 1).

    The surplus is (bought - sold) / (bought + sold) by amount.  A price change needs the
    bar of the calendar day before.  Both sides are rounded to 9 decimals, so that values
    which differ only by the order of summing tie.  Every market has a row for both leads.
    """
    amount, bought = F.col("amount"), F.col("side") == "buy"
    surplus = F.sum(F.when(bought, amount).otherwise(-amount)) / F.sum(amount)
    flow = (
        clean_trades(spark, root)
        .where("valid AND side IS NOT NULL")
        .groupBy("market_id", utc_day(F.col("trade_ts")).alias("dt"))
        .agg(F.round(surplus, 9).alias("imbalance"))
    )
    closes = store(spark, common.bars(spark, root).select("market_id", "dt", "close"), f"{job_dir(spark, 'order_flow')}/closes")
    before = closes.where("close > 0").select("market_id", F.date_add("dt", 1).alias("dt"), F.col("close").alias("before"))
    leads = F.explode(F.array(F.lit(0), F.lit(1))).alias("lead")
    changes = (
        closes.join(before, ["market_id", "dt"])
        .select("market_id", "dt", F.round(F.col("close") / F.col("before") - 1, 9).alias("change"), leads)
        .withColumn("dt", F.date_sub("dt", F.col("lead")))
    )
    keys = ["market_id", "lead"]
    rho = rank_correlation(flow.join(changes, ["market_id", "dt"]), "imbalance", "change", keys)
    return complete_groups(common.table(spark, root, "markets").select("market_id", leads), rho, keys).select(*keys, "rho", "n")


def bar_history_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The bar history with missing and contradictory days rebuilt from the market's trades.

    Writes the repaired table; the landed one stays as it is.
    """
    out = out_dir or job_dir(spark, "bar_history_repair")
    repaired = repaired_bars(common.bars(spark, root), daily_bars(clean_trades(spark, root)))
    return store(spark, repaired, f"{out}/repaired", ["market_id"])
