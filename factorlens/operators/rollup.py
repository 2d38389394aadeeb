"""Trades rolled up into open-high-low-close bars.

Every bar statistic is a partial-aggregatable built-in (``min_by``,
``max_by``, ``min``, ``max``, ``sum``, ``count``), so a hot market-day is
combined map-side and one busy market never sends its trades to one task.
The same expressions serve batch and streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import monday_weekday, utc_day, window_start

BAR_STATS = ["open", "high", "low", "close", "base_volume", "quote_volume", "vwap", "trades"]


def bar_aggregates() -> list[Column]:
    order = F.struct(F.col("trade_ts"), F.col("trade_id"))
    return [
        F.min_by(F.col("price"), order).alias("open"),
        F.max(F.col("price")).alias("high"),
        F.min(F.col("price")).alias("low"),
        F.max_by(F.col("price"), order).alias("close"),
        F.sum(F.col("amount")).alias("base_volume"),
        F.sum(F.col("price") * F.col("amount")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def finish_bars(df: DataFrame) -> DataFrame:
    return df.withColumn("vwap", F.col("quote_volume") / F.col("base_volume"))


def daily_bars(clean: DataFrame) -> DataFrame:
    """Daily bars per market from valid deduplicated trades, by the trade's UTC day."""
    bars = finish_bars(
        clean.where(F.col("valid")).groupBy("market_id", utc_day(F.col("trade_ts")).alias("dt")).agg(*bar_aggregates())
    )
    return bars.select("market_id", "dt", *BAR_STATS, monday_weekday(F.col("dt")).alias("weekday"))


def interval_bars(clean: DataFrame, minutes: int = 60) -> DataFrame:
    """Bars of ``minutes`` length aligned to the epoch; windows without trades have no row."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    bars = finish_bars(
        clean.where(F.col("valid"))
        .groupBy("market_id", window_start(F.col("trade_ts"), minutes).alias("window_start"))
        .agg(*bar_aggregates())
    )
    return bars.select("market_id", "window_start", *BAR_STATS)
