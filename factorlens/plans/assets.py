"""Jobs that compare and combine the markets of one asset in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common


def dollar_bars(bars: DataFrame, markets: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Bars with their ``asset_id`` and ``per_usd``, the units of the quote currency in a dollar.

    A bar in another currency needs its own day's rate; without a positive one it is
    left out.  Repeated rate rows count once.
    """
    rates = (
        fx_rates.where((F.col("per_usd") > 0) & ~F.isnan("per_usd"))
        .groupBy(F.col("rate_date").alias("dt"), F.col("ccy").alias("quote_ccy"))
        .agg(F.max("per_usd").alias("_rate"))
    )
    per_usd = F.when(F.col("quote_ccy") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    return (
        bars.join(markets.select("market_id", F.col("base_asset_id").alias("asset_id"), "quote_ccy"), "market_id")
        .join(rates, ["dt", "quote_ccy"], "left")
        .withColumn("per_usd", per_usd)
        .where("per_usd IS NOT NULL")
        .drop("_rate")
    )


def _landed_dollar_bars(spark: SparkSession, root: str) -> DataFrame:
    return dollar_bars(common.bars(spark, root), common.table(spark, root, "markets"), common.table(spark, root, "fx_rates"))


def cross_market_close_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, the lowest and highest dollar close of its markets and their distance.

    Days on which fewer than two markets have a dollar close are left out.
    """
    closes = _landed_dollar_bars(spark, root).select("asset_id", "dt", "market_id", (F.col("close") / F.col("per_usd")).alias("usd"))
    spread = F.col("high_usd") - F.col("low_usd")
    return (
        closes.where("usd IS NOT NULL")
        .groupBy("asset_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("markets"),
            F.min("usd").alias("low_usd"),
            F.max("usd").alias("high_usd"),
            F.min_by("market_id", F.struct("usd", "market_id")).alias("low_market_id"),
            F.max_by("market_id", F.struct(F.col("usd"), -F.col("market_id"))).alias("high_market_id"),
        )
        .where("markets >= 2")
        .withColumn("spread_usd", spread)
        .withColumn("spread_pct", F.when(F.col("low_usd") > 0, F.lit(100.0) * F.col("spread_usd") / F.col("low_usd")))
    )


def asset_usd_history(spark: SparkSession, root: str) -> DataFrame:
    """One dollar price and turnover per asset and day over all its markets with volume.

    The price is the mean of the dollar closes weighted by volume, kept between the
    lowest and the highest of them, so that rounding cannot move a single close.
    """
    usd = F.col("close") / F.col("per_usd")
    mean = F.sum(usd * F.col("base_volume")) / F.sum("base_volume")
    return (
        _landed_dollar_bars(spark, root)
        .where("base_volume > 0")
        .groupBy("asset_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("markets"),
            F.greatest(F.min(usd), F.least(F.max(usd), mean)).alias("close_usd"),
            F.sum("base_volume").alias("base_volume"),
            F.sum(F.col("quote_volume") / F.col("per_usd")).alias("turnover_usd"),
        )
    )
