"""The daily panel: bars beside weekly interest and an outside chain's activity.

All joins are left equi-joins that keep every bar row.  The feed tables are
keyed uniquely on their join keys, so no bar row is multiplied.  No join hint
is given: the feed tables are small dimension tables and Spark picks a
broadcast join from their measured size (adaptive execution re-plans at
runtime), falling back to a sort-merge join when they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BAR_COLUMNS, DEFAULT_FACTOR_CHAIN, PANEL_COLUMNS


def market_assets(markets: DataFrame) -> DataFrame:
    return markets.select("market_id", F.col("base_asset_id").alias("asset_id"))


def attach_interest(bars: DataFrame, markets: DataFrame, interest: DataFrame) -> DataFrame:
    """Bars with the interest of their base asset's week starting on the same day.

    Adds ``interest`` and ``matched`` (a week row exists, even with null interest).
    """
    weeks = interest.select("asset_id", F.col("week_start").alias("dt"), "interest", F.lit(True).alias("_week"))
    return (
        bars.join(market_assets(markets), "market_id", "left")
        .join(weeks, ["asset_id", "dt"], "left")
        .withColumn("matched", F.coalesce(F.col("_week"), F.lit(False)))
        .drop("_week", "asset_id")
    )


def build_panel(
    bars: DataFrame,
    markets: DataFrame,
    interest: DataFrame,
    chain: DataFrame,
    factor_chain: str = DEFAULT_FACTOR_CHAIN,
) -> DataFrame:
    """One row per bar row with ``interest``, ``alt_txns`` and ``alt_price``."""
    outside = chain.where(F.col("chain") == F.lit(factor_chain)).select("dt", "alt_txns", "alt_price")
    return (
        attach_interest(bars.select(*BAR_COLUMNS), markets, interest)
        .drop("matched")
        .join(outside, "dt", "left")
        .select(*PANEL_COLUMNS)
    )


def carry_forward_interest(bars: DataFrame, markets: DataFrame, interest: DataFrame) -> DataFrame:
    """Every bar day with the latest non-null weekly interest known on that day.

    Weeks are copied to each market of their asset and merged with the bar
    days; ``last(..., ignorenulls)`` over the market's days in date order (weeks
    before bars on the same day) carries the value.  A market's window holds at
    most one bar and one week per calendar day.
    """
    weeks = (
        interest.where(F.col("interest").isNotNull())
        .join(market_assets(markets), "asset_id")
        .select(
            "market_id",
            F.col("week_start").alias("dt"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("double").alias("close"),
            F.col("interest").alias("_w_interest"),
            F.col("week_start").alias("_w_start"),
        )
    )
    days = bars.select(
        "market_id",
        "dt",
        F.lit(1).alias("_kind"),
        "close",
        F.lit(None).cast("double").alias("_w_interest"),
        F.lit(None).cast("date").alias("_w_start"),
    )
    w = Window.partitionBy("market_id").orderBy("dt", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        weeks.unionByName(days)
        .select(
            "market_id",
            "dt",
            "_kind",
            "close",
            F.last("_w_interest", ignorenulls=True).over(w).alias("interest"),
            F.last("_w_start", ignorenulls=True).over(w).alias("week_start"),
        )
        .where(F.col("_kind") == 1)
        .drop("_kind")
    )


def lagged_features(panel: DataFrame, columns: list[str], lags: int = 2) -> DataFrame:
    """Add ``<col>_lag<k>``: the value on the market's k-th previous bar day."""
    w = Window.partitionBy("market_id").orderBy("dt")
    out = panel
    for k in range(1, lags + 1):
        out = out.withColumns({f"{c}_lag{k}": F.lag(c, k).over(w) for c in columns})
    return out
