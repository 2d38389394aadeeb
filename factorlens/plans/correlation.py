"""Jobs that rank-correlate the close with its factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import CORRELATION_FACTORS, DEFAULT_FACTOR_CHAIN, FEATURE_CANDIDATES, FEED_COLUMNS, MATRIX_COLUMNS
from ..operators import correlation as corr
from ..operators.impute import apply_fill, fit_surrogates
from ..operators.correlation import is_present
from ..operators.models import examples, with_split
from ..operators.selection import distinct_order, strongest_pairs
from ..session import job_dir
from ..sources import bars as bar_source
from ..sources.sinks import store
from . import common


def factor_correlation_report(spark: SparkSession, root: str, factor_chain: str = DEFAULT_FACTOR_CHAIN, out_dir: str | None = None) -> DataFrame:
    """From landed files: Spearman's rho of each market's close with its price,
    volume, interest and outside-chain factors.

    Ingests the bars (writing the quarantine), the interest and chain feeds,
    builds and fills the panel, and writes the fill values, the filled panel
    and the correlation table.
    """
    out = out_dir or job_dir(spark, "factor_correlation_report")
    lines = common.stored_lines(spark, root, out)
    store(spark, bar_source.quarantine(lines), f"{out}/quarantine")
    b = store(spark, bar_source.bars_from_versions(bar_source.day_versions(lines)), f"{out}/bars")
    p = common.panel(spark, root, factor_chain, bar_table=b)
    means = store(spark, fit_surrogates(p, FEED_COLUMNS), f"{out}/fill_values")
    filled = store(spark, apply_fill(p, means, FEED_COLUMNS), f"{out}/filled_panel")
    result = corr.factor_correlations(common.long_form(filled, CORRELATION_FACTORS))
    return store(spark, result, f"{out}/correlations")


def spearman_pair(spark: SparkSession, root: str, x: str = "close", y: str = "quote_volume") -> DataFrame:
    """Spearman's rho of two unfilled panel columns per market."""
    p = common.panel(spark, root)
    rho = corr.rank_correlation(p, x, y, ["market_id"])
    return corr.complete_groups(p, rho, ["market_id"]).select("market_id", "rho", "n")


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rho of every ordered pair of panel columns per market, over complete rows."""
    return corr.correlation_matrix(common.filled_panel(spark, root), MATRIX_COLUMNS).select("market_id", "a", "b", "rho", "n")


def ranked_factors(correlations: DataFrame, k: int | None = None) -> DataFrame:
    """Factors other than the close by absolute rho, strongest first; top ``k`` if given."""
    w = Window.partitionBy("market_id").orderBy(F.abs(F.round("rho", 9)).desc(), F.col("factor").asc())
    ranked = (
        correlations.where((F.col("factor") != "close") & F.col("rho").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("int"))
    )
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    return ranked.select("market_id", "position", "factor", "rho")


def rank_factors(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Each market's factors ordered by the strength of their rank correlation with the close."""
    result = corr.factor_correlations(common.long_form(common.filled_panel(spark, root), CORRELATION_FACTORS))
    return ranked_factors(result, k)


def training_panel(spark: SparkSession, root: str) -> DataFrame:
    """The filled panel's rows of the days that the split marks for training."""
    filled = common.filled_panel(spark, root)
    train_days = with_split(examples(filled).select("market_id", "dt")).where("is_train").select("market_id", "dt")
    return filled.join(train_days, ["market_id", "dt"])


def select_features_by_correlation(spark: SparkSession, root: str, min_abs_rho: float = 0.5) -> DataFrame:
    """Candidate factors whose rho with the close on training days is at least ``min_abs_rho``."""
    result = corr.factor_correlations(common.long_form(training_panel(spark, root), FEATURE_CANDIDATES))
    return result.where(F.abs("rho") >= F.lit(min_abs_rho)).select("market_id", "factor", "rho", "n")


def distinct_factor_order(spark: SparkSession, root: str) -> DataFrame:
    """Each market's candidate factors in the order in which they add most to those before them,
    judged by rank correlations on training days."""
    return distinct_order(training_panel(spark, root), "close", FEATURE_CANDIDATES)


def daily_changes(series: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """``value`` over that of the calendar day before, minus 1, where both are present and the earlier is above 0."""
    by_day = Window.partitionBy(*by).orderBy("dt")
    before = F.when(F.date_add(F.lag("dt").over(by_day), 1) == F.col("dt"), F.lag(value).over(by_day))
    change = F.when((before > 0) & ~F.isnan(before), F.round(F.col(value) / before - 1, 9))
    return series.withColumn(out, change).where(is_present(out)).select(*by, "dt", out)


def outside_chain_screen(spark: SparkSession, root: str, k: int = 5, min_days: int = 90) -> DataFrame:
    """Per market, the ``k`` chain series (of all chains but its asset's own) whose daily changes move
    most with those of its close."""
    closes = daily_changes(common.bars(spark, root), ["market_id"], "close", "change")
    assets = common.table(spark, root, "assets").select(F.col("asset_id").alias("base_asset_id"), F.col("chain").alias("own_chain"))
    own = common.table(spark, root, "markets").join(assets, "base_asset_id", "left").select("market_id", "own_chain")
    activity = common.chain(spark, root).unpivot(["chain", "dt"], ["alt_txns", "alt_price"], "factor", "value")
    others = daily_changes(activity, ["chain", "factor"], "value", "other")
    return strongest_pairs(closes.join(own, "market_id"), others, k, min_days)


def rolling_factor_correlation(spark: SparkSession, root: str, window_days: int = 90) -> DataFrame:
    """Each factor's rho with the close over trailing ``window_days`` windows per market."""
    factors = [f for f in CORRELATION_FACTORS if f != "close"]
    return corr.rolling_correlations(common.long_form(common.filled_panel(spark, root), factors), window_days)


def approx_factor_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The factor correlation report computed with ranks that scale to very long
    series: no series is ever ranked inside a single task."""
    filled = common.filled_panel(spark, root)
    return corr.scalable_factor_correlations(common.long_form(filled, CORRELATION_FACTORS)).select("market_id", "factor", "rho", "n")


def factor_lead_lag_correlation(spark: SparkSession, root: str, max_lag: int = 7) -> DataFrame:
    """Rho of each market's close with each factor as it stood ``lag`` bar days
    earlier, for lags 0 to ``max_lag``.

    Lag 0 is the same-day correlation of the report; a factor whose rho is
    strongest at a positive lag moves before the price rather than with it.
    Shifts count bar days (rows of the market's filled panel).
    """
    filled = common.filled_panel(spark, root)
    factors = [f for f in CORRELATION_FACTORS if f != "close"]
    return corr.lead_lag_correlations(filled, factors, max_lag)


def return_factor_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rho of the close's return with each factor's change, per market and factor.

    Price levels share a trend with most factors, which inflates the rank
    correlation of levels; returns and changes remove it.  A factor's change is
    taken between consecutive panel days on which it is present, and the close's
    return (close over previous close, minus one) over the same span, so weekly
    interest gives weekly changes against weekly returns and no gap is filled.
    """
    factors = [f for f in CORRELATION_FACTORS if f != "close"]
    long = common.long_form(common.panel(spark, root), factors)
    present = long.where(is_present("value") & is_present("close"))
    w = Window.partitionBy("market_id", "factor").orderBy("dt")
    prev_value, prev_close = F.lag("value").over(w), F.lag("close").over(w)
    changes = present.select(
        "market_id",
        "dt",
        "factor",
        (F.col("value") - prev_value).alias("change"),
        F.when(prev_close > 0, F.col("close") / prev_close - F.lit(1.0)).alias("close_return"),
    )
    keys = ["market_id", "factor"]
    rho = corr.rank_correlation(changes, "change", "close_return", keys)
    return corr.complete_groups(long, rho, keys).select("market_id", "factor", "rho", "n")
