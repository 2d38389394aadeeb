"""Jobs that turn landed files and exports into typed tables, and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import latest_rows
from ..operators.quality import bar_quality, calendar_gaps, sudden_changes
from ..session import job_dir
from ..sources import bars as bar_source
from ..sources import feeds
from ..sources.sinks import store
from . import common


def bar_history_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed bar file in one scan into one bar per market and day.

    Writes the bar table partitioned by market and the quarantine of rejected
    lines, and returns the stored bar table.
    """
    out = out_dir or job_dir(spark, "bar_history_ingest")
    lines = common.stored_lines(spark, root, out)
    store(spark, bar_source.quarantine(lines), f"{out}/quarantine")
    return store(spark, bar_source.bars_from_versions(bar_source.day_versions(lines)), f"{out}/bars", ["market_id"])


def bar_line_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every landed line that is neither a header nor a valid data line, with its reason."""
    out = out_dir or job_dir(spark, "bar_line_quarantine")
    return store(spark, bar_source.quarantine(common.classified_lines(spark, root)), f"{out}/quarantine")


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw bar lines cut into their comma fields by position."""
    return bar_source.split_lines(common.table(spark, root, "bar_lines"))


def project_named_columns(spark: SparkSession, root: str) -> DataFrame:
    """Bars under their column names with the market's symbol and quote currency."""
    markets = common.table(spark, root, "markets").select("market_id", "base_asset_id", "quote_ccy")
    assets = common.table(spark, root, "assets").select(F.col("asset_id").alias("base_asset_id"), "symbol")
    names = markets.join(assets, "base_asset_id", "left").select("market_id", "symbol", "quote_ccy")
    b = common.bars(spark, root)
    return b.join(names, "market_id", "left").select(
        "market_id", "symbol", "quote_ccy", "dt", "open", "high", "low", "close", "base_volume", "quote_volume", "vwap"
    )


def derive_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Each bar day with its weekday (Monday 0) and whether it is a Sunday."""
    return common.bars(spark, root).select("market_id", "dt", "weekday", (F.col("weekday") == 6).alias("is_sunday"))


def bar_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each market's bar history."""
    return calendar_gaps(common.bars(spark, root))


def conflicting_bar_days(spark: SparkSession, root: str) -> DataFrame:
    """Market days that downloads report with different values, and the kept close."""
    return bar_source.conflicting_days(bar_source.day_versions(common.classified_lines(spark, root)))


def feed_quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per market: gaps, nulls, zeros, repeated and conflicting days, idle days and
    prices outside the day's range.  Writes and returns the report table."""
    out = out_dir or job_dir(spark, "feed_quality_report")
    lines = common.stored_lines(spark, root, out)
    versions = bar_source.day_versions(lines)
    report = bar_quality(
        bar_source.bars_from_versions(versions),
        bar_source.conflicting_days(versions),
        bar_source.quarantine(lines),
        bar_source.repeated_lines(lines),
    )
    return store(spark, report, f"{out}/report")


def feed_anomalies(spark: SparkSession, root: str, window: int = 30, max_mads: float = 6.0) -> DataFrame:
    """Days on which a market's close or volume, an asset's search interest or a chain's
    activity or price jumps far outside its own last ``window`` changes."""
    feeds_by_key = [
        (common.bars(spark, root), "market_id", "dt", ["close", "base_volume"]),
        (common.interest(spark, root), "asset_id", "week_start", ["interest"]),
        (common.chain(spark, root), "chain", "dt", ["alt_txns", "alt_price"]),
    ]
    series = None
    for feed, key, day, factors in feeds_by_key:
        named = feed.select(F.col(key).cast("string").alias("series"), F.col(day).alias("dt"), *factors)
        long = named.unpivot(["series", "dt"], factors, "factor", "value")
        series = long if series is None else series.unionByName(long)
    return sudden_changes(series, window, max_mads)


def market_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every market with its asset, normalized pair and bar coverage."""
    markets = common.table(spark, root, "markets")
    assets = common.table(spark, root, "assets").select(F.col("asset_id").alias("base_asset_id"), "symbol", "asset_name")
    coverage = common.bars(spark, root).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("bar_days"), F.min("dt").alias("first_bar"), F.max("dt").alias("last_bar")
    )
    pair = F.regexp_replace(F.upper(feeds.trim_space(F.col("pair_code"))), r"[/_\-]", "")
    return (
        markets.join(assets, "base_asset_id", "left")
        .join(coverage, "market_id", "left")
        .select(
            "market_id",
            "exchange",
            "symbol",
            "asset_name",
            "quote_ccy",
            pair.alias("pair"),
            F.coalesce(F.col("bar_days"), F.lit(0)).cast("long").alias("bar_days"),
            "first_bar",
            "last_bar",
        )
    )


def search_interest_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One interest value per asset and week from overlapping pulls.  Writes the weekly table."""
    out = out_dir or job_dir(spark, "search_interest_ingest")
    return store(spark, common.interest(spark, root), f"{out}/interest")


def cast_numeric(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Each distinct score text with its numeric value and row count.

    Text that is no number gives null; a ``strict`` run fails on it instead.
    """
    return feeds.score_values(common.table(spark, root, "search_interest"), strict)


def chain_metric_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily transaction count beside daily price per chain.  Writes the chain factor table."""
    out = out_dir or job_dir(spark, "chain_metric_ingest")
    return store(spark, common.chain(spark, root), f"{out}/chain")


def chain_metric_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Chain days that have only one of the two metrics, and which is missing."""
    return feeds.chain_gaps(common.table(spark, root, "chain_metrics"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Chain export day text as ISO dates, checked against the epoch day."""
    return feeds.normalized_dates(common.table(spark, root, "chain_metrics"))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The latest ``n`` parsed rows of each bar, interest and chain series."""
    b = common.bars(spark, root).select(F.lit("bars").alias("feed"), F.col("market_id").cast("string").alias("series"), "dt", F.col("close").alias("value"))
    i = common.interest(spark, root).select(
        F.lit("interest").alias("feed"), F.col("asset_id").cast("string").alias("series"), F.col("week_start").alias("dt"), F.col("interest").alias("value")
    )
    c = common.chain(spark, root).select(F.lit("chain").alias("feed"), F.col("chain").alias("series"), "dt", F.col("alt_price").alias("value"))
    return latest_rows(b.unionByName(i).unionByName(c), ["feed", "series"], "dt", n).select("feed", "series", "rank", "dt", "value")
