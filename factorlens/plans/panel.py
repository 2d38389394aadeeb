"""Jobs that build, fill and reshape the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_FACTOR_CHAIN, FEED_COLUMNS, OVERLAY_FACTORS
from ..operators import charts
from ..operators.correlation import average_rank as rank_values
from ..operators.impute import apply_fill, fill_gaps, fit_surrogates, surrogate_table
from ..operators.ordering import global_position
from ..operators.ordering import sequence_index as number_rows
from ..operators.panel import attach_interest, build_panel
from ..operators.panel import carry_forward_interest as carry_forward
from ..session import job_dir
from ..sources.bars import ingest_bars
from ..sources.feeds import ingest_chain, ingest_interest
from ..sources.sinks import store
from ..sources.text_files import read_bar_files, read_chain_files, read_interest_files
from . import common


def daily_panel_build(spark: SparkSession, root: str, factor_chain: str = DEFAULT_FACTOR_CHAIN, out_dir: str | None = None) -> DataFrame:
    """Daily bars beside weekly interest and an outside chain's activity, one row
    per bar day.  Ingests the three feeds and writes the panel partitioned by market."""
    out = out_dir or job_dir(spark, "daily_panel_build")
    b = store(spark, common.bars(spark, root), f"{out}/bars", ["market_id"])
    i = store(spark, common.interest(spark, root), f"{out}/interest")
    c = store(spark, common.chain(spark, root), f"{out}/chain")
    p = build_panel(b, common.table(spark, root, "markets"), i, c, factor_chain)
    return store(spark, p, f"{out}/panel", ["market_id"])


def panel_from_text_files(
    spark: SparkSession, folder: str, markets: DataFrame, assets: DataFrame, factor_chain: str = DEFAULT_FACTOR_CHAIN
) -> DataFrame:
    """The daily panel from feeds that arrive as text files in ``history``, ``interest``
    and ``chain`` below ``folder``, laid out as :mod:`factorlens.sources.text_files` says.

    Bar lines are stored once they are numbered, so every later step sees the same numbers.
    """
    lines = store(spark, read_bar_files(spark, f"{folder}/history"), f"{job_dir(spark, 'panel_from_text_files')}/bar_lines")
    interest = ingest_interest(read_interest_files(spark, f"{folder}/interest"), assets)
    chain = ingest_chain(read_chain_files(spark, f"{folder}/chain"))
    return build_panel(ingest_bars(lines, markets), markets, interest, chain, factor_chain)


def join_search_interest(spark: SparkSession, root: str) -> DataFrame:
    """Bars with the interest of the week starting that day, and whether a week matched."""
    b = common.bars(spark, root).select("market_id", "dt", "close")
    return attach_interest(b, common.table(spark, root, "markets"), common.interest(spark, root)).select(
        "market_id", "dt", "close", "interest", "matched"
    )


def carry_forward_interest(spark: SparkSession, root: str) -> DataFrame:
    """Every bar day with the latest non-null weekly interest known that day."""
    return carry_forward(common.bars(spark, root), common.table(spark, root, "markets"), common.interest(spark, root)).select(
        "market_id", "dt", "close", "interest", "week_start"
    )


def panel_mean_fill(spark: SparkSession, root: str, factor_chain: str = DEFAULT_FACTOR_CHAIN, out_dir: str | None = None) -> DataFrame:
    """The panel with interest and chain gaps filled by each market's column mean.
    Writes the fill values per market and the filled panel."""
    out = out_dir or job_dir(spark, "panel_mean_fill")
    p = common.panel(spark, root, factor_chain)
    means = store(spark, fit_surrogates(p, FEED_COLUMNS), f"{out}/fill_values")
    return store(spark, apply_fill(p, means, FEED_COLUMNS), f"{out}/filled_panel", ["market_id"])


def impute_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Per market and gappy column: the mean fill value, present and missing counts."""
    return surrogate_table(common.panel(spark, root), FEED_COLUMNS, strategy="mean").select(
        "market_id", "column", "mean", "n", "n_missing"
    )


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """The panel with gaps filled by each market's exact column median."""
    return fill_gaps(common.panel(spark, root), FEED_COLUMNS, strategy="median").select(
        "market_id", "dt", "close", *FEED_COLUMNS
    )


def approx_impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Per market and gappy column: an approximate median for filling at scale."""
    return surrogate_table(common.panel(spark, root), FEED_COLUMNS, strategy="approx_median").select(
        "market_id", "column", "median", "n"
    )


def panel_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows per market, and how many lack each feed before filling."""
    return common.panel(spark, root).groupBy("market_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FEED_COLUMNS],
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The filled panel reduced to the model's label and four features."""
    return common.filled_panel(spark, root).drop("open", "high", "low", *FEED_COLUMNS)


def factor_long_form(spark: SparkSession, root: str) -> DataFrame:
    """The filled panel as one row per market, day and factor."""
    return common.long_form(common.filled_panel(spark, root))


def scale_factors(spark: SparkSession, root: str) -> DataFrame:
    """The filled panel's factor columns with the fixed display scaling."""
    return charts.scale(common.filled_panel(spark, root)).select("market_id", "dt", "close", "base_volume", "interest", "alt_price", "alt_txns")


def sequence_index(spark: SparkSession, root: str) -> DataFrame:
    """Each market's bar days numbered from zero in date order, and days since its first bar."""
    b = common.bars(spark, root).select("market_id", "dt")
    first = b.groupBy("market_id").agg(F.min("dt").alias("_first"))
    return number_rows(b, ["dt"], ["market_id"]).join(first, "market_id").select(
        "market_id", "dt", "seq", F.datediff("dt", "_first").cast("int").alias("days_since_first")
    )


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The panel in (market, date) order with its position over the whole result."""
    p = common.panel(spark, root).select("market_id", "dt", "close")
    return global_position(p, "market_id", "dt").select("pos", "market_id", "dt", "close").orderBy("pos")


def average_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each market's closes ranked ascending, ties sharing the mean of their positions."""
    b = common.bars(spark, root).where(F.col("close").isNotNull() & ~F.isnan("close")).select("market_id", "dt", "close")
    return rank_values(b, "close", ["market_id"], "rank")


def factor_overlay_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The table behind the seven scaled-factor-against-close charts.  Written
    partitioned by market."""
    out = out_dir or job_dir(spark, "factor_overlay_series")
    series = charts.overlay_series(common.filled_panel(spark, root), OVERLAY_FACTORS)
    return store(spark, series.select("market_id", "factor", "seq", "dt", "scaled_value", "close"), f"{out}/overlay", ["market_id"])

