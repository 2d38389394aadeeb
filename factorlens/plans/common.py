"""Plans shared by the jobs: from landed tables to bars, feeds and panels.

Each builder returns a lazy DataFrame over the landed tables under ``root``
(one ``<name>.parquet`` per table).  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CORRELATION_FACTORS, DEFAULT_FACTOR_CHAIN, FEED_COLUMNS
from ..operators.impute import apply_fill, fit_surrogates
from ..operators.panel import build_panel
from ..session import checkpoint, read_table
from ..sources.bars import bars_from_versions, classify_lines, day_versions, typed_lines
from ..sources.feeds import ingest_chain, ingest_interest
from ..sources.sinks import store


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    return classify_lines(table(spark, root, "bar_lines"), table(spark, root, "markets"))


def stored_lines(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The classified lines, written once for jobs that read them several times."""
    return store(spark, typed_lines(classified_lines(spark, root)), f"{out}/lines")


def bars(spark: SparkSession, root: str) -> DataFrame:
    return bars_from_versions(day_versions(classified_lines(spark, root)))


def interest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_interest(table(spark, root, "search_interest"), table(spark, root, "assets"))


def chain(spark: SparkSession, root: str) -> DataFrame:
    return ingest_chain(table(spark, root, "chain_metrics"))


def panel(spark: SparkSession, root: str, factor_chain: str = DEFAULT_FACTOR_CHAIN, bar_table: DataFrame | None = None) -> DataFrame:
    b = bar_table if bar_table is not None else bars(spark, root)
    return build_panel(b, table(spark, root, "markets"), interest(spark, root), chain(spark, root), factor_chain)


def filled_panel(spark: SparkSession, root: str, factor_chain: str = DEFAULT_FACTOR_CHAIN) -> DataFrame:
    """The panel with feed gaps filled by each market's column mean.

    The panel is checkpointed to the shared folder once; the fill values, the
    fill and every step after it read that copy, so a job that ranks, joins or
    counts the filled panel several times never ingests the landed files again.
    """
    p = checkpoint(panel(spark, root, factor_chain))
    return apply_fill(p, fit_surrogates(p, FEED_COLUMNS))


def long_form(filled: DataFrame, factors=CORRELATION_FACTORS, target: str = "close") -> DataFrame:
    """One row per panel row and factor, with the factor's value and the close."""
    long = filled.select("market_id", "dt", F.col(target).alias("_target"), *factors).unpivot(
        ["market_id", "dt", "_target"], list(factors), "factor", "value"
    )
    return long.select("market_id", "dt", "factor", F.col("value").cast("double").alias("value"), F.col("_target").alias(target))
