"""Outside feeds: weekly search interest and daily chain activity exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import mdy_day, utc_day_from_epoch_seconds
from ..functions.text import fold_case, plain_number, trim_space, whole_number

TX_COUNT = "tx_count"
PRICE_USD = "price_usd"


def term_key(c):
    """Matching form of a search term: trimmed and caseless."""
    return fold_case(trim_space(c))


def ingest_interest(search_interest: DataFrame, assets: DataFrame) -> DataFrame:
    """One interest value per (asset_id, week_start).

    A pull row belongs to every asset whose search term matches its term.  The
    latest pull of a week wins; within it a number beats a missing score and the
    larger number beats the smaller.  The choice is one ``max`` over an ordered
    struct, so pulls of one week are combined map-side.
    """
    terms = assets.where(F.col("search_term").isNotNull()).select("asset_id", term_key(F.col("search_term")).alias("key"))
    rows = search_interest.select(
        term_key(F.col("term")).alias("key"), "week_start", "pulled_at", whole_number(F.col("score")).alias("value")
    )
    pick = F.max(F.struct(F.col("pulled_at"), F.coalesce(F.col("value"), F.lit(-1.0)).alias("rank_value"), F.col("value")))
    return (
        rows.join(terms, "key")
        .groupBy("asset_id", "week_start")
        .agg(pick.alias("best"))
        .select("asset_id", "week_start", F.col("best.value").alias("interest"), F.col("best.pulled_at").alias("pulled_at"))
    )


def score_values(search_interest: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct score text with its number, validity and row count."""
    scores = search_interest.groupBy("score").agg(F.count(F.lit(1)).alias("rows")).withColumn("value", F.col("score"))
    return (
        to_numeric(scores, "value", strict)
        .select("score", "value", F.col("value").isNotNull().alias("ok"), "rows")
    )


def to_numeric(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Replace a text column by its plain-number value.

    Lenient mode gives null for text that is not a number.  Strict mode fails the
    job on the first such text; a null text stays null either way.
    """
    value = plain_number(trim_space(F.col(column)))
    if strict:
        value = F.when(F.col(column).isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("not a number: "), F.col(column)))
        )
    return df.withColumn(column, value)


def chain_days(chain_metrics: DataFrame) -> DataFrame:
    """Per (chain, dt): whether each metric is present and its largest value.

    The day comes from ``unix_ts``; the exported day text is not used.
    """
    m = F.col("metric")
    return (
        chain_metrics.where(m.isin(TX_COUNT, PRICE_USD))
        .select("chain", utc_day_from_epoch_seconds(F.col("unix_ts")).alias("dt"), "metric", "value")
        .groupBy("chain", "dt")
        .agg(
            F.max(F.when(m == TX_COUNT, F.col("value"))).alias("alt_txns"),
            F.max(F.when(m == PRICE_USD, F.col("value"))).alias("alt_price"),
            F.max((m == TX_COUNT).cast("int")).alias("has_tx"),
            F.max((m == PRICE_USD).cast("int")).alias("has_px"),
        )
    )


def ingest_chain(chain_metrics: DataFrame) -> DataFrame:
    """Daily transaction count paired with daily price; days lacking either are dropped."""
    return (
        chain_days(chain_metrics)
        .where((F.col("has_tx") == 1) & (F.col("has_px") == 1))
        .select("chain", "dt", "alt_txns", "alt_price")
    )


def chain_gaps(chain_metrics: DataFrame) -> DataFrame:
    """Chain days present in exactly one metric, and the metric missing."""
    return (
        chain_days(chain_metrics)
        .where(F.col("has_tx") != F.col("has_px"))
        .select("chain", "dt", F.when(F.col("has_tx") == 1, F.lit(PRICE_USD)).otherwise(F.lit(TX_COUNT)).alias("missing"))
    )


def normalized_dates(chain_metrics: DataFrame) -> DataFrame:
    """Exported day text rewritten as ISO dates, checked against the epoch day."""
    dt = mdy_day(F.col("date_utc"))
    return (
        chain_metrics.select("chain", "metric", "unix_ts", "date_utc")
        .dropDuplicates()
        .select(
            "chain",
            "metric",
            "unix_ts",
            "date_utc",
            dt.alias("dt"),
            F.date_format(dt, "yyyy-MM-dd").alias("iso"),
            F.when(dt.isNotNull(), dt == utc_day_from_epoch_seconds(F.col("unix_ts"))).alias("agrees"),
        )
    )
