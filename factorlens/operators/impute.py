"""Fill values for the gappy panel columns, per series.

Fill values are fitted in one grouped aggregation (one row per series) and
joined back on the series key, the grouped form of ``ml.feature.Imputer``,
which has no grouping.  A column with no present value keeps its nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FEED_COLUMNS


def present(c: str) -> Column:
    """The value with NaN read as missing."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def fit_surrogates(
    df: DataFrame, cols: Sequence[str] = FEED_COLUMNS, by: Sequence[str] = ("market_id",), strategy: str = "mean"
) -> DataFrame:
    """One row per series with the fill value of each column (wide form).

    ``strategy`` is ``mean``, ``median`` (exact, the mean of the two middle
    values for an even count) or ``approx_median`` (a present value within
    1/10000 of the middle rank).
    """
    aggs = []
    for c in cols:
        v = present(c)
        if strategy == "mean":
            aggs.append(F.avg(v).alias(c))
        elif strategy == "median":
            aggs.append(F.median(v).alias(c))
        elif strategy == "approx_median":
            aggs.append(F.percentile_approx(v, 0.5, 10000).alias(c))
        else:
            raise ValueError(f"unknown strategy {strategy!r}")
    return df.groupBy(*by).agg(*aggs)


def surrogate_table(
    df: DataFrame, cols: Sequence[str] = FEED_COLUMNS, by: Sequence[str] = ("market_id",), strategy: str = "mean"
) -> DataFrame:
    """Long form: one row per (series, column) with the fill value, present count
    ``n`` and missing count ``n_missing``."""
    name = "median" if strategy != "mean" else "mean"
    aggs = []
    for c in cols:
        v = present(c)
        if strategy == "mean":
            fill = F.avg(v)
        elif strategy == "median":
            fill = F.median(v)
        else:
            fill = F.percentile_approx(v, 0.5, 10000)
        aggs += [fill.alias(f"{c}__fill"), F.count(v).alias(f"{c}__n"), F.count_if(v.isNull()).alias(f"{c}__miss")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__fill").alias(name),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__miss").alias("n_missing"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(*by, rows.alias("r")).select(*by, "r.*")


def apply_fill(df: DataFrame, surrogates: DataFrame, cols: Sequence[str] = FEED_COLUMNS, by: Sequence[str] = ("market_id",)) -> DataFrame:
    """Replace null and NaN in ``cols`` by the series' fill values; other columns unchanged."""
    fills = surrogates.select(*by, *[F.col(c).alias(f"_fill_{c}") for c in cols])
    out = df.join(fills, list(by), "left")
    out = out.withColumns({c: F.coalesce(present(c), F.col(f"_fill_{c}")) for c in cols})
    return out.select(*df.columns)


def fill_gaps(df: DataFrame, cols: Sequence[str] = FEED_COLUMNS, by: Sequence[str] = ("market_id",), strategy: str = "mean") -> DataFrame:
    return apply_fill(df, fit_surrogates(df, cols, by, strategy), cols, by)
