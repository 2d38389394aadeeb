"""Average ranks and Spearman rank correlation, per series.

Spearman's rho is the Pearson correlation of average ranks (ties share the
mean of the positions they span).  Rows where either side is null or NaN are
dropped before ranking, so each side is ranked over exactly the rows used.

Two ranking plans are provided:

* :func:`average_rank` ranks with one window per series.  The panel holds at
  most one row per (series, day), so a series' window is bounded by the
  calendar span, not by the data volume.
* :func:`distributed_average_rank` ranks series of any length: ties are
  collapsed to counts, the distinct values are range-partitioned across all
  tasks (a long series spans many tasks), and each value's rank is its
  partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint


def is_present(c: str) -> Column:
    """Neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def average_rank(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Add ``out``: ascending position of ``value`` within ``by``, ties averaged.

    ``rank()`` gives the first position of a tie; the tie size comes from a
    RANGE frame over the same window, so both are computed by one sort.
    """
    order = Window.partitionBy(*by).orderBy(value)
    ties = order.rangeBetween(Window.currentRow, Window.currentRow)
    return df.withColumn(out, F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null when a side is constant or n < 2."""
    denom = F.sqrt(F.var_pop(x) * F.var_pop(y))
    # Inside the condition, since least and greatest skip nulls.
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop(x, y) / denom)))


def rank_correlation(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Spearman's rho and row count of ``x`` and ``y`` per ``by`` group.

    Groups where no row has both sides present do not appear; join to the
    group keys to keep them.
    """
    valid = df.where(is_present(x) & is_present(y))
    ranked = average_rank(average_rank(valid, x, by, "_rx"), y, by, "_ry")
    return ranked.groupBy(*by).agg(pearson(F.col("_rx"), F.col("_ry")).alias("rho"), F.count(F.lit(1)).alias("n"))


def complete_groups(keys: DataFrame, corr: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every group of ``keys`` with its correlation; n is 0 where no row was usable."""
    return (
        keys.select(*by)
        .distinct()
        .join(corr, list(by), "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    )


def factor_correlations(long: DataFrame, target: str = "close", by: Sequence[str] = ("market_id",)) -> DataFrame:
    """Spearman's rho of ``target`` with ``value`` per (series, factor) of a long-form table."""
    keys = [*by, "factor"]
    corr = rank_correlation(long, "value", target, keys)
    return complete_groups(long, corr, keys).select(*keys, "rho", "n")


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("market_id",)) -> DataFrame:
    """Rho of every ordered pair of ``cols`` per series, over rows complete in all of them.

    Each column is ranked once; one aggregation then takes the covariance of
    every unordered pair, and the result is mirrored.
    """
    cols = list(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & is_present(c)
    ranked = df.where(complete)
    for c in cols:
        ranked = average_rank(ranked, c, by, f"_r_{c}")
    aggs = [F.count(F.lit(1)).alias("n")]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        aggs.append(pearson(F.col(f"_r_{a}"), F.col(f"_r_{b}")).alias(f"{a}__{b}"))
    wide = df.select(*by).distinct().join(ranked.groupBy(*by).agg(*aggs), list(by), "left")
    cells = []
    for a, b in pairs:
        cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{a}__{b}").alias("rho")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"{a}__{b}").alias("rho")))
    return wide.select(
        *by, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.explode(F.array(*cells)).alias("c")
    ).select(*by, "c.a", "c.b", "c.rho", "n")


def distributed_average_rank(df: DataFrame, value: str, by: Sequence[str], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` as :func:`average_rank` does, for groups of any size.

    1. Count rows per (group, value): a hot tie becomes one row.
    2. Range-partition the distinct values on (group, value); a long group is
       spread over many tasks.  The partitioning is checkpointed so partition
       numbers stay fixed if a task is recomputed.
    3. Within each (partition, group) slice, take running counts; a slice's
       offset is the total of the group's earlier slices.
    4. Join the ranks back on (group, value).  The input must be materialized
       (for example checkpointed) so the doubles joined are the ones ranked.
    """
    by = list(by)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = checkpoint(counts.repartitionByRange(n_parts, *by, value).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    slices = ranged.groupBy("_pid", *by).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *by, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, ["_pid", *by]).select(
        *by, value, (F.col("_offset") + F.col("_local") + (F.col("_c") + 1) / F.lit(2.0)).alias(out)
    )
    return df.join(ranks, [*by, value])


def scalable_factor_correlations(long: DataFrame, target: str = "close", by: Sequence[str] = ("market_id",)) -> DataFrame:
    """:func:`factor_correlations` with ranks from :func:`distributed_average_rank`."""
    keys = [*by, "factor"]
    valid = checkpoint(long.where(is_present("value") & is_present(target)).select(*keys, "dt", "value", target))
    ranked = distributed_average_rank(valid, "value", keys, "_rx")
    ranked = distributed_average_rank(ranked, target, keys, "_ry")
    corr = ranked.groupBy(*keys).agg(pearson(F.col("_rx"), F.col("_ry")).alias("rho"), F.count(F.lit(1)).alias("n"))
    return complete_groups(long, corr, keys).select(*keys, "rho", "n")


def _ties(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ascending order, and how many values are below and how many at or below each value."""
    by_value = np.argsort(values, kind="stable")
    ordered = values[by_value]
    return by_value, np.searchsorted(ordered, values, "left"), np.searchsorted(ordered, values, "right")


def series_columns(days: np.ndarray, series: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Series as columns over common ``days``: what is present, the days by value, and where each value's ties begin and end."""
    shape = len(days), len(series)
    present, ordered = np.zeros(shape, bool), np.full(shape, len(days))
    begin, end = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    for at, (day, value) in enumerate(series):
        place = np.searchsorted(days, day)
        by_value, below, up_to = _ties(value)
        present[place, at] = True
        ordered[: len(day), at] = place[by_value]
        begin[place, at], end[place, at] = below * len(series) + at, up_to * len(series) + at
    return present, ordered, begin, end


def _running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each row, and in all rows."""
    out = np.zeros((len(flags) + 1, flags.shape[1]))
    np.cumsum(flags, axis=0, out=out[1:])
    return out


def common_day_correlations(days: np.ndarray, columns: tuple[np.ndarray, ...], day: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spearman's rho (NaN where a side is constant) and the number of common days of one series with each column.

    A value's rank among the common days follows from how many of those days come before it in the order
    of the whole series, so each series is sorted only once.
    """
    present, ordered, begin, end = columns
    known = np.isin(day, days)
    day, value = day[known], value[known]
    place = np.searchsorted(days, day)
    by_value, below, up_to = _ties(value)
    both = present[place]
    before = _running(both[by_value])
    own = (before[below] + before[up_to] + 1) * both  # twice the average rank, a whole number
    here = np.zeros(len(days) + 1, bool)
    here[place] = True
    before = _running(here[ordered]).ravel()
    other = (before[begin[place]] + before[end[place]] + 1) * both
    n = both.sum(axis=0)
    total = (n * (n + 1.0)) ** 2
    spread = lambda a, b: n * np.einsum("ij,ij->j", a, b) - total
    size = np.sqrt(spread(own, own) * spread(other, other))
    rho = np.divide(spread(own, other), size, out=np.full(len(n), np.nan), where=size > 0)
    return np.clip(rho, -1.0, 1.0), n


LEAD_LAG = "market_id bigint, factor string, lag int, rho double, n bigint"


def lead_lag_correlations(panel: DataFrame, factors: Sequence[str], max_lag: int, target: str = "close") -> DataFrame:
    """Spearman's rho per market of ``target`` with each factor as it stood 0 to ``max_lag`` rows earlier.

    A market has one row for each calendar day, so its series fit a task, which shifts and ranks
    them there; only the panel itself is shuffled.
    """
    names = list(factors)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("dt")
        place = np.arange(len(rows))
        series = {c: rows[c].to_numpy() for c in {*names, target}}
        there = {c: ~np.isnan(values) for c, values in series.items()}
        shifted = [(place[there[f]] + k, series[f][there[f]]) for f in names for k in range(max_lag + 1)]
        columns = series_columns(np.arange(len(rows) + max_lag), shifted)
        rho, n = common_day_correlations(np.arange(len(rows) + max_lag), columns, place[there[target]], series[target][there[target]])
        found = {
            "market_id": np.repeat(rows["market_id"].to_numpy()[:1], len(n)),
            "factor": np.repeat(names, max_lag + 1),
            "lag": np.tile(np.arange(max_lag + 1, dtype=np.int32), len(names)),
            "rho": pa.array(rho, from_pandas=True),
            "n": n,
        }
        return pa.table(found)

    values = [F.col(c).cast("double").alias(c) for c in dict.fromkeys([*names, target])]
    return panel.select("market_id", "dt", *values).groupBy("market_id").applyInArrow(run, LEAD_LAG)


ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("factor", T.StringType()),
        T.StructField("rho", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def _rolling_group(window_days: int):
    """The per-series function; self-contained so it is shipped to workers by value."""

    def twice_ranks(codes):
        """Twice the average rank, a whole number, of each value in its row."""
        order = np.argsort(codes, axis=1, kind="stable")
        ordered = np.take_along_axis(codes, order, axis=1)
        edge = np.ones((len(codes), codes.shape[1] + 1), bool)
        edge[:, 1:-1] = ordered[:, 1:] != ordered[:, :-1]
        place = np.arange(codes.shape[1])
        first = np.maximum.accumulate(np.where(edge[:, :-1], place, 0), axis=1)
        last = np.minimum.accumulate(np.where(edge[:, 1:], place, len(place))[:, ::-1], axis=1)[:, ::-1]
        ranks = np.empty(codes.shape, "int64")
        np.put_along_axis(ranks, order, first + last + 2, axis=1)
        return ranks

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt")
        day = pdf["day"].to_numpy()
        x = pdf["value"].to_numpy(dtype="float64")
        y = pdf["close"].to_numpy(dtype="float64")
        ok = ~(np.isnan(x) | np.isnan(y))
        # Values as small whole numbers in the same order, which sort fast; places outside a window get a larger one.
        small = "int16" if len(day) < 2**15 else "int64"
        codes = [np.unique(v, return_inverse=True)[1].astype(small) for v in (x, y)]
        lo = np.searchsorted(day, day - window_days, side="right")
        width = int((np.arange(len(day)) - lo).max()) + 1
        rhos, ns = [], []
        for at in range(0, len(day), max(1, 500_000 // width)):  # so many windows at once
            end = np.arange(at, min(len(day), at + max(1, 500_000 // width)))[:, None]
            rows = end - np.arange(width)
            inside = (rows >= lo[end]) & ok[rows]
            a, b = (np.where(inside, twice_ranks(np.where(inside, c[rows], len(day)).astype(small)), 0) for c in codes)
            n = inside.sum(axis=1)
            spread = lambda u, v: (n * (u * v).sum(axis=1) - u.sum(axis=1) * v.sum(axis=1)).astype(float)
            denom = np.sqrt(spread(a, a) * spread(b, b))
            rhos.append(np.clip(np.divide(spread(a, b), denom, out=np.full(len(n), np.nan), where=denom > 0), -1.0, 1.0))
            ns.append(n)
        rhos, ns = np.concatenate(rhos), np.concatenate(ns)
        return pd.DataFrame(
            {
                "market_id": pdf["market_id"].to_numpy(),
                "dt": pdf["dt"].to_numpy(),
                "factor": pdf["factor"].to_numpy(),
                "rho": pd.array(np.where(np.isnan(rhos), None, rhos), dtype="Float64"),
                "n": np.asarray(ns, dtype="int64"),
            }
        )

    return run


def rolling_correlations(long: DataFrame, window_days: int = 90, target: str = "close") -> DataFrame:
    """Spearman's rho of each factor with the close in trailing day windows.

    The window of day ``dt`` holds the series' rows with day in
    ``(dt - window_days, dt]``, ranked within the window.  Spark has no frame
    that re-ranks its rows, and expanding every row into each window it belongs
    to multiplies the data by ``window_days``; instead each (market, factor)
    series, bounded by the calendar, is handled by one pandas task, which ranks many
    windows at once.
    """
    prepared = long.select(
        "market_id",
        "dt",
        F.unix_date("dt").alias("day"),
        "factor",
        F.coalesce(F.col("value"), F.lit(float("nan"))).alias("value"),
        F.coalesce(F.col(target), F.lit(float("nan"))).alias("close"),
    )
    return prepared.groupBy("market_id", "factor").applyInPandas(_rolling_group(window_days), ROLLING_SCHEMA)
