"""Hold-out accuracy of price predictions, per series and model.

All metrics of a group come from one aggregation, so the partial aggregates
are combined map-side and only one row per group is shuffled.  Intervals of a
difference in error come from resampling each series' test days.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SPLIT_SEED

METRIC_NAMES = ["closeness", "mse", "rmse", "r2", "mae"]


def closeness_ratio(label: Column, prediction: Column) -> Column:
    """100 * actual / predicted; null for a zero prediction.  Under 100 means the
    prediction ran high."""
    return F.when(prediction != 0, F.lit(100.0) * label / prediction)


def regression_metrics(
    scored: DataFrame, by: Sequence[str] = ("market_id", "model"), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """n, n_zero_prediction, closeness, mse, rmse, mae, r2 and r2_swapped per group.

    ``r2`` divides the mean squared error by the variance of the label;
    ``r2_swapped`` by the variance of the prediction, the figure obtained when
    label and prediction are passed the other way round.  Each is null when its
    variance is 0.  Closeness skips zero predictions.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    mse = F.avg(err * err)
    var_y, var_p = F.var_pop(y), F.var_pop(p)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p == 0).alias("n_zero_prediction"),
        F.avg(closeness_ratio(y, p)).alias("closeness"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(var_y != 0, F.lit(1.0) - mse / var_y).alias("r2"),
        F.when(var_p != 0, F.lit(1.0) - mse / var_p).alias("r2_swapped"),
    )


def rank_models(metrics: DataFrame, by: Sequence[str] = ("market_id",), error: str = "rmse") -> DataFrame:
    """Add ``rank``: 1 plus the number of the series' models with a smaller error."""
    w = Window.partitionBy(*by).orderBy(F.col(error).asc_nulls_last())
    return metrics.withColumn("rank", F.rank().over(w).cast("int"))


def _fixed(v: Column, decimals: int) -> Column:
    return F.when(v.isNotNull(), F.format_string(f"%.{decimals}f", F.round(v, decimals)))


def metric_lines(metrics: DataFrame, by: Sequence[str] = ("market_id", "model")) -> DataFrame:
    """One labelled text line per metric: closeness as a two-decimal percentage,
    the others to six decimals, rounded half up; 'null' for a missing value."""
    lines = []
    for m in METRIC_NAMES:
        v = F.col(m)
        text = F.concat(_fixed(v, 2), F.lit("%")) if m == "closeness" else _fixed(v, 6)
        lines.append(F.struct(F.lit(m).alias("metric"), F.concat(F.lit(f"{m}: "), F.coalesce(text, F.lit("null"))).alias("text")))
    return metrics.select(*by, F.explode(F.array(*lines)).alias("l")).select(*by, "l.metric", "l.text")


RESAMPLES = 4000
INTERVAL = "market_id bigint, n bigint, diff double, low double, high double, better string"


def _difference_interval(a: str, b: str, resamples: int, seed: int):
    """The interval of one market, which has one row for each test day."""

    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("dt")
        market, n = int(days["market_id"].iloc[0]), len(days)
        squares = days[[a, b]].to_numpy(float)
        rng = np.random.default_rng([seed, market % 2**63])
        rmse = lambda sums: np.sqrt(sums / n)
        diff = float(np.subtract(*rmse(squares.sum(axis=0))))
        drawn = []
        for at in range(0, resamples, 500):
            times = rng.multinomial(n, np.full(n, 1 / n), size=min(500, resamples - at))
            drawn.append(rmse(times @ squares))
        low, high = np.percentile(np.subtract(*np.concatenate(drawn).T), [2.5, 97.5]) if n > 1 else (diff, diff)
        better = a if high < 0 else b if low > 0 else None
        rows = [(market, n, *(None if np.isnan(x) else float(x) for x in (diff, low, high)), better)]
        return pd.DataFrame(rows, columns=["market_id", "n", "diff", "low", "high", "better"])

    return run


def error_difference_interval(scored: DataFrame, a: str, b: str, resamples: int = RESAMPLES, seed: int = SPLIT_SEED) -> DataFrame:
    """Per market, how much larger the root mean squared error of model ``a`` is than that of ``b``,
    and the range that holds 95 % of that difference over random resamples of the test days.

    A day's two predictions are drawn together.  A market has one row per day and model, so its days fit one
    task, where they are put in order before drawing: equal rows give equal results.  Without a prediction of both
    models the difference is null.
    """
    error = lambda m: F.max(F.when(F.col("model") == m, F.pow(F.col("label") - F.col("prediction"), 2))).alias(m)
    days = scored.groupBy("market_id", "dt").agg(error(a), error(b))
    return days.groupBy("market_id").applyInPandas(_difference_interval(a, b, resamples, seed), INTERVAL)
