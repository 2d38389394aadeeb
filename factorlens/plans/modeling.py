"""Jobs that fit, inspect and evaluate the per-market closing-price models.

Examples are the filled panel's rows with the close as label and four
same-day features (base volume, quote volume, weighted price, weekday);
this is same-day estimation, not forecasting.  ``lagged_forecast`` is the
forecasting variant with a time-ordered split.
"""

from __future__ import annotations

from itertools import chain

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import FEATURE_CANDIDATES, LABEL
from ..functions.dates import MICROS_PER_DAY
from ..operators import metrics
from ..operators.correlation import factor_correlations, is_present
from ..operators.models import (
    assemble,
    boosted,
    by_series,
    examples,
    feature_importances,
    features_as_array,
    fit_per_series,
    fit_save_score,
    forest,
    with_split,
)
from ..operators.panel import lagged_features
from ..operators.rollup import interval_bars
from ..session import job_dir
from ..sources.sinks import store
from . import common
from .trading import clean_trades

METRIC_COLUMNS = ["market_id", "model", "n", "closeness", "mse", "rmse", "mae", "r2", "r2_swapped"]


def split_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, split examples, stored so that fits and scoring see the same rows."""
    return by_series(with_split(examples(common.filled_panel(spark, root))))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples: the close and [base_volume, quote_volume, vwap, weekday]."""
    ex = assemble(examples(common.filled_panel(spark, root)))
    return features_as_array(ex).select("market_id", "dt", "label", "features")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Training and test rows by a seeded MD5 hash of series and day."""
    return with_split(examples(common.filled_panel(spark, root)).select("market_id", "dt")).select("market_id", "dt", "bucket", "is_train")


def _metrics_job(spark: SparkSession, root: str, name: str, make, out_dir: str | None) -> DataFrame:
    out = out_dir or job_dir(spark, f"price_model_{name}")
    ex = split_examples(spark, root)
    scored = fit_save_score(ex.where("is_train"), ex.where("not is_train"), make, name, f"{out}/models", f"{out}/scored")
    return store(spark, metrics.regression_metrics(scored).select(*METRIC_COLUMNS), f"{out}/metrics")


def price_model_forest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per market: a random forest of the close, fitted on training rows, with its
    hold-out metrics.  Saves the models and writes scored rows and metrics."""
    return _metrics_job(spark, root, "forest", forest, out_dir)


def price_model_boosted(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per market: boosted regression trees of the close with hold-out metrics.
    Saves the models and writes scored rows and metrics."""
    return _metrics_job(spark, root, "boosted", boosted, out_dir)


def _shapes(train: DataFrame, make) -> DataFrame:
    """A few numbers for each fitted tree, stored so that reading them again fits nothing."""
    shapes = fit_per_series(train, make).select("market_id", "tree", "weight", "depth", "nodes")
    return store(train.sparkSession, shapes, f"{job_dir(train.sparkSession, 'tree_shapes')}/trees")


def random_forest_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per market and tree of the fitted forest: depth and node count."""
    ex = split_examples(spark, root)
    return _shapes(ex.where("is_train"), forest).select("market_id", "tree", "depth", "nodes")


def gbt_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per market and boosting round: the tree's weight, depth and node count."""
    ex = split_examples(spark, root)
    return _shapes(ex.where("is_train"), boosted).select("market_id", F.col("tree").alias("round"), "weight", "depth", "nodes")


def score_holdout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each market's test rows predicted by its forest and its boosted model."""
    out = out_dir or job_dir(spark, "score_holdout")
    ex = split_examples(spark, root)
    train, test = ex.where("is_train"), ex.where("not is_train")
    parts = [
        fit_save_score(train, test, make, name, None, f"{out}/{name}") for name, make in (("forest", forest), ("boosted", boosted))
    ]
    return parts[0].unionByName(parts[1]).select("model", "market_id", "dt", "label", "prediction")


def model_error_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per market, whether the forest's hold-out error differs from that of the boosted trees by more than chance."""
    scored = store(spark, score_holdout(spark, root), f"{job_dir(spark, 'model_error_interval')}/scored")
    return metrics.error_difference_interval(scored, "forest", "boosted")


def model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per market, model and feature: how much the fitted forest and boosted trees
    rely on the feature, to set beside the factors' rank correlations."""
    train = split_examples(spark, root).where("is_train")
    parts = [feature_importances(fit_per_series(train, make), name) for name, make in (("forest", forest), ("boosted", boosted))]
    weights = parts[0].unionByName(parts[1]).select("market_id", "model", "feature", "importance")
    return store(spark, weights, f"{job_dir(spark, 'model_feature_importance')}/importances")


LAG_COLUMNS = ["close", "base_volume", "quote_volume", "vwap", "interest", "alt_txns", "alt_price"]
FORECAST_CUTOFF = "2017-06-01"


def lagged_forecast(spark: SparkSession, root: str, cutoff: str = FORECAST_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Next-day close from the two previous bar days' factors, split at ``cutoff``.

    Days before the cut-off train each market's forest; later days are scored.
    ``naive`` is the previous bar day's close.  A market with no training day
    has no model, and its test rows keep a null prediction.
    """
    filled = common.filled_panel(spark, root)
    lagged = lagged_features(filled.select("market_id", "dt", "weekday", *LAG_COLUMNS), LAG_COLUMNS, 2)
    features = [f"{c}_lag{k}" for k in (1, 2) for c in LAG_COLUMNS] + ["weekday"]
    ok = is_present("close")
    for c in features:
        ok = ok & is_present(c)
    rows = by_series(
        lagged.where(ok).select(
            "market_id", "dt", F.col("close").alias("label"), F.col("close_lag1").alias("naive"),
            *[F.col(c).cast("double").alias(c) for c in features],
        )
    )
    out = out_dir or job_dir(spark, "lagged_forecast")
    is_test = F.col("dt") >= F.to_date(F.lit(cutoff))
    test = rows.where(is_test)
    scored = fit_save_score(rows.where(~is_test), test, forest, "forest", None, f"{out}/scored", features)
    predicted = scored.select("market_id", "dt", "prediction")
    return test.select("market_id", "dt", "label", "naive").join(predicted, ["market_id", "dt"], "left").select(
        "market_id", "dt", "label", "prediction", "naive"
    )


def selected_factor_model(
    spark: SparkSession,
    root: str,
    train_share: float = 0.7,
    min_abs_rho: float = 0.5,
    trees: int = 10,
    rounds: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the close from the factors that correlate with it, by both tree models.

    Per market, candidates whose Spearman's rho with the close on the training rows is
    at least ``min_abs_rho`` either way become the only features.  Rows that lack one of
    them are left out.  Every market keeps a row for each model; its metrics are null
    where no factor was kept or no training or test row is left.  Writes the scored rows.
    """
    out = out_dir or job_dir(spark, "selected_factor_model")
    split = store(spark, with_split(common.filled_panel(spark, root), train_share=train_share), f"{out}/split_panel")
    rho = factor_correlations(common.long_form(split.where("is_train"), FEATURE_CANDIDATES))
    kept = rho.where(F.abs("rho") >= min_abs_rho).groupBy("market_id").agg(F.collect_set("factor").alias("_kept"))
    candidates = F.array(*[F.lit(c) for c in FEATURE_CANDIDATES])
    factors = (
        split.select("market_id").distinct().join(kept, "market_id", "left")
        .select("market_id", F.array_intersect(candidates, F.coalesce("_kept", F.array().cast("array<string>"))).alias("factors"))
    )
    factors = store(spark, factors, f"{out}/factors")

    values = F.create_map(*chain.from_iterable((F.lit(c), F.col(c).cast("double")) for c in FEATURE_CANDIDATES))
    rows = (
        split.join(factors, "market_id")
        .withColumn("_values", values)
        .withColumn("inputs", F.transform("factors", lambda f: F.col("_values")[f]))
        .where(is_present(LABEL) & F.forall("inputs", lambda v: v.isNotNull() & ~F.isnan(v)))
        .select("market_id", "dt", F.col(LABEL).cast("double").alias("label"), "is_train", "inputs")
    )
    rows = by_series(rows)
    usable = rows.join(factors.where(F.size("factors") > 0).select("market_id"), "market_id", "left_semi")
    models = {"forest": lambda: forest(numTrees=trees), "boosted": lambda: boosted(maxIter=rounds)}
    scored = [
        fit_save_score(
            usable.where("is_train"), usable.where("NOT is_train"), make, name, f"{out}/models/{name}", f"{out}/scored/{name}", ["inputs"]
        )
        for name, make in models.items()
    ]
    measured = metrics.regression_metrics(scored[0].unionByName(scored[1])).drop("n")
    counts = rows.groupBy("market_id").agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("n"))
    none = F.lit(0).cast("long")
    return (
        factors.withColumn("model", F.explode(F.array(*[F.lit(name) for name in models])))
        .join(counts, "market_id", "left")
        .join(measured, ["market_id", "model"], "left")
        .select(
            "market_id", "model", "factors", F.coalesce("train_rows", none).alias("train_rows"), F.coalesce("n", none).alias("n"),
            "closeness", "mse", "rmse", "mae", "r2",
        )
    )


HOURLY_FEATURES = [
    "change_1", "change_2", "range_1", "range_2", "range_3", "place_1", "volume_change_1", "volume_change_2",
    "vwap_distance", "gap_hours", "hour", "weekday",
]


def hourly_examples(bars: DataFrame) -> DataFrame:
    """Per hourly bar with three earlier ones: its close, the close before, and features of
    the three bars before it and of its start.

    Features are ratios, so markets of any price level and volume share one model.
    """
    by_time = Window.partitionBy("market_id").orderBy("window_start")
    before = lambda c, k: F.lag(c, k).over(by_time)
    past = bars.select(
        "market_id", "window_start", F.col("close").alias("label"),
        *[before(c, k).alias(f"{c}_{k}") for c in ("close", "high", "low", "base_volume") for k in (1, 2, 3)],
        before("vwap", 1).alias("vwap_1"),
        before("window_start", 1).alias("start_1"),
    ).where("close_3 IS NOT NULL")
    hours = F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000))
    ratio = lambda a, b: F.log(F.col(a) / F.col(b))
    return past.select(
        "market_id", "window_start", "label", F.col("close_1").alias("naive"),
        ratio("close_1", "close_2").alias("change_1"), ratio("close_2", "close_3").alias("change_2"),
        *[ratio(f"high_{k}", f"low_{k}").alias(f"range_{k}") for k in (1, 2, 3)],
        ratio("close_1", "low_1").alias("place_1"),
        ratio("base_volume_1", "base_volume_2").alias("volume_change_1"),
        ratio("base_volume_2", "base_volume_3").alias("volume_change_2"),
        ratio("vwap_1", "close_1").alias("vwap_distance"),
        ((F.unix_micros("window_start") - F.unix_micros("start_1")) / F.lit(3_600_000_000)).alias("gap_hours"),
        F.pmod(hours, F.lit(24)).cast("double").alias("hour"),
        F.pmod(F.floor(hours / 24) + 3, F.lit(7)).cast("double").alias("weekday"),
    )


def hourly_price_forecast(spark: SparkSession, root: str, cutoff: str = "2017-06-01", out_dir: str | None = None) -> DataFrame:
    """Next hourly close of every market, by one forest trained on all markets together.

    The forest learns the close relative to the close before.  Bars from ``cutoff`` (UTC)
    on are forecast, from earlier bars alone.  Without any training example the
    prediction is null.
    """
    out = out_dir or job_dir(spark, "hourly_price_forecast")
    rows = store(spark, hourly_examples(interval_bars(clean_trades(spark, root), 60)), f"{out}/examples")
    cut = F.unix_date(F.to_date(F.lit(cutoff))).cast("long") * MICROS_PER_DAY
    is_test = F.unix_micros("window_start") >= cut
    test, train = rows.where(is_test), rows.where(~is_test).withColumn("change", F.col("label") / F.col("naive"))
    columns = ["market_id", "window_start", "naive", "label"]
    if train.isEmpty():
        return test.select(*columns, F.lit(None).cast("double").alias("prediction"))
    learner = forest(maxDepth=8).setLabelCol("change").setPredictionCol("_change")
    model = Pipeline(stages=[VectorAssembler(inputCols=HOURLY_FEATURES, outputCol="features"), learner]).fit(train)
    return model.transform(test).select(*columns, (F.col("naive") * F.col("_change")).alias("prediction"))
