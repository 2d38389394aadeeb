"""Labelled examples, the hash split, and per-series tree-ensemble price models.

Spark ML has no grouped fit, and one fit per series is many small jobs, so all series are
fitted by one Spark job: it groups the examples by series, and a task grows the trees of one
series after another (:mod:`factorlens.operators.trees`).  A series holds at most one example per
calendar day, so it fits a task.  Models are tables with a row for each tree.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import BOOSTED_PARAMS, FOREST_PARAMS, LABEL, MODEL_FEATURES, SPLIT_SEED, TRAIN_SHARE
from ..session import job_dir, path_exists
from ..sources.sinks import store
from . import trees
from .correlation import is_present


def examples(panel: DataFrame, label: str = LABEL, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Panel rows whose label and features are all present, with ``label``."""
    ok = is_present(label)
    for c in features:
        ok = ok & is_present(c)
    return panel.where(ok).select("market_id", "dt", F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])


def assemble(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add the ``features`` vector in the given column order."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def features_as_array(df: DataFrame) -> DataFrame:
    return df.withColumn("features", vector_to_array("features", "float64"))


def split_bucket(seed: int = SPLIT_SEED, key: str = "market_id") -> F.Column:
    """0-99 from the first 8 hex digits of MD5 of 'seed|series|yyyy-MM-dd'."""
    text = F.concat_ws("|", F.lit(str(seed)), F.col(key).cast("string"), F.date_format("dt", "yyyy-MM-dd"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100)).cast("int")


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``bucket`` and ``is_train``; the same on every run and partitioning."""
    bucket = split_bucket(seed)
    return df.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < F.lit(int(round(train_share * 100))))


def forest(**overrides) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label", **{**FOREST_PARAMS, **overrides})


def boosted(**overrides) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", **{**BOOSTED_PARAMS, **overrides})


def by_series(df: DataFrame, key: str = "market_id") -> DataFrame:
    """``df`` stored in the shared folder and read back, the rows of a series in one file.

    Fits and scoring then see the same rows, which survive the loss of an executor.
    """
    spark = df.sparkSession
    return store(spark, df.repartition(key), f"{job_dir(spark, 'series_rows')}/rows")


def _inputs(df: DataFrame, features: Sequence[str]) -> F.Column:
    """The features as one array; a single column may hold that array already."""
    if isinstance(df.schema[features[0]].dataType, T.ArrayType):
        return F.col(features[0])
    return F.array(*[F.col(c).cast("double") for c in features])


def _tree_maker(estimator) -> Callable:
    """Grows the trees that a forest's or boosted regressor's settings ask for."""
    depth, bins = estimator.getMaxDepth(), estimator.getMaxBins()
    if isinstance(estimator, GBTRegressor):
        rounds, step = estimator.getMaxIter(), estimator.getStepSize()
        return lambda x, y, rng: trees.boost(x, y, rounds, step, depth, bins)
    count, share = estimator.getNumTrees(), {"onethird": 3, "all": 1}[estimator.getFeatureSubsetStrategy()]
    return lambda x, y, rng: trees.grow_forest(x, y, count, depth, bins, -(-x.shape[1] // share), rng)


MODEL_FIELDS = (
    "tree int, weight double, depth int, nodes int, importance array<double>, feature array<int>, value array<double>, left array<int>"
)


def fit_per_series(
    train: DataFrame, make_estimator: Callable[[], object], features: Sequence[str] = MODEL_FEATURES, key: str = "market_id"
) -> DataFrame:
    """Each series' trees, with their weights, depths, node counts, features' summed gains and nodes.

    ``make_estimator`` gives the settings: depth, bins, seed, and trees with the share of features tried per split
    ("onethird" or "all"), or rounds and step size.  Equal rows give equal trees, however they are stored.
    """
    estimator = make_estimator()
    make, seed = _tree_maker(estimator), estimator.getSeed()
    columns = [key, *[field.split()[0] for field in MODEL_FIELDS.split(", ")]]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(rows["inputs"].to_numpy()).astype(float), rows["label"].to_numpy(float)
        order = np.lexsort((*x.T, y))
        series = int(rows[key].iloc[0])
        made = make(x[order], y[order], np.random.default_rng([seed, series % 2**63]))
        return pd.DataFrame(
            [
                (series, i, weight, t.depth, len(t.feature), t.importance, t.feature, t.value, t.left)
                for i, (weight, t) in enumerate(made)
            ],
            columns=columns,
        )

    rows = train.select(key, "label", _inputs(train, features).alias("inputs"))
    return rows.groupBy(key).applyInPandas(fit, f"{key} bigint, {MODEL_FIELDS}")


def predictions(models: DataFrame, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, key: str = "market_id") -> DataFrame:
    """``rows`` with the ``prediction`` of their series' model, null without one."""

    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = rows[[key, "dt", "label"]].assign(prediction=None)
        if len(rows) and len(model):
            x, total = np.stack(rows["inputs"].to_numpy()).astype(float), 0.0
            for t in model.sort_values("tree").itertuples():
                total = total + t.weight * trees.predict(trees.Tree(t.depth, t.importance, t.feature, t.value, t.left), x)
            out["prediction"] = total / model["weight"].sum() if (model["weight"] == 1).all() else total
        return out

    inputs = rows.select(key, "dt", "label", _inputs(rows, features).alias("inputs"))
    return inputs.groupBy(key).cogroup(models.groupBy(key)).applyInPandas(
        score, f"{key} bigint, dt date, label double, prediction double"
    )


def _add_run(df: DataFrame, path: str) -> None:
    df.write.parquet(f"{path}/run={time.time_ns()}")


def latest_runs(spark: SparkSession, path: str, key: str = "market_id") -> DataFrame:
    """The rows of a table written in runs; of each series, those of the last run that held it."""
    rows = spark.read.parquet(path).withColumn("run", F.col("run").cast("long"))
    last = rows.groupBy(key).agg(F.max("run").alias("run"))
    return rows.join(last, [key, "run"], "left_semi").drop("run")


def fit_save_score(
    train: DataFrame,
    test: DataFrame,
    make_estimator: Callable[[], object],
    model_name: str,
    models_dir: str | None,
    scored_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    key: str = "market_id",
    only: Sequence | None = None,
    resume: bool = False,
) -> DataFrame:
    """Fit one model per series, save it, and write its predictions of the
    series' test rows.  Both ``train`` and ``test`` should come from :func:`by_series`.

    A series that is fitted again replaces its models and predictions.
    ``resume`` skips the series whose predictions an earlier run wrote into the same folder,
    and ``only`` names the series to fit, so that several applications can share them.

    Returns the scored table read back from its files, with the test rows of series
    that have no training row added under a null prediction.
    """
    spark = train.sparkSession
    todo, to_score = train, test.join(train.select(key).distinct(), key, "left_semi")
    if only is not None:
        todo, to_score = (df.where(F.col(key).isin(list(only))) for df in (todo, to_score))
    if resume and path_exists(spark, scored_dir):
        done = spark.read.parquet(scored_dir).select(key).distinct()
        todo, to_score = (df.join(done, key, "left_anti") for df in (todo, to_score))
    models = fit_per_series(todo, make_estimator, features, key)
    if models_dir is not None:
        _add_run(models, models_dir)
        models = latest_runs(spark, models_dir, key)
    _add_run(predictions(models, to_score, features, key), scored_dir)
    unfitted = test.join(train.select(key).distinct(), key, "left_anti").withColumn("prediction", F.lit(None).cast("double"))
    columns = [key, "dt", "label", "prediction"]
    scored = latest_runs(spark, scored_dir, key).select(*columns).unionByName(unfitted.select(*columns))
    return scored.select(F.lit(model_name).alias("model"), *columns)


def feature_importances(models: DataFrame, model_name: str, features: Sequence[str] = MODEL_FEATURES, key: str = "market_id") -> DataFrame:
    """Series, model, feature and the fitted ensemble's impurity-based importance of it,
    summing to 1 over the features of a model that splits at all.

    Each tree of a forest counts alike; boosted trees count by what they gain.
    """
    gain = F.aggregate("importance", F.lit(0.0), lambda a, b: a + b)
    share = F.when((gain > 0) & (F.lit(model_name) == "forest"), gain).otherwise(1.0)
    summed = models.select(key, share.alias("_of"), F.posexplode("importance").alias("_at", "_gain")).groupBy(key, "_at").agg(
        F.sum(F.col("_gain") / F.col("_of")).alias("_gain")
    )
    total = F.sum("_gain").over(Window.partitionBy(key))
    names = F.array(*[F.lit(f) for f in features])
    return summed.select(
        key, F.lit(model_name).alias("model"), F.get(names, F.col("_at")).alias("feature"),
        F.when(total > 0, F.col("_gain") / total).otherwise(0.0).alias("importance"),
    )
