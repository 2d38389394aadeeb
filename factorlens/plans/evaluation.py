"""Hold-out evaluation of price predictions.

The scored set pairs each test row's close with two rule-based predictions:
``open`` predicts the day's open and ``vwap`` its weighted price.  They need
no training, so the metric jobs can be checked exactly; the model jobs in
:mod:`factorlens.plans.modeling` use the same metric code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import charts, metrics
from ..operators.models import examples, with_split
from ..session import checkpoint, job_dir
from ..sources.sinks import compare_stored, read_back, store, write_table
from . import common

RULE_MODELS = ["open", "vwap"]


def rule_scored(filled: DataFrame) -> DataFrame:
    """Test rows of the hash split with the predictions of the rule-based models."""
    test = with_split(examples(filled).select("market_id", "dt")).where(~F.col("is_train")).select("market_id", "dt")
    rows = filled.join(test, ["market_id", "dt"]).select("market_id", "dt", F.col("close").alias("label"), *RULE_MODELS)
    return rows.unpivot(["market_id", "dt", "label"], RULE_MODELS, "model", "prediction").select(
        "model", "market_id", "dt", "label", F.col("prediction").cast("double").alias("prediction")
    )


def scored_set(spark: SparkSession, root: str) -> DataFrame:
    return rule_scored(common.filled_panel(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """The rule-based models' hold-out metrics side by side, ranked by error per market."""
    m = metrics.regression_metrics(scored_set(spark, root))
    return metrics.rank_models(m).select(
        "market_id", "model", "n", "n_zero_prediction", "closeness", "mse", "rmse", "mae", "r2", "r2_swapped", "rank"
    )


def closeness_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean of 100 * actual / predicted per market and model, zero predictions skipped."""
    m = metrics.regression_metrics(scored_set(spark, root))
    return m.select("market_id", "model", "closeness", (F.col("n") - F.col("n_zero_prediction")).alias("n_used"), "n_zero_prediction")


def metric_mse(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error per market and model."""
    return metrics.regression_metrics(scored_set(spark, root)).select("market_id", "model", "mse", "n")


def metric_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error per market and model."""
    return metrics.regression_metrics(scored_set(spark, root)).select("market_id", "model", "rmse", "n")


def metric_r2(spark: SparkSession, root: str) -> DataFrame:
    """R² against the label's variance and against the prediction's variance."""
    return metrics.regression_metrics(scored_set(spark, root)).select("market_id", "model", "r2", "r2_swapped", "n")


def metric_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error per market and model."""
    return metrics.regression_metrics(scored_set(spark, root)).select("market_id", "model", "mae", "n")


def closeness_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per scored row, 100 * actual / predicted; null for a zero prediction."""
    s = scored_set(spark, root)
    return s.withColumn("ratio", metrics.closeness_ratio(F.col("label"), F.col("prediction")))


def format_metric_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each market's model metrics as labelled text lines."""
    return metrics.metric_lines(metrics.regression_metrics(scored_set(spark, root)))


def sort_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Each model's scored rows numbered by actual price, ties by day."""
    return charts.prediction_series(scored_set(spark, root)).select("model", "market_id", "seq", "dt", "label", "prediction")


def actual_vs_predicted_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The table behind the actual-against-predicted charts; written as a chart table."""
    out = out_dir or job_dir(spark, "actual_vs_predicted_series")
    series = charts.prediction_series(scored_set(spark, root)).select("model", "market_id", "seq", "label", "prediction")
    return store(spark, series, f"{out}/series")


def write_result_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the correlation, fill-value and model-comparison tables, read them
    back and check that they hold the rows of the queries they store."""
    from .correlation import factor_correlation_report
    from .panel import impute_surrogates

    out = out_dir or job_dir(spark, "write_result_tables")
    results = {
        "factor_correlation_report": factor_correlation_report(spark, root, out_dir=f"{out}/_work"),
        "impute_surrogates": impute_surrogates(spark, root),
        "compare_models": compare_models(spark, root),
    }
    checks = []
    for name, result in results.items():
        df = checkpoint(result)
        path = f"{out}/{name}"
        write_table(df, path, ["market_id"] if "market_id" in df.columns else [])
        back = read_back(spark, path, df)
        checks.append(compare_stored(back, df).select(F.lit(name).alias("table_name"), "rows", "matches"))
    out_df = checks[0]
    for c in checks[1:]:
        out_df = out_df.unionByName(c)
    return out_df
