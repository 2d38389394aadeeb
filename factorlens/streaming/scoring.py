"""Scoring bars that arrive as a stream with saved per-market price models.

Bar history lines land as Parquet files.  Each micro-batch is merged into
the incremental bar table (later downloads replace a day's bar), and the
bars it changed are scored with their market's saved model, or get a null
prediction if the market has none; scores are kept per micro-batch and the latest one per (market_id, dt) is the answer, so a
revised bar replaces its earlier score.  The checkpoint records which files
each micro-batch read, so a restarted stream neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.models import examples, latest_runs, predictions
from ..plans import incremental as inc

BAR_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def saved_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """The saved models of all series, read from their files once."""
    return latest_runs(spark, models_dir).persist()


def start_scoring_stream(
    spark: SparkSession,
    landing: str,
    markets: DataFrame,
    models: DataFrame | None,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    stream = spark.readStream.schema(BAR_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    scores_dir = f"{state_dir}/scores"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        changed = inc.bar_rows(inc.merge_bar_batch(spark, df, markets, f"{state_dir}/bar_history", batch_id))
        ex = examples(changed).persist()
        scored = predictions(models, ex) if models else ex.withColumn("prediction", F.lit(None).cast("double"))
        scored.select("market_id", "dt", "label", "prediction").write.mode("overwrite").parquet(f"{scores_dir}/batch={batch_id}")
        # bars revised into rows without complete features lose their score
        retired = changed.join(ex.select("market_id", "dt"), ["market_id", "dt"], "left_anti").select("market_id", "dt")
        retired.write.mode("overwrite").parquet(f"{state_dir}/retired/batch={batch_id}")
        ex.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per (market_id, dt), the score of the latest micro-batch that scored it,
    unless a later micro-batch revised the bar into one without features."""
    scored = inc.read_state(spark, f"{state_dir}/scores", "dt date, label double, prediction double, market_id bigint")
    retired = inc.read_state(spark, f"{state_dir}/retired", "market_id bigint, dt date")
    rows = scored.withColumn("live", F.lit(True)).unionByName(
        retired.select(
            "market_id", "dt", F.lit(None).cast("double").alias("label"), F.lit(None).cast("double").alias("prediction"),
            "batch", F.lit(False).alias("live"),
        )
    )
    return inc.latest(rows, ["market_id", "dt"], ["label", "prediction", "live"]).where("live").drop("live")
