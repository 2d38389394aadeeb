"""Structured Streaming jobs over the trade feed.

Both jobs read trade messages landing as Parquet files, write each
micro-batch's output into its own ``batch_id=<n>`` folder of the result
table (overwritten whole, so a batch replayed after a failure replaces its
own output), and keep their progress in a checkpoint folder, so a stopped
stream restarts where it left off without losing or repeating a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import STREAM_LATENESS_SECONDS
from ..functions.dates import utc_day
from ..plans.incremental import current_board, current_trade_bars, merge_board_batch, merge_trade_batch, trade_months
from ..session import path_exists
from ..sources.trades import TRADE_COLUMNS, is_valid_trade, normalized_side

TRADE_SCHEMA = "trade_id bigint, market_id bigint, trade_ts timestamp, price double, amount double, side string, recv_ts timestamp"


def read_trade_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Trade messages as a stream of the Parquet files landing in ``landing``."""
    return spark.readStream.schema(TRADE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _within_allowance(lateness_seconds: int):
    delay = F.unix_micros("recv_ts") - F.unix_micros("trade_ts")
    return delay <= F.lit(lateness_seconds * 1_000_000)


def start_daily_bar_stream(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = STREAM_LATENESS_SECONDS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily bars current from the trade stream.

    A message counts when it arrives within the allowance after its trade.
    Each micro-batch is merged into the bar table below ``table_dir``: every
    trade_id counts once, by its earliest delivery, and only when that delivery
    is a valid trade, exactly as the batch job decides; the bars of the days the
    batch's new trades fall on are rebuilt from all counted trades of those
    days, so late trades update their day's bar.  The counted trades are the
    stream's state: they live in the table, partitioned by trade month, and the
    checkpoint records which files were merged, so a replayed or restarted
    micro-batch neither loses nor double counts a trade.
    """
    arriving = read_trade_stream(spark, landing, files_per_batch).where(_within_allowance(lateness_seconds))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        merge_trade_batch(spark, df, table_dir, batch_id)

    writer = arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_board_stream(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = STREAM_LATENESS_SECONDS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a board of every market current from the trade stream: its last price, and
    the change, range and volume of its latest 24 hours.

    Messages count, and progress is kept, as in :func:`start_daily_bar_stream`.
    """
    arriving = read_trade_stream(spark, landing, files_per_batch).where(_within_allowance(lateness_seconds))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        merge_board_batch(spark, df, table_dir, batch_id)

    writer = arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def live_board(spark: SparkSession, table_dir: str) -> DataFrame:
    """The board as the stream has left it: one row per market with a counted trade."""
    return current_board(spark, table_dir)


def current_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bar table as the stream has left it: one row per (market_id, dt)."""
    return current_trade_bars(spark, table_dir)


DEDUP_SCHEMA = (
    "trade_id bigint, market_id bigint, trade_ts timestamp, price double, amount double, side string, "
    "recv_ts timestamp, batch_id bigint, trade_month date"
)


def start_dedup_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each trade once, on its first delivery.

    Each micro-batch keeps the earliest delivery of every trade_id in it, then
    drops the trade_ids already emitted by earlier batches with an anti-join
    on ``(trade_month, trade_id)``.  A redelivery repeats its trade's time, so
    only the emitted rows of the same trade months are read: the emitted table
    is partitioned by trade month and only the batch's months' folders are
    scanned.  Rows of
    the batch being written are excluded, so a replayed batch gives the same
    output.
    """
    stream = read_trade_stream(spark, landing, files_per_batch)
    cols = [c for c in TRADE_COLUMNS if c != "trade_id"]

    def write_batch(df: DataFrame, batch_id: int) -> None:
        firsts = (
            df.groupBy("trade_id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("recv_ts")).alias("t"))
            .select("trade_id", *[F.col(f"t.{c}").alias(c) for c in cols])
            .withColumn("trade_month", F.trunc(utc_day(F.col("trade_ts")), "MM"))
        )
        if path_exists(spark, out_dir):
            seen = (
                spark.read.schema(DEDUP_SCHEMA).parquet(out_dir)
                .where((F.col("batch_id") < batch_id) & F.col("trade_month").isin(trade_months(firsts)))
            )
            firsts = firsts.join(seen.select("trade_month", "trade_id"), ["trade_month", "trade_id"], "left_anti")
        firsts.write.mode("overwrite").partitionBy("trade_month").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def emitted_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every trade the dedup stream has emitted, with the side normalized."""
    rows = spark.read.schema(DEDUP_SCHEMA).parquet(out_dir)
    return rows.select("trade_id", "market_id", "trade_ts", "price", "amount", normalized_side(F.col("side")).alias("side"), "recv_ts")

