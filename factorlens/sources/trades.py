"""Single trade messages as delivered by the collector.

The same trade can be delivered more than once: exact copies, and
redeliveries with a later receive time.  Deduplication is one aggregation by
``trade_id`` whose partial (map-side) step collapses copies before the
shuffle, so a trade delivered a huge number of times never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_space

TRADE_COLUMNS = ["trade_id", "market_id", "trade_ts", "price", "amount", "side", "recv_ts"]


def normalized_side(side: Column) -> Column:
    s = F.lower(trim_space(side))
    return F.when(s.isin("buy", "b"), F.lit("buy")).when(s.isin("sell", "s"), F.lit("sell"))


def is_valid_trade(price: Column, amount: Column) -> Column:
    return F.coalesce((price > 0) & (amount > 0), F.lit(False))


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id: its earliest delivery, with the side normalized.

    Messages of a trade received at the same time are exact copies, so each column can
    be picked by itself.  The side travels as a number: with buffers of fixed width only,
    Spark aggregates by hashing and never sorts the messages.
    """
    side = normalized_side(F.col("side"))
    picked = ["market_id", "trade_ts", "price", "amount", "is_buy"]
    first = (
        trades.withColumn("is_buy", side == "buy")
        .groupBy("trade_id")
        .agg(
            *[F.min_by(c, "recv_ts").alias(c) for c in picked],
            F.min("recv_ts").alias("recv_ts"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )
    return first.select(
        "trade_id",
        "market_id",
        "trade_ts",
        "price",
        "amount",
        F.when(F.col("is_buy"), F.lit("buy")).when(~F.col("is_buy"), F.lit("sell")).alias("side"),
        "recv_ts",
        is_valid_trade(F.col("price"), F.col("amount")).alias("valid"),
        "deliveries",
    )


def quarantine_trades(clean: DataFrame) -> DataFrame:
    """Deduplicated trades that cannot count toward bars, with the first reason."""
    p, a = F.col("price"), F.col("amount")
    reason = (
        F.when(p.isNull(), F.lit("null_price"))
        .when(p <= 0, F.lit("bad_price"))
        .when(a.isNull(), F.lit("null_amount"))
        .when(a <= 0, F.lit("bad_amount"))
    )
    return clean.where(~F.col("valid")).select("trade_id", "market_id", "trade_ts", "price", "amount", reason.alias("reason"))
