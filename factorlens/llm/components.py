"""Connected components of links between documents, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import stored


def _to_least(links: DataFrame, upper: bool) -> DataFrame:
    """Tie every node's neighbours (only larger or only smaller ones) to the smallest node around it."""
    if upper:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = links.join(least, "a")
    if upper:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of the links (``a``, ``b``).

    The number of rounds grows with the logarithm of the longest chain.  Each round is written
    to the shared folder, and only a count and a checksum reach the driver.
    """
    smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.select(*smaller).where("a > b").distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        now = stored(_to_least(_to_least(now, True), False).where("a > b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
