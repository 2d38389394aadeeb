"""Writing result tables and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing earlier contents.

    A table partitioned by a series key is first hash-partitioned on that key, so
    each series lands in one file instead of one file per task.  Every table
    written this way holds at most one row per (series, calendar day), so a
    series' task is bounded whatever the data volume.  The number of tasks is fixed, since
    the time goes into opening files, however few rows they get.
    """
    out = df
    if partition_by:
        out = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    w = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        # Tasks move their folders into place themselves, instead of leaving all to the driver.
        w = w.partitionBy(*partition_by).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    w.save(path)


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with the schema and column order of ``like``."""
    r = spark.read.format(fmt).schema(like.schema)
    if fmt == "csv":
        r = r.option("header", "true")
    return r.load(path).select(*[F.col(c) for c in like.columns])


def store(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write and return the stored table, whose lineage starts at the files."""
    write_table(df, path, partition_by)
    return read_back(spark, path, df)


def compare_stored(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: the stored table's row count, and whether it holds exactly the
    multiset of rows of ``expected``."""
    sides = stored.withColumn("_stored", F.lit(1)).unionByName(expected.withColumn("_stored", F.lit(0)))
    copies = sides.groupBy(*stored.columns).agg(F.sum("_stored").alias("_rows"), F.count(F.lit(1)).alias("_all"))
    return copies.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.bool_and(F.col("_all") == 2 * F.col("_rows")), F.lit(True)).alias("matches"),
    )
