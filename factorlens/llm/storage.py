"""Tables that operators write between steps, in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorlens.session import job_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back, which cuts its lineage."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_helpers(df: DataFrame, run: Callable[[DataFrame], DataFrame], *named: str) -> DataFrame:
    """``run(df)``, which may add helper columns whose names start with an underscore.

    Columns of ``df`` that have such a name get another one meanwhile, but for those that the caller ``named``.
    """
    aside = {c: f"{uuid.uuid4().hex}{c}" for c in df.columns if c.startswith("_") and c not in named}
    return run(df.withColumnsRenamed(aside)).withColumnsRenamed({new: c for c, new in aside.items()}) if aside else run(df)
