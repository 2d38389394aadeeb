"""Token counts with a digest cache.

Texts and the tokenizer file are identified by their SHA-256 digests.  Texts whose
digest has a stored count are never encoded again; each distinct remaining text
is encoded once and its count appended to the cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import path_exists, with_helpers
from factorlens.llm.tokenizing import TokenizerFile, load_encoder

#: Named when the store is read, since a run that was stopped early may have left it without a file.
_COUNTS = "digest binary, n_tokens long"


def _encode_counts(file: TokenizerFile) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(file)
        for batch in batches:
            counts = [len(encode([t.as_py()])[0]) for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
            )

    return run


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    text: str = "text",
    normalise: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    A null text counts as empty.  ``normalise`` is applied before digesting and
    encoding; the default keeps texts as they are, because a byte-level vocabulary
    counts texts that differ in case or white space differently.  ``cache_dir``
    holds the stored counts, one folder for each tokenizer version, and must be a
    folder that every executor reaches.  Input columns named like a result column
    are replaced.
    """
    return with_helpers(docs, lambda rows: _counted(rows, tokenizer, cache_dir, text, normalise), text)


def _counted(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str, text: str, normalise: Callable[[Column], Column]
) -> DataFrame:
    spark = docs.sparkSession
    store = f"{cache_dir.rstrip('/')}/{tokenizer.version}"
    keep = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        *keep,
        F.octet_length(content).cast("long").alias("n_bytes"),
        normalise(content).alias("_content"),
    ).withColumn("_digest", F.unhex(F.sha2("_content", 256)))

    # Copies meet in the map-side half of the aggregation, so a text with many copies is sent once per task.
    distinct = keyed.groupBy(F.col("_digest").alias("digest")).agg(F.first("_content").alias("content"))
    if path_exists(spark, store):
        distinct = distinct.join(spark.read.schema(_COUNTS).parquet(store).select("digest"), "digest", "left_anti")
    distinct.mapInArrow(_encode_counts(tokenizer), _COUNTS).write.mode("append").parquet(store)

    stored = spark.read.schema(_COUNTS).parquet(store).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.drop("_content").join(stored, "_digest").select(*keep, "n_bytes", "n_tokens")
