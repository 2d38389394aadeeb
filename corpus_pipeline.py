"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  Its result is written as
Parquet in the cluster's shared folder and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm import benchmark_decontamination, line_dedup, ngram_jaccard, quality_rules, sequence_packing
from factorlens.llm.queries import TOKENIZER
from factorlens.llm.storage import stored, with_helpers
from factorlens.llm.tokenizing import read_tokenizer
from factorlens.session import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.apply_quality_rules(docs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier line says; documents of such lines alone go."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = read_table(spark, root, "benchmark")

    def clean(rows: DataFrame) -> DataFrame:
        # Documents are told apart by their text, since an id can be null.
        known = rows.withColumn("_digest", F.md5("text"))
        leaks = benchmark_decontamination.find_leaks(known, benchmark, key="_digest")
        return known.join(leaks.select("_digest").distinct(), "_digest", "left_anti").select(rows.columns)

    return with_helpers(docs, clean)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return sequence_packing.pack_sequences(sequence_packing.tokenized_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
