"""One function for each operator, over the landed tables of a folder.

Each takes ``(spark, root)`` and returns a DataFrame with the columns that a
reader needs to check the operator's work, derived from its real outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlens.llm import (
    benchmark_decontamination,
    line_dedup,
    main_text,
    ngram_jaccard,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    sequence_packing,
    token_counts,
    tokenizing,
    vector_clusters,
    warc_archive,
)
from factorlens.llm.storage import stored
from factorlens.session import job_dir, read_table, shared_dir

TOKENIZER = "byte_bpe_50k.json"


def _tokenizer() -> tokenizing.TokenizerFile:
    return tokenizing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    Counts stay in the shared folder, so a later run encodes only texts that no run has seen.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, _tokenizer(), f"{shared_dir(spark)}/factorlens/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.apply_quality_rules(docs).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2,048 tokens."""
    pieces = sequence_packing.tokenized_pieces(read_table(spark, root, "documents"), _tokenizer())
    return sequence_packing.pack_sequences(pieces)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page, written to WARC files and read back from them."""
    archive = job_dir(spark, "warc")
    warc_archive.write_warc(read_table(spark, root, "pages"), archive)
    return warc_archive.read_warc(spark, archive, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of held-out ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out))
    scores = quality_classifier.score_quality(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return benchmark_decontamination.find_leaks(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, and which of them repeat an earlier line of any document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lines = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    repeats = line_dedup.repeated_lines(docs)
    return lines.join(repeats, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return ngram_jaccard.near_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the bytes of passages that occur elsewhere."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.md5(text)).alias("digest"),
        F.sha2(text, 256).alias("sha256"),
    )
    cut = repeated_bytes.cut_repeated_passages(read_table(spark, root, "documents")).select(
        "digest",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    none = F.lit(0).cast("long")
    return docs.join(cut, "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without the parts that its site repeats or declares to be no article."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all clusters."""
    vectors = read_table(spark, root, "embeddings")
    found = stored(vector_clusters.cluster_vectors(vectors, "vec_id", "embedding"), "clusters")
    # One row for each cluster.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256")
    )
