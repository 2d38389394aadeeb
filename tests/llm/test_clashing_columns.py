"""Input columns named like the operators' own, on texts made up for these tests."""

from __future__ import annotations

import os

import pytest

from factorlens.llm import line_dedup, ngram_jaccard, quality_rules, token_counts, warc_archive
from factorlens.llm.tokenizing import read_tokenizer

TEXT = "a line of eight words or more stands here\nanother line"


@pytest.fixture(scope="module")
def docs(spark):
    names = ["_text", "_words", "_digest", "_content", "_removed", "_key", "_at"]
    rows = [(i, TEXT, *[f"{i}{n}" for n in names]) for i in range(3)]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in ["doc_id", "text", *names]).replace("doc_id string", "doc_id long"))


def test_clashing_columns_keep_their_values(spark, docs, tmp_path):
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    results = {
        "rules": quality_rules.apply_quality_rules(docs),
        "tokens": token_counts.count_tokens(docs, tokenizer, f"file://{tmp_path}/counts"),
        "lines": line_dedup.drop_repeated_lines(docs),
        "copies": ngram_jaccard.drop_near_duplicates(docs),
    }
    kept = {"rules": 3, "tokens": 3, "lines": 1, "copies": 1}
    for name, result in results.items():
        rows = result.collect()
        assert len(rows) == kept[name], name
        for row in rows:
            assert all(row[c] == f"{row.doc_id}{c}" for c in docs.columns if c.startswith("_")), name


def test_equal_texts_without_a_key_all_stay(spark):
    rows = spark.createDataFrame([(None, TEXT)] * 3 + [(1, TEXT)] * 2 + [(2, TEXT)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in ngram_jaccard.drop_near_duplicates(rows).collect()) == [0, 0, 0, 1]


def test_archives_have_a_bounded_number_of_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "MAX_SHARDS", 3)
    monkeypatch.setattr(warc_archive, "MAX_SAMPLES", 60)
    pages = spark.createDataFrame([(i, "u", f"{i:0500d}") for i in range(600)], "page_id long, url string, html string")
    warc_archive.write_warc(pages, f"file://{tmp_path}/archive", shard_bytes=1000, roll_bytes=20_000)
    files = spark.read.parquet(f"file://{tmp_path}/archive/manifest").collect()
    assert {f.file.split("-")[1] for f in files} == {"000000", "000001", "000002"} and sum(f.records for f in files) == 600
    assert warc_archive.read_warc(spark, f"file://{tmp_path}/archive").count() == 600


def test_hadoop_names_of_s3():
    # A region in the address saves asking the store for it.
    assert warc_archive._store("s3a://bucket/a/b?region=eu-west-1")[1] == "bucket/a/b"
