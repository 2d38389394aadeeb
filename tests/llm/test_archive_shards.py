"""How the records of an archive are dealt to its shards."""

from __future__ import annotations

from collections import Counter

from factorlens.llm import warc_archive


def test_shards_of_sparse_keys_have_equal_payloads(spark, tmp_path):
    pages = [(key, "u", f"{key:01000d}") for key in [*range(200), 2**60]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc_archive.write_warc(frame, f"file://{tmp_path}/archive", shard_bytes=20_000)
    records = Counter()
    for row in spark.read.parquet(f"file://{tmp_path}/archive/manifest").collect():
        records[row.file.split("-")[1]] += row.records
    assert sum(records.values()) == 201 and len(records) == 11 and max(records.values()) <= 20
