"""The text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlens.llm import (
    benchmark_decontamination,
    chat_transcripts,
    line_dedup,
    ngram_jaccard,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    sequence_packing,
    token_counts,
    warc_archive,
)
from factorlens.llm.tokenizing import read_tokenizer

DOCS = "doc_id long, text string"
VOCABULARY = [a + b for a in "ba de fi go lu mé no".split() for b in "ra sti kon plu xi wer tam".split()] + ["the", "of", "and"]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=words)


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(prose(seed, words))


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts() -> list[str | None]:
    long = " ".join(sentence(i, 300) for i in range(20))
    return [None, "", " \n\t ", "one", sentence(1), sentence(1), sentence(1).upper(), "a b c " * 60, long, "#### $$ | <x>\nx\nx\n y z "]


def test_quality_counts_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), DOCS).withColumn("n_words", F.lit("clash"))
    for row in quality_rules.apply_quality_rules(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_token_counts_equal_the_tokenizer_and_are_stored_once(spark, tokenizer, tmp_path):
    reference = Tokenizer.from_str(tokenizer.content.decode())
    texts = [*odd_texts(), "x<|endoftext|>y", "tabs\t\tand   spaces　 é́ 中文 🎈🎈 123456"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    store = f"file://{tmp_path}/counts"
    for _ in range(2):
        got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer, store).collect()}
        for i, text in enumerate(texts):
            assert got[i].n_tokens == len(reference.encode(text or "", add_special_tokens=False).ids)
            assert got[i].n_bytes == len((text or "").encode())
        assert spark.read.parquet(f"{store}/{tokenizer.version}").count() == len({t or "" for t in texts})


def test_leaks_with_replaced_words_are_found(spark):
    items = [(i, sentence(100 + i, 14 + 3 * i)) for i in range(8)]
    docs = [(99, sentence(7, 400)), (98, None), (97, "short")]
    for i, text in items:
        words = text.split()
        for at in range(3, len(words), 7):
            words[at] = "replaced"
        docs.append((i, f"{sentence(i, 50)}. {' '.join(words).upper()}! {sentence(i + 50, 30)}"))
    found = benchmark_decontamination.find_leaks(
        spark.createDataFrame(docs, DOCS),
        spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string"),
        block_seeds=100,
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def shares_passage(text: list[str], item: list[str]) -> bool:
    """Whether 8 words in a row are equal at some alignment, or 14 or more with up to a fifth replaced."""
    for shift in range(-len(item), len(text)):
        same = [0 <= shift + i < len(text) and text[shift + i] == word for i, word in enumerate(item)]
        for a in range(len(item)):
            for b in range(a + 8, len(item) + 1):
                equal = sum(same[a:b])
                if equal == b - a or (b - a >= 14 and 5 * equal >= 4 * (b - a)):
                    return True
    return False


def test_leaks_equal_all_alignments(spark):
    rng = random.Random(8)
    items = {i: prose(200 + i, n) for i, n in enumerate((8, 14, 25, 40, 60))}
    docs, planted = {}, 0
    for i, words in items.items():
        for length in (7, 8, 13, 14, 15, 20, 30):
            for replaced in (0, 1, length // 5, length // 5 + 1):
                at = rng.randrange(max(1, len(words) - length + 1))
                part = words[at : at + length]
                for j in rng.sample(range(len(part)), min(replaced, len(part))):
                    part[j] = f"new{j}"
                docs[len(docs)] = prose(1000 + len(docs), rng.randrange(12)) + part + prose(3000 + len(docs), rng.randrange(12))
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if shares_passage(text, item)}
    found = benchmark_decontamination.find_leaks(
        spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], DOCS),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 50
    assert all(r.equal_words >= 8 for r in found)


def test_a_sentence_in_all_items_gives_one_pair_for_each_document(spark):
    shared = sentence(1, 12)
    items = [(i, f"{sentence(50 + i, 20)} {shared} {sentence(90 + i, 20)}") for i in range(30)]
    docs = [(i, f"{sentence(300 + i, 30)} {shared}") for i in range(20)]
    found = benchmark_decontamination.find_leaks(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = found.groupBy("doc_id").count().collect()
    assert len(pairs) == 20 and max(r["count"] for r in pairs) <= 5


def test_a_long_document_full_of_passages_fits_a_task(spark):
    item = sentence(7, 40)
    found = benchmark_decontamination.find_leaks(
        spark.createDataFrame([(1, " ".join([item] * 400)), (2, sentence(9, 40))], DOCS),
        spark.createDataFrame([(5, item), (6, sentence(8, 40))], "item_id long, text string"),
    )
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 5)]


def test_masks_meet_every_passage_with_a_fifth_of_its_words_replaced():
    from itertools import combinations

    for words, replaced in ((14, 2), (20, 4)):
        laid = [{o + s for o in mask} for mask in benchmark_decontamination.MASKS for s in range(words - max(mask))]
        assert all(any(not seed & set(bad) for seed in laid) for bad in combinations(range(words), replaced))


def test_links_and_classes_equal_all_pairs(spark):
    random.seed(5)
    docs = []
    for base in range(12):
        words = prose(base, 120)
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[random.randrange(len(changed))] = f"new{random.randrange(99)}"
            docs.append((len(docs) * 3, " ".join(changed)))
    docs += [(1000, None), (1001, ""), (1002, "two words"), (1003, "Two, words!"), (1004, docs[0][1].upper()), (1004, docs[0][1].upper())]
    shingles = {}
    for key, text in docs:
        words = plain(text)
        if words:
            shingles[key] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    links, root = defaultdict(set), {k: k for k, _ in docs}
    for a in shingles:
        for b in shingles:
            x, y = shingles[a], shingles[b]
            if a != b and len(x & y) >= 0.8 * len(x | y):
                links[a].add(y) if x != y else None
                root = {k: min(root[a], root[b]) if r in (root[a], root[b]) else r for k, r in root.items()}
    frame = spark.createDataFrame([*docs, (None, "no key")], DOCS)
    got = {r.doc_id: r for r in ngram_jaccard.near_duplicates(frame).collect()}
    assert got.keys() == root.keys()
    for key, row in got.items():
        assert (row.class_id, row.n_links) == (root[key], len(links[key])), key
    left = ngram_jaccard.drop_near_duplicates(frame)
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted(set(root.values()))


def test_blocks_of_a_large_group_give_the_same_links(spark, monkeypatch):
    words = prose(3, 200)
    docs = spark.createDataFrame([(i, " ".join([*words[:i], f"x{i}", *words[i + 1 :]])) for i in range(40)], DOCS)
    whole = sorted(ngram_jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(ngram_jaccard, "BLOCK_TEXTS", 7)
    assert sorted(ngram_jaccard.near_duplicates(docs).collect()) == whole
    assert {r.n_links for r in whole} == {39}


def test_prefixes_are_shortened_until_the_recall_where_few_texts_meet():
    missed = lambda lengths: math.prod(1 - 0.8**n for n in lengths)
    crowded = {(tree, n): 10_000 for tree in range(10) for n in range(1, 10)}
    lengths = ngram_jaccard.prefix_lengths(crowded)
    assert missed(lengths) <= 0.001 < missed([n + 1 for n in lengths])
    assert min(lengths[:10]) == 10 and sum(lengths[10:]) < 26 * 8


def test_pairs_at_the_threshold_meet_over_many_small_tasks(spark):
    # Pairs made up with a similarity just above the threshold: 3 of 150 words differ.
    docs = []
    for i in range(600):
        words = prose(9000 + i, 150)
        docs.append((2 * i, " ".join(words)))
        docs.append((2 * i + 1, " ".join("new" if at in (20, 70, 120) else w for at, w in enumerate(words))))
    frame = spark.createDataFrame(docs, DOCS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = ngram_jaccard.near_duplicates(frame).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r.n_links == 1 and r.class_id == r.doc_id // 2 * 2 for r in got) >= 0.995 * len(docs)


def test_repeated_rows_are_one_text(spark):
    docs = spark.createDataFrame([(1, sentence(1, 90))] * 3 + [(2, sentence(1, 90) + " end")] * 2, DOCS)
    assert sorted(map(tuple, ngram_jaccard.near_duplicates(docs).collect())) == [(1, 1, 1), (2, 1, 1)]


def test_links_count_once_if_a_block_has_an_empty_side(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK_TEXTS", 1)
    docs = [(2 * i + copy, f"{sentence(i, 80)} end{copy}") for i in range(12) for copy in (0, 1)]
    got = ngram_jaccard.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(k, k - k % 2, 1) for k, _ in docs}


@pytest.mark.parametrize("least, group", [(8, 8000), (30, 8000), (8, 4), (30, 4)])
def test_removed_bytes_equal_all_substrings(spark, least, group):
    shared = [sentence(i, 12) for i in range(4)]
    texts = [f"{sentence(i, 9)} {shared[i % 4]} {sentence(i + 40, 5)}{shared[i % 3]}" for i in range(10)]
    texts += [texts[0], texts[0], "abcabcabc" * 12, "abcabcabc" * 9 + "d", None, "", "é" * 40, "short"]
    banner = sentence(80, 9)[:28]  # longer than half of 30 bytes, and never repeated with what surrounds it
    texts += [f"{i * 7919} {banner} {i * 104729}" for i in range(30)]
    seen = Counter(t[i : i + least] for t in map(lambda t: (t or "").encode(), texts) for i in range(len(t) - least + 1))
    got = {
        bytes(r.digest): r
        for r in repeated_bytes.cut_repeated_passages(
            spark.createDataFrame(list(enumerate(texts)), DOCS), least=least, group_stretches=group
        ).collect()
    }
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - least + 1):
            gone[i : i + least] |= seen[raw[i : i + least]] > 1
        row = got.get(hashlib.md5(raw).digest())
        assert (bytes(row.kept) if row else raw) == bytes(np.frombuffer(raw, np.uint8)[~gone])
        assert sum(s.end - s.begin for s in row.spans) == gone.sum() if row else not gone.any()


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_sequences_respect_every_capacity(spark, tokenizer, choice):
    docs = spark.createDataFrame([(i, sentence(i, 5 + i * 7 % 900)) for i in range(300)] + [(300, None), (300, None)], DOCS)
    pieces = sequence_packing.tokenized_pieces(docs, tokenizer, size=512)
    capacity = sequence_packing.Capacity(512, 6, 200_000 if choice == "dot" else 512**2)
    rows = sequence_packing.pack_sequences(pieces.where("length <= 440 OR length = 512"), capacity, choice).toPandas()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"] == group["length"].cumsum() - group["length"]).all()
        assert group["length"].sum() <= 512 and len(group) <= 6
        assert len(group) == 1 or (group["length"] ** 2).sum() <= capacity.attention
    full = sequence_packing.pack_sequences(pieces, sequence_packing.Capacity(512)).toPandas()
    assert len(full) == pieces.count() and (full[full.doc_id == 300]["length"] == 1).all()
    assert full["sequence_id"].nunique() <= full["length"].sum() / 512 * 1.02 + 1


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>{sentence(i % 5, 200)}</p>") for i in range(-20, 20)]
    pages += [(30, None, None), (31, "u", ""), (32, "u", "a\r\n\r\nb"), (32, "u", "a\r\n\r\nb"), (None, "u", "x"), (2**62, "u", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit(1))
    for name in ("one", "two"):
        warc_archive.write_warc(frame, f"file://{tmp_path}/{name}", shard_bytes=9000, roll_bytes=2000)
    files = [{p.name: p.read_bytes() for p in (tmp_path / n).glob("*.warc.gz")} for n in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 3
    rows = warc_archive.read_warc(spark, f"file://{tmp_path}/one").collect()
    assert Counter((r.key, r.payload_bytes) for r in rows) == Counter((k, len((h or "").encode())) for k, _, h in pages)
    largest = {}
    for key, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -(2**63)), -(2**63) if key is None else key)
    responses = {bytes(r.payload).decode(): r.key for r in rows if r.record_type == "response"}
    assert responses == largest and len(responses) == sum(r.record_type == "response" for r in rows)
    assert all(r.refers_to in largest.values() for r in rows if r.record_type == "revisit")


def test_classifier_tells_held_out_junk(spark):
    # Junk made up for the test: symbols after every word, or one word over and over.
    bad = lambda i: " ".join(w + "$#*"[i % 3] * 3 for w in prose(i, 80)) if i % 2 else f"{VOCABULARY[i % 40]} " * 90
    docs = spark.createDataFrame([(i, bad(i) if i % 4 == 0 or i % 7 == 0 else sentence(i, 90)) for i in range(400)], DOCS)
    labels = docs.select("doc_id", ((F.col("doc_id") % 4 != 0) & (F.col("doc_id") % 7 != 0)).cast("int").alias("quality"))
    model = quality_classifier.fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    extra = docs.unionAll(spark.createDataFrame([(900, None), (901, ""), (None, "x")], DOCS))
    scores = quality_classifier.score_quality(extra, model).join(labels, "doc_id", "left").toPandas()
    assert len(scores) == 403 and scores["score"].between(0, 1).all()
    held = scores[scores.doc_id % 3 == 0].dropna()
    assert ((held["score"] >= 0.5) == (held["quality"] == 1)).mean() > 0.97


def test_removed_lines_equal_all_pairs(spark):
    random.seed(2)
    lines = [prose(i, 8 + i % 9) for i in range(40)]
    docs = []
    for i in range(60):
        said = []
        for _ in range(5):
            words = list(random.choice(lines))
            at = random.randrange(len(words))
            change = random.randrange(4)
            words[at : at + 1] = [words[at : at + 1], ["edited"], [], [words[at], "added"]][change]
            said.append(" ".join(words))
        docs.append((i, "\n".join([*said, "", "short line", "--", f"only line {i % 50}"])))
    docs += [(70, None), (71, ""), (72, "Short line!\n--"), (73, "--"), (None, docs[0][1])]

    def near(a: list[str], b: list[str]) -> bool:
        head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a == b or min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) <= 1 and a[head + (len(a) >= len(b)) :] == b[head + (len(b) >= len(a)) :]

    spoken = [(k, i, plain(x)) for k, t in docs if k is not None for i, x in enumerate((t or "").split("\n")) if plain(x)]
    want = {(k, i) for n, (k, i, x) in enumerate(spoken) if any(near(x, y) for _, _, y in spoken[:n])}
    assert {(1, 6), (50, 8), (72, 0)} < want  # short lines
    frame = spark.createDataFrame(docs, DOCS)
    assert {(r.doc_id, i) for r in line_dedup.repeated_lines(frame).collect() for i in r.removed} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    for key, text in docs:
        left = [x for i, x in enumerate((text or "").split("\n")) if (key, i) not in want]
        if plain(text) and not plain("\n".join(left)):
            assert key not in cleaned
        else:
            assert cleaned[key] == (text if text is None or key is None else "\n".join(left))


def test_lines_that_meet_are_compared_by_their_words(spark):
    line = "a b c d e f g h".split()
    others = {"same": line, "replaced": [*line[:3], "x", *line[4:]], "added": [*line[:3], "x", *line[3:]], "dropped": line[:3] + line[4:],
              "two": [*line[:3], "x", "y", *line[5:]], "longer": [*line, "x", "y"], "end": [*line, "x"]}
    rows = [(name, line, other, len(line) if name in ("end", "longer") else 3) for name, other in others.items()]
    frame = spark.createDataFrame(rows, "name string, words array<string>, other array<string>, at int")
    near = frame.where(line_dedup._one_edit("words", "other", "at")).collect()
    assert {r.name for r in near} == {"same", "replaced", "added", "dropped", "end"}


def test_a_store_without_files_is_an_empty_one(spark, tokenizer, tmp_path):
    (tmp_path / tokenizer.version / "_temporary").mkdir(parents=True)
    docs = spark.createDataFrame([(1, "some text")], DOCS)
    assert token_counts.count_tokens(docs, tokenizer, f"file://{tmp_path}").first().n_tokens > 0


def test_unmarked_turns_get_their_role(spark):
    # A chat made up for the test; the second question and answer have no marker.
    chat = "System: Be brief.\n\nUser: How do I sort a list?\n\nAssistant: Call sort on it.\nIt sorts in place, so nothing is returned and the list itself has a new order.\n\nAnd backwards?\n\nA: Pass reverse."
    rows = [(1, chat), (2, None), (3, " \n "), (None, "Q: hi\nA: hello")]
    got = {r.id: r for r in chat_transcripts.format_chats(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert got[1].roles == ["system", "user", "assistant", "user", "assistant"]
    assert got[1].chat.endswith("<|user|>\nAnd backwards?\n<|end|>\n<|assistant|>\nPass reverse.\n<|end|>\n")
    assert got[2].roles == got[3].roles == [] and got[2].chat == ""
    assert got[None].roles == ["user", "assistant"]


def test_empty_tables(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.apply_quality_rules(docs).count() == 0
    assert token_counts.count_tokens(docs, tokenizer, f"file://{tmp_path}/c").count() == 0
    assert benchmark_decontamination.find_leaks(docs, benchmark).count() == 0
    assert ngram_jaccard.near_duplicates(docs).count() == 0
    assert repeated_bytes.cut_repeated_passages(docs).count() == 0
    assert sequence_packing.pack_sequences(sequence_packing.tokenized_pieces(docs, tokenizer)).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    model = quality_classifier.fit_quality_model(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality_classifier.score_quality(docs, model).count() == 0
    warc_archive.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/w")
    assert warc_archive.read_warc(spark, f"file://{tmp_path}/w").count() == 0
