"""Benchmark decontamination by spaced-seed hashing.

A mask picks five of eight neighbouring words and ignores the others.  Documents and
benchmark items whose masked words hash alike are compared word by word around the
hit, so a leaked passage is found although some of its words were replaced.
Everything is built-in DataFrame functions; documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.llm.words import plain_words

#: Word offsets that each mask compares.  Whichever fifth of the words of a passage of 14
#: or more is replaced, one of the two masks still matches somewhere in it.  The only exception are 7 of
#: the 455 ways to replace 3 of 15 words.
MASKS = ((0, 2, 3, 4, 7), (0, 1, 3, 6, 7))
SPAN = 8
#: From so many words on, a passage may differ in a fifth of them.
TOLERANT = 14
#: Words compared on either side of a hit.  A passage of twice TOLERANT words or more has a half that
#: differs no more than the whole, so nothing longer has to fit.
REACH = 2 * TOLERANT - SPAN
#: What a replaced word costs if an equal one gains 1: passages of four equal words to one replaced break even.
REPLACED = -4
#: Benchmark seeds broadcast at once, at about 400 bytes each.
BLOCK_SEEDS = 200_000


def _seeds(words: str, at: Column) -> Column:
    """The hash of each mask laid at position ``at``."""
    return F.array(
        *(F.xxhash64(F.lit(i), *(F.get(F.col(words), at + o) for o in mask)) for i, mask in enumerate(MASKS))
    )


def _windows(rows: DataFrame, words: str) -> DataFrame:
    starts = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))
    placed = rows.select("*", F.explode(starts).alias("_at"))
    return placed.select("*", F.explode(_seeds(words, F.col("_at"))).alias("_seed"))


def benchmark_seeds(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every seed of every item, with the item's words around it and the seed's place among them."""
    items = benchmark.select(F.col(item).alias("_item"), plain_words(F.col(text)).alias("_item_words"))
    seeds = _windows(items, "_item_words")
    begin = F.greatest(F.lit(0), F.col("_at") - REACH)
    around = F.slice("_item_words", begin + 1, F.col("_at") - begin + SPAN + REACH)
    return seeds.select(
        "_item", "_seed", (F.col("_at") - begin).alias("_inset"), F.size(around).alias("_size"), F.array_join(around, " ").alias("_around")
    ).distinct()


def _most_equal_words(scores: Column) -> Column:
    """Equal words of the best passage among neighbouring words, or null if there is none.

    A passage has at least 8 words, all equal, or at least 14 that are worth 0 or more together.
    """
    total = F.aggregate(scores, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def judge(begin: Column, end: Column, sums: Column) -> Column:
        length, worth = end - begin, F.get(sums, end) - F.get(sums, begin)
        good = (worth == length) | ((length >= TOLERANT) & (worth >= 0))
        return F.when(good, (worth - REPLACED * length) / (1 - REPLACED))

    # The sums are passed on in an array of one, so that they are worked out once.
    best = F.transform(
        F.array(total),
        lambda sums: F.array_max(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(sums) - 1 - SPAN),
                    lambda begin: F.transform(
                        F.sequence(begin + SPAN, F.size(sums) - 1), lambda end: judge(begin, end, sums)
                    ),
                )
            )
        ),
    )
    return F.get(best, 0).cast("int")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """Pairs of ``key`` and ``item`` that share a passage, with its number of ``equal_words``.

    A passage is a run of an item's words that a document has in the same places: 8 words or more word for
    word, or 14 or more of which up to a fifth are replaced.  It can lie anywhere in an item of any length.
    ``equal_words`` looks at most 20 words to either side of where a passage was found.  Each place in a
    document counts for the item that it has most words of, the smallest of several, so a sentence that all items share doesn't
    pair a document with each of them.

    Case, punctuation and white space do not count.  Null texts and texts of fewer than eight words match nothing.  Rows that
    repeat a key or an item count together; other columns are ignored.

    The benchmark is searched in blocks of bounded size, each broadcast to all documents.
    """
    if key == item:
        raise ValueError("the documents' and the benchmark's key need different names")
    seeds = benchmark_seeds(benchmark, item, item_text)
    blocks = -(-seeds.count() // block_seeds) or 1
    windows = _windows(
        docs.select(F.col(key).alias("_key"), plain_words(F.col(text)).alias("_words")), "_words"
    )
    # The document's words beside those of the item, which may begin before the document does.
    missing = F.greatest(F.lit(0), F.col("_inset") - F.col("_at"))
    near = F.slice("_words", F.greatest(F.lit(0), F.col("_at") - F.col("_inset")) + 1, F.col("_size") - missing)
    found = [
        windows.join(F.broadcast(seeds.where(F.pmod(F.col("_seed"), F.lit(blocks)) == block)), "_seed")
        .select("_key", "_at", "_item", "_inset", "_around", F.array_join(near, " ").alias("_near"), missing.alias("_missing"))
        for block in range(blocks)
    ]
    # Words are compared after an aggregation, which only the few words around a hit reach.  Compared before it,
    # each hit would hold a copy of its whole document, and a long document with many hits would not fit a task.
    # Both masks' hits of one place are one row then.  (A plain distinct would be optimized away.)
    hits = reduce(DataFrame.unionAll, found).groupBy("_key", "_at", "_item", "_inset", "_around", "_near").agg(
        F.min("_missing").alias("_missing")
    )
    beside = F.concat(F.repeat(F.lit(" "), F.col("_missing")), "_near")
    scores = F.zip_with(F.split("_around", " "), F.split(beside, " "), lambda a, b: F.when(a == b, 1).otherwise(REPLACED))
    hits = hits.select("_key", "_at", "_item", _most_equal_words(scores).alias("equal_words"))
    places = hits.where("equal_words IS NOT NULL").groupBy("_key", "_at").agg(
        F.min(F.struct((-F.col("equal_words")).alias("less"), "_item")).alias("best")
    )
    pairs = places.groupBy("_key", "best._item").agg((-F.min("best.less")).alias("equal_words"))
    return pairs.withColumnsRenamed({"_key": key, "_item": item})
