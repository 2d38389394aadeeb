"""Line dedup by hashes and a deletion-neighbourhood join.

A line repeats an earlier one if both have the same words.  A line of eight words or more also
repeats one that a replaced, added or missing word turns into it.  Dropping that word from both
gives equal texts, so lines are joined on hashes of the texts that remain after each deletion.
The words of lines that meet are then compared, and the earliest line of every match is kept.

Emitting every deletion of every line would multiply the corpus.  One edited word leaves
one half of a line as it was, so lines are first joined on their halves, and only lines
that share a half get the deletions of the other half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.llm.storage import stored, with_helpers
from factorlens.llm.words import plain_words

#: Shorter lines are removed only if all words are equal: one other word gives them another meaning.
MIN_WORDS = 8
#: A line's place orders lines by document and then by number.
_LINES = 2**31


def _place(key: Column, line_no: Column) -> Column:
    return (key.cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)") + line_no).cast("decimal(31,0)")


def _halves(words: str) -> Column:
    """Hashes of a line's halves.

    A line and its edited copy may differ in length by one, so the halves of a line that is one
    word shorter count as well.  Odd positions are first halves.
    """
    n = F.size(words)
    head = lambda size: F.xxhash64(F.lit("head"), F.slice(words, F.lit(1), size))
    tail = lambda size: F.xxhash64(F.lit("tail"), F.slice(words, n - size + 1, size))
    half, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return F.array(head(half), tail(n - half), head(less), tail(n - 1 - less))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    split = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line_no", "said")
    )
    # Empty lines go at once.  The others are not filtered by their words before they are stored,
    # since Spark would then split each line into words twice.
    words = split.where(F.length("said") > 0).withColumn("words", plain_words(F.col("said")))
    return words.select(
        "key",
        "line_no",
        F.when(F.size("words") > 0, F.xxhash64("words")).alias("line"),
        _place(F.col("key"), F.col("line_no")).alias("place"),
        F.when(F.size("words") >= MIN_WORDS, _halves("words")).alias("halves"),
    )


def _share_a_half(lines: DataFrame) -> DataFrame:
    """Distinct lines with a half in common with another: where they first stand and which halves are shared."""
    halves = lines.select("line", "place", F.posexplode("halves").alias("half", "hash"))
    shared = halves.groupBy("hash").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("hash")
    is_head = F.col("half") % 2 == 0
    return halves.join(shared, "hash").groupBy("line", "place").agg(
        F.max(is_head).alias("same_head"), F.max(~is_head).alias("same_tail")
    )


def _deletions(lines: DataFrame) -> DataFrame:
    """For every word that may be the edited one, the line without it and the line as it is.

    Lines that meet on such a hash differ in that word at most, so each is within the bound of
    all others and the earliest stands for all.
    """
    n = F.size("words")
    first = F.when(F.col("same_tail"), 0).otherwise(F.floor((n - 1) / 2).cast("int"))
    last = F.when(F.col("same_head"), n).otherwise(F.floor(n / 2).cast("int"))
    placed = lines.select(
        "line", "place", first.alias("first"), last.alias("last"),
        F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("at", "word"),
    )
    # A text's hash combines the hashes of its words at their places.  Running combinations give
    # the hash without any one word, after which later words stand one place lower.
    hashed = lambda at: F.when(F.col("word").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("word", at))
    spoken = placed.withColumns({"here": hashed(F.col("at")), "lower": hashed(F.col("at") - 1)})
    whole = Window.partitionBy("line", "place")
    so_far = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    xor = lambda *columns: F.expr(" ^ ".join(columns))
    combined = spoken.select(
        "line", "place", "at", "first", "last", "here",
        F.bit_xor("here").over(so_far).alias("head"), F.bit_xor("lower").over(so_far).alias("lower_head"),
        F.bit_xor("here").over(whole).alias("all"), F.bit_xor("lower").over(whole).alias("lower_all"),
    ).where("at BETWEEN first AND last")
    left = F.xxhash64("at", xor("head", "here", "lower_head", "lower_all"))
    hashes = F.explode(F.array(left, F.xxhash64("at", "all")))
    return combined.select("line", "place", "at", hashes.alias("hash")).distinct()


def _one_edit(words: str, other: str, at: str) -> Column:
    """Whether replacing, adding or dropping the word at ``at`` at most turns one line into the other."""
    head = lambda line: F.slice(line, F.lit(1), F.col(at))
    tail = lambda line, skipped: F.slice(line, F.col(at) + 1 + skipped, F.size(line))
    return (head(words) == head(other)) & (
        (tail(words, 1) == tail(other, 1)) | (tail(words, 0) == tail(other, 1)) | (tail(words, 1) == tail(other, 0))
    )


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``removed``, the sorted numbers (from 0) of the lines that repeat an earlier one.

    Lines are compared as words in lower case; those without a word stay, and those of fewer than
    eight go only if all their words are those of an earlier line.  "Earlier" is a smaller key, or the same key and a smaller number.  Documents that keep all lines are left out,
    as are rows without a key or text.  Rows that repeat a key are one document, so equal lines
    at equal numbers of such rows do not count against each other.
    """
    lines = stored(_lines(docs, key, text), "lines").where("line IS NOT NULL")
    distinct = stored(
        lines.groupBy("line").agg(F.min("place").alias("place"), F.first("halves").alias("halves"), F.count("*").alias("n")),
        "distinct-lines",
    )
    near = _share_a_half(distinct)

    # The words of these lines are read from where each first stands.
    key_of = F.floor(F.col("place") / _LINES).cast("bigint")
    wanted = near.select(key_of.alias("key"), "line", "place", "same_head", "same_tail").withColumn(
        "line_no", (F.col("place") - _place(F.col("key"), F.lit(0))).cast("int")
    )
    by_doc = wanted.groupBy("key").agg(
        F.collect_list(F.struct("line_no", "line", "place", "same_head", "same_tail")).alias("wanted")
    )
    found = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(by_doc, "key")
        .select(F.split("text", "\n").alias("said"), "wanted")
        .select("said", F.explode("wanted").alias("w"))
        .select("w.*", plain_words(F.get("said", F.col("w.line_no"))).alias("words"))
        .where(F.xxhash64("words") == F.col("line"))
    )
    spoken = stored(found.drop("line_no"), "near-lines")
    deletions = _deletions(spoken)
    earliest = deletions.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    met = (
        deletions.join(earliest.where("first < last").drop("last"), "hash")
        .where("first < place").groupBy("line", "place", "first").agg(F.min("at").alias("at"))
    )
    edited = (
        met.join(spoken.select("line", "place", "words"), ["line", "place"])
        .join(spoken.select(F.col("place").alias("first"), F.col("words").alias("other")), "first")
        .where(_one_edit("words", "other", "at")).select("line", F.lit(True).alias("edited")).distinct()
    )

    judged = distinct.drop("halves").join(edited, "line", "left").where("n > 1 OR edited")
    removed = (
        lines.select("key", "line_no", "line", F.col("place").alias("own"))
        .join(judged, "line").where("edited OR own > place")
    )
    return removed.groupBy("key").agg(F.sort_array(F.collect_set("line_no")).alias("removed")).withColumnRenamed("key", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated lines, and without documents of which no line with a word is left.

    Documents that had none to begin with stay, as do rows without a key or text.
    """
    return with_helpers(docs, lambda rows: _without_repeats(rows, key, text), key, text)


def _without_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    repeats = repeated_lines(docs, key, text).select(F.col(key).alias("_key"), F.col("removed").alias("_removed"))
    joined = docs.join(repeats, docs[key] == repeats["_key"], "left")
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n"
    )
    cleaned = joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept))
    return cleaned.where(F.col("_removed").isNull() | F.col(text).rlike(r"[\p{L}\p{N}]")).select(docs.columns)
