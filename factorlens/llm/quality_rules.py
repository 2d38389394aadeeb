"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a text (word length, symbols, stop words, lines).
Everything is a built-in column expression; there is no user function, join or
shuffle, so a document costs the same whatever surrounds it.

A null text counts as a text without words.  Texts without words, repeated rows
and extra input columns need no special care: every row is judged on its own,
and input columns whose names clash with a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import with_helpers

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on be at by this from are or an "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de et un une des en du que qui dans pour est pas sur au avec ce "
    "el los las y una por con para se del lo su al como no es"
).split()


class Rule(NamedTuple):
    """A text passes if its ``ratio`` lies between ``least`` and ``most``."""

    ratio: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.03, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("words_per_line", 1.5, None),
)


def _repeated_windows(words: Column) -> Column:
    """Sorted longs, each the hash of a three-word window above the window's position.

    The position takes as many low bits as the text needs, so the hash keeps the rest.
    """
    bits = F.col("_bits")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - 3)
    packed = F.transform(starts, lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))
    return F.when(F.col("n_words") >= 4, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>"))


def _shared_hash(x: Column, y: Column) -> Column:
    shift = lambda c: F.call_function("shiftright", c, F.col("_bits"))
    return F.coalesce(shift(x) == shift(y), F.lit(False))


def ratios() -> dict[str, Column]:
    """The ratios that rules may bound, over the counted columns; null where undefined."""
    per_word = lambda c: F.try_divide(c, F.col("n_words"))
    return {
        "mean_word_chars": per_word(F.col("word_chars")),
        "symbols_per_word": per_word(F.col("n_symbols")),
        "stop_word_share": per_word(F.col("n_stop_words")),
        "repeated_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
        "words_per_line": F.try_divide(F.col("n_words"), F.col("n_lines")),
    }


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """One boolean expression that is true where every rule holds.  An undefined ratio fails."""
    known = ratios()
    passed = F.lit(True)
    for rule in rules:
        value = known[rule.ratio]
        if rule.least is not None:
            passed = passed & (value >= rule.least)
        if rule.most is not None:
            passed = passed & (value <= rule.most)
    return F.coalesce(passed, F.lit(False))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed`` and ``kept``.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more in the text.  A text fails at once with fewer than 50 words or
    with over half of its words repeated; otherwise ``rules`` decide.
    """
    return with_helpers(docs, lambda rows: _judged(rows, text, rules), text)


def _judged(docs: DataFrame, text: str, rules: Sequence[Rule]) -> DataFrame:
    counted = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_stop_words", "n_lines", "base_failed", "kept",
    ]
    source = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).drop(*(c for c in counted if c != text))
    source = source.withColumn("_trimmed", F.btrim("_text", F.lit(" \t\n\x0b\f\r")))
    words = source.withColumn(
        "_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("_trimmed", WHITE))
    ).withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != ""))
    measured = words.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(
                F.filter("_words", lambda w: F.lower(F.rtrim(w, F.lit(".,;:?"))).isin(STOP_WORDS))
            ).cast("long"),
            "_bits": F.ceil(F.log2(F.size("_words") + 1)).cast("int"),
        }
    )
    windows = measured.withColumn("_windows", _repeated_windows(F.col("_words")))
    starts = windows.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_windows",
                    lambda x, i: _shared_hash(x, F.get("_windows", i - 1)) | _shared_hash(x, F.get("_windows", i + 1)),
                ),
                lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1),
            )
        ),
    )
    covered = F.transform(
        "_starts", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3).cast("long")))
    )
    repeated = starts.withColumn(
        "n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # Always true, but not to the optimizer, which moves no filter below such a number.  A filter on the
    # results would otherwise be computed from the text, and the arrays anew for each of their elements.
    fixed = F.monotonically_increasing_id() >= 0
    keep = [c for c in docs.columns if c == text or c not in counted]
    return repeated.withColumn("base_failed", failed).select(
        *keep, *(c for c in counted if c != "kept"), (fixed & ~F.col("base_failed") & verdict(rules)).alias("kept")
    )
