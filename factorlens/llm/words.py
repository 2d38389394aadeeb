"""Words of a text as the overlap operators compare them: lower case, letters and digits only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(text: Column) -> Column:
    """The text's words with one space between them; null stays null."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def plain_words(text: Column) -> Column:
    """The words as an array, empty for a null text or one without words."""
    words = F.split(F.nullif(plain(text), F.lit("")), " ")
    return F.coalesce(words, F.array().cast("array<string>"))
