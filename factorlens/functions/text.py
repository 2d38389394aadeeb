"""Column expressions for raw text fields.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  NaN, Infinity, empty text and anything else are rejected.
# "\z" anchors at the true end of the text: Java's "$" would also accept a
# trailing line terminator.
PLAIN_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Unicode white space at either end of a text.
SURROUNDING_SPACE_PATTERN = r"(?U)^\s+|\s+\z"

WHOLE_DIGITS_PATTERN = r"^[0-9]+\z"


def strip_one_cr(c: Column) -> Column:
    """Remove a single trailing carriage return, as left by CRLF files."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def comma_fields(c: Column) -> Column:
    """Split at every comma with no quoting; empty fields stay empty strings."""
    return F.split(c, ",", -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(arr, i)


def trim_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, SURROUNDING_SPACE_PATTERN, "")


def fold_case(c: Column) -> Column:
    """Caseless form of a text for matching.

    Upper-casing first maps letters such as the sharp s to their full
    upper-case form, so that lower-casing the result gives the same text for
    strings that differ only in case, close to Unicode case folding.
    """
    return F.lower(F.upper(c))


def is_plain_number(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER_PATTERN)


def plain_number(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(is_plain_number(c), c.cast("double"))


def whole_number(c: Column) -> Column:
    """The text as a double when it is made of digits only, else null."""
    return F.when(c.rlike(WHOLE_DIGITS_PATTERN), c.cast("double"))
