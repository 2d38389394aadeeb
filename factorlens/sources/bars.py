"""Daily bar history files landed as raw lines.

A landed file is stored one row per physical line: ``(file_name, line_no,
line)``.  Each download of a file starts with a header whose first field is
``Date``; appending a re-download adds a second header and a second copy.
This module classifies every line, numbers the downloads, and reduces the
valid data lines to one bar per market and day, the newest download winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NO_TRADE_VWAP, PRICE_COLUMNS
from ..functions.dates import iso_day, monday_weekday
from ..functions.text import comma_fields, field, is_plain_number, strip_one_cr
from ..session import checkpoint

BAR_FIELD_COUNT = 8

#: Files and header positions that are sent to every task at most, some 50 MB; more are joined by shuffling.
BROADCAST_ENTRIES = 500_000
#: Lines compared with their predecessors in one task.
REPEAT_BLOCK = 1 << 12

# Rejection reasons, in the order they are tested.
UNKNOWN_FILE = "unknown_file"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def file_name_of(dataset_code: Column) -> Column:
    """Landed file name of a market's bar history."""
    return F.concat(F.lit("history/"), dataset_code, F.lit(".csv"))


def market_files(markets: DataFrame) -> DataFrame:
    return markets.select("market_id", file_name_of(F.col("dataset_code")).alias("file_name"))


def file_index(bar_lines: DataFrame, markets: DataFrame, earlier_headers: DataFrame | None = None) -> DataFrame:
    """Per file: its market and the sorted line numbers of its headers.

    Headers are few, so they are filtered where they are read and only their positions are shuffled.
    """
    is_header = F.lower(F.substring_index(strip_one_cr(F.col("line")), ",", 1)) == F.lit("date")
    headers = bar_lines.where(is_header).select("file_name", "line_no")
    if earlier_headers is not None:
        headers = headers.unionByName(earlier_headers.select("file_name", "line_no"))
    found = headers.groupBy("file_name").agg(F.array_sort(F.collect_set("line_no")).alias("headers"))
    return market_files(markets).join(found, "file_name", "full")


def positions_up_to(positions: str, value: str, longest: int) -> Column:
    """How many of a row's sorted ``positions``, of which there are ``longest`` at most, are at or below ``value``.

    Bisects: each step tries to pass half as many positions as the step before.
    """
    steps = [1 << i for i in reversed(range(longest.bit_length()))]
    if not steps:
        return F.lit(0).cast("long")
    passed = lambda n, step: F.get(positions, (n + step - 1).cast("int")) <= F.col(value)
    return F.aggregate(
        F.array(*[F.lit(x).cast("long") for x in steps]),
        F.lit(0).cast("long"),
        lambda n, step: F.when(passed(n, step), n + step).otherwise(n),
    )


def classify_lines(bar_lines: DataFrame, markets: DataFrame, earlier_headers: DataFrame | None = None) -> DataFrame:
    """Every landed line with its market, fields, kind and download number.

    Columns: file_name, line_no, line, market_id, n_fields, fields, is_header,
    reason (null for headers and valid lines), download (0 before the first
    header), dt and the seven raw numbers.  When lines arrive in batches,
    ``earlier_headers`` (file_name, line_no) gives the headers seen in earlier ones.

    A line's download is found by bisecting the header positions of its file.
    These are sent to every task, so the lines themselves are never shuffled.
    """
    index = checkpoint(file_index(bar_lines, markets, earlier_headers))
    positions = F.coalesce(F.size("headers"), F.lit(0))
    size = index.agg((F.count("*") + F.sum(positions)).alias("entries"), F.max(positions).alias("longest")).first()
    if (size.entries or 0) <= BROADCAST_ENTRIES:
        index = F.broadcast(index)
    text = strip_one_cr(F.col("line"))
    lines = (
        bar_lines.select("file_name", "line_no", "line")
        .join(index, "file_name", "left")
        .withColumn("fields", comma_fields(text))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("is_header", F.lower(field(F.col("fields"), 0)) == F.lit("date"))
        .withColumn("download", F.coalesce(positions_up_to("headers", "line_no", size.longest or 0), F.lit(0)))
    )
    day = iso_day(field(F.col("fields"), 0))
    numbers_ok = F.lit(True)
    for i in range(1, BAR_FIELD_COUNT):
        numbers_ok = numbers_ok & F.coalesce(is_plain_number(field(F.col("fields"), i)), F.lit(False))
    reason = (
        F.when(F.col("market_id").isNull(), F.lit(UNKNOWN_FILE))
        .when(F.col("is_header"), F.lit(None))
        .when(F.col("n_fields") != BAR_FIELD_COUNT, F.lit(FIELD_COUNT))
        .when(day.isNull(), F.lit(BAD_DATE))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
    )
    valid = reason.isNull() & ~F.col("is_header")
    numbers = [
        F.when(valid, field(F.col("fields"), i + 1).cast("double")).alias(name) for i, name in enumerate(PRICE_COLUMNS)
    ]
    return lines.select(
        "file_name",
        "line_no",
        "line",
        "market_id",
        "n_fields",
        "fields",
        "is_header",
        "download",
        reason.alias("reason"),
        valid.alias("valid"),
        F.when(valid, day).alias("dt"),
        *numbers,
    )


def _value_set() -> Column:
    return F.struct(*[F.col(c) for c in PRICE_COLUMNS])


def day_versions(classified: DataFrame) -> DataFrame:
    """One row per (market_id, dt) with a valid line.

    ``kept`` holds the values from the latest download holding the day, the
    lowest line_no within it; ``first_close`` the close of the earliest
    download, ``versions`` the number of distinct value sets.  A single
    aggregation, so copies of a day are combined map-side before the shuffle.
    """
    valid = classified.where(F.col("valid"))
    newest = F.struct(F.col("download"), (-F.col("line_no")).alias("neg_line"))
    oldest = F.struct(F.col("download"), F.col("line_no"))
    return valid.groupBy("market_id", "dt").agg(
        F.max_by(_value_set(), newest).alias("kept"),
        F.min_by(F.col("close"), oldest).alias("first_close"),
        F.count_distinct(_value_set()).cast("int").alias("versions"),
    )


def bars_from_versions(versions: DataFrame) -> DataFrame:
    """The typed bar table: one row per (market_id, dt)."""
    kept = [F.col(f"kept.{c}").alias(c) for c in PRICE_COLUMNS if c != "vwap"]
    vwap = F.col("kept.vwap")
    return versions.select(
        "market_id",
        "dt",
        *kept,
        F.when(vwap == F.lit(NO_TRADE_VWAP), F.lit(None).cast("double")).otherwise(vwap).alias("vwap"),
        monday_weekday(F.col("dt")).alias("weekday"),
    )


def ingest_bars(bar_lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Bars per market and day from the landed lines, newest download winning."""
    return bars_from_versions(day_versions(classify_lines(bar_lines, markets)))


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that are neither headers nor valid data, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("market_id").cast("long"), "reason", "line"
    )


def conflicting_days(versions: DataFrame) -> DataFrame:
    """Market days whose downloads disagree, with the first and the kept close."""
    return versions.where(F.col("versions") > 1).select(
        "market_id", "dt", "versions", "first_close", F.col("kept.close").alias("kept_close")
    )


def typed_lines(classified: DataFrame) -> DataFrame:
    """What jobs need of classified lines when they read them more than once: the text of rejected
    lines only, and a digest of the others."""
    return classified.select(
        "file_name", "line_no", "market_id", "is_header", "reason", "valid", "download", "dt", *PRICE_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), F.unhex(F.md5("line")).alias("digest"),
    )


def repeated_lines(typed: DataFrame) -> DataFrame:
    """Data lines equal to the line just before them in the same file.

    Lines are compared by digest within blocks of consecutive lines.  A block also gets the last line of the
    block before it, so no comparison crosses blocks and a large file spreads over all tasks.
    """
    block = lambda line_no: F.floor(line_no / F.lit(REPEAT_BLOCK))
    own = block(F.col("line_no"))
    dealt = typed.select(
        "file_name", "line_no", "market_id", "is_header", "digest", own.alias("own"),
        F.explode(F.array_distinct(F.array(own, block(F.col("line_no") + 1)))).alias("block"),
    )
    w = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = F.lag(F.struct("line_no", "digest")).over(w)
    return (
        dealt.withColumn("_before", before)
        .where((F.col("own") == F.col("block")) & ~F.col("is_header"))
        .where((F.col("_before.line_no") == F.col("line_no") - 1) & (F.col("_before.digest") == F.col("digest")))
        .select("file_name", "line_no", "market_id")
    )


def split_lines(bar_lines: DataFrame) -> DataFrame:
    """Fields 0 to 7 of every landed line, by position, and the field count."""
    arr = comma_fields(strip_one_cr(F.col("line")))
    return bar_lines.select(
        "file_name",
        "line_no",
        F.size(arr).cast("int").alias("n_fields"),
        *[field(arr, i).alias(f"f{i}") for i in range(BAR_FIELD_COUNT)],
    )
