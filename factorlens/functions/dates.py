"""Date and time column expressions.

Days are computed from epoch arithmetic rather than from the session time
zone, so a UTC day is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Month/day/year with unpadded or padded month and day and a 4-digit year.
MDY_DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def iso_day(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null unless it is a real day."""
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def mdy_day(c: Column) -> Column:
    """A month/day/year text such as ``7/30/2015`` as a date; null unless a real day."""
    return F.when(c.rlike(MDY_DAY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def utc_day_from_epoch_seconds(c: Column) -> Column:
    days = F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    u = F.unix_micros(ts)
    return F.date_from_unix_date(((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the fixed window of ``minutes`` holding ``ts``, aligned to the epoch."""
    step = int(minutes) * 60_000_000
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(step)))


def monday_weekday(dt: Column) -> Column:
    """Weekday number with Monday 0 through Sunday 6."""
    return F.weekday(dt).cast("int")
