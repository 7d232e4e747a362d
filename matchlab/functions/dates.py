"""Date and match-clock columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text dates: day and month with one or two digits, a four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(col: Column) -> Column:
    """Parse ``D/M/YYYY`` or ``DD/MM/YYYY`` text to a DATE.

    Null text, a two-digit year or a date that does not exist gives null.
    """
    parsed = F.try_to_timestamp(col, F.lit("d/M/yyyy")).cast("date")
    return F.when(col.rlike(DAY_FIRST_PATTERN), parsed)


def match_clock(minute: Column, second: Column) -> Column:
    """Seconds on the match clock, ``60 * minute + second``, missing parts as 0.

    The clock ignores the period, so stoppage time of the first half and the
    start of the second half can share seconds.
    """
    return (F.coalesce(minute, F.lit(0)).cast("long") * 60
            + F.coalesce(second, F.lit(0)).cast("long"))
