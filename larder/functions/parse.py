"""Parsers for the text fields of the feeds: quantities, dates and claim times.

Each parser accepts a fixed set of layouts, gated by a regular expression, and
validates the calendar with ``try_cast``; anything else becomes NULL instead of
failing the job. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional minus, digits, optionally '.' followed only by zeros.
QUANTITY_PATTERN = r"\A(-?[0-9]+)(\.0*)?\z"
# Dates: ISO day, ISO day with a time (the time is dropped), or M/D/YYYY.
ISO_DATE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# Claim times: ISO with ' ' or 'T' and up to six fraction digits, or M/D/YYYY H:MM.
ISO_TIME_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?\z"
)
US_TIME_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(col: Column | str) -> Column:
    """'12', '-3', '12.0' to bigint; '', '7.5', words and overflow to NULL."""
    c = _col(col)
    return F.when(
        c.rlike(QUANTITY_PATTERN),
        F.regexp_extract(c, QUANTITY_PATTERN, 1).try_cast("bigint"),
    )


def _iso_from_us(c: Column, pattern: str) -> Column:
    """'M/D/YYYY...' to 'YYYY-MM-DD'."""
    return F.concat_ws(
        "-",
        F.regexp_extract(c, pattern, 3),
        F.lpad(F.regexp_extract(c, pattern, 1), 2, "0"),
        F.lpad(F.regexp_extract(c, pattern, 2), 2, "0"),
    )


def parse_date(col: Column | str) -> Column:
    """Expiry text to a date; impossible dates and other text to NULL."""
    c = _col(col)
    # the gate fixes the layout; the cast checks the calendar
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10))
    us = F.when(c.rlike(US_DATE_PATTERN), _iso_from_us(c, US_DATE_PATTERN))
    return F.coalesce(iso, us).try_cast("date")


def _valid_clock(hour: Column, minute: Column) -> Column:
    return (hour.cast("int") <= 23) & (minute.cast("int") <= 59)


def parse_claim_time(col: Column | str) -> Column:
    """Claim time text to ``timestamp_ntz``; anything else to NULL.

    ISO text passes one regular-expression gate and is cast as is: the cast
    accepts exactly the gated layout and rejects impossible dates and clock
    values (hour 24, second 60). M/D/YYYY H:MM is rebuilt as ISO text first.
    """
    c = _col(col)
    iso = F.when(c.rlike(ISO_TIME_PATTERN), c)
    q = US_TIME_PATTERN
    uh, um = F.regexp_extract(c, q, 4), F.regexp_extract(c, q, 5)
    us = F.when(
        c.rlike(q) & _valid_clock(uh, um),
        F.concat(
            _iso_from_us(c, q), F.lit(" "), F.lpad(uh, 2, "0"), F.lit(":"), um, F.lit(":00")
        ),
    )
    return F.coalesce(iso, us).try_cast("timestamp_ntz")
