"""Strict parsing of the text dates and times the source database stores.

Spark's casts are lenient (single-digit months, other separators), so a value
must first match the exact written form and then be a real calendar value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted by the landed tables: ISO dates and 24-hour times with
# an optional decimal fraction of a second.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: Column | str) -> Column:
    """The date written as yyyy-MM-dd, or null when malformed or not a real day."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def valid_time(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(c.rlike(TIME_PATTERN), F.lit(False))


def strict_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """UTC instant of a text date and time, fraction kept; null when either is invalid."""
    d, t = _c(date_col), _c(time_col)
    return F.when(strict_date(d).isNotNull() & valid_time(t),
                  F.concat(d, F.lit(" "), t).try_cast("timestamp"))


def day_first_date(col: Column | str) -> Column:
    """A dd-MM-yy date (years 2000-2099), null when malformed."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
                  F.concat(F.lit("20"), F.substring(c, 7, 2), F.lit("-"),
                           F.substring(c, 4, 2), F.lit("-"),
                           F.substring(c, 1, 2)).try_cast("date"))


def clean_label(col: Column | str) -> Column:
    """Trim all white space and lower-case, so case and padding never split a label."""
    return F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.trim(F.regexp_replace(c, r"\s", " ")) != "", c)


def flag01(col: Column | str) -> Column:
    """1 stays 1; any other value, null included, becomes 0."""
    return F.when(_c(col) == 1, F.lit(1)).otherwise(F.lit(0))
