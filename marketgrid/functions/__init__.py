"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of index tickers: spaces, tabs, line breaks
# and other Unicode white space (``trim`` alone removes spaces only).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_space(c: Column) -> Column:
    """Remove white space of any kind from both ends of a string."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_ticker(c: Column) -> Column:
    """Index ticker to vendor form: stripped, upper-cased, every '.' replaced by '-'."""
    return F.replace(F.upper(strip_space(c)), F.lit("."), F.lit("-"))


def letters_only(c: Column) -> Column:
    """True for a non-empty ticker made of letters only (so 'BRK.B' and 'BRK-B' fail)."""
    return F.coalesce(c.rlike(r"^\p{L}+$"), F.lit(False))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not survive."""
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def log_ratio(a: Column, b: Column) -> Column:
    """ln(a / b), NULL unless the ratio is positive and finite."""
    r = F.try_divide(a, b)
    return F.when((r > 0) & (r < F.lit(float("inf"))), F.log(r))


def arith_ratio(a: Column, b: Column) -> Column:
    """a / b - 1, NULL when undefined."""
    return F.try_divide(a, b) - F.lit(1.0)


# Decimal or scientific notation, no suffixes: '1d', 'NaN' and 'oops' fail.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column) -> Column:
    """Text to double when it is a plain decimal or scientific number, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def parse_calendar_date(c: Column) -> Column:
    """The calendar date as written: yyyy-mm-dd, mm/dd/yyyy or an ISO timestamp.

    A timestamp's offset is ignored, so '2024-03-01T23:30:00-05:00' is 2024-03-01.
    Anything else, including impossible dates, is NULL.
    """
    t = F.trim(c)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+([zZ]|[+-][0-9]{2}:?[0-9]{2})?)?$", 1)
    us = F.regexp_extract(t, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 0)
    us_iso = F.concat_ws(
        "-",
        F.regexp_extract(t, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3),
        F.regexp_extract(t, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 1),
        F.regexp_extract(t, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 2),
    )
    text = F.when(iso != "", iso).when(us != "", us_iso)
    return text.try_cast("date")
