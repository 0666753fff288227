"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none is a Python UDF.

Exactness. Usage values arrive as decimal text with up to nine decimals. Sums
are taken as ``DECIMAL(38,9)`` so that a total does not depend on row order or
partitioning, and a rounded mean is the decimal quotient rounded once.

Two rounding rules exist and both are kept:

* ``round_half_up``: SQL ``ROUND``; halves go away from zero.
* ``round_half_even_binary``: rounding of the exact binary double with ties to
  even, which is what report code computing in binary floating point shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,9)"
# Sums are narrowed to this type before division so the quotient keeps 17
# decimals and a mean is rounded only once.
QUOTIENT_TYPE = "decimal(30,9)"

# English weekday names, Monday first (ISO numbering 1..7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates

def year_month(date: str | Column) -> Column:
    """Date to ``yyyy-MM`` text."""
    return F.date_format(col(date), "yyyy-MM")


def month_start(date: str | Column) -> Column:
    """First day of the date's month; a cheap integer-backed grouping key."""
    return F.trunc(col(date), "month")


def year_text(date: str | Column) -> Column:
    """Date to four-digit year text."""
    return F.date_format(col(date), "yyyy")


def month_number(date: str | Column) -> Column:
    return F.month(col(date))


def month_name(date: str | Column, short: bool = False) -> Column:
    """Full English month name, or its first three letters."""
    return F.date_format(col(date), "MMM" if short else "MMMM")


def month_name_of_number(month_num: str | Column) -> Column:
    """Full English month name of a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), col(month_num), F.lit(1)), "MMMM")


def weekday_number(date: str | Column) -> Column:
    """ISO weekday: 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(date)) + 1).cast("int")


def weekday_name(weekday_num: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), col(weekday_num))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_year_month(ts: str | Column) -> Column:
    return year_month(utc_date(ts))


# ---------------------------------------------------------------- exact arithmetic

def exact(value: str | Column) -> Column:
    """A usage value as an exact decimal (the shortest decimal of the double)."""
    return col(value).cast(EXACT_TYPE)


def exact_sum(value: str | Column) -> Column:
    """Aggregate: exact decimal sum; null over no rows."""
    return F.sum(exact(value))


def to_double(value: str | Column) -> Column:
    return col(value).cast("double")


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean from an exact sum and a count, as a double."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def rounded_mean(total: str | Column, count: str | Column, digits: int) -> Column:
    """Mean from an exact sum and a count, rounded once, halves away from zero."""
    quotient = F.try_divide(col(total).cast(QUOTIENT_TYPE), col(count))
    return F.round(quotient, digits).cast("double")


def round_half_up(value: str | Column, digits: int) -> Column:
    """SQL ``ROUND``: halves away from zero; returns a double."""
    return F.round(col(value), digits).cast("double")


def round_half_even_binary(value: str | Column, digits: int = 1) -> Column:
    """Round the exact binary value of a double, ties to even.

    ``format_number`` rounds the double's exact binary expansion with
    HALF_EVEN, so 0.15 (stored just below 0.15) gives 0.1 and 0.25 gives 0.2.
    ``bround`` would round the shortest decimal instead.
    """
    text = F.format_number(col(value).cast("double"), digits)
    return F.translate(text, ",", "").cast("double")


def pct_change(new: str | Column, old: str | Column) -> Column:
    """``(new - old) / old * 100`` in that order; null when old is 0 or null."""
    return F.try_divide(col(new) - col(old), col(old)) * 100


def ratio_pct(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``; null when whole is 0 or null."""
    return F.try_divide(col(part), col(whole)) * 100


# ---------------------------------------------------------------- labels

def trend_label(change: str | Column) -> Column:
    """``Decline`` below zero, otherwise ``Growth`` (no change is growth)."""
    return F.when(col(change) < 0, "Decline").otherwise("Growth")


def number_label(value: str | Column, digits: int = 0, suffix: str = "",
                 signed: bool = False) -> Column:
    """Report text: thousands separators, optional forced sign and a suffix."""
    text = F.format_number(col(value).cast("double"), digits)
    if signed:
        text = F.when(col(value) >= 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(col(value).isNotNull(), F.concat(text, F.lit(suffix)))


def region_slug(region: str | Column) -> Column:
    return F.lower(col(region))
