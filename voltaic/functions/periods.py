"""Calendar periods: month parameters, date-range predicates and phase labels.

Periods are parameters, so the operators work on any daily panel. Month
parameters are ``yyyy-MM`` strings. Filters are written as half-open date
ranges (``d >= first day AND d < first day of next month``) because a plain
range reaches the Parquet reader as a pushed filter and prunes row groups,
while ``date_format(d) = '...'`` does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.functions.expressions import col

# Default analysis periods: the pre-disruption baseline month, the deepest
# disruption month, the recovery window and the years compared.
BASELINE = "2019-04"
TROUGH = "2020-04"
RECOVERY_START = "2020-05"
RECOVERY_END = "2020-12"
BASE_YEAR = 2019
YEAR = 2020

# Disruption phases by inclusive month range; any other month is "Normal".
DEFAULT_PHASES = (
    ("2020-03", "2020-06", "Lockdown"),
    ("2020-07", "2020-09", "Unlock Phase"),
)
DEFAULT_LABEL = "Normal"


def parse_month(month: str) -> dt.date:
    """``yyyy-MM`` to the first day of that month."""
    year, mon = month.split("-")
    return dt.date(int(year), int(mon), 1)


def next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """Half-open ``[first day, first day of next month)`` of a ``yyyy-MM``."""
    first = parse_month(month)
    return first, next_month(first)


def months_between_labels(start: str, end: str) -> list[str]:
    """All ``yyyy-MM`` labels from start to end, both included."""
    out, day, last = [], parse_month(start), parse_month(end)
    while day <= last:
        out.append(day.strftime("%Y-%m"))
        day = next_month(day)
    return out


def in_month(date: str | Column, month: str) -> Column:
    first, after = month_bounds(month)
    return (col(date) >= F.lit(first)) & (col(date) < F.lit(after))


def in_months(date: str | Column, start: str, end: str) -> Column:
    """Months from start to end, both included."""
    first = parse_month(start)
    after = next_month(parse_month(end))
    return (col(date) >= F.lit(first)) & (col(date) < F.lit(after))


def in_year(date: str | Column, year: int) -> Column:
    return (col(date) >= F.lit(dt.date(year, 1, 1))) & (col(date) < F.lit(dt.date(year + 1, 1, 1)))


def label_periods(month_label: str | Column, phases=DEFAULT_PHASES,
                  default: str = DEFAULT_LABEL) -> Column:
    """Label ``yyyy-MM`` text by inclusive ranges; the first match wins."""
    expr = None
    for start, end, label in phases:
        cond = col(month_label).between(F.lit(start), F.lit(end))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
