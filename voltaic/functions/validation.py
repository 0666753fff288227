"""Validation rules for raw reading lines and the parsers they guard.

A raw line is valid when all four rules pass:

* ``bad_date``: ``dates`` is null, is not ``d/m/yyyy`` (day and month one or
  two digits, a four-digit year, nothing else) or names no real calendar day.
* ``bad_usage``: ``usage`` is null or, trimmed of surrounding spaces, is not a
  plain decimal number (optional minus, digits, optional point and digits).
* ``missing_state``: ``states`` is null.
* ``missing_region``: ``regions`` is null.

Patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.functions.expressions import col

# There is no year 0.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
USAGE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"

# Rule names in ascending order, the order a line's failed rules are listed in.
RULES = ("bad_date", "bad_usage", "missing_region", "missing_state")


def reading_date(dates: str | Column = "dates") -> Column:
    """Parse ``d/m/yyyy`` text strictly; null for anything else.

    The shape is checked with a regular expression; the parts in ISO order are then
    cast to a date, which is null for a day that the calendar lacks. Every part is
    cut out once, and no pattern formatter runs, which costs several times more.
    """
    text = col(dates)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    iso = F.concat_ws("-", F.substring_index(text, "/", -1), month, F.substring_index(text, "/", 1))
    return F.when(text.rlike(DATE_PATTERN), iso.try_cast("date"))


def usage_text(usage: str | Column = "usage") -> Column:
    # Spark's trim removes the space character only, as the rule requires.
    return F.trim(col(usage))


def usage_value(usage: str | Column = "usage") -> Column:
    """The usage number of a line that passed ``bad_usage``."""
    return F.when(usage_text(usage).rlike(USAGE_PATTERN),
                  usage_text(usage).try_cast("double"))


def plain_date(dates: str | Column = "dates") -> Column:
    """``d/m/yyyy`` text from other clear ways to write a day: a two-digit year of this
    century, ISO order, a time behind it, outer spaces. Other text stays as it is."""
    day = F.regexp_replace(F.trim(col(dates)), r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "")
    day = F.regexp_replace(day, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", "$1/$2/20$3")
    return F.regexp_replace(day, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3/$2/$1")


def plain_usage(usage: str | Column = "usage") -> Column:
    """A number's text without the commas between its thousands; other text stays as it is."""
    text = usage_text(usage)
    return F.when(text.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"), F.replace(text, F.lit(","))).otherwise(text)


def coordinate(text: str | Column) -> Column:
    """A coordinate as the number its text spells; null otherwise."""
    return F.when(col(text).rlike(NUMBER_PATTERN), col(text).try_cast("double"))


def rule_flags(dates="dates", usage="usage", states="states", regions="regions") -> dict[str, Column]:
    """One boolean column per rule, true when the line fails it."""
    return {
        "bad_date": reading_date(dates).isNull(),
        "bad_usage": col(usage).isNull() | ~usage_text(usage).rlike(USAGE_PATTERN),
        "missing_region": col(regions).isNull(),
        "missing_state": col(states).isNull(),
    }


def is_valid(**columns) -> Column:
    flags = rule_flags(**columns)
    out = None
    for flag in flags.values():
        out = flag if out is None else (out | flag)
    return ~out


def failed_rules(**columns) -> Column:
    """Array of the names of the rules a line fails, ascending, each once."""
    flags = rule_flags(**columns)
    return F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in RULES]))
