"""Column expressions shared by the cleansing, checking and loading jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python function is called per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Token that marks a missing value in the raw feeds.
NA_TOKEN = "#N/A"

# A number as the feeds write it: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:[.][0-9]+)?"

# English month abbreviations, January to December, for dates such as 05-APR-2026.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip outer U+0020 spaces only; tabs, newlines and no-break spaces stay.

    Spark's ``trim`` with no trim string removes exactly the space character.
    """
    return F.trim(col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    c = col(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def is_present(c: Column | str) -> Column:
    """True when the value is neither NULL nor only spaces (never NULL itself)."""
    c = col(c)
    return c.isNotNull() & (trim_spaces(c) != F.lit(""))


def full_match(c: Column | str, pattern: str) -> Column:
    """Whole-string regular expression match; NULL in, NULL out.

    ``\\A`` and ``\\z`` anchor the match, because Java's ``$`` also matches
    before a final line break.
    """
    return col(c).rlike(r"\A(?:" + pattern + r")\z")


def key_matches(c: Column | str, pattern: str) -> Column:
    """The key test of the feeds: the trimmed, upper-cased key matches wholly."""
    return full_match(F.upper(trim_spaces(c)), pattern)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with '' (after trimming) turned into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Read trimmed text as a decimal at the given scale, else NULL.

    Only ``NUMBER_PATTERN`` is accepted (no exponent, currency sign or
    thousands separator).  Casting rounds half away from zero; a value that
    does not fit the declared precision becomes NULL.
    """
    t = trim_spaces(c)
    wide = t.try_cast(DecimalType(38, scale))
    return F.when(full_match(t, NUMBER_PATTERN), wide.try_cast(DecimalType(precision, scale)))


def parse_whole(c: Column | str, type_name: str = "bigint") -> Column:
    """Read trimmed text as a whole number, rounding half away from zero."""
    t = trim_spaces(c)
    return F.when(full_match(t, NUMBER_PATTERN),
                  t.try_cast(DecimalType(38, 0)).try_cast(type_name))


def parse_date(c: Column | str) -> Column:
    """Read trimmed text as a real calendar date, else NULL.

    Accepted forms: ``yyyy-M-d``, ``M/d/yyyy``, ``d-MMM-yyyy`` with an English
    month abbreviation in any case, and ``yyyy-M-d H:m:s`` (the time is checked
    and dropped).  Every form is rewritten to ``yyyy-M-d`` and parsed strictly,
    so 30 February or month 13 give NULL.
    """
    t = trim_spaces(c)
    iso = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    us = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    named = r"\A([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"
    stamp = r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_no = F.array_position(months, F.upper(F.regexp_extract(t, named, 2)))
    time_ok = ((F.regexp_extract(t, stamp, 2).cast("int") < 24)
               & (F.regexp_extract(t, stamp, 3).cast("int") < 60)
               & (F.regexp_extract(t, stamp, 4).cast("int") < 60))
    canonical = (
        F.when(t.rlike(iso), t)
        .when(t.rlike(us), F.concat_ws("-", F.regexp_extract(t, us, 3),
                                       F.regexp_extract(t, us, 1), F.regexp_extract(t, us, 2)))
        .when(t.rlike(named), F.concat_ws("-", F.regexp_extract(t, named, 3),
                                          month_no.cast("string"), F.regexp_extract(t, named, 1)))
        .when(t.rlike(stamp) & time_ok, F.regexp_extract(t, stamp, 1))
    )
    return F.try_to_date(canonical, "yyyy-M-d")


def sorted_join(values: Column, sep: str = " | ") -> Column:
    """Join an array of strings in code-point order; '' for an empty array."""
    return F.array_join(F.array_sort(values), sep)
