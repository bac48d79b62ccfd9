"""Lenient parsing of exported strings into ids, numbers and dates.

Malformed input returns null instead of raising an error, regardless of ANSI mode. Results are
independent of the session time zone.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Sentinel id for order lines with a missing product or customer.
BLANK_ID = "nan"

# Spark's casts are too permissive for exports ("5d" parses as a number, "43466" as a year), so
# strings are validated against these patterns before casting.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_ISO_TIMESTAMP = rf"\A{_YEAR}-\d\d-\d\d{_TIME}\z"
_MONTH_FIRST_TIMESTAMP = rf"\A(\d\d?)/(\d\d?)/({_YEAR})({_TIME})\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty and whitespace-only strings."""
    return F.coalesce(strip(text), F.lit("")) == ""


def clean_id(raw_id: Column, default: str = BLANK_ID) -> Column:
    """Cast an id to a trimmed string, keeping case and leading zeros; use ``default`` if blank."""
    return F.coalesce(F.nullif(strip(raw_id.cast("string")), F.lit("")), F.lit(default))


def all_present(columns: Iterable[str]) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns], F.lit(True))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so missing values have a single representation."""
    return F.when(~F.isnan(value), value)


def zero_if_missing(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII number with optional sign, decimal point and exponent, else null."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_moment(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid ISO or month-first date with an optional ``HH:mm:ss`` as ``timestamp_ntz``.

    ``formats`` are additional Spark datetime patterns without a time zone, such as
    ``dd-MMM-yyyy``. They take precedence, so ``d/M/yyyy`` overrides the month-first default.
    """
    normalized = F.when(text.rlike(_ISO_TIMESTAMP), text).when(
        text.rlike(_MONTH_FIRST_TIMESTAMP),
        F.regexp_replace(text, _MONTH_FIRST_TIMESTAMP, "$3-$1-$2$4"),
    )
    custom_timestamps = [_parse_with_pattern(text, pattern) for pattern in formats]
    return F.coalesce(*custom_timestamps, normalized.try_cast("timestamp_ntz"))


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    # Only zone-aware timestamps can be parsed leniently. Parse as UTC, which has no DST gaps.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)
