"""Column expressions that turn raw extract text into typed values.

Every function here returns a Spark ``Column`` built from built-in
expressions, so parsing runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the extracts use for "no value"; matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS = ("", "NA", "NULL", "NaN", "N/A", "null", "nan", "None", "#N/A", "<NA>", "n/a")

# Marker the scorecard uses for values withheld for privacy.
SUPPRESSED = "PrivacySuppressed"

# A whole number, optionally written with a zero fraction such as ``123456.0``.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
# A plain decimal number: digits with an optional fraction, no exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Exact decimal type used while parsing, before a value is narrowed to its stored type.
PARSE_DECIMAL = "decimal(38,18)"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when the raw text holds a value (not null and not a missing token)."""
    c = as_col(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS)


def present_or_null(c: Column | str) -> Column:
    """The raw text, or null when it is null or a missing token."""
    return F.when(is_present(c), as_col(c))


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Parse trimmed text as a whole number (``.0`` fractions allowed); null otherwise.

    A value too large for ``type_name`` also gives null.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(type_name))


def decimal_number(c: Column | str) -> Column:
    """Parse trimmed text as an exact decimal; null when it is not a plain decimal number."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(PARSE_DECIMAL))


def money(c: Column | str) -> Column:
    """Parse text as money: rounded half away from zero to cents, null unless it fits decimal(10,2)."""
    return F.round(decimal_number(c), 2).try_cast("decimal(10,2)")


def float32(c: Column | str) -> Column:
    """Parse trimmed text as a 32-bit float; null when it is not a plain decimal number."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("float"))


def float_as_decimal(c: Column | str) -> Column:
    """A stored float read as the shortest decimal that reproduces it (0.1f gives exactly 0.1)."""
    return as_col(c).cast("string").try_cast(PARSE_DECIMAL)


def parse_unitid(c: Column | str) -> Column:
    """Institution id from raw text: a whole number after trimming, else null."""
    return whole_number(present_or_null(c), "bigint")
