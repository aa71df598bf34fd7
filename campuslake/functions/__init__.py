"""Scalar column functions: value parsing, file-name years, codes and exact rounding."""

from campuslake.functions.codes import clean_carnegie, recode_control, series_label
from campuslake.functions.names import directory_year, family_year, scorecard_year
from campuslake.functions.rounding import exact_mean, rate_complement, round_double, rounded_units
from campuslake.functions.values import (
    MISSING_TOKENS,
    SUPPRESSED,
    decimal_number,
    float32,
    float_as_decimal,
    is_present,
    money,
    parse_unitid,
    present_or_null,
    whole_number,
)

__all__ = [
    "MISSING_TOKENS",
    "SUPPRESSED",
    "clean_carnegie",
    "decimal_number",
    "directory_year",
    "exact_mean",
    "family_year",
    "float32",
    "float_as_decimal",
    "is_present",
    "money",
    "parse_unitid",
    "present_or_null",
    "rate_complement",
    "recode_control",
    "round_double",
    "rounded_units",
    "scorecard_year",
    "series_label",
    "whole_number",
]
