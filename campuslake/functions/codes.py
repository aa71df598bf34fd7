"""Code cleaning and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslake.functions.values import as_col, decimal_number, present_or_null

# Display names of the institution control codes.
CONTROL_LABELS = {1: "Public", 2: "Private / Nonprofit", 3: "Proprietary"}

# Valid Carnegie basic classification codes lie in this inclusive range.
CARNEGIE_MIN, CARNEGIE_MAX = 0, 33


def clean_carnegie(raw: Column | str) -> Column:
    """Carnegie class as integer text: a number in [0, 33] keeps its integer part, anything else is null.

    The range is tested before truncation, so ``33.5`` is null and ``15.7`` gives ``15``.
    """
    v = decimal_number(present_or_null(raw))
    return F.when((v >= CARNEGIE_MIN) & (v <= CARNEGIE_MAX), F.floor(v).cast("int").cast("string"))


def recode_control(code: Column | str) -> Column:
    """Institution type label for a control code; unknown codes pass through as their digits."""
    c = as_col(code)
    expr = None
    for value, label in CONTROL_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(c.cast("string"))


def series_label(key: Column | str) -> Column:
    """Text label of a group key for drawing; a null key is labelled ``None``."""
    return F.coalesce(as_col(key).cast("string"), F.lit("None"))
