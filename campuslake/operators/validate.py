"""Compile table rules into typed columns plus a ``violations`` array, in one projection.

A rule name reads ``<kind>:<column>`` with kind ``required`` (missing required value),
``type`` (not a number, not whole, or does not fit the stored type), ``length`` (too long
once trailing spaces are removed), ``range`` (outside inclusive bounds) or ``enum`` (not an
allowed code). Null passes every rule except ``required``. An empty array accepts the row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.codes import clean_carnegie
from campuslake.functions.values import (
    decimal_number,
    is_present,
    money,
    present_or_null,
    whole_number,
)
from campuslake.schema import Field, TableSpec


NUMBER_PARSERS = {"id": whole_number, "whole": whole_number, "money": money, "float": decimal_number}


def parsed_name(f: Field) -> str:
    return f"_parsed_{f.name}"


def with_parsed_numbers(df: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Add the exact number in each raw text that ``specs`` store as a number.

    A number's value and each of its rules need it. As a column of its own it is parsed once per row, and
    not once for every use. Missing tokens are no numbers, so they need no check of their own.
    """
    numbers = {f.name: f for spec in specs for f in spec.fields if f.kind in NUMBER_PARSERS}
    return df.withColumns({parsed_name(f): NUMBER_PARSERS[f.kind](f.name) for f in numbers.values()})


def typed_value(f: Field) -> tuple[Column, list[tuple[Column, str]]]:
    """The stored value of one field and its (failure condition, rule name) pairs.

    They read the field's raw text and, for numbers, the column of :func:`with_parsed_numbers`.
    """
    rules: list[tuple[Column, str]] = []
    raw = F.col(f.name)
    if f.kind == "year":
        value = raw.cast("int")
        present = value.isNotNull()
        parsed = value
    elif f.kind == "carnegie":
        return clean_carnegie(raw).cast(f.dtype), rules
    elif f.kind == "text":
        present = is_present(raw)
        value = parsed = present_or_null(raw)
    elif f.kind in NUMBER_PARSERS:
        present = is_present(raw)
        parsed = F.col(parsed_name(f))
        value = F.when(parsed.isNotNull(), F.trim(raw).try_cast("float")) if f.kind == "float" else parsed
    else:
        raise ValueError(f"unknown field kind {f.kind!r}")
    if f.required:
        rules.append((~present, f"required:{f.name}"))
    if f.kind in NUMBER_PARSERS:
        rules.append((parsed.isNull() & present, f"type:{f.name}"))
    if f.max_len is not None:
        rules.append((F.length(F.rtrim(value)) > f.max_len, f"length:{f.name}"))
    if f.codes is not None:
        rules.append((~value.isin(*f.codes), f"enum:{f.name}"))
    if f.lo is not None:
        rules.append((parsed < f.lo, f"range:{f.name}"))
    if f.hi is not None:
        rules.append((parsed > f.hi, f"range:{f.name}"))
    # A value that breaks a rule may not fit the stored type; its row is rejected, not the load.
    return value.try_cast(f.dtype), rules


def violations(rules: list[tuple[Column, str]]) -> Column:
    """Names of the rules whose failure condition holds, in declaration order.

    Passed rules leave an empty name, as Spark compiles the removal of a value but not that of nulls.
    """
    if not rules:
        return F.array().cast("array<string>")
    return F.array_remove(F.array(*[F.when(cond, F.lit(name)).otherwise(F.lit("")) for cond, name in rules]), "")


def conform(df: DataFrame, spec: TableSpec, keep: list[str], violations_col: str = "violations",
            prefix: str = "") -> DataFrame:
    """Typed columns of ``spec`` (named ``prefix + name``) and its violations, beside ``keep`` columns.

    ``df`` holds the raw text of each field under the field's own name.
    """
    return with_parsed_numbers(df, [spec]).select(*keep, *conform_columns(spec, violations_col, prefix))


def compile_spec(spec: TableSpec) -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    """Stored-value expression per field and all rules of ``spec``, over what :func:`with_parsed_numbers` returns."""
    values, rules = {}, []
    for f in spec.fields:
        value, field_rules = typed_value(f)
        values[f.name] = value
        rules.extend(field_rules)
    return values, rules


def conform_columns(spec: TableSpec, violations_col: str = "violations", prefix: str = "") -> list[Column]:
    values, rules = compile_spec(spec)
    return [*[v.alias(prefix + n) for n, v in values.items()], violations(rules).alias(violations_col)]


def row_rules(spec: TableSpec, typed: DataFrame) -> Column:
    """Rule failures of already typed, stored rows: length, code and range rules plus required columns."""
    conds = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.max_len is not None:
            conds.append(F.length(F.rtrim(c)) > f.max_len)
        if f.codes is not None:
            conds.append(~c.isin(*f.codes))
        if f.lo is not None:
            conds.append(c < f.lo)
        if f.hi is not None:
            conds.append(c > f.hi)
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def rejects(checked: DataFrame, table_name: str, violations_col: str = "violations",
            where: Column | None = None) -> DataFrame:
    """One row per broken rule of each rejected row: table_name, source_file, row_no, unitid (raw), rule."""
    bad = checked.where(F.size(violations_col) > 0)
    if where is not None:
        bad = bad.where(where)
    return bad.select(
        F.lit(table_name).alias("table_name"),
        "source_file",
        "row_no",
        F.col("raw_unitid").alias("unitid"),
        F.explode(violations_col).alias("rule"),
    )
