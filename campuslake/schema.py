"""Declared warehouse tables: columns, stored types, keys and the rules a loaded row must meet.

The warehouse holds one institution dimension (one row per ``unitid``, overwritten in
place) and four yearly fact tables keyed by ``(unitid, year)`` and partitioned by ``year``.
Rules are data, not code: :mod:`campuslake.operators.validate` compiles them into one pass
of Spark column predicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Stored years must lie in this inclusive range.
YEAR_MIN, YEAR_MAX = 1980, 2100


@dataclass(frozen=True)
class Field:
    """One stored column.

    ``kind`` says how raw text becomes the stored value:
    ``id`` (whole number, the institution id), ``text``, ``whole`` (whole number),
    ``money`` (decimal(10,2), rounded to cents), ``float`` (32-bit float),
    ``carnegie`` (cleaned class code, never rejects) and ``year`` (taken from the file name).
    """

    name: str
    kind: str
    dtype: str
    required: bool = False
    max_len: int | None = None
    lo: float | None = None
    hi: float | None = None
    codes: tuple[int, ...] | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition_by: str | tuple[str, ...] | None = None
    family: str = "scorecard"
    extra: dict = field(default_factory=dict)

    @property
    def partition_cols(self) -> list[str]:
        if self.partition_by is None:
            return []
        return [self.partition_by] if isinstance(self.partition_by, str) else list(self.partition_by)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.name not in self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _spark_type(f.dtype), True) for f in self.fields])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dtype}" for f in self.fields)

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


def _spark_type(dtype: str) -> T.DataType:
    return T._parse_datatype_string(dtype)


def _id() -> Field:
    return Field("unitid", "id", "bigint", required=True)


def _year() -> Field:
    return Field("year", "year", "smallint", required=True, lo=YEAR_MIN, hi=YEAR_MAX)


def _floats(names: list[str], lo: float | None = None, hi: float | None = None) -> tuple[Field, ...]:
    return tuple(Field(n, "float", "float", lo=lo, hi=hi) for n in names)


DIMENSION = TableSpec(
    name="institution_ipeds_info",
    key=("unitid",),
    family="directory",
    fields=(
        _id(),
        Field("instnm", "text", "string", required=True),
        Field("addr", "text", "string"),
        Field("city", "text", "string"),
        Field("stabbr", "text", "string", max_len=2),
        Field("zip", "text", "string", max_len=10),
        Field("fips", "text", "string", max_len=5),
        Field("countycd", "text", "string", max_len=5),
        Field("countynm", "text", "string"),
        Field("cbsa", "text", "string", max_len=5),
        Field("cbsatype", "whole", "smallint", codes=(1, 2, -2)),
        Field("csa", "text", "string", max_len=3),
        Field("latitude", "float", "float"),
        Field("longitud", "float", "float"),
        Field("ccbasic", "carnegie", "string"),
        _year(),
    ),
)

SCORECARD_INFO = TableSpec(
    name="institution_scorecard_info",
    key=("unitid", "year"),
    partition_by="year",
    fields=(
        _id(),
        _year(),
        Field("accredagency", "text", "string"),
        Field("preddeg", "text", "string"),
        Field("highdeg", "text", "string"),
        Field("control", "whole", "smallint", codes=(1, 2, 3)),
        Field("region", "text", "string"),
    ),
)

MONEY_COLUMNS = ["tuitionfee_in", "tuitionfee_out", "tuitionfee_prog", "tuitfte", "avgfacsal"]

FINANCIAL = TableSpec(
    name="institution_financial",
    key=("unitid", "year"),
    partition_by="year",
    fields=(
        _id(),
        _year(),
        *(Field(n, "money", "decimal(10,2)") for n in MONEY_COLUMNS),
        *_floats(["cdr2", "cdr3"], 0, 1),
    ),
)

SAT_COLUMNS = ["satvr25", "satvr75", "satmt25", "satmt75", "satvrmid", "satmtmid"]
ACT_COLUMNS = [
    "actcm25", "actcm75", "acten25", "acten75", "actmt25", "actmt75", "actcmmid", "actenmid", "actmtmid",
]

ADMISSIONS = TableSpec(
    name="institution_admissions",
    key=("unitid", "year"),
    partition_by="year",
    fields=(
        _id(),
        _year(),
        *_floats(["adm_rate"], 0, 1),
        *_floats(SAT_COLUMNS, 200, 800),
        *_floats(ACT_COLUMNS, 1, 36),
        *_floats(["sat_avg"], 200, 2400),
    ),
)

COMPLETION_COLUMNS = [
    "c150_4", "c150_4_white", "c150_4_black", "c150_4_hisp", "c150_4_asian",
    "c150_4_aian", "c150_4_nhpi", "c150_4_2mor", "c150_4_nra", "c150_4_unkn",
]

COMPLETION = TableSpec(
    name="institution_completion",
    key=("unitid", "year"),
    partition_by="year",
    fields=(_id(), _year(), *_floats(COMPLETION_COLUMNS)),
)

FACTS = (SCORECARD_INFO, FINANCIAL, ADMISSIONS, COMPLETION)
TABLES = (DIMENSION, *FACTS)
TABLES_BY_NAME = {t.name: t for t in TABLES}

# Rejected source rows, one row per broken rule; unitid stays text as it may be the bad value.
REJECTS = TableSpec(
    name="load_rejects",
    key=("table_name", "source_file", "row_no", "rule"),
    partition_by=("table_name", "source_file"),
    fields=(
        Field("row_no", "whole", "bigint"),
        Field("unitid", "text", "string"),
        Field("rule", "text", "string"),
        Field("table_name", "text", "string"),
        Field("source_file", "text", "string"),
    ),
)

# Raw extract layouts: every column is text as read from the CSV.
DIRECTORY_EXTRACT_COLUMNS = [
    "unitid", "opeid", "instnm", "addr", "city", "stabbr", "zip", "fips", "countycd", "countynm",
    "cbsa", "cbsatype", "csa", "latitude", "longitud", "ccbasic", "webaddr",
]
SCORECARD_MEASURE_COLUMNS = [
    "accredagency", "preddeg", "highdeg", "control", "region",
    *MONEY_COLUMNS, "cdr2", "cdr3", "adm_rate", *SAT_COLUMNS, *ACT_COLUMNS, "sat_avg", *COMPLETION_COLUMNS,
]
SCORECARD_EXTRACT_COLUMNS = ["unitid", "opeid", "instnm", "stabbr", *SCORECARD_MEASURE_COLUMNS]

# Columns a received file must carry, per family (the rest are optional).
REQUIRED_COLUMNS = {
    "directory": [f.name for f in DIMENSION.fields if f.name != "year"],
    "scorecard": ["unitid", *SCORECARD_MEASURE_COLUMNS],
}
EXTRACT_COLUMNS = {"directory": DIRECTORY_EXTRACT_COLUMNS, "scorecard": SCORECARD_EXTRACT_COLUMNS}
