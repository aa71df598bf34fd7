"""Small frames in the extract layouts, built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campuslake.schema import DIRECTORY_EXTRACT_COLUMNS, SCORECARD_EXTRACT_COLUMNS, TABLES
from campuslake.session import new_work_folder
from campuslake.store import Warehouse


def extract(spark, family: str, rows: list[dict]):
    cols = DIRECTORY_EXTRACT_COLUMNS if family == "directory" else SCORECARD_EXTRACT_COLUMNS
    data = [tuple([r["source_file"], r["row_no"]] + [r.get(c) for c in cols]) for r in rows]
    schema = "source_file string, row_no bigint, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


def manifest(spark, files: list[tuple[str, str]]):
    base = dt.datetime(2020, 1, 1)
    data = [(name, family, base + dt.timedelta(days=i), None, "x") for i, (name, family) in enumerate(files)]
    return spark.createDataFrame(data, "file_name string, family string, arrived_at timestamp, note string, "
                                       "checksum string")


def empty_warehouse(spark) -> Warehouse:
    wh = Warehouse(spark, new_work_folder(spark, "test-warehouse"))
    for spec in TABLES:
        wh.create_empty(spec.name, spec)
    return wh


def directory_row(source_file: str, row_no: int, unitid: str, **values) -> dict:
    row = {"source_file": source_file, "row_no": row_no, "unitid": unitid, "instnm": f"College {unitid}",
           "stabbr": "NY", "cbsatype": "1", "latitude": "40.1", "longitud": "-73.2", "ccbasic": "15"}
    row.update(values)
    return row


def scorecard_row(source_file: str, row_no: int, unitid: str, **values) -> dict:
    row = {"source_file": source_file, "row_no": row_no, "unitid": unitid, "control": "1",
           "tuitionfee_in": "1000", "cdr3": "0.1"}
    row.update(values)
    return row


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()] if cols else sorted(tuple(r) for r in df.collect())


__all__ = ["F", "directory_row", "empty_warehouse", "extract", "manifest", "scorecard_row", "sorted_rows"]
