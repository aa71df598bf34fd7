"""Runs over raw files, corrections, releases and comparisons on made-up rows."""

import datetime as dt

import pytest
from campuslake.plans import  loads
from campuslake.schema import DIMENSION, FINANCIAL, REJECTS, REQUIRED_COLUMNS
from tests.helpers import directory_row, empty_warehouse, extract, manifest, scorecard_row

HD, SC = "in/hd2022.csv", "in/MERGED2018_19_PP.csv"


def csv_body(family, rows, encoding="utf-8"):
    columns = REQUIRED_COLUMNS[family]
    lines = [",".join(columns).upper(), *(",".join(row.get(c, "") for c in columns) for row in rows)]
    return ("\n".join(lines) + "\n").encode(encoding)


@pytest.fixture
def inbox(spark):
    school = {"unitid": "1", "instnm": "Zoë", "stabbr": "NY"}
    score = {"unitid": "1", "control": "1", "cdr3": "0.5", "accredagency": "é"}
    files = [
        ("a/hd2020.csv", "directory", 1, csv_body("directory", [school, {**school, "unitid": "2", "stabbr": "XXX"}], "latin-1")),
        ("a/MERGED2018_19_PP.csv", "scorecard", 1, csv_body("scorecard", [score], "latin-1")),
        ("a/MERGED2019_20_PP.csv", "scorecard", 1, csv_body("scorecard", [score, {**score, "unitid": "9"}])),
        ("b/hd_new.csv", "directory", 2, csv_body("directory", [school])),
        ("b/hd2021.csv", "directory", 2, b""),
        ("b/hd2022.csv", "directory", 2, csv_body("directory", [school]).replace(b"CSA", b"CBSA")),
        ("c/MERGED2018_19_PP.csv", "scorecard", 2, csv_body("scorecard", [score, {**score, "cdr3": "7"}])),
        ("c/hd2023.csv", "directory", 3, csv_body("directory", [])),
    ]
    rows = [(name, family, run, dt.datetime(2024, 1, i + 1), bytearray(body)) for i, (name, family, run, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, family string, run int, arrived_at timestamp, body binary")


def outcomes(ledger):
    return {r.file_name: (r.run, r.reason, r.rows_read, r.orphans, r.rejected_rows, r.accepted_rows) for r in ledger.collect()}


WANTED = {
    "a/hd2020.csv": (1, None, 2, 0, 1, 1),
    "a/MERGED2018_19_PP.csv": (1, "encoding", 0, 0, 0, 0),
    "a/MERGED2019_20_PP.csv": (1, None, 2, 1, 0, 1),
    "b/hd_new.csv": (2, "year", 0, 0, 0, 0),
    "b/hd2021.csv": (2, "empty", 0, 0, 0, 0),
    "b/hd2022.csv": (2, "missing_column", 0, 0, 0, 0),
    "c/MERGED2018_19_PP.csv": (2, None, 2, 0, 1, 1),
    "c/hd2023.csv": (3, None, 0, 0, 0, 0),
}


def test_a_corrected_row_leaves_no_reject_and_earlier_rejects_can_be_read(spark):
    wh, files = empty_warehouse(spark), manifest(spark, [(HD, "directory"), (SC, "scorecard")])
    bad, other = directory_row(HD, 0, "1", stabbr="XXX"), directory_row(HD, 1, "2", cbsatype="3")
    loads.load_directory(wh, extract(spark, "directory", [bad, other]), files)
    before = wh.as_of(wh.last_commit())
    loads.load_directory(wh, extract(spark, "directory", [{**bad, "stabbr": "NY"}]), files)
    assert {r.row_no for r in wh.read(REJECTS.name).collect()} == {1}
    loads.load_directory(wh, extract(spark, "directory", [{**other, "cbsatype": "1"}]), files)
    assert wh.count(REJECTS.name) == 0
    assert {r.row_no for r in before.read(REJECTS.name).collect()} == {0, 1} and before.count(DIMENSION.name) == 0
    with pytest.raises(RuntimeError):
        before.reset()


def test_a_release_of_default_rates_keeps_the_other_columns(spark):
    wh, files = empty_warehouse(spark), manifest(spark, [(HD, "directory"), (SC, "scorecard")])
    loads.load_directory(wh, extract(spark, "directory", [directory_row(HD, i, str(i)) for i in (1, 2, 3)]), files)
    loads.load_scorecard(wh, extract(spark, "scorecard", [scorecard_row(SC, i, str(i), cdr2="0.3") for i in (1, 2)]), files)
    release = [
        scorecard_row(SC, 10, "1", tuitionfee_in="PrivacySuppressed", cdr3="0.25", cdr2=None),
        scorecard_row(SC, 11, "2", cdr3="1.5"),
        scorecard_row(SC, 12, "3", cdr3="0.75"),
        scorecard_row(SC, 13, "4"),
    ]
    for _ in range(2):
        loads.refresh_default_rates(wh, extract(spark, "scorecard", release), files)
        stored = {r.unitid: (r.tuitionfee_in and int(r.tuitionfee_in), r.cdr2, r.cdr3) for r in wh.read(FINANCIAL.name).collect()}
        assert stored == {1: (1000, None, 0.25), 2: (1000, pytest.approx(0.3), pytest.approx(0.1)), 3: (None, None, 0.75)}
        assert [(r.row_no, r.rule) for r in wh.read(REJECTS.name).collect()] == [(11, "range:cdr3")]
