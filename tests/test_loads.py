"""Load semantics on hand-built extract rows: rules, rejects, last-wins, upserts, orphans, batches."""

import pytest
from pyspark.sql import functions as F
from campuslake.plans import  loads, maintenance
from campuslake.schema import DIMENSION, FINANCIAL, REJECTS
from campuslake.store import Warehouse
from tests.helpers import directory_row, empty_warehouse, extract, manifest, scorecard_row, sorted_rows

HD22, HD19 = "in/hd2022.csv", "in/hd2019.csv"
SC = "in/MERGED2018_19_PP.csv"


def test_directory_rules_and_rejects(spark):
    wh = empty_warehouse(spark)
    rows = [
        directory_row(HD22, 0, "100001"),
        directory_row(HD22, 1, "UNITID"),
        directory_row(HD22, 2, "100003", stabbr="XXX"),
        directory_row(HD22, 3, "100004", cbsatype="3"),
        directory_row(HD22, 4, "100005", latitude="34.05N"),
        directory_row(HD22, 5, "100006", instnm="NA"),
        directory_row(HD22, 6, "100007.0", stabbr="NY ", cbsatype="1.0", ccbasic="33.5"),
    ]
    counts = loads.load_directory(wh, extract(spark, "directory", rows), manifest(spark, [(HD22, "directory")]))
    assert (counts.rows_read, counts.rejected, counts.written, counts.rows_after) == (7, 5, 2, 2)
    rules = {(r.row_no, r.rule) for r in wh.read(REJECTS.name).collect()}
    assert rules == {(1, "type:unitid"), (2, "length:stabbr"), (3, "enum:cbsatype"), (4, "type:latitude"),
                     (5, "required:instnm")}
    kept = wh.read(DIMENSION.name).where(F.col("unitid") == 100007).first()
    assert (kept.stabbr, kept.cbsatype, kept.ccbasic, kept.year) == ("NY ", 1, None, 2022)


def test_last_loaded_file_wins_even_when_older(spark):
    wh = empty_warehouse(spark)
    first = extract(spark, "directory", [directory_row(HD22, 0, "100001", city="Old Town")])
    loads.load_directory(wh, first, manifest(spark, [(HD22, "directory")]))
    second = extract(spark, "directory", [directory_row(HD19, 0, "100001", instnm="New Name", city=None)])
    loads.load_directory(wh, second, manifest(spark, [(HD22, "directory"), (HD19, "directory")]))
    row = wh.read(DIMENSION.name).first()
    assert (row.instnm, row.city, row.year) == ("New Name", None, 2019)


def test_last_valid_row_wins_within_a_file(spark):
    wh = empty_warehouse(spark)
    loads.load_directory(wh, extract(spark, "directory", [directory_row(HD22, 0, "100001")]),
                         manifest(spark, [(HD22, "directory")]))
    sc = extract(spark, "scorecard", [scorecard_row(SC, i, "100001", cdr3=v) for i, v in enumerate(["0.1", "0.2", "1.5"])])
    counts = {c.table_name: c for c in loads.load_scorecard(wh, sc, manifest(spark, [(HD22, "directory"),
                                                                                    (SC, "scorecard")]))}
    fin = counts[FINANCIAL.name]
    assert (fin.rows_read, fin.rejected, fin.superseded, fin.written) == (3, 1, 1, 1)
    assert abs(wh.read(FINANCIAL.name).first().cdr3 - 0.2) < 1e-7


def test_orphans_and_fact_upsert_keep_other_stored_rows(spark):
    wh = empty_warehouse(spark)
    loads.load_directory(wh, extract(spark, "directory", [directory_row(HD22, i, u) for i, u in
                                                          enumerate(["1", "2", "3"])]),
                         manifest(spark, [(HD22, "directory")]))
    files = manifest(spark, [(HD22, "directory"), (SC, "scorecard")])
    loads.load_scorecard(wh, extract(spark, "scorecard", [scorecard_row(SC, 0, "1"), scorecard_row(SC, 1, "2")]),
                         files)
    again = [scorecard_row(SC, 0, "2", tuitionfee_in="2000"), scorecard_row(SC, 1, "3"),
             scorecard_row(SC, 2, "9"), scorecard_row(SC, 3, None)]
    counts = loads.load_scorecard(wh, extract(spark, "scorecard", again), files)
    assert counts[0].orphans == 2
    fin = {r.unitid: r.tuitionfee_in for r in wh.read(FINANCIAL.name).collect()}
    assert {k: int(v) for k, v in fin.items()} == {1: 1000, 2: 2000, 3: 1000}


def test_values_beyond_the_stored_type_reject_their_row_only(spark):
    wh = empty_warehouse(spark)
    rows = [directory_row(HD22, 0, "1", cbsatype="99999"), directory_row(HD22, 1, "2")]
    loads.load_directory(wh, extract(spark, "directory", rows), manifest(spark, [(HD22, "directory")]))
    scores = [scorecard_row(SC, 0, "2", control="99999"), scorecard_row(SC, 1, "2", cdr3="1.00000001"),
              scorecard_row(SC, 2, "2", cdr3="1")]
    loads.load_scorecard(wh, extract(spark, "scorecard", scores), manifest(spark, [(SC, "scorecard")]))
    rules = {(r.source_file, r.row_no, r.rule) for r in wh.read(REJECTS.name).collect()}
    assert rules == {(HD22, 0, "enum:cbsatype"), (SC, 0, "enum:control"), (SC, 1, "range:cdr3")}
    assert [r.unitid for r in wh.read(DIMENSION.name).collect()] == [2]
    assert wh.read(FINANCIAL.name).first().cdr3 == 1


def _tables(wh):
    return {name: sorted_rows(wh.read(name)) for name in (DIMENSION.name, FINANCIAL.name, REJECTS.name) if wh.exists(name)}


def test_a_stop_during_a_load_changes_nothing_and_a_rerun_completes_it(spark, monkeypatch):
    wh, whole = empty_warehouse(spark), empty_warehouse(spark)
    files = manifest(spark, [(HD22, "directory"), (SC, "scorecard")])
    directory = extract(spark, "directory", [directory_row(HD22, 0, "1"), directory_row(HD22, 1, "2", stabbr="XXX")])
    scores = extract(spark, "scorecard", [scorecard_row(SC, 0, "1"), scorecard_row(SC, 1, "1", cdr3="7")])
    steps = [(loads.load_directory, directory, DIMENSION.name), (loads.load_scorecard, scores, FINANCIAL.name)]
    write_version = Warehouse._write_version
    for load, rows, last in steps:
        before = _tables(wh)

        def stop_after_writing(self, name, df, last=last):
            folders = write_version(self, name, df)
            if name == last:
                raise KeyboardInterrupt
            return folders

        monkeypatch.setattr(Warehouse, "_write_version", stop_after_writing)
        with pytest.raises(KeyboardInterrupt):
            load(wh, rows, files)
        monkeypatch.setattr(Warehouse, "_write_version", write_version)
        assert _tables(Warehouse(spark, wh.root)) == before
        load(wh, rows, files)
        load(whole, rows, files)
        assert _tables(wh) == _tables(whole)


def test_deleting_an_institution_drops_its_years_and_keeps_others(spark):
    wh = empty_warehouse(spark)
    loads.load_directory(wh, extract(spark, "directory", [directory_row(HD22, i, str(i)) for i in (1, 2)]),
                         manifest(spark, [(HD22, "directory")]))
    later = "in/MERGED2019_20_PP.csv"
    rows = [scorecard_row(SC, 0, "1"), scorecard_row(later, 0, "1"), scorecard_row(later, 1, "2")]
    loads.load_scorecard(wh, extract(spark, "scorecard", rows), manifest(spark, [(SC, "scorecard"), (later, "scorecard")]))
    requests = spark.createDataFrame([(1,), (1,), (77,)], "unitid bigint")
    removed = {r.table_name: (r.rows_before, r.rows_removed, r.rows_after) for r in maintenance.cascade_delete(wh, requests).collect()}
    assert removed[DIMENSION.name] == (2, 1, 1) and removed[FINANCIAL.name] == (3, 2, 1)
    assert [(r.unitid, r.year) for r in wh.read(FINANCIAL.name).collect()] == [(2, 2020)]
