"""Physical plans: filters reach the scan, year filters prune partitions, no Python in loads or reports."""

import os

from pyspark.sql import functions as F

from campuslake import jobs
from campuslake.operators.dedupe import drop_repeated
from campuslake.operators.validate import conform
from campuslake.plans import loads
from campuslake.schema import FINANCIAL, Field, TableSpec
from campuslake.sources.extracts import extract_rows, read_table
from tests.helpers import empty_warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_on_a_report_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.tuition_by_state_carnegie(spark, sf001).where(F.col("year") == 2018))
    assert "EqualTo(year,2018)" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_year_filter_prunes_fact_partitions(spark, sf001):
    wh = empty_warehouse(spark)
    wh.write(FINANCIAL.name, read_table(spark, sf001, "stored_financial"))
    plan = _plan(wh.read(FINANCIAL.name).where(F.col("year") == 2018))
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2018" in plan


def test_load_checks_stay_in_the_jvm(spark, sf001):
    rows = extract_rows(read_table(spark, sf001, "scorecard_extract"), read_table(spark, sf001, "extract_manifest"),
                        "scorecard")
    checked = loads.check_scorecard(rows, read_table(spark, sf001, "stored_institutions"))
    plan = _plan(checked)
    assert not any(n in plan for n in PYTHON_NODES)


def test_last_wins_aggregates_partially_before_the_shuffle(spark, sf001):
    rows = extract_rows(read_table(spark, sf001, "hd_extract"), read_table(spark, sf001, "extract_manifest"),
                        "directory")
    plan = _plan(loads.directory_winners(loads.check_directory(rows)))
    assert plan.count("partial_max") >= 1


def test_data_folder_comes_from_the_environment(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.001"))


def test_a_number_is_parsed_once_for_its_value_and_all_its_rules(spark):
    rate = TableSpec(name="rates", key=(), fields=(Field("rate", "float", "float", required=True, lo=0, hi=1),))
    checked = conform(spark.range(3).select(F.col("id").cast("string").alias("rate")), rate, [])
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("as decimal(38,18)") == 1
    assert [(r.rate, r.violations) for r in checked.orderBy("rate").collect()] == [(0.0, []), (1.0, []), (2.0, ["range:rate"])]


def test_repeated_rows_go_without_an_aggregate_over_every_column(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, None)], "source_file string, row_no long, city string")
    once = drop_repeated(rows)
    assert "Aggregate" not in _plan(once)
    assert sorted((r.source_file, r.row_no, r.city) for r in once.collect()) == [("a", 1, "x"), ("a", 2, "x"), ("b", 1, None)]
