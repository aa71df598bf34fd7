"""Withdrawn files, recovered rows and expired versions on made-up rows, each compared with loads that never went wrong."""

import os

import pytest
from pyspark.sql import functions as F
from campuslake.plans import  loads, versions
from campuslake.schema import DIMENSION, TABLES
from tests.helpers import empty_warehouse, extract, manifest

HD1, HD2, SC1, SC2 = "in/hd2021.csv", "in/hd2022.csv", "in/MERGED2018_19_PP.csv", "b/MERGED2018_19_PP.csv"
FILES = [(HD1, "directory"), (HD2, "directory"), (SC1, "scorecard"), (SC2, "scorecard")]


def contents(wh):
    return {spec.name: sorted(map(repr, wh.read(spec.name).collect())) for spec in TABLES}


def load(wh, directory, scorecard):
    files = manifest(wh.spark, FILES)
    loads.load_directory(wh, extract(wh.spark, "directory", directory), files)
    loads.load_scorecard(wh, extract(wh.spark, "scorecard", scorecard), files)


def data_files(wh):
    return {os.path.join(at, name) for at, _, names in os.walk(wh.root.removeprefix("file:")) for name in names if name.endswith(".parquet")}


def test_expiry_leaves_what_earlier_runs_wrote(spark):
    wh = empty_warehouse(spark)
    wh.write(DIMENSION.name, wh.read(DIMENSION.name).withColumn("unitid", F.lit(1)))
    later = type(wh)(spark, wh.root)
    commits, files = wh.commits(), data_files(wh)
    later.expire([])
    assert later.commits() == commits and data_files(later) == files
