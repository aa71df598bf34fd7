"""Value parsing, file-name years, code cleaning and exact rounding."""

from decimal import Decimal

from pyspark.sql import functions as F

from campuslake.functions import (
    clean_carnegie, directory_year, exact_mean, money, parse_unitid, rate_complement, recode_control, round_double,
    scorecard_year, series_label,
)
from campuslake.functions.values import float_as_decimal


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_file_name_years(spark):
    df = spark.createDataFrame([("incoming/x/hd2021.csv", "incoming/x/MERGED2018_19_PP.csv")], "d string, s string")
    r = df.select(directory_year("d").alias("d"), scorecard_year("s").alias("s")).first()
    assert (r.d, r.s) == (2021, 2019)


def test_carnegie_cleaning_tests_range_before_truncating(spark):
    raw = ["-2", "0", "15.7", "33", "33.5", "34", "unknown", "", None, "NA"]
    got = _one(spark, [(v,) for v in raw], "c string", clean_carnegie("c"))
    assert got == [None, "0", "15", "33", None, None, None, None, None, None]


def test_unitid_parsing(spark):
    raw = ["123456.0", " 362342", "UNITID", "", None, ".0", "12.5"]
    got = _one(spark, [(v,) for v in raw], "c string", parse_unitid("c"))
    assert got == [123456, 362342, None, None, None, None, None]


def test_money_rounds_half_away_and_must_fit(spark):
    raw = ["12.345", "100000000", "PrivacySuppressed", " 9800 ", "99999999.994", "-0.005"]
    got = _one(spark, [(v,) for v in raw], "c string", money("c"))
    assert got == [Decimal("12.35"), None, None, Decimal("9800.00"), Decimal("99999999.99"), Decimal("-0.01")]


def test_exact_mean_avoids_double_rounding(spark):
    # 10,000 values of 0.01 and 10,001 of 0.00: the exact mean 0.0049997... rounds to 0.00
    df = spark.range(20001).select(F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(
        F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("v"))
    r = df.agg(F.sum("v").alias("s"), F.count("v").alias("n")).select(exact_mean("s", "n", 2, 2).alias("m")).first()
    assert r.m == 0.0


def test_rate_complement_rounds_before_subtracting(spark):
    df = spark.createDataFrame([(0.125,)], "c float")
    r = df.agg(F.sum(float_as_decimal("c")).alias("s"), F.count("c").alias("n")).select(
        rate_complement("s", "n", 18).alias("r")).first()
    assert r.r == 0.87


def test_whole_number_means_round_half_up(spark):
    df = spark.createDataFrame([(500.0,), (501.0,)], "v float")
    assert df.agg(round_double(F.avg("v"), 0).alias("m")).first().m == 501.0


def test_control_labels_and_series_labels(spark):
    got = _one(spark, [(1,), (2,), (3,), (4,), (None,)], "c smallint", recode_control("c"))
    assert got == ["Public", "Private / Nonprofit", "Proprietary", "4", None]
    assert _one(spark, [("10",), (None,)], "c string", series_label("c")) == ["10", "None"]
