"""Dashboard reports over the stored tables.

Every report joins a fact table to the dimension on ``unitid`` alone, so each year is
reported under the institution's most recently loaded name, state and class. Means are
exact: decimal sums divided by counts with integer rounding (see
:mod:`campuslake.functions.rounding`), and float means carried to 15 decimals before
rounding half away from zero. Report order always places nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.codes import recode_control, series_label
from campuslake.functions.rounding import exact_mean, rate_complement, round_double
from campuslake.functions.values import float_as_decimal
from campuslake.operators.ranking import top_k_per_group
from campuslake.operators.reshape import select_series, unpivot_metrics

# Scale of float_as_decimal values inside exact sums.
RATE_SCALE = 18

COMPLETION_MEASURES = {
    "overall_completion_rate": "c150_4",
    "completion_rate_white": "c150_4_white",
    "completion_rate_black": "c150_4_black",
    "completion_rate_hispanic": "c150_4_hisp",
    "completion_rate_asian": "c150_4_asian",
    "completion_rate_american_indian_alaska_native": "c150_4_aian",
    "completion_rate_native_hawaiian_pacific_islander": "c150_4_nhpi",
    "completion_rate_two_or_more_races": "c150_4_2mor",
    "completion_rate_nonresident_alien": "c150_4_nra",
    "completion_rate_unknown": "c150_4_unkn",
}

SAT_MEASURES = {
    "sat_avg": "sat_avg",
    "sat_verbal_25th_pct": "satvr25",
    "sat_verbal_50th_pct": "satvrmid",
    "sat_verbal_75th_pct": "satvr75",
    "sat_math_25th_pct": "satmt25",
    "sat_math_50th_pct": "satmtmid",
    "sat_math_75th_pct": "satmt75",
}

ACT_MEASURES = {
    "act_25th_pct": "actcm25",
    "act_50th_pct": "actcmmid",
    "act_75th_pct": "actcm75",
    "act_english_25th_pct": "acten25",
    "act_english_50th_pct": "actenmid",
    "act_english_75th_pct": "acten75",
    "act_math_25th_pct": "actmt25",
    "act_math_50th_pct": "actmtmid",
    "act_math_75th_pct": "actmt75",
}

TREND_METRICS = ["avg_repayment_rate", "avg_tuition_in", "avg_tuition_out"]


def with_institution(fact: DataFrame, institutions: DataFrame, *cols: str) -> DataFrame:
    """Inner join of fact rows to the named dimension columns on ``unitid`` alone."""
    return fact.join(institutions.select("unitid", *cols), "unitid", "inner")


def _money_sums(col: str) -> list:
    return [F.sum(col).alias(f"_s_{col}"), F.count(col).alias(f"_n_{col}")]


def _money_mean(col: str) -> Column:
    return exact_mean(F.col(f"_s_{col}"), F.col(f"_n_{col}"), 2, 2)


def institutions_by_state_type(info: DataFrame, institutions: DataFrame) -> DataFrame:
    """Institutions per year, state and control, both keys non-null; ordered by year, state, control code."""
    joined = with_institution(info.select("unitid", "year", "control"), institutions, "stabbr")
    counted = (
        joined.where(F.col("control").isNotNull() & F.col("stabbr").isNotNull())
        .groupBy("year", "control", "stabbr")
        .agg(F.count(F.lit(1)).alias("institutions"))
    )
    return counted.orderBy("year", "stabbr", "control").select(
        "year",
        recode_control("control").alias("institution_type"),
        F.col("stabbr").alias("state"),
        "institutions",
    )


def tuition_by_state_carnegie(financial: DataFrame, institutions: DataFrame) -> DataFrame:
    """Exact mean in- and out-of-state tuition per year, class and state; incomplete groups dropped."""
    joined = with_institution(
        financial.select("unitid", "year", "tuitionfee_in", "tuitionfee_out"), institutions, "ccbasic", "stabbr"
    ).where(F.col("ccbasic").isNotNull() & F.col("stabbr").isNotNull())
    grouped = joined.groupBy("year", "ccbasic", "stabbr").agg(
        *_money_sums("tuitionfee_in"), *_money_sums("tuitionfee_out")
    )
    kept = grouped.where((F.col("_n_tuitionfee_in") > 0) & (F.col("_n_tuitionfee_out") > 0))
    return kept.orderBy("year", "stabbr", "ccbasic").select(
        "year",
        F.col("ccbasic").alias("carnegie_class"),
        F.col("stabbr").alias("state"),
        _money_mean("tuitionfee_in").alias("avg_tuition_in"),
        _money_mean("tuitionfee_out").alias("avg_tuition_out"),
    )


def _repayment(financial: DataFrame, institutions: DataFrame, lowest: bool, k: int) -> DataFrame:
    rated = with_institution(
        financial.where(F.col("cdr3").isNotNull()).select("unitid", "year", "cdr3"), institutions, "instnm"
    )
    by_rate = F.col("cdr3").asc() if lowest else F.col("cdr3").desc()
    top = top_k_per_group(rated, ["year"], [by_rate, F.col("unitid").asc()], k)
    return top.orderBy("year", "rank").select(
        "year",
        "rank",
        "unitid",
        F.col("instnm").alias("institution_name"),
        (F.lit(1) - float_as_decimal("cdr3")).cast("double").alias("repayment_rate"),
    )


def best_repayment(financial: DataFrame, institutions: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` lowest three-year default rates (ties by unitid), shown as 1 - rate."""
    return _repayment(financial, institutions, True, k)


def worst_repayment(financial: DataFrame, institutions: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` highest three-year default rates (ties by unitid), shown as 1 - rate."""
    return _repayment(financial, institutions, False, k)


def carnegie_trend(financial: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per class and year: 1 - rounded mean default rate, and mean tuitions; the null class kept."""
    joined = with_institution(
        financial.select("unitid", "year", "cdr3", "tuitionfee_in", "tuitionfee_out"), institutions, "ccbasic"
    )
    grouped = joined.groupBy("ccbasic", "year").agg(
        F.sum(float_as_decimal("cdr3")).alias("_s_cdr3"),
        F.count("cdr3").alias("_n_cdr3"),
        *_money_sums("tuitionfee_in"),
        *_money_sums("tuitionfee_out"),
    )
    return grouped.orderBy(F.col("year").asc_nulls_last(), F.col("ccbasic").asc_nulls_last()).select(
        F.col("ccbasic").alias("carnegie_class"),
        "year",
        rate_complement(F.col("_s_cdr3"), F.col("_n_cdr3"), RATE_SCALE).alias("avg_repayment_rate"),
        _money_mean("tuitionfee_in").alias("avg_tuition_in"),
        _money_mean("tuitionfee_out").alias("avg_tuition_out"),
    )


def carnegie_trend_series(trend: DataFrame, metrics: list[str] | None = None,
                          classes: list[str] | None = None) -> DataFrame:
    """The class trend in long form; a null class is labelled ``None``. Filters select series."""
    labelled = trend.withColumn("carnegie_class", series_label("carnegie_class"))
    long = unpivot_metrics(labelled, ["year", "carnegie_class"], TREND_METRICS)
    return select_series(select_series(long, "metric_type", metrics), "carnegie_class", classes)


def _state_means(fact: DataFrame, institutions: DataFrame, measures: dict[str, str], scale: int) -> DataFrame:
    joined = with_institution(fact.select("unitid", "year", *sorted(set(measures.values()))), institutions, "stabbr")
    grouped = joined.groupBy("year", "stabbr").agg(
        *[F.avg(src).alias(f"_m_{name}") for name, src in measures.items()]
    )
    return grouped.orderBy(F.col("year").asc_nulls_last(), F.col("stabbr").asc_nulls_last()).select(
        "year",
        F.col("stabbr").alias("state"),
        *[round_double(F.col(f"_m_{name}"), scale).alias(name) for name in measures],
    )


def completion_by_state(completion: DataFrame, institutions: DataFrame) -> DataFrame:
    """Mean completion rates per year and state, 2 places; the null state kept."""
    return _state_means(completion, institutions, COMPLETION_MEASURES, 2)


def sat_measures(compat: bool = False) -> dict[str, str]:
    """SAT report columns; ``compat`` reproduces a math 75th percentile read from the verbal 25th column."""
    if compat:
        return {**SAT_MEASURES, "sat_math_75th_pct": "satvr25"}
    return dict(SAT_MEASURES)


def sat_by_state(admissions: DataFrame, institutions: DataFrame, compat: bool = False) -> DataFrame:
    """Mean SAT scores per year and state, whole numbers; the null state kept."""
    out = _state_means(admissions, institutions, sat_measures(compat), 0)
    return out.select("state", "year", *SAT_MEASURES)


def act_by_state(admissions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Mean ACT scores per year and state, whole numbers; the null state kept."""
    out = _state_means(admissions, institutions, ACT_MEASURES, 0)
    return out.select("state", "year", *ACT_MEASURES)


def state_series(report: DataFrame, measures: list[str], state: str | None = None,
                 metrics: list[str] | None = None) -> DataFrame:
    """A per-state report in long form for rows with a state; ``state`` and ``metrics`` filter it."""
    rows = report.where(F.col("state").isNotNull())
    if state is not None:
        rows = rows.where(F.col("state") == state)
    long = unpivot_metrics(rows, ["year", "state"], measures)
    return select_series(long, "metric_type", metrics)


def sat_series(sat: DataFrame, state: str | None = None, metrics: list[str] | None = None) -> DataFrame:
    return state_series(sat, list(SAT_MEASURES), state, metrics)


def act_series(act: DataFrame, state: str | None = None, metrics: list[str] | None = None) -> DataFrame:
    return state_series(act, list(ACT_MEASURES), state, metrics)


def report_years(tuition: DataFrame) -> DataFrame:
    """Years offered for selection: those with at least one tuition group left after the null drop."""
    return tuition.select("year").distinct().orderBy("year")


def report_choices(years: DataFrame, trend_series: DataFrame, sat: DataFrame, act: DataFrame) -> DataFrame:
    """Every selection list of the dashboard as (choice, value) text pairs."""
    parts = [
        years.select(F.lit("year").alias("choice"), F.col("year").cast("string").alias("value")),
        trend_series.select(F.lit("carnegie_class").alias("choice"), F.col("carnegie_class").alias("value")),
        sat.where(F.col("state").isNotNull()).select(F.lit("sat_state").alias("choice"), F.col("state").alias("value")),
        act.where(F.col("state").isNotNull()).select(F.lit("act_state").alias("choice"), F.col("state").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("choice", "value")


def series_extent(trend_series: DataFrame, sat_long: DataFrame, act_long: DataFrame) -> DataFrame:
    """Per drawable series: least and greatest value over all years and whether it has data."""
    parts = [
        trend_series.select(F.lit("carnegie_trend").alias("series"), F.col("carnegie_class").alias("group_label"),
                            "metric_type", "value"),
        sat_long.select(F.lit("sat").alias("series"), F.col("state").alias("group_label"), "metric_type", "value"),
        act_long.select(F.lit("act").alias("series"), F.col("state").alias("group_label"), "metric_type", "value"),
    ]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return long.groupBy("series", "group_label", "metric_type").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.count("value") > 0).alias("has_data"),
    )


__all__ = [
    "act_by_state",
    "act_series",
    "best_repayment",
    "carnegie_trend",
    "carnegie_trend_series",
    "completion_by_state",
    "institutions_by_state_type",
    "report_choices",
    "report_years",
    "sat_by_state",
    "sat_series",
    "series_extent",
    "tuition_by_state_carnegie",
    "worst_repayment",
]
