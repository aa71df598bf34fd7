"""Warehouse maintenance: reset, cascading deletes and the precomputed dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.operators.upsert import remove_keys
from campuslake.plans import reports
from campuslake.schema import DIMENSION, FACTS, TABLES
from campuslake.store import Warehouse


def reset_tables(wh: Warehouse) -> DataFrame:
    """Drop the five tables and create them empty; one row per table describing its declaration."""
    wh.reset()
    rows = []
    for spec in TABLES:
        rules = sum(
            (1 if f.required else 0) + (1 if f.max_len else 0) + (1 if f.codes else 0)
            + (1 if f.lo is not None or f.hi is not None else 0)
            for f in spec.fields
        )
        rows.append((spec.name, ",".join(spec.key), spec.partition_by or "", spec.ddl, rules, wh.count(spec.name)))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("partitioned_by", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("rules", T.LongType()),
        T.StructField("rows", T.LongType()),
    ])
    return wh.spark.createDataFrame(rows, schema)


def cascade_delete(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Remove requested institutions from the dimension and all four fact tables.

    Only the years in which those institutions report are rewritten; a year left without rows
    disappears. All tables change together. Returns rows before, removed and after per table.
    """
    removed = requests.select(F.col("unitid").cast("bigint").alias("unitid")).where(
        F.col("unitid").isNotNull()).distinct()
    staged_keys, staging = wh.stage(removed)
    out = []
    with wh.transaction():
        for spec in TABLES:
            before = wh.count(spec.name)
            current = wh.read(spec.name)
            kept = remove_keys(current, staged_keys, ["unitid"])
            if spec.partition_by:
                years = [r["year"] for r in current.join(staged_keys, "unitid", "left_semi").select("year").distinct().collect()]
                wh.replace_partitions(spec.name, kept.where(F.col("year").isin(years)), tuple(f"year={y}" for y in years))
            else:
                wh.write(spec.name, kept)
            after = wh.count(spec.name)
            out.append((spec.name, before, before - after, after))
    wh.remove_staging(staging)
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ])
    return wh.spark.createDataFrame(out, schema)


def dashboard_reports(institutions: DataFrame, info: DataFrame, financial: DataFrame, admissions: DataFrame,
                      completion: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard report over one set of stored tables."""
    tuition = reports.tuition_by_state_carnegie(financial, institutions)
    trend = reports.carnegie_trend(financial, institutions)
    sat = reports.sat_by_state(admissions, institutions)
    act = reports.act_by_state(admissions, institutions)
    return {
        "institutions_by_state_type": reports.institutions_by_state_type(info, institutions),
        "tuition_by_state_carnegie": tuition,
        "best_repayment": reports.best_repayment(financial, institutions),
        "worst_repayment": reports.worst_repayment(financial, institutions),
        "carnegie_trend": trend,
        "carnegie_trend_series": reports.carnegie_trend_series(trend),
        "completion_by_state": reports.completion_by_state(completion, institutions),
        "sat_by_state": sat,
        "sat_series": reports.sat_series(sat),
        "act_by_state": act,
        "act_series": reports.act_series(act),
        "report_years": reports.report_years(tuition),
    }


def dashboard_refresh(spark: SparkSession, snapshot: Warehouse, target: Warehouse) -> DataFrame:
    """Recompute every report from one staged snapshot of the stored tables and store each as a table.

    The five tables are staged first, so all reports read the same data even if a load
    writes the warehouse meanwhile. Each report table is replaced whole.
    """
    staged = {}
    staging = []
    for spec in TABLES:
        df, path = snapshot.stage(snapshot.read(spec.name))
        staged[spec.name] = df
        staging.append(path)
    out = dashboard_reports(staged[DIMENSION.name], *[staged[s.name] for s in FACTS])
    rows = []
    for name, df in out.items():
        target.write(f"report_{name}", df)
        rows.append((name, target.read(f"report_{name}").count()))
    for path in staging:
        snapshot.remove_staging(path)
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)

