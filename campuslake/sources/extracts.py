"""Extract rows as read from the annual CSV files, stamped with load order and file year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.names import directory_year, scorecard_year
from campuslake.operators.dedupe import drop_repeated

YEAR_OF_FAMILY = {"directory": directory_year, "scorecard": scorecard_year}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def manifest_order(manifest: DataFrame) -> DataFrame:
    """File name and arrival time of each received file (one row per file)."""
    return manifest.select(F.col("file_name").alias("source_file"), F.col("arrived_at"))


def extract_rows(extract: DataFrame, manifest: DataFrame, family: str) -> DataFrame:
    """Extract rows once each, with ``arrived_at`` of their file, the file ``year`` and ``raw_unitid``.

    Rows delivered twice (same file and row number) are identical copies and count once.
    The manifest has one row per file, so Spark broadcasts it by size.
    """
    return stamped_rows(drop_repeated(extract), manifest, family)


def stamped_rows(extract: DataFrame, manifest: DataFrame, family: str) -> DataFrame:
    """As :func:`extract_rows`, with every copy of repeated rows, so that no wide row is moved to find them."""
    return (
        extract.join(manifest_order(manifest), "source_file", "left")
        .withColumn("year", YEAR_OF_FAMILY[family]("source_file"))
        .withColumn("raw_unitid", F.col("unitid"))
    )
