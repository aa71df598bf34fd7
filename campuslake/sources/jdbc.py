"""Relational databases as a parallel sink and source.

Writes go out from every partition in batches of 500 rows; keys are resolved by the
warehouse upserts beforehand, so each table is written whole. Reads split a table into
``unitid`` ranges, one query per range, optionally bound to one year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.schema import TABLES
from campuslake.store import Warehouse

# Rows per JDBC batch insert.
BATCH_ROWS = 500


def export_tables(wh: Warehouse, url: str, properties: dict[str, str] | None = None,
                  batch_rows: int = BATCH_ROWS) -> dict[str, int]:
    """Write the dimension and the four fact tables to ``url``, replacing the tables there.

    Returns rows written per table.
    """
    written = {}
    for spec in TABLES:
        df = wh.read(spec.name)
        (df.write.mode("overwrite").option("batchsize", batch_rows)
         .jdbc(url, spec.name, properties=properties or {}))
        written[spec.name] = df.count()
    return written


def import_table(spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int,
                 year: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``unitid`` between ``lower`` and ``upper``."""
    source = table if year is None else f"(SELECT * FROM {table} WHERE year = {int(year)}) AS t"
    return spark.read.jdbc(url, source, column="unitid", lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
