"""Repeated deliveries and last-wins resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Load order of an extract row: the file's arrival, then its name, then the row's place in the file.
LOAD_ORDER = ("arrived_at", "source_file", "row_no")


def drop_repeated(df: DataFrame, keys: tuple[str, ...] = ("source_file", "row_no")) -> DataFrame:
    """Keep one copy of rows delivered more than once (same file and row number).

    Rows are numbered within their key rather than grouped, as grouping would carry every column of a wide
    extract through an aggregate of its own.
    """
    copies = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")


def last_wins(df: DataFrame, key: list[str] | tuple[str, ...], value_cols: list[str],
              order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order``.

    Written as ``max(struct(order..., values...))`` grouped by key, so every map task
    reduces its rows to one per key before the shuffle. A key holding a large share of
    all rows (one parent institution reporting for many campuses) then moves one row per
    task instead of all its rows, and no task gathers a whole group.
    """
    key = list(key)
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in value_cols],
    )
    return df.groupBy(*key).agg(F.max(packed).alias("_last")).select(
        *key, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    )


def last_wins_with_source(df: DataFrame, key: list[str] | tuple[str, ...], value_cols: list[str],
                          order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """As :func:`last_wins`, also keeping the winning row's order columns."""
    key = list(key)
    extra = [c for c in order if c not in value_cols and c not in key]
    return last_wins(df.select(*key, *value_cols, *extra, *[F.col(c).alias(f"_src_{c}") for c in order]),
                     key, [*value_cols, *[f"_src_{c}" for c in order]], tuple(f"_src_{c}" for c in order))
