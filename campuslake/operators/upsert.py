"""Key-based upserts and deletes expressed as joins.

An incoming row replaces the stored row of its key (nulls included); stored rows whose key
is not incoming stay as they are. Columns that the incoming rows lack keep their stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_columns(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """``incoming`` with the columns it lacks taken from the stored row of its key, or null for a new key."""
    absent = [c for c in current.columns if c not in incoming.columns]
    if absent:
        incoming = incoming.join(current.select(*key, *absent), key, "left")
    return incoming.select(*current.columns)


def upsert(current: DataFrame, incoming: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """``current`` with every key of ``incoming`` replaced by the incoming row."""
    key = list(key)
    kept = current.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(fill_columns(current, incoming, key))


def upsert_partitions(current: DataFrame, incoming: DataFrame, key: list[str] | tuple[str, ...],
                      partition_col: str) -> DataFrame:
    """The new content of only those partitions that ``incoming`` touches.

    The semi-join on the touched partition values lets Spark prune the stored table to
    those partitions; the result is meant for a dynamic partition overwrite.
    """
    key = list(key)
    touched = incoming.select(partition_col).distinct()
    kept = current.join(touched, partition_col, "left_semi").join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(fill_columns(current, incoming, key))


def remove_keys(current: DataFrame, keys: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """``current`` without the rows whose key appears in ``keys``."""
    return current.join(keys.select(*key).distinct(), list(key), "left_anti")


def flag_known(df: DataFrame, df_key: str, known: DataFrame, known_key: str, flag: str = "known") -> DataFrame:
    """Add a boolean ``flag``: whether ``df_key`` appears in ``known``. Null keys are unknown."""
    keys = known.select(F.col(known_key).alias("_known_key")).distinct().withColumn("_hit", F.lit(True))
    return (
        df.join(keys, df[df_key] == keys["_known_key"], "left")
        .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_known_key", "_hit")
    )
