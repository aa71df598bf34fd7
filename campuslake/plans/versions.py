"""Versions of the warehouse that per-file loads leave: which stay readable, and how far they differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.compare import changed_keys
from campuslake.plans.incremental import LOAD_LOG
from campuslake.schema import TABLES
from campuslake.store import Warehouse


def latest_versions(wh: Warehouse, count: int) -> dict[int, tuple[int, str | None]]:
    """Commit and last loaded file of the ``count`` latest versions; version n has n files in its load log."""
    found: dict[int, tuple[int, str | None]] = {}
    wh.specs[LOAD_LOG.name] = LOAD_LOG
    for commit in reversed(wh.commits()):
        state, version, file_name = wh.as_of(commit), 0, None
        if state.exists(LOAD_LOG.name):
            version, file_name = state.read(LOAD_LOG.name).agg(F.count(F.lit(1)), F.max_by("file_name", "loaded_at")).first()
        found.setdefault(version, (commit, file_name))
        if len(found) == count:
            break
    return found


def expire_versions(wh: Warehouse, keep: int = 3) -> DataFrame:
    """Keep the ``keep`` latest versions and remove what only older ones need; a row per kept version and table.

    ``differing_rows`` counts the keys whose rows are not the same in the latest version. Partitions that two
    versions share are not read for it.
    """
    versions = latest_versions(wh, keep)
    wh.expire([commit for commit, _ in versions.values()])
    counts = []
    for version, (commit, file_name) in versions.items():
        state = wh.as_of(commit)
        for spec in TABLES:
            named = [F.lit(version).cast("long").alias("version"), F.lit(file_name).cast("string").alias("file_name"), F.lit(spec.name).alias("table_name")]
            differing = changed_keys(*state.read_apart(spec.name, wh), spec.key)
            counts.append(state.read(spec.name).agg(F.count(F.lit(1)).alias("rows")).select(*named, "rows", F.lit(0).cast("long").alias("differing_rows")))
            counts.append(differing.agg(F.count(F.lit(1)).alias("differing_rows")).select(*named, F.lit(0).cast("long").alias("rows"), "differing_rows"))
    both = reduce(DataFrame.unionByName, counts)
    return both.groupBy("version", "file_name", "table_name").agg(F.sum("rows").alias("rows"), F.sum("differing_rows").alias("differing_rows"))
