"""Warehouse tables kept as Parquet folders, facts partitioned by year.

Parquet has no MERGE, so a write puts new data into a version folder of its own and then one
small commit record, put in place by a rename, names the folders that make up every table. Readers
see all of a transaction or nothing; a stop at any moment leaves the tables as they were, and the
unfinished folder is in no record. Replaced folders stay for readers that still use them, until
:meth:`Warehouse.expire` gives up old commits. An upsert rewrites only the partitions it touches.
Writes assume a single writer; a second one fails to commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.schema import REJECTS, TABLES, TABLES_BY_NAME, TableSpec
from campuslake.session import new_work_folder, settings

# The JVM never compiles methods of more bytes. Spark generates larger ones for wide rows unless told not to.
COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class Warehouse:
    """The dimension, the four fact tables, the rejects table and any report tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, scratch: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scratch = (scratch or new_work_folder(spark, "staging")).rstrip("/")
        self.specs: dict[str, TableSpec] = {**TABLES_BY_NAME, REJECTS.name: REJECTS}
        self._pending: dict[str, list[str]] | None = None
        self._fixed: int | None = None
        self._made: set[str] = set()  # folders and commit records that this object wrote

    # -- paths and files -------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[int]:
        """Numbers of the commits that can be read, ascending."""
        folder, fs = self._fs_path(f"{self.root}/commits")
        if not fs.exists(folder):
            return []
        return sorted(int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit())

    def last_commit(self) -> int:
        """Number of the latest commit; 0 before the first."""
        return max(self.commits(), default=0)

    def as_of(self, commit: int) -> Warehouse:
        """The warehouse as commit number ``commit`` left it, for reading."""
        earlier = Warehouse(self.spark, self.root, self.scratch)
        earlier.specs, earlier._fixed = dict(self.specs), commit
        return earlier

    def _folders(self) -> dict[str, list[str]]:
        """Folders of each table, relative to the table's own: within a transaction, as it leaves them."""
        if self._pending is not None:
            return self._pending
        last = self.last_commit() if self._fixed is None else self._fixed
        if not last:
            return {}
        record, fs = self._fs_path(f"{self.root}/commits/{last:012d}")
        source = fs.open(record)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Writes within take effect together at the end, or not at all; an inner transaction joins the outer."""
        if self._pending is not None:
            yield
            return
        if self._fixed is not None:
            raise RuntimeError("an earlier state of the warehouse is read only")
        after = self.last_commit() + 1
        self._pending = dict(self._folders())
        try:
            yield
            unnamed, fs = self._fs_path(f"{self.root}/commits/new-{uuid.uuid4().hex}")
            out = fs.create(unnamed, False)
            out.write(bytearray(json.dumps(self._pending).encode()))
            out.close()
            record, _ = self._fs_path(f"{self.root}/commits/{after:012d}")
            if fs.exists(record) or not fs.rename(unnamed, record):
                raise RuntimeError("another writer has changed the warehouse meanwhile")
            self._made.add(f"commits/{after:012d}")
        finally:
            self._pending = None

    def exists(self, name: str) -> bool:
        return name in self._folders()

    def remove_staging(self, path: str) -> None:
        """Remove a staging folder that this object wrote in this run."""
        if not path.startswith(self.scratch + "/"):
            raise ValueError("only staging folders of this warehouse are removed")
        p, fs = self._fs_path(path)
        fs.delete(p, True)

    def expire(self, kept: list[int]) -> None:
        """Give up all commits but ``kept`` and the latest, and remove the data that only they need.

        Commit records go first, so a stop midway leaves no commit without its data, and a repeated call
        removes the rest. Only what this object wrote is removed; what earlier runs left stays readable.
        """
        if self._pending is not None:
            raise RuntimeError("commits expire between transactions only")
        for commit in self.commits()[:-1]:
            if commit not in kept:
                self._remove_made(f"commits/{commit:012d}")
        needed = {f"data/{name}/{folder}" for commit in self.commits()
                  for name, folders in self.as_of(commit)._folders().items() for folder in folders}
        for folder in sorted(made for made in self._made if made.startswith("data/")):
            if folder not in needed and not any(other.startswith(f"{folder}/") for other in needed):
                self._remove_made(folder)

    def _remove_made(self, relative: str) -> None:
        if relative in self._made:
            p, fs = self._fs_path(f"{self.root}/{relative}")
            fs.delete(p, True)
            self._made.discard(relative)

    # -- reading -------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self._read_folders(name, self._folders()[name])

    def read_apart(self, name: str, other: Warehouse) -> tuple[DataFrame, DataFrame]:
        """The rows of ``name`` here and in another state of the warehouse, without the partitions that both share."""
        own, theirs = self._folders()[name], other._folders()[name]
        return (self._read_folders(name, [f for f in own if f not in theirs]),
                self._read_folders(name, [f for f in theirs if f not in own]))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        spec, base = self.specs.get(name), self.path(name)
        if spec is None:
            return self.spark.read.parquet(*[f"{base}/{folder}" for folder in folders])
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        # partition columns come back last; restore the declared order
        stored = self.spark.read.schema(spec.schema).option("basePath", base)
        return stored.parquet(*[f"{base}/{folder}" for folder in folders]).select(*spec.columns)

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -- writing -------------------------------------------------------------------------
    def stage(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` to a fresh staging folder and read it back (a lineage cut)."""
        path = f"{self.scratch}/{uuid.uuid4().hex}"
        with settings(self.spark, COMPILED_METHODS):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def _ordered(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.specs.get(name)
        if spec is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dtype).alias(f.name) for f in spec.fields])

    def _write_version(self, name: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new version folder; the folders that hold its partitions."""
        spec, version = self.specs.get(name), f"version={uuid.uuid4().hex}"
        parts = spec.partition_cols if spec is not None else []
        with settings(self.spark, COMPILED_METHODS):
            self._ordered(name, df).write.partitionBy(*parts).parquet(f"{self.path(name)}/{version}")
        folders = [version]
        for _ in parts:
            below = []
            for folder in folders:
                p, fs = self._fs_path(f"{self.path(name)}/{folder}")
                below += [f"{folder}/{f.getPath().getName()}" for f in fs.listStatus(p) if f.isDirectory()]
            folders = below
        self._made.update(f"data/{name}/{folder}" for folder in (version, *folders))
        return folders

    def create_empty(self, name: str, spec: TableSpec | None = None) -> None:
        self.specs[name] = spec or self.specs[name]
        with self.transaction():
            self._pending[name] = []

    def write(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (which may read the table itself)."""
        with self.transaction():
            self._pending[name] = self._write_version(name, df)

    def replace_partitions(self, name: str, df: DataFrame, emptied: tuple[str, ...] = ()) -> None:
        """Replace only the partitions present in ``df`` and drop ``emptied`` (such as ``year=2019``)."""
        with self.transaction():
            new = self._write_version(name, df)
            # Folder names are escaped like those in URLs, as a file name may hold slashes.
            replaced = {unquote(folder.partition("/")[2]) for folder in new}.union(emptied)
            kept = [folder for folder in self._pending.get(name, []) if unquote(folder.partition("/")[2]) not in replaced]
            self._pending[name] = kept + new

    def upsert_rows(self, name: str, df: DataFrame, row_key: list[str]) -> None:
        """Add ``df`` to a partitioned table, replacing stored rows with the same ``row_key``.

        Only the partitions ``df`` touches are rewritten, so repeating a write (a replayed
        micro-batch, a reloaded file) leaves the table as after the first write.
        """
        spec = self.specs[name]
        if not self.exists(name):
            self.create_empty(name, spec)
        parts = spec.partition_cols
        incoming = self._ordered(name, df)
        current = self.read(name).join(incoming.select(*parts).distinct(), parts, "left_semi")
        kept = current.join(incoming.select(*row_key).distinct(), row_key, "left_anti")
        self.replace_partitions(name, kept.unionByName(incoming))

    def restore(self, earlier: Warehouse, names: list[str]) -> None:
        """Put tables back to an earlier state without copying data; those that it lacks are dropped."""
        with self.transaction():
            for name in names:
                self._pending.pop(name, None)
                if earlier.exists(name):
                    self._pending[name] = earlier._folders()[name]

    def reset(self) -> None:
        """Drop the five warehouse tables and create them empty with their declared types."""
        with self.transaction():
            for spec in TABLES:
                self.create_empty(spec.name, spec)
