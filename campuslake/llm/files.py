"""Files in shared storage, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def split_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(location)


def new_task_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses, so a repeated task never overwrites a file in use."""
    return f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.{suffix}"


def write_file(location: str, parts: list[bytes]) -> None:
    files, path = split_location(location)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    with files.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def read_file(location: str) -> bytes:
    files, path = split_location(location)
    with files.open_input_file(path) as source:
        return source.read()


def one_per_task(rows: DataFrame) -> DataFrame:
    """Deal out rows that each name a file or a part of one.

    The number of tasks is stated, as adaptive execution would put all these small rows into one.
    """
    return rows.repartition(max(1, rows.count()))
