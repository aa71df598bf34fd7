"""Binary token-id files: frequency-ranked ids in byte-aligned variable-length coding.

A file holds a run of documents in ascending doc_id order:

* header: magic ``TIDS0001``, then the number of documents, of ids and of distinct ids (uint64 each);
* distinct ids by falling frequency (uint32 each): an id is stored as its place in this list;
* doc_id (int64 each), then number of ids (int64 each) of every document;
* control bytes: two bits per id, four ids a byte, lowest bits first, giving the id's bytes less one;
* data bytes: the places, little-endian, with no padding.

Frequent ids take one data byte. Ranking per file needs no pass over the corpus before encoding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.files import new_task_file, one_per_task, read_file, write_file
from campuslake.llm.subword import worker_encoder
from campuslake.session import new_work_folder

MAGIC = b"TIDS0001"
#: A file is closed once it holds so many ids.
FILE_IDS = 4_000_000
#: Rows taken up at once, so that texts and their ids never pile up in a task.
ROWS = 1_000
# For every control byte, the bytes of its four ids.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_file(doc_ids: list[int], documents: list[np.ndarray]) -> list[bytes]:
    """The parts of one file; ``documents`` holds each document's ids."""
    ids = np.concatenate([np.empty(0, np.uint32), *documents]).astype(np.uint32)
    place, distinct = pd.factorize(ids)
    by_frequency = np.argsort(-np.bincount(place, minlength=len(distinct)), kind="stable")
    rank = np.empty(len(distinct), np.uint32)
    rank[by_frequency] = np.arange(len(distinct), dtype=np.uint32)
    places = rank[place]
    extra = (places > 0xFF).astype(np.uint8) + (places > 0xFFFF) + (places > 0xFFFFFF)
    padded = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = (padded << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    octets = places.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = octets[np.arange(4) <= extra[:, None]]
    header = np.array([len(documents), len(ids), len(distinct)], "<u8")
    lengths = np.array([len(d) for d in documents], "<i8")
    return [
        MAGIC,
        header.tobytes(),
        distinct[by_frequency].astype("<u4").tobytes(),
        np.array(doc_ids, "<i8").tobytes(),
        lengths.tobytes(),
        control.tobytes(),
        data.tobytes(),
    ]


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, ids per document, all ids in a row)."""
    if content[:8] != MAGIC:
        raise ValueError("not a token-id file")
    documents, total, distinct = (int(n) for n in np.frombuffer(content, "<u8", 3, 8))
    at = 32

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(content, kind, count, at)
        at += values.nbytes
        return values

    table, doc_ids, lengths = take("<u4", distinct), take("<i8", documents), take("<i8", documents)
    control = take("u1", (total + 3) // 4)
    data = np.frombuffer(content, "u1", -1, at)
    size = SIZES[control].ravel()[:total]
    first = np.cumsum(size) - size
    places = np.zeros(total, np.uint32)
    for k in range(4):
        longer = np.flatnonzero(size > k) if k else slice(None)
        places[longer] |= data[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return doc_ids, lengths, table[places]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every text, with ``end_id`` after it, to files under ``folder`` in ascending doc_id order.

    Returns the manifest, stored beside the files: path, ``start`` (ids in all earlier files), documents
    and ids of each file. A null text is empty; rows without a doc_id are not written. Rows that repeat a
    doc_id are all written. Files of lost or repeated tasks are in no manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        part, start, held, doc_ids, documents = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            path = new_task_file(folder, "tids")
            write_file(path, encode_file(doc_ids, documents))
            row = {"part": [part], "path": [path], "start": [start], "documents": [len(documents)], "ids": [held]}
            return pa.RecordBatch.from_pydict(row)

        end = np.array([end_id], np.uint32)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                documents.append(np.concatenate([ids, end]))
                held += len(ids) + 1
                if held >= file_ids:
                    yield close()
                    start, held, doc_ids, documents = start + held, 0, [], []
        if documents:
            yield close()

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, path string, start long, documents long, ids long").write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    parts = written.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("earlier"))
    manifest = written.join(parts, "part").select("path", (F.col("start") + F.col("earlier")).alias("start"), "documents", "ids")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, ``start`` in the whole sequence, n_tokens, ids_crc32 and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                doc_ids, lengths, ids = decode_file(read_file(path))
                ends = np.cumsum(lengths)
                parts = [ids[e - n : e].astype("<u4") for e, n in zip(ends, lengths, strict=True)]
                found = {
                    "doc_id": pa.array(doc_ids),
                    "start": pa.array(start + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(part.tobytes()) for part in parts], pa.int64()),
                }
                if with_ids:
                    found["ids"] = pa.array([part.astype(np.int64) for part in parts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(found)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return one_per_task(manifest.select("path", "start")).mapInArrow(read, schema)


def token_file_folder(spark: SparkSession) -> str:
    return new_work_folder(spark, "token-files")
