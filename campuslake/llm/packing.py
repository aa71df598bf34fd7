"""Packing documents into sequences: dominance reduction, then best fit.

Lengths are whole numbers up to the sequence size, so the whole instance is one count per length,
however many documents there are. The plan is made on these counts; documents then take their places
by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.subword import worker_encoder
from campuslake.session import new_work_folder

Group = tuple[tuple[int, ...], int]  # lengths in one sequence, number of sequences like it
ROWS = 1_000


def reduce_by_dominance(counts: np.ndarray) -> list[Group]:
    """Fix sequences that no other choice can beat, and take their pieces out of ``counts``.

    For a piece of length ``a`` with room ``r`` beside it, a set of pieces dominates every other set that
    holds ``a`` when: nothing fits in ``r``; one piece fills ``r`` exactly (it can stand in for whatever
    else would lie there); or no two remaining pieces fit in ``r`` together, and the longest that fits is taken.
    """
    size, fixed, changed = len(counts) - 1, [], True
    while changed:
        changed = False
        for a in range(size, 0, -1):
            while counts[a]:
                counts[a] -= 1
                room = size - a
                smallest = np.flatnonzero(counts[: room + 1])
                counts[a] += 1
                if not len(smallest):
                    partner, times = None, int(counts[a])
                else:
                    first, partner = int(smallest[0]), int(smallest[-1])
                    others = counts[first] - (first == a)
                    second = first if others > 1 else int(smallest[1]) if len(smallest) > 1 else size + 1
                    if partner != room and first + second <= room:
                        break  # several pieces may fit: not decided here
                    # Up to half of what is there, the two smallest stay as they are or grow.
                    times = int(counts[a] // 2 if partner == a else min(counts[a], counts[partner]))
                pieces = (a,) if partner is None else (a, partner)
                for piece in pieces:
                    counts[piece] -= times
                fixed.append((pieces, times))
                changed = True
    return fixed


def best_fit(counts: np.ndarray) -> list[Group]:
    """Best fit, longest pieces first: every piece goes to the fullest sequence that has room for it."""
    size = len(counts) - 1
    by_room: dict[int, list[Group]] = {size: []}
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, groups in by_room.items() if r >= length and groups), default=size)
            pieces, times = by_room[room].pop() if by_room.get(room) else ((), left)
            each = min(room // length, left)
            filled = min(times, left // each)
            if filled < times and pieces:
                by_room[room].append((pieces, times - filled))
            by_room.setdefault(room - each * length, []).append((pieces + (length,) * each, filled))
            left -= filled * each
    return [group for groups in by_room.values() for group in groups]


class Plan(NamedTuple):
    """Runs of ranks within a length: where the ranks from ``first`` on go."""

    key: np.ndarray  # length * 2^44 + first rank, ascending
    sequence: np.ndarray  # of the run's first piece
    offset: np.ndarray
    stride: np.ndarray  # pieces of this length side by side in each sequence


def make_plan(counts: np.ndarray) -> tuple[Plan, int]:
    """Places for ``counts[length]`` pieces of every length, and the number of sequences."""
    counts = counts.copy()
    used, sequence, runs = np.zeros(len(counts), np.int64), 0, []
    for pieces, times in reduce_by_dominance(counts) + best_fit(counts):
        offset = 0
        for length in dict.fromkeys(pieces):
            stride = pieces.count(length)
            runs.append(((length << 44) + int(used[length]), sequence, offset, stride))
            used[length] += times * stride
            offset += stride * length
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return Plan(*table.T), sequence


def place(plan: Plan, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of pieces given by length and rank among pieces of that length."""
    key = (length << 44) + rank
    run = np.searchsorted(plan.key, key, side="right") - 1
    step = key - plan.key[run]
    return plan.sequence[run] + step // plan.stride[run], plan.offset[run] + step % plan.stride[run] * length


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int) -> DataFrame:
    """Pieces of at most ``size`` ids; ``part`` and ``nth`` number the pieces of one length within a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = worker_encoder(tokenizer_json), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.concatenate([ids, end]).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    own = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, int(seen[len(own)])))
                    seen[len(own)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Place every document (its ids, then ``end_id``) in sequences of at most ``size`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents longer
    than ``size`` are cut. A null or empty text is the end id alone; repeated rows are packed each.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "packing")
    cut_documents(docs, tokenizer_json, end_id, size).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    counts = np.zeros(size + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row.length] = row.n
    plan, _ = make_plan(counts)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = place(plan, batch.column("length").to_numpy(), batch.column("rank").to_numpy())
                columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(first, ["length", "part"]).select(*kept, (F.col("first") + F.col("nth")).alias("rank"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(put, schema)
