"""Quality classifier: boosted trees over statistics of the whole text.

Statistics come from byte counts, word hashes and line hashes, so they do not depend on language
lists. A null text counts as empty and is scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from campuslake.llm.trees import Forest, fit_forest, predict
from campuslake.llm.words import LINE_ENDS, chain, distinct_in_text, hash_words, text_slices

#: Labelled rows the trees are fitted on at most; scoring always covers every document.
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7

# Byte classes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 sentence marks,
# 6 other punctuation, 7 part of a character outside ASCII.
BYTE_CLASS = np.zeros(256, np.int64)
BYTE_CLASS[33:127] = 6
BYTE_CLASS[97:123] = 1
BYTE_CLASS[65:91] = 2
BYTE_CLASS[48:58] = 3
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 4
BYTE_CLASS[[33, 39, 44, 46, 63]] = 5
BYTE_CLASS[128:] = 7
CLASSES = 8
STATISTICS = 14 + CLASSES


def _repeat_share(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Share of a text's items that repeat an earlier one."""
    every = np.bincount(text, minlength=texts)
    distinct = np.bincount(distinct_in_text(text, hashes)[0], minlength=texts)
    return 1 - distinct / np.maximum(every, 1)


def text_statistics(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of statistics per text."""
    rows = []
    for _, data, offsets in text_slices(column):
        n, size = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(n), size)
        kinds = np.bincount(owner * CLASSES + BYTE_CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES)
        words = hash_words(data, offsets)
        lines = hash_words(data, offsets, LINE_ENDS)
        count = np.maximum(words.per_text, 1)

        def share(flags: np.ndarray, words=words, n=n, count=count) -> np.ndarray:
            return np.bincount(words.text, flags, n) / count

        length = words.end - words.start
        last, first = BYTE_CLASS[data[words.end - 1]], BYTE_CLASS[data[words.start]]
        pairs = chain(words.hashes, 2)
        whole = words.text[: len(pairs)] == words.text[1 : 1 + len(pairs)]
        same = np.zeros(len(words.text), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
        mean_length = share(length)
        rows.append(
            np.column_stack(
                [
                    np.log1p(size),
                    np.log1p(words.per_text),
                    kinds / np.maximum(size, 1)[:, None],
                    mean_length,
                    np.sqrt(np.maximum(share(length.astype(float) ** 2) - mean_length**2, 0)),
                    share(last == 5),
                    share(last == 6),
                    share(first == 2),
                    share((first == 6) & (length == 1)),
                    share(same),
                    _repeat_share(words.text, words.hashes, n),
                    _repeat_share(words.text[: len(pairs)][whole], pairs[whole], n),
                    np.log1p(lines.per_text),
                    _repeat_share(lines.text, lines.hashes, n),
                    words.per_text / np.maximum(lines.per_text, 1),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.empty((0, STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit on labelled documents (``labels``: doc_id, quality), at most ``max_rows`` of them, chosen by hash.

    Labels that are null or belong to no document are left out; without labels every score is one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = text_statistics(batch.column("text"))
                yield pa.record_batch({"label": batch.column("label"), "x": pa.array(list(x), pa.list_(pa.float64()))})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("label").cast("double"))
        .mapInArrow(statistics, "label double, x array<double>")
        .toArrow()
    )
    x = np.array(rows.column("x").to_pylist(), dtype=float).reshape(-1, STATISTICS)
    y = rows.column("label").to_numpy()
    order = np.lexsort((*x.T, y))  # the fit must not depend on the order in which tasks end
    return fit_forest(x[order], y[order])


def score_quality(docs: DataFrame, forest: Forest, keep_score: float = KEEP_SCORE) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``keep_score`` on); earlier columns of these names go."""
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = predict(forest, text_statistics(batch.column("text")))
                flag = pa.array((value >= keep_score).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value), flag], [*batch.schema.names, "score", "predicted"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return docs.mapInArrow(score, schema)
