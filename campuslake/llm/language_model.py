"""Language-model scoring with a weighted backoff automaton.

The model is a smoothed bigram model kept as an automaton: every word is a state, a word pair seen in
training is an arc, and each state has a failure arc to the root, which knows every word. A text is
scored in one walk from left to right that carries the state.

The automaton of a whole corpus fits no single task. Texts are scored in blocks, and each block is sent
just the corpus counts of its own words and pairs, in the ascending order of their keys. The keys themselves
travel once: the block finds the same keys in the same order when it reads its texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.settings import ROWS_PER_BATCH, settings
from campuslake.llm.words import chain, distinct_values, hash_words, text_slices
from campuslake.session import new_work_folder

#: Weight of the root's distribution in a state, in occurrences of the state's word.
PRIOR = 100.0
#: Count added to each word, and to one unknown word.
ADDED = 0.1
END = np.uint64(0x5DEECE66D1234567)
PAIR = np.uint64(1)  # lowest bit of a key: 0 for words, 1 for pairs
#: Text bytes that a task holds before their counts are passed on.
COUNTED_BYTES = 64 << 20
#: Text bytes that are scored together; a task needs some thirty times as much memory.
BLOCK_BYTES = 4 << 20
#: Text bytes for each range of keys; the counts of one range are summed in one task.
RANGE_BYTES = 8 << 20
ANSWERS = "bucket long, block long, counts binary, words long, tokens long"


class Tokens(NamedTuple):
    """All tokens of some texts in a row; each text ends with the end token."""

    word: np.ndarray  # key of the word
    pair: np.ndarray  # key of the pair that ends here; the first of a text has none
    text: np.ndarray
    size: np.ndarray  # tokens of each text


def tokens(column: pa.Array | pa.ChunkedArray) -> Tokens:
    """Words with A-Z lower-cased, then the end token; a null text is empty."""
    hashes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        own = np.full(len(words.hashes) + len(offsets) - 1, END)
        own[np.arange(len(words.hashes)) + words.text] = words.hashes
        hashes.append(own)
        sizes.append(words.per_text + 1)
    word, size = np.concatenate(hashes), np.concatenate(sizes)
    pair = np.concatenate([np.zeros(min(1, len(word)), np.uint64), chain(word, 2) | PAIR])
    return Tokens(word & ~PAIR, pair, np.repeat(np.arange(len(size)), size), size)


def _keys(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and pairs, and the text of each."""
    inner = np.ones(len(found.word), bool)
    inner[np.cumsum(found.size) - found.size] = False
    return np.concatenate([found.word, found.pair[inner]]), np.concatenate([found.text, found.text[inner]])


def _own_counts(texts: pa.Array | pa.ChunkedArray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of some texts, ascending, and how often each occurs in the texts to learn from."""
    keys, text = _keys(tokens(texts))
    distinct, _, place = distinct_values(keys)
    return distinct, np.bincount(place, learned[text], len(distinct)).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Values by byte place: all lowest bytes, then the next, so that high bytes of small values compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(content: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(content, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _count(texts: DataFrame, buckets: int) -> DataFrame:
    """Every block's distinct keys and their counts, one row for each of ``buckets`` equal ranges of keys."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for block, parts in held.items():
                own = pa.Table.from_batches(parts)
                keys, n = _own_counts(own["text"], own["learned"].to_numpy().astype(float))
                cuts = np.searchsorted(keys, edges)
                rows = [
                    {"bucket": i, "block": block, "keys": pack(np.diff(k, prepend=np.uint64(0))), "counts": pack(c.astype(np.uint32))}
                    for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts), strict=True))
                    if len(k)
                ]
                yield pa.RecordBatch.from_pylist(rows)

        for batch in batches:
            for block in pc.unique(batch.column("block")).to_pylist():
                held.setdefault(block, []).append(batch.filter(pc.equal(batch.column("block"), block)))
            size += batch.nbytes
            if size > COUNTED_BYTES:
                yield from counted()
                held.clear()
                size = 0
        yield from counted()

    return texts.select("text", "learned", "block").mapInArrow(count, "bucket long, block long, keys binary, counts binary")


def _answers(bucket: int, rows: list[dict]) -> Iterator[dict]:
    """Corpus counts of one range of keys: a row for each block that asked, and one with sums over words."""
    keys = [np.cumsum(unpack(row["keys"], np.uint64)) for row in rows]
    distinct, _, place = distinct_values(np.concatenate(keys))
    total = np.bincount(place, np.concatenate([unpack(row["counts"], np.uint32) for row in rows]), len(distinct)).astype(np.int64)
    word = (distinct & PAIR) == 0
    yield {"bucket": bucket, "words": int((total[word] > 0).sum()), "tokens": int(total[word].sum())}
    asked: dict[int, list[np.ndarray]] = {}
    for row, own in zip(rows, np.split(place, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
        asked.setdefault(row["block"], []).append(own)
    for block, parts in asked.items():
        own = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
        yield {"bucket": bucket, "block": block, "counts": pack(total[own])}


def _total(counts: DataFrame) -> DataFrame:
    """The answers of all ranges of keys."""
    fields = {"bucket": pa.int64(), "block": pa.int64(), "counts": pa.binary(), "words": pa.int64(), "tokens": pa.int64()}
    arrow_schema = pa.schema(list(fields.items()))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, own in groupby(rows, key=lambda row: row["bucket"]):
            yield pa.RecordBatch.from_pylist(list(_answers(bucket, list(own))), arrow_schema)

    return counts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(total, ANSWERS)


class Automaton(NamedTuple):
    """Log10 weights by key; ``arc`` is NaN for pairs that have no arc."""

    root: np.ndarray  # of each word
    failure: np.ndarray  # from each word's state to the root
    arc: np.ndarray  # of each pair


def build_automaton(count: np.ndarray, first: np.ndarray, second: np.ndarray, total: int, distinct: int) -> Automaton:
    """Weights from corpus counts of words and pairs; ``first`` and ``second`` are the words of each pair."""
    root = (count + ADDED) / (total + ADDED * (distinct + 1))
    arc = (count + PRIOR * root[second]) / (count[first] + PRIOR)
    return Automaton(np.log10(root), np.log10(PRIOR / (count + PRIOR)), np.where(count > 0, np.log10(arc), np.nan))


def walk(automaton: Automaton, words: np.ndarray, pairs: np.ndarray) -> float:
    """Log10 probability of a text, from left to right; ``pairs[i]`` ends at ``words[i]``."""
    root, failure, arc = automaton.root[words].tolist(), automaton.failure[words].tolist(), automaton.arc[pairs].tolist()
    score, state = root[0], 0
    for here in range(1, len(root)):
        weight = arc[here]
        if weight == weight:
            score += weight
        else:  # no arc: fall back to the root, which has one for every word
            score += failure[state] + root[here]
        state = here
    return score


def _score_block(texts: pa.Table, counts: pa.Table, total: int, distinct: int) -> pa.Table:
    found = tokens(texts["text"])
    starts = np.cumsum(found.size) - found.size
    where = np.delete(np.arange(len(found.word)), starts)
    keys, _, place = distinct_values(_keys(found)[0])
    word, pair = place[: len(found.word)], np.zeros(len(found.word), np.int64)
    pair[where] = place[len(found.word) :]
    n = np.concatenate([unpack(part, np.int64) for part in counts.sort_by("bucket")["counts"].to_pylist()])
    if len(n) != len(keys):
        raise ValueError("the block column gave other blocks when the texts were read again")
    first, second = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    first[pair[where]], second[pair[where]] = word[where - 1], word[where]
    automaton = build_automaton(n, first, second, total, distinct)
    scores = [walk(automaton, word[s : s + k], pair[s : s + k]) for s, k in zip(starts, found.size, strict=True)]
    base = np.bincount(found.text, automaton.root[word], len(found.size))
    known = np.bincount(found.text, n[word] > 0, len(found.size)).astype(np.int64)
    columns = [texts["doc_id"], pa.array(found.size), pa.array(known), pa.array(np.full(len(base), total)), pa.array(base), pa.array(scores, pa.float64())]
    return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def text_volume(docs: DataFrame) -> tuple[int, int]:
    """Text bytes in all, and in the largest file split."""
    size = F.octet_length("text").cast("long").alias("size")
    splits = docs.select(F.input_file_name().alias("path"), F.input_file_block_start().alias("start"), size).groupBy("path", "start")
    row = splits.agg(F.sum("size").alias("size")).agg(F.sum("size").alias("total"), F.max("size").alias("largest")).first()
    return row.total or 0, row.largest or 0


def file_blocks(per_split: int) -> Column:
    """A block column for rows read from files: ``per_split`` blocks for every file split."""
    return F.xxhash64(F.input_file_name(), F.input_file_block_start(), F.pmod(F.hash("doc_id"), F.lit(per_split)))


def score_texts(docs: DataFrame, learned: Column, block: Column | None = None) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) under a model of the rows where ``learned`` holds.

    Texts of one ``block`` are scored in one task, so a block should hold some megabytes of text; the column
    must depend on the row alone. By default every file split is cut into blocks of that size. Returns doc_id,
    n_tokens, n_known, train_tokens, base_score (words alone) and score. Null and empty texts are the end token.
    Where ``learned`` is null a row is only scored.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "language-model")
    size, largest = text_volume(docs)
    if block is None:
        block = file_blocks(-(-largest // BLOCK_BYTES) or 1)
    texts = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).cast("int").alias("learned"), block.alias("block"))
    # Ranges grow in number, not in size, so one fits a task however large the corpus or its file splits are.
    buckets = max(spark.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    with settings(spark, {ROWS_PER_BATCH: "64"}):
        _total(_count(texts, buckets)).write.parquet(f"{folder}/answers")
    answers = spark.read.schema(ANSWERS).parquet(f"{folder}/answers")
    sums = answers.where("block is null").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    total, distinct = sums.tokens or 0, sums.words or 0

    def score(own: pa.Table, sent: pa.Table) -> pa.Table:
        return _score_block(own, sent, total, distinct)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    sent = answers.where("block is not null").select("block", "bucket", "counts").groupBy("block")
    return texts.groupBy("block").cogroup(sent).applyInArrow(score, schema)
