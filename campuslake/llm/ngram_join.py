"""Exact Jaccard join of documents on word shingles, as a blocked sparse matrix product.

Think of the 0/1 matrix of documents by shingles: the product with its transpose holds the overlap of
every two documents. Only few of its cells can reach the threshold, and a similar pair must share one of
each side's rarest shingles, as many as the size-derived bound leaves free to differ. Cells are
therefore named by these shingles, thinned by the documents' sizes, and computed in blocks.

Large groups of near copies are not compared all with all. Each shingle's documents are first compared
with the smallest of them; what this links is one component. Only documents that share a shingle and lie
in different components are compared further, so every link between components is found. Those of a frequent
shingle are dealt out in blocks, and parities of their sets rule out nearly all pairs before a row is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.graph import connected_components
from campuslake.llm.settings import ROWS_PER_BATCH, settings
from campuslake.llm.vectors import decoded, encoded
from campuslake.llm.words import distinct_in_text, hash_words, mix, shingles, text_slices
from campuslake.session import new_work_folder

#: Shingle counts are kept in this many cells, enough to tell passages that many documents share.
COUNT_BITS = 22
PART_BITS = 16
#: Cells of the product computed at once.
BLOCK_CELLS = "256"
ID_SLOTS = 1 << 20
#: Cells that tell, per set, whether an odd number of its shingles falls into them.
PARITY_BITS = 512
#: Documents of one shingle in a block, and pairs looked at together.
BLOCK_DOCS, PAIRS_AT_ONCE = 512, 1 << 20
RARE = "shingle long, doc_id long, n_shingles long, rank long"


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, text, hash): the distinct shingles of each text, by text and hash."""
    for first, data, offsets in text_slices(column):
        yield first, len(offsets) - 1, *distinct_in_text(*shingles(hash_words(data, offsets), words))


def _signatures(n: int, text: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Per text its set's size and two independent sums over the set: equal for equal sets."""
    ends = np.searchsorted(text, np.arange(n + 1))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)]) for v in (found, mix(found))]
    return np.stack([np.diff(ends), *((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)])


def _parities(n: int, text: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Per text one bit per cell. Two sets differ in at least as many shingles as their bits do."""
    cells = np.bincount(text * PARITY_BITS + (mix(found) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=n * PARITY_BITS)
    return np.packbits((cells % 2).astype(bool).reshape(n, PARITY_BITS), axis=1)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """A row per document with its set's signature and parities, and rows with each task's shingle counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for first, n, text, found in _sets(batch.column("text"), words):
                counts += np.bincount((found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
                columns = [batch.column("doc_id").slice(first, n), *map(pa.array, _signatures(n, text, found)), encoded(_parities(n, text, found))]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        for part, own in enumerate(counts.astype(np.uint32).reshape(-1, 1 << PART_BITS)):
            empty = [pa.nulls(1, pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*empty, pa.nulls(1, pa.binary()), pa.array([part], pa.int32()), pa.array([own.tobytes()])], names)

    names = ["doc_id", "n_shingles", "low", "high", "parity", "part", "counts"]
    schema = "doc_id long, n_shingles long, low long, high long, parity binary, part int, counts binary"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _add_counts(counts: DataFrame) -> np.ndarray:
    """The tasks' count tables added up; the result has ``2 ** COUNT_BITS`` cells whatever the input."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, own in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(own.as_buffer(), np.uint32).astype(np.uint64)
        for part, own in total.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [np.minimum(own, 2**32 - 1).astype(np.uint32).tobytes()]})

    schema = "part int, counts binary"
    sums = counts.select("part", "counts").mapInArrow(add, schema).repartition("part").mapInArrow(add, schema)
    table = np.zeros((1 << (COUNT_BITS - PART_BITS), 1 << PART_BITS), np.uint32)
    for row in sums.collect():
        table[row.part] = np.frombuffer(row.counts, np.uint32)
    return table.ravel()


def _rare_shingles(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """(shingle, doc_id, n_shingles, rank) for each document's rarest shingles, the rarest ranked 1.

    Two sets that meet the threshold share at least ``percent`` of either, so the most frequent shingles, one
    less than that many, can be left out. Within a task only the first of equal sets is listed; the others
    are linked to it by their signatures.
    """

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, n, text, found in _sets(batch.column("text"), words):
                signatures = np.ascontiguousarray(_signatures(n, text, found).T)
                fresh = np.zeros(n, bool)
                for i, signature in enumerate(map(bytes, signatures)):
                    fresh[i] = signature not in seen
                    seen.add(signature)
                if len(seen) > 1_000_000:
                    seen.clear()
                size = signatures[:, 0]
                rarest_first = np.lexsort((counts[found >> np.uint64(64 - COUNT_BITS)], text))  # stable: ties stay in hash order
                rank = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                listed = (rank <= size[text] - -(-percent * size[text] // 100)) & fresh[text]
                text, found, rank = text[listed], found[rarest_first][listed], rank[listed] + 1
                columns = [found.view(np.int64), doc_ids[first + text], size[text], rank]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shingle", "doc_id", "n_shingles", "rank"])

    return docs.select("doc_id", "text").mapInArrow(list_rare, RARE)


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """The cells (a, b) that can meet the threshold, given a row per rare shingle that both documents list.

    All shingles have one common order, so what two sets share lies before a common shingle in both or behind
    it in both. That alone rules out most pairs, shingle by shingle. Up to the last shingle that both list,
    everything shared is counted; the rest also lies behind the list that ends first.
    """

    def reaches(overlap: Column) -> Column:
        return (100 + percent) * overlap >= percent * (F.col("size_a") + F.col("size_b"))

    behind = F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b"))
    pairs = pairs.where(reaches(F.least("rank_a", "rank_b") + behind))
    unlisted = F.ceil(F.greatest("size_a", "size_b") * percent / 100) - 1
    overlap = F.count(F.lit(1)) + F.least(F.min(behind), unlisted)
    return pairs.groupBy("a", "b", "size_a", "size_b").agg(overlap.alias("overlap")).where(reaches(F.col("overlap"))).select("a", "b")


def _pairs_within(size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All places (i, j) with i before j of the same run, for runs of ``size`` rows, a bounded number at a time."""
    last = np.repeat(np.cumsum(size), size)
    partners = last - np.arange(len(last)) - 1
    total = np.cumsum(partners)
    begin = 0
    while begin < len(last):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS_AT_ONCE, side="right")))
        left = np.repeat(np.arange(begin, end), partners[begin:end])
        first = np.cumsum(partners[begin:end]) - partners[begin:end]
        yield left, left + 1 + np.arange(len(left)) - np.repeat(first, partners[begin:end])
        begin = end


def _open_cells(rows: DataFrame, percent: int) -> DataFrame:
    """The cells (a, b) that can meet the threshold, of documents in different components that list a common shingle.

    ``rows`` holds shingle, doc_id, n_shingles, rank, component and parity. The documents of a shingle are dealt out
    in blocks of bounded size, and every two blocks meet in a list of their own, so no task gets a whole large group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, members = batch.column("size").to_numpy(), batch.column("members").flatten()
            doc, total, rank, component, block = (members.field(c).to_numpy() for c in ("doc_id", "n_shingles", "rank", "component", "block"))
            own = np.repeat((batch.column("low").to_numpy() == batch.column("high").to_numpy()), size)
            parity = decoded(members.field("parity"), np.uint64)
            for a, b in _pairs_within(size):
                # Two different blocks are each compared within elsewhere.
                a, b = (side[(component[a] != component[b]) & (own[a] | (block[a] != block[b]))] for side in (a, b))
                both = total[a] + total[b]
                most = np.minimum(rank[a], rank[b]) + np.minimum(total[a] - rank[a], total[b] - rank[b])
                a, b, both = (side[(100 + percent) * most >= percent * both] for side in (a, b, both))
                apart = np.bitwise_count(parity[a] ^ parity[b]).sum(1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * both
                first, second = doc[a[near]], doc[b[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second))], ["a", "b"])

    blocks = rows.groupBy("shingle").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks"))
    dealt = rows.join(blocks, "shingle").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = F.struct("doc_id", "n_shingles", "rank", "component", "block", "parity")
    lists = met.groupBy("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    lists = lists.agg(F.collect_list(listed).alias("members")).select("low", "high", F.size("members").alias("size"), "members")
    return lists.mapInArrow(compare, "a long, b long").distinct()


def _incidence(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, row): the matrix rows of the wanted documents, as ascending shingle hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, found in _sets(batch.column("text"), words):
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                row = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, n), row], ["doc_id", "row"])

    # A table of hashed ids, of bounded size, keeps most other texts out of the shuffle.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    slots = F.broadcast(wanted.select(slot).distinct())
    near = docs.select("doc_id", "text", slot).join(slots, "slot", "left_semi")
    return near.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(rows, "doc_id long, row array<long>")


def block_overlaps(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """Overlap counts of a block of cells: cell i is the product of rows ``a[i]`` and ``b[i]``."""
    parts = []
    for rows in (a, b):
        size = np.diff(rows.offsets.to_numpy())
        cell = np.repeat(np.arange(len(rows)), size)
        parts.append((cell, rows.flatten().to_numpy().view(np.uint64)))
    cell, shingle = (np.concatenate(both) for both in zip(*parts, strict=True))
    order = np.lexsort((shingle, cell))
    cell, shingle = cell[order], shingle[order]
    shared = (cell[1:] == cell[:-1]) & (shingle[1:] == shingle[:-1])
    return np.bincount(cell[1:][shared], minlength=len(a))


def _links(docs: DataFrame, cells: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The cells (a, b) whose Jaccard similarity is at least ``percent``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [batch.column("row_a"), batch.column("row_b")]
            shared = block_overlaps(*rows)
            union = sum(np.diff(r.offsets.to_numpy()) for r in rows) - shared
            yield batch.select(["a", "b"]).filter(pa.array((100 * shared >= percent * union) & (union > 0)))

    spark = docs.sparkSession
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.schema("a long, b long").parquet(f"{folder}/cells")
    wanted = cells.select(F.col("a").alias("doc_id")).unionByName(cells.select(F.col("b").alias("doc_id"))).distinct()
    _incidence(docs, wanted, words).write.parquet(f"{folder}/incidence")
    rows = spark.read.schema("doc_id long, row array<long>").parquet(f"{folder}/incidence")
    paired = cells.join(rows.toDF("a", "row_a"), "a").join(rows.toDF("b", "row_b"), "b")
    with settings(spark, {ROWS_PER_BATCH: BLOCK_CELLS}):
        paired.select("a", "b", "row_a", "row_b").mapInArrow(multiply, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/links")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document (doc_id, text) under links of Jaccard similarity >= ``percent`` / 100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links. A text of fewer
    than ``words`` words is one shingle; null texts and texts without words have no shingle and no link.
    Rows that repeat a doc_id give one row each. Rows without a doc_id are left out.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "ngram-join")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    described = _describe(docs, words)
    described.write.option("compression", "zstd").parquet(f"{folder}/described")
    described = spark.read.schema(described.schema).parquet(f"{folder}/described")
    sets = described.where("part is null").select("doc_id", "n_shingles", "low", "high")
    counts = _add_counts(described.where("part is not null"))

    signature = ["n_shingles", "low", "high"]
    filled = sets.where("n_shingles > 0")
    equal = filled.join(filled.groupBy(*signature).agg(F.min("doc_id").alias("b")), signature)
    links = equal.select(F.col("doc_id").alias("a"), "b").where("a <> b")

    listed = ["doc_id", "n_shingles", "rank"]
    _rare_shingles(docs, counts, words, percent).write.parquet(f"{folder}/rare")
    rare = spark.read.schema(RARE).parquet(f"{folder}/rare")
    head = [F.min_by(c, "doc_id").alias(f"head_{c}") for c in listed]
    heads = rare.groupBy("shingle").agg(*head, F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = rare.join(heads.drop("n"), "shingle")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.schema(shared.schema).parquet(f"{folder}/shared")

    # Counts with a shingle's first document may miss shingles that have another first one; such pairs wait.
    beside_head = shared.where("doc_id <> head_doc_id").select(*(f"head_{c}" for c in listed), *listed)
    cells = _candidates(beside_head.toDF("a", "size_a", "rank_a", "b", "size_b", "rank_b"), percent)
    links = links.unionByName(_links(docs, cells, words, percent, f"{folder}/heads"))
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    components = connected_components(links, f"{folder}/components")

    # What is left: documents that share a rare shingle but lie in different components so far.
    placed = shared.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("shingle", *listed, F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_rows = placed.join(mixed.select("shingle"), "shingle", "left_semi").join(described.where("part is null").select("doc_id", "parity"), "doc_id")
    open_rows.write.parquet(f"{folder}/open")
    with settings(spark, {ROWS_PER_BATCH: BLOCK_CELLS}):
        cells = _open_cells(spark.read.schema(open_rows.schema).parquet(f"{folder}/open"), percent)
    more = _links(docs, cells, words, percent, f"{folder}/rest")
    components = connected_components(links.unionByName(more), f"{folder}/all-components")
    found = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
