"""How far the words of each source are from those of its language: an audit of where documents come from.

Only words that several documents of a language use are compared. They are found by iceberg refinement of
byte prefixes: count the distinct documents behind every short prefix, drop prefixes below the threshold with
all that begins with them, and look at longer prefixes of the rest only, until all that is left are whole
words. So rare words, most of a vocabulary, are dropped before anything is counted by whole word.

Tasks first reduce their texts to one row per word with its counts by source and at most as many documents
as the threshold asks for; these are enough to tell whether a prefix reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.words import LOWER, text_slices
from campuslake.session import new_work_folder

LETTERS = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
SLICE_BYTES = 32 << 20
#: Bytes of the first prefixes; every further level doubles them.
FIRST_PREFIX = 8
#: Cells of terms by sources compared at once.
CELLS = 1 << 20
TERMS = "lang string, term binary, docs array<long>, counts array<struct<source: string, count: long>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of a slice of texts, and the text of each."""
    inside = LETTERS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    start, end = start[inside[start]], end[inside[start]]
    places = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    letters = LOWER[data[inside]]
    words = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(offsets, start, side="right") - 1


def _list_terms(docs: DataFrame, threshold: int) -> DataFrame:
    """Rows of ``TERMS``, one per language and word of each slice of texts."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            lang, source = (c.indices.to_numpy().astype(np.int64) for c in (langs, sources))
            rows = batch.column("row").to_numpy()
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words, text = _words(data, offsets)
                if not len(words):
                    continue
                text += first
                key = lang[text] * len(words.dictionary) + words.indices.to_numpy()
                order = np.argsort(key, kind="stable")  # texts stay in order
                key, text = key[order], text[order]
                term = np.flatnonzero(np.diff(key, prepend=-1))
                new_text = np.diff(text, prepend=-1) != 0
                new_text[term] = True
                seen = np.cumsum(new_text)
                number = np.repeat(np.arange(len(term)), np.diff(np.append(term, len(key))))
                listed = new_text & (seen - seen[term][number] < threshold)
                doc_ends = np.concatenate([[0], np.cumsum(np.bincount(number[listed], minlength=len(term)))])
                by_source, count = np.unique(number * len(sources.dictionary) + source[text], return_counts=True)
                of_term, origin = np.divmod(by_source, len(sources.dictionary))
                count_ends = np.searchsorted(of_term, np.arange(len(term) + 1))
                pairs = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(origin)), pa.array(count)], ["source", "count"])
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(lang[text[term]])),
                    words.dictionary.take(pa.array(key[term] % len(words.dictionary))),
                    pa.ListArray.from_arrays(pa.array(doc_ends.astype(np.int32)), pa.array(rows[text[listed]])),
                    pa.ListArray.from_arrays(pa.array(count_ends.astype(np.int32)), pairs),
                ], ["lang", "term", "docs", "counts"])

    return docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(summarise, TERMS)


def frequent_terms(terms: DataFrame, threshold: int, folder: str) -> DataFrame:
    """(lang, term) of the terms in at least ``threshold`` documents of their language."""
    spark, alive, found, length = terms.sparkSession, terms.select("lang", "term", "docs"), [], FIRST_PREFIX
    while True:
        prefix = F.substring("term", 1, length)
        whole = F.octet_length("term") <= length
        keys = alive.select("lang", prefix.alias("prefix"), whole.alias("whole"), F.explode("docs").alias("doc"))
        reached = keys.groupBy("lang", "prefix", "whole").agg(F.count_distinct("doc").alias("n")).where(F.col("n") >= threshold)
        reached.drop("n").write.parquet(f"{folder}/prefixes-{length}")
        kept = spark.read.schema("lang string, prefix binary, whole boolean").parquet(f"{folder}/prefixes-{length}")
        found.append(kept.where("whole").select("lang", F.col("prefix").alias("term")))
        longer = kept.where("not whole").drop("whole")
        if longer.isEmpty():
            break
        rest = terms.where(F.octet_length("term") > length).select("lang", "term", "docs", prefix.alias("prefix"))
        alive, length = rest.join(longer, ["lang", "prefix"], "left_semi"), 2 * length
    out = found[0]
    for level in found[1:]:
        out = out.unionByName(level)
    return out


class Language(NamedTuple):
    """What all terms of a language are measured by: its sources in order, and occurrences of kept terms."""

    sources: list[str]
    totals: np.ndarray  # of each source
    total: int
    terms: int


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / (total + terms)), by long division in steps that a long can hold."""
    rest, found = count + 1, np.zeros_like(count)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, np.maximum(total + terms, 1))
        found = found * 1000 + digits
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each term adds to the chi-square distance of shares ``p`` from shares ``q``."""
    apart = p - q
    return (apart * apart).view(np.uint64) // q.view(np.uint64)


def _compare(by_term: DataFrame, langs: dict[str, Language], top: int) -> DataFrame:
    """Sums of the distances of every two sources over some terms each, and the terms that may be a source's top ones."""

    def rows(lang: pa.Scalar, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        n = len(items)
        columns = [pa.repeat(lang, n), pa.repeat(source, n), pa.repeat(part, n), items, pa.array(values.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), name))
                lang = langs[name.as_py()]
                names, step = pa.array(lang.sources), max(1, CELLS // len(lang.sources))
                for start in range(0, len(own), step):
                    terms = own.slice(start, step).column("term").cast(pa.string())
                    counts = own.slice(start, step).column("counts")
                    count = np.zeros((len(terms), len(names)), np.int64)
                    row = np.repeat(np.arange(len(terms)), pc.list_value_length(counts).to_numpy())
                    flat = counts.flatten()
                    count[row, pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("count").to_numpy()
                    p, q = shares(count, lang.totals, lang.terms), shares(count.sum(1), lang.total, lang.terms)
                    for a, source in enumerate(lang.sources):
                        yield rows(name, source, "pair", names, excess(p[:, a : a + 1], p).sum(0, dtype=np.uint64))
                        above = np.flatnonzero((count[:, a] > 0) & (p[:, a] > q))
                        value = excess(p[above, a], q[above])
                        if len(value) > top:  # ties with the last one stay
                            first = value >= np.partition(value, len(value) - top)[len(value) - top]
                            above, value = above[first], value[first]
                        yield rows(name, source, "term", terms.take(pa.array(above)), value)

    return by_term.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def audit_sources(docs: DataFrame, threshold: int = 3, top: int = 200) -> DataFrame:
    """Distance of every source from each other source of its language, and the terms that set it apart.

    A term is a run of letters and non-ASCII characters, with A-Z lower-cased; a language keeps those in at
    least ``threshold`` of its documents. Returns lang, source, part, item, value and rank. Part ``pair`` has
    every other source as item, part ``term`` the ``top`` terms that the source uses more than its language
    does. Null texts, languages and sources count as empty. Every row is a document, also a repeated one.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "sources")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    _list_terms(docs, threshold).write.option("compression", "zstd").parquet(f"{folder}/terms")
    terms = spark.read.schema(TERMS).parquet(f"{folder}/terms")
    kept = terms.join(frequent_terms(terms, threshold, folder), ["lang", "term"], "left_semi")
    counts = kept.select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
    by_term = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("counts"))
    by_term.write.parquet(f"{folder}/counts")
    by_term = spark.read.schema(by_term.schema).parquet(f"{folder}/counts")

    used = by_term.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["total"])
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.schema(sources.schema).parquet(f"{folder}/sources")
    terms_of = {row.lang: row["count"] for row in by_term.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for row in sources.collect():  # a small part of the result, which has a row for every two of them
        totals.setdefault(row.lang, {})[row.source] = row.total
    langs = {lang: Language(list(own), np.array(list(own.values())), sum(own.values()), terms_of.get(lang, 0))
             for lang, own in totals.items()}
    _compare(by_term, langs, top).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    pairs = sources.join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))
    columns = ["lang", "source", "part", "item", "value"]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = compared.where("part = 'term'").select(*columns, rank).where(F.col("rank") <= top)
    return pairs.select(*columns, rank).unionByName(terms)
