"""From raw documents to training sequences: filter, remove copies and benchmark texts, pack.

Each stage works on the documents that the one before it kept, and all but the last return the
columns of ``documents``. Documents are told apart by their doc_id: rows without one are dropped by
the first stage that compares documents, and rows that repeat one stay or go together. Null texts
count as empty. Between stages the documents are written as Parquet, so a stage never recomputes an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm import decontaminate, exact_dedup, ngram_join, packing, quality
from campuslake.llm.jobs import tokenizer_text
from campuslake.session import new_work_folder
from campuslake.sources.extracts import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, accepts; all if the labels tell none apart."""
    forest = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    if not forest.leaf.any():
        return docs
    return quality.score_quality(docs, forest).where("predicted = 1").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact copies."""
    kept = exact_dedup.find_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more on five-word shingles."""
    kept = ngram_join.join_similar(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark texts."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the remaining documents in sequences of 2048 token ids."""
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_folder(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{work}/{step}")
        docs = spark.read.schema(result.schema).parquet(f"{work}/{step}")
    return docs
