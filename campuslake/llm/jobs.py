"""Text jobs over a folder of Parquet tables (``documents``, ``pages``, ``labels``, ``benchmark``, ``embeddings``).

Every job reads its whole tables. Tokenizer files are looked up in ``tokenizers``, a folder that
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import (
    centroid_clusters,
    decontaminate,
    exact_dedup,
    html_text,
    language_model,
    neighbour_graph,
    ngram_join,
    packing,
    quality,
    source_divergence,
    token_files,
    url_filter,
    warc,
)
from campuslake.llm.url_filter import Rule
from campuslake.session import new_work_folder
from campuslake.sources.extracts import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_text(name: str, tokenizers: str | None = None) -> str:
    """A tokenizer's JSON, read here so that executors need no copy of the file."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: the fold of a document."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return ngram_join.join_similar(read_table(spark, folder, "documents"), words=4, percent=85)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, where copies differ in white space at most."""
    found = exact_dedup.find_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as byte-level token ids to binary files, and report what the files hold."""
    target = token_files.token_file_folder(spark)
    tokenizer = tokenizer_text("byte_bpe_50k.json", tokenizers)
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer, 2, target)
    return token_files.read_token_files(manifest, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 word-level token ids."""
    tokenizer = tokenizer_text("word_bpe_49k.json", tokenizers)
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark text, also with other numbers, names or units in it."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    forest = quality.fit_quality(docs, labels.where(remainder("doc_id", 4) != 2))
    scored = quality.score_quality(docs.select("doc_id", "text"), forest)
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 10) == 0
    scores = language_model.score_texts(docs, ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and report what reading them back gives."""
    files = warc.write_archives(read_table(spark, folder, "pages"), new_work_folder(spark, "warc"))
    return warc.resolve_revisits(warc.read_archives(files, with_payload=False))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by the model learned from ruled URLs."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page without what surrounds it."""
    pages = read_table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.fit_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))


def source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of its language and of its other sources."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id."""
    return neighbour_graph.nearest_vectors(read_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 100 == 0)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the vectors, from a start that the ids fix."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), start)
