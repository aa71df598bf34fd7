"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The trees learn from labelled URLs. Rules label many, so a rule list alone is enough to train on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.trees import Forest, fit_forest, predict
from campuslake.session import new_work_folder

#: Labelled URLs the trees are fitted on at most.
MAX_TRAINING_ROWS = 20_000
BLOCK_SCORE = 0.5


class Rule(NamedTuple):
    """``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null when none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None))


class UrlModel(NamedTuple):
    forest: Forest
    suffixes: dict[str, float]  # share of blocked URLs by last and by last two host labels


def _suffixes(host: str) -> tuple[str, str]:
    labels = host.split(".")
    return labels[-1], ".".join(labels[-2:])


def features(hosts: list[str], paths: list[str], urls: list[str], suffixes: dict[str, float]) -> np.ndarray:
    """Length, depth, digit ratio, entropy, parameter counts and suffix statistics of each URL."""
    rows = []
    for host, path, url in zip(hosts, paths, urls, strict=True):
        octets = np.bincount(np.frombuffer(url.encode(), np.uint8), minlength=256)
        share = octets[octets > 0] / max(octets.sum(), 1)
        query = url.partition("?")[2].partition("#")[0]
        last, two = _suffixes(host)
        rows.append(
            (
                len(url),
                len(host),
                len(path),
                host.count("."),
                path.count("/"),
                octets[48:58].sum() / max(len(url), 1),
                -(share * np.log2(share)).sum(),
                query.count("=") + query.count("&"),
                host.count("-"),
                max(map(len, host.split("."))),
                suffixes.get(last, 0.5),
                suffixes.get(two, 0.5),
            )
        )
    return np.array(rows, float).reshape(-1, 12)


def fit_urls(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> UrlModel:
    """Learn from ``labelled`` (host, path, url, blocked), at most ``max_rows`` distinct rows chosen by hash."""
    chosen = labelled.where("blocked is not null and url is not null").distinct()
    # Written first: collected at once, every task would send the driver as many rows.
    sample = f"{new_work_folder(labelled.sparkSession, 'urls')}/sample"
    chosen.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows).write.parquet(sample)
    read = labelled.sparkSession.read.schema(labelled.schema).parquet(sample)
    rows = sorted(read.collect(), key=lambda row: (row.url, row.blocked))
    seen: dict[str, list[int]] = {}
    for row in rows:
        for suffix in _suffixes(row.host):
            seen.setdefault(suffix, []).append(int(row.blocked))
    suffixes = {suffix: (sum(own) + 1) / (len(own) + 2) for suffix, own in seen.items()}
    x = features([r.host for r in rows], [r.path for r in rows], [r.url for r in rows], suffixes)
    return UrlModel(fit_forest(x, np.array([float(r.blocked) for r in rows])), suffixes)


def judge_urls(pages: DataFrame, rules: list[Rule], max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row per page (page_id, url): host, path, the rule that decides or null, verdict, and the model's ``score``.

    URLs that a rule decides are the model's labelled examples. Null URLs and URLs without ``://`` have an empty
    host and path and are judged by the model. Repeated rows are judged alike.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("decided", apply_rules(F.col("host"), F.col("path"), rules))
    labelled = ruled.select("host", "path", "url", (F.col("decided.verdict") == "block").alias("blocked"))
    model = fit_urls(labelled, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                urls = [url or "" for url in batch.column("url").to_pylist()]
                x = features(batch.column("host").to_pylist(), batch.column("path").to_pylist(), urls, model.suffixes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(predict(model.forest, x))], [*batch.schema.names, "score"])

    flat = ruled.select("page_id", "url", "host", "path", F.col("decided.rule").alias("rule"), F.col("decided.verdict").alias("ruled"))
    scored = flat.mapInArrow(score, "page_id long, url string, host string, path string, rule string, ruled string, score double")
    verdict = F.coalesce("ruled", F.when(F.col("score") >= BLOCK_SCORE, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
