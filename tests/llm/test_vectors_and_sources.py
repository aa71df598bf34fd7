"""Vector searches, clusters and source audits against plain Python over small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuslake.llm.centroid_clusters import cluster_vectors
from campuslake.llm.neighbour_graph import nearest_vectors
from campuslake.llm.source_divergence import audit_sources, shares

VECTORS = "vec_id long, embedding array<float>, label string"


def made_up_vectors(n, size, rng, groups=7):
    """Groups of near vectors, one of them with a third of all."""
    centers = rng.normal(size=(groups, size))
    group = np.where(rng.random(n) < 0.3, 0, rng.integers(groups, size=n))
    return (centers[group] + 0.3 * rng.normal(size=(n, size))).astype(np.float32)


@pytest.fixture
def make_vectors(spark):
    return lambda rows: spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)


def nearest_by_hand(rows, query, count):
    own = dict(rows)[query]
    return sorted((math.dist(own, v), i) for i, v in rows if i != query)[:count]


def test_few_vectors_are_all_found_and_unusable_ones_take_no_part(make_vectors):
    good = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [3.0, 1.0]), (100, [0.5, 0.5])]
    odd = [(4, None), (200, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("inf"), 0.0]), (None, [1.0, 1.0]), (8, [1.0])]
    found = nearest_vectors(make_vectors(good + odd), lambda i: i % 100 == 0).collect()
    for query in (0, 100):
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(k, i, pytest.approx(d)) for k, (d, i) in enumerate(nearest_by_hand(good, query, 10), 1)]
    assert {r.query_id for r in found} == {0, 100}
    assert nearest_vectors(make_vectors(odd), lambda i: i % 100 == 0).count() == 0


def test_most_nearest_vectors_are_found(make_vectors, monkeypatch):
    monkeypatch.setattr("campuslake.llm.neighbour_graph.TASK_VECTORS", 700)
    monkeypatch.setattr("campuslake.llm.neighbour_graph.LEAF_VECTORS", 100)
    x = made_up_vectors(2000, 24, np.random.default_rng(1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = nearest_vectors(make_vectors(rows).repartition(4), lambda i: i % 100 == 0).collect()
    wanted = {(q, i) for q in range(0, 2000, 100) for _, i in nearest_by_hand(rows, q, 10)}
    assert len(found) == len(wanted)
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)


def clusters_by_hand(rows, k, rounds):
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        nearest = assign()
        for j in range(len(centroids)):
            own = [whole[i] for i, (_, cluster) in nearest.items() if cluster == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: (cluster, distance) for i, (distance, cluster) in assign().items()}, centroids


def test_clusters_equal_those_of_comparing_with_every_centroid(make_vectors):
    x = made_up_vectors(300, 20, np.random.default_rng(2))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[5].tolist()) for i in range(40)]
    odd = [(-1, None), (-2, [1.0]), (-3, [float("nan")] * 20), (-4, [1e30] * 20)]
    start = F.sha2(F.col("vec_id").cast("string"), 256)
    wanted, centroids = clusters_by_hand(rows, 12, 3)
    found = cluster_vectors(make_vectors(rows + odd), start, k=12, rounds=3, size=20).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == wanted
    inertia = Counter()
    for cluster, distance in wanted.values():
        inertia[cluster] += distance
    for r in found:
        text = ",".join(map(str, centroids[r.cluster]))
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], inertia.total())
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
    few = cluster_vectors(make_vectors(rows[:3]), start, size=20).collect()
    assert sorted(r.distance for r in few) == [0, 0, 0]
    assert cluster_vectors(make_vectors(odd), start, size=20).count() == 0


def audit_by_hand(rows, threshold, top):
    used, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        used[lang].update(set(words))
        counts[lang, source].update(words)
    for lang in used:
        terms = [t for t, n in used[lang].items() if n >= threshold]
        own = {source: counts[lang, source] for of, source in counts if of == lang}

        def measure(count, terms=terms):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

        share, common = {s: measure(c) for s, c in own.items()}, measure(sum(own.values(), Counter()))
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), other) for other, q in share.items() if other != source]
            above = [(-((p[t] - common[t]) ** 2 // common[t]), t) for t in terms if own[source][t] and p[t] > common[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_audit(spark, monkeypatch):
    monkeypatch.setattr("campuslake.llm.source_divergence.FIRST_PREFIX", 2)
    rng = np.random.default_rng(3)
    words = ["a", "ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefghi", "Été", "été", "x" * 300, "x" * 299 + "y", "naïve", "你好", "it's", "B2B"]
    words += [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    rows = [(str(rng.choice(["en", "fr"])), f"s{rng.integers(4)}", " ".join(rng.choice(words, rng.integers(1, 30)))) for _ in range(150)]
    rows += [(None, "s1", "only here"), (None, None, None), ("en", None, "AB ab"), ("de", "s1", ""), ("de", "s2", "123"), ("en", "empty", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("value", F.lit("x"))
    assert {tuple(r) for r in audit_sources(docs.repartition(3), top=5).collect()} == audit_by_hand(rows, 3, 5)
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_of_very_frequent_terms_are_exact():
    count, total = np.array([0, 7, 10**12, 3 * 10**14]), 4 * 10**14
    assert shares(count, total, 99).tolist() == [1 + 10**9 * (c + 1) // (total + 99) for c in count.tolist()]
