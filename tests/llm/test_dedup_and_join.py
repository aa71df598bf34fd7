"""Exact copies and Jaccard links against plain Python over small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from campuslake.llm.exact_dedup import find_copies
from campuslake.llm.ngram_join import join_similar

SPACE = re.compile("[\x20\x09-\x0d]")


def expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc_id))
    return {i: (min(group)[1], len(group), min(group)[1] == i) for group in groups.values() for _, i in group}


def copies(found):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}


TEXTS = ["a b", "ab", "a  b", None, "", " \n", "c", "é", "é", "c", "x" * 200_000, "x" * 200_000 + " "]


def test_copies_differ_in_white_space_only(make_docs):
    docs = make_docs(TEXTS)
    assert copies(find_copies(docs)) == expected_copies(enumerate(TEXTS, 1))
    assert find_copies(docs.limit(0)).count() == 0


def test_state_carries_over_batches_and_clashing_digests_are_told_apart(make_docs):
    docs = make_docs(TEXTS).repartition(6)
    assert copies(find_copies(docs, files_per_batch=1)) == expected_copies(enumerate(TEXTS, 1))
    weak = find_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert copies(weak) == expected_copies(enumerate(TEXTS, 1))


def expected_components(texts, words, percent):
    sets = {}
    for doc_id, text in enumerate(texts, 1):
        found = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        runs = range(max(1, len(found) - words + 1)) if found else ()
        sets[doc_id] = {tuple(found[i : i + words]) for i in runs}
    component = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_every_link_is_found(make_docs):
    rng = random.Random(3)
    texts = [None, "", "  ", "one", "ONE", "one two", "one  two", "one two three"]
    passage = [f"p{i}" for i in range(60)]
    for group in range(6):
        base = [f"w{rng.randrange(40)}" for _ in range(rng.choice([12, 60, 150]))] + passage * (group % 2)
        for _ in range(15):  # copies with ever more changed words, so that links form chains
            base = [word if rng.random() > 0.01 else f"n{rng.randrange(999)}" for word in base]
            texts.append(" ".join(base))
    for words, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(make_docs(texts).repartition(5), words, percent).collect()}
        assert found == expected_components(texts, words, percent)


def test_join_of_no_rows(make_docs):
    assert join_similar(make_docs(["a"]).limit(0)).count() == 0


def test_large_groups_in_blocks_give_the_same_links(make_docs, monkeypatch):
    monkeypatch.setattr("campuslake.llm.ngram_join.BLOCK_DOCS", 7)
    monkeypatch.setattr("campuslake.llm.ngram_join.PAIRS_AT_ONCE", 50)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join(word if rng.random() > 0.02 else f"n{rng.randrange(99)}" for word in base) for _ in range(120)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(make_docs(texts).repartition(5), 4, 85).collect()}
    wanted = expected_components(texts, 4, 85)
    assert found == wanted and len({component for _, component in wanted.values()}) > 5
