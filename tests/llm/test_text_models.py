"""Language model, classifiers, decontamination and pages on small made-up rows."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campuslake.llm import decontaminate, html_text, language_model, quality, warc
from campuslake.llm.url_filter import Rule, judge_urls
from campuslake.session import new_work_folder


def test_scores_equal_a_plain_bigram_model(make_docs):
    texts = ["a b a b c", "A b", None, "", "zz a b", "a b c " * 50]
    docs = make_docs(texts).repartition(3)
    found = language_model.score_texts(docs, F.col("doc_id") != 5, F.col("doc_id") % 2).collect()
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", (t or "").lower()), None] for i, t in enumerate(texts, 1)}
    learned = [t for i, t in tokens.items() if i != 5]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    total, added, prior = sum(words.values()), language_model.ADDED, language_model.PRIOR

    def root(word):
        return (words[word] + added) / (total + added * (len(words) + 1))

    assert {r.doc_id for r in found} == set(tokens)
    for r in found:
        own = tokens[r.doc_id]
        steps = [root(own[0])] + [(pairs[a, b] + prior * root(b)) / (words[a] + prior) for a, b in zip(own, own[1:])]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert r.score == pytest.approx(sum(map(math.log10, steps)))
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in own))


def test_blocks_and_key_ranges_do_not_grow_with_the_file_split(spark, make_docs, monkeypatch):
    folder = new_work_folder(spark, "test-docs")
    make_docs([f"word{i % 7} " * 20 + f"rare{i}" for i in range(400)]).coalesce(1).write.parquet(folder)
    docs = spark.read.parquet(folder)
    whole = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") > 9, F.lit(0)).collect()}
    counted, count = [], language_model._count
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 1000)
    monkeypatch.setattr(language_model, "_count", lambda texts, buckets: counted.append((texts, buckets)) or count(texts, buckets))
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") > 9).collect()}
    (texts, buckets), = counted
    sizes = [r.size for r in texts.groupBy("block").agg(F.sum(F.octet_length("text")).alias("size")).collect()]
    assert max(sizes) < 3 * 2000 and buckets == -(-sum(sizes) // 1000)
    assert found.keys() == whole.keys()
    for doc_id, r in found.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (whole[doc_id].n_tokens, whole[doc_id].n_known, whole[doc_id].train_tokens)
        assert (r.base_score, r.score) == pytest.approx((whole[doc_id].base_score, whole[doc_id].score))


def test_quality_is_learned_and_other_columns_stay(spark, make_docs):
    rng = np.random.default_rng(0)
    clean = [" ".join(rng.choice(["river", "stone", "old", "walks", "home"], 40)) + "." for _ in range(60)]
    docs = make_docs(clean + [t.upper().replace(" ", "!! ") for t in clean] + [None, ""])
    labels = spark.createDataFrame([(i, int(i <= 60)) for i in range(1, 121) if i % 3] + [(999, 1), (1, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    found = {r.doc_id: r.predicted for r in scored.collect()}
    assert all(found[i] == int(i <= 60) for i in range(1, 121)) and len(found) == 122
    unlabelled = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert unlabelled.select("score").distinct().count() == 1


def test_all_documents_stay_without_labels(spark, make_docs, tmp_path):
    docs = make_docs(["some text", "other text", None])
    for name, rows in (("none", []), ("null", [(1, None), (2, None)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, docs, f"{tmp_path}/{name}").count() == 3


QUESTION = "Every morning Alice buys 12 apples and 7 pears for 3 dollars each and then Alice gives 12 of them to her brother"


def test_leaks_with_other_values(spark, make_docs):
    texts = [
        "Well. " + QUESTION + " again",
        "Every morning Bob buys 9 apples and 4 pears for 2 euros each and then Bob gives 9 of them to her brother",
        "Every morning Bob buys 9 apples and 4 pears for 2 euros each and then Carl gives 8 of them to her brother",
        "every evening nobody buys anything at all",
        None,
        "one two three four five",
    ]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "tiny text"), (4, "One two three four five.")], "item_id long, text string")
    for block in (1_000_000, 1):
        found = decontaminate.find_leaks(make_docs(texts), benchmark, block_windows=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (6, 4)}
    assert decontaminate.find_leaks(make_docs(texts), benchmark.limit(0)).count() == 0


def test_verbatim_leaks_of_any_length_and_content(spark, make_docs):
    items = [
        "12 + 7 = 19, 3 + 4 = 7, 20 - 5 = 15, 6 * 7 = 42, 81 / 9 = 9",
        "What is the capital of France?",
        "Who wrote Hamlet?",
        "The Old Man And The Sea By Ernest Hemingway In Nineteen Fifty Two",
        "?!",
    ]
    texts = [f"so {items[0]} and on", f'see: "{items[1]}"', f"answer\u2014{items[1]} \u201c{items[2]}\u201d", f"read {items[3]} today", "what is the capital", "of France? Who wrote"]
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(texts).coalesce(1), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 2), (3, 3), (4, 4)]
    assert all(r.matched_words == r.item_words for r in found)


def test_archives_survive_records_inside_payloads(spark):
    inner = warc.make_record(77, "http://a/", b"fake", "X", None).decode()
    html = [inner, "é" * 3000, "", None, inner, "x" + inner * 30]
    pages = spark.createDataFrame([(i, "http://a/\r\nb", h) for i, h in enumerate(html, 1)], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), new_work_folder(spark, "test"))
    for range_bytes in (500, 10_000_000):  # records over many ranges, and all in one
        records = warc.read_archives(files, range_bytes=range_bytes)
        assert records.count() == len(html)
        found = {r.page_id: r for r in warc.resolve_revisits(records).collect()}
        for i, text in enumerate(html, 1):
            payload = (text or "").encode()
            assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: None, 4: 3, 5: 1, 6: None}


def test_a_page_that_comes_with_several_payloads_keeps_each(spark):
    rows = [(1, "http://a/", "first"), (5, "http://a/", "first"), (5, "http://a/", "second"), (7, "http://a/", "second"), (8, "http://a/", "third")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.resolve_revisits(warc.read_archives(warc.write_archives(pages, new_work_folder(spark, "test"))))
    found = {(r.page_id, r.payload_digest, r.payload_bytes, r.refers_to) for r in records.collect()}
    first, second, third = (warc.payload_digest(text) for text in (b"first", b"second", b"third"))
    assert found == {(1, first, 5, None), (5, first, 5, 1), (5, second, 6, None), (7, second, 6, 5), (8, third, 5, None)}


def test_longest_rule_decides_and_the_rest_is_learned(spark):
    urls = ["http://WWW.a.com/en/1", "http://a.com/en/1", "http://b.com/x?y=/en/", "ftp://a.com", None, "no host", "http://nota.com:80/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/")]
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(7)] == ["www.a.com/en/", "a.com/en/", "com/", None, None, None, None]
    assert [found[i].verdict for i in range(3)] == ["allow", "block", "allow"]
    assert (found[0].host, found[0].path, found[4].host, found[5].path) == ("www.a.com", "/en/1", "", "")


def test_article_text_without_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a><li>More</ul></nav>"
        "<div class='ad'>Buy now</div><article><h1>Title &amp; more {0}</h1><p>First <b>bold<br>line {0}.<p>Second, a longer\n paragraph of text.</p></article>"
        "<footer>&copy; Someone</footer></body></html>"
    )
    rows = [(i, "u", page.format(i)) for i in range(40)] + [(40, None, None), (41, "u", ""), (42, "u", "<nav>only a menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_pages(pages)).collect()}
    assert found[7] == "Title & more 7 First bold line 7. Second, a longer paragraph of text."
    assert (found[40], found[41], found[42]) == ("", "", "")


def test_pages_without_article_tags_keep_their_text(spark):
    page = "<body class=has-sidebar><div class=menu><a href=/>Home</a></div><div><h1>Title {0}</h1><p>Some text, of page {0}.</p></div><div id=footer>Imprint</div></body>"
    marked = "<body><nav><a href=/>Home</a></nav><article><p>Some text, of page {0}.</p></article><footer>Imprint</footer></body>"
    plain = spark.createDataFrame([(i, "u", page.format(i)) for i in range(60)], "page_id long, url string, html string")
    rare = plain.union(spark.createDataFrame([(i, "u", marked.format(i)) for i in range(60, 90)], plain.schema))
    for pages in (plain, rare):
        forest = html_text.fit_pages(pages, max_pages=30)
        found = {r.page_id: r.text for r in html_text.extract_text(pages, forest).collect()}
        assert all(found[i] == f"Title {i} Some text, of page {i}." for i in range(60))
    assert len(forest.leaf) > 1 and found[61] == "Some text, of page 61."


@pytest.mark.parametrize(
    "markup", ["<svg width='1'/>", "<svg><title/><text>no</text></svg>", "<button>", "<select>", "<noscript>", "<button><div>no</div></button>", "<select><option>no<option>no</select>"]
)
def test_text_after_controls_and_drawings_stays(markup):
    elements = html_text.in_order(html_text.parse(f"<div><p>One {markup}two.</p><p>Three.</p></div><p>Four.</p>"))
    assert html_text.chosen_text(elements, np.ones(len(elements))).split() == ["One", "two.", "Three.", "Four."]


def shown(page):
    elements = html_text.in_order(html_text.parse(page))
    return html_text.chosen_text(elements, np.ones(len(elements)))


@pytest.mark.parametrize("page, text", [
    ('<p style=width:5">One</p><p>Two</p>', "One Two"),
    ('<p title="a > b">One</p><p class="open>Two</p>', "One Two"),
    ("<p it's>One</p><p x='>'>Two</p>", "One Two"),
    ("One <b>and</b> 1 < 2 <a href=", "One and 1 < 2"),
    ("One<!-- never closed <p>Two", "One"),
])
def test_quotes_and_unclosed_tags_leave_no_markup(page, text):
    assert shown(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<p x='", '<p x="', "<!", "<div></x>", "<td>", "<li><i>", "<p ='\">"])
def test_parse_time_grows_with_the_page_only(piece):
    times = []
    for size in (100_000, 800_000):
        begin = time.process_time()
        html_text.parse(piece * (size // len(piece)))
        times.append(time.process_time() - begin)
    assert times[1] < 30 * times[0] + 1  # 64 times as long if it grew with the square


# Made-up questions as templates with two sets of values.
CHANGED = [
    ("How far does a train go in {0} hours at {1} mph?", (5, 40), (7, 65)),
    ("What is {0} plus {1} minus {2} in total?", (12, 7, 3), (45, 9, 20)),
    ("Calculate {0} + {1} * {2} - {3} and round the result to {4} digits", (3, 4, 5, 6, 2), (7, 8, 9, 1, 3)),
    ("The shop of {0} sells {1} pens for {2} dollars, how many pens does {0} sell for {3} dollars?", ("Ann", 3, 4, 8), ("Tom", 5, 6, 12)),
    ("If {0} walks {1} miles each day, how long does {0} need for {2} miles?", ("Mary", 4, 20), ("Paul", 6, 42)),
    ("Which number follows {0}, {1}, {2} and {3} in this row of numbers?", (2, 4, 8, 16), (3, 9, 27, 81)),
]
AROUND = ["He stopped. {} Then he left.", 'he asked "{}" and left', "he asked \u201c{}\u201d and left", "see ({}) below", "a task - {} - for all",
          "a task \u2014 {} \u2014 for all", "a task\u2014{}", "Task: {}", "[{}]", "{}"]


def test_changed_questions_are_found_wherever_they_stand(spark, make_docs):
    benchmark = spark.createDataFrame([(i, text.format(*values)) for i, (text, values, _) in enumerate(CHANGED)], "item_id long, text string")
    planted = [(i, around.format(text.format(*values))) for i, (text, _, values) in enumerate(CHANGED) for around in AROUND]
    clean = ["On 5 May 12 people from 3 towns walked 40 miles in 2 days, 7 of them with dogs", "What is the total of the bill for this month?",
             "from 3 to 4 , 5 to 6 , 7 to 8 , 9 to 10 and so on to 20", "How far is it to the next town if the train is late?"]
    found = decontaminate.find_leaks(make_docs([text for _, text in planted] + clean), benchmark).collect()
    wanted = {(n, i) for n, (i, _) in enumerate(planted, 1)}
    hits = {(r.doc_id, r.item_id) for r in found}
    assert hits <= wanted and len(hits) >= 0.9 * len(wanted), sorted((planted[n - 1][1], i) for n, i in wanted - hits)
