"""Learned operators by held-out accuracy, page extraction by known text, and search by recall."""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitflow.llm import jobs
from hitflow.llm.hashed_text import labelled_sample
from hitflow.llm.language_id import codewords, identify_languages
from hitflow.llm.nearest import LEAST, SHARE, WIDTH, HashTable, nearest_in_block, nearest_vectors
from hitflow.llm.page_text import extract_text, main_text
from hitflow.llm.quality import grade_documents
from hitflow.llm.toxicity import (
    MISSPELLED,
    PLAIN,
    QUOTED,
    Lexicon,
    learn_lexicon,
    score_toxicity,
    toxic_hits,
)
from hitflow.plans.tables import load_table


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.1"


def test_languages_held_out(spark, medium_dir):
    found = jobs.document_languages(spark, medium_dir).where("held_out")
    right = found.join(load_table(spark, medium_dir, "documents"), "doc_id")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_codewords_are_far_apart():
    for count in (2, 4, 9):
        code = codewords(count)
        apart = [(code[a] != code[b]).sum() for a in range(count) for b in range(a)]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_toxicity_held_out(spark, medium_dir):
    found = jobs.document_toxicity(spark, medium_dir).where("held_out")
    rows = found.join(load_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.96
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85


def test_misspelled_and_quoted_terms():
    lexicon = Lexicon(["stupid", "nitw*"], clean=frozenset({"stupil"}))
    texts = [b"you stupid", b"stupd stuipd", b'they said "stupid" once', b"nitwits", b"stupil", b""]
    hits = toxic_hits(texts, lexicon)
    assert [hits[0, PLAIN], hits[1, MISSPELLED], hits[2, QUOTED], hits[3, PLAIN]] == [1, 2, 1, 1]
    assert not hits[4:, 1:].any()


@pytest.mark.parametrize("term", ["idiot", "stupid", "crétin"])
def test_every_single_edit_is_found(term):
    cuts = [(term[:k], term[k:]) for k in range(len(term) + 1)]
    forms = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    forms |= {a + new + b for a, b in cuts for new in "x1é"} | {a + new + b[1:] for a, b in cuts if b for new in "x1é"}
    forms = sorted(forms - {term})
    hits = toxic_hits([form.encode() for form in forms], Lexicon([term]))
    assert [form for form, found in zip(forms, hits[:, MISSPELLED], strict=True) if found != 1] == []


def test_work_to_match_a_word_is_bounded():
    terms = [a + b + "nsul" + c for a in "abcdefgh" for b in "aeiou" for c in "tk"]
    lexicon = Lexicon(terms)
    calls = Counter()
    sys.setprofile(lambda frame, event, function: calls.update([event]))
    try:
        found = [lexicon.match(word) for word in ("gansultation", "consulate", "hensvlt", "bonsultt")]
    finally:
        sys.setprofile(None)
    assert found == [0, 0, MISSPELLED, MISSPELLED]
    assert calls["call"] + calls["c_call"] < 300 * len(found)


def test_misspelled_forms_of_a_learned_stem(spark):
    # Made up for the test: the insults only serve to learn a stem from its forms.
    words = ["idiot", "idiots", "idiotic"]
    rows = [(k, f"you are {words[k % 3]} today", 1) for k in range(90)]
    rows += [(k, "you are welcome today", 0) for k in range(90, 180)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.match("idiotically") == PLAIN
    assert [lexicon.match(word) for word in ("id1ot", "idoits", "iidiotic", "welcome")] == [MISSPELLED] * 3 + [0]


def test_quality_held_out(spark, medium_dir):
    found = jobs.document_quality(spark, medium_dir).where("held_out")
    rows = found.join(load_table(spark, medium_dir, "labels"), "doc_id").collect()
    good = [row.selected for row in rows if row.quality and not row.toxic]
    bad = [row.selected for row in rows if not row.quality]
    assert np.mean(good) > 0.9 and np.mean(bad) < 0.4
    assert np.mean([row.selected for row in rows if row.toxic]) < 0.2


def test_columns_of_the_same_name_are_replaced(docs):
    docs = docs.withColumns({name: F.lit("old") for name in ("language", "toxicity", "quality")})
    labelled = docs.withColumn("toxic", (F.col("doc_id") % 2).cast("int")).withColumn("grade", F.lit(1))
    found = grade_documents(score_toxicity(identify_languages(docs, docs), labelled), labelled, good=1)
    assert sorted(found.columns) == sorted(docs.columns)
    assert found.where("language.score >= 0 and toxicity.score >= 0 and quality.good = 1").count() == docs.count()


def test_labelled_sample_takes_the_least_hashes(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 'few', if(id % 7 = 0, null, 'many')) as label")
    found = {row.doc_id for row in labelled_sample(labels, "label", 300).collect()}
    rows = labels.withColumn("hash", F.xxhash64("doc_id")).where("label is not null").orderBy("hash").collect()
    many = [row.doc_id for row in rows if row.label == "many"]
    assert found == {row.doc_id for row in rows if row.label == "few"} | set(many[:300])


def test_models_on_odd_documents(docs, no_docs):
    found = {row.doc_id: row.language for row in identify_languages(docs, docs).collect()}
    assert {k for k, one in found.items() if one.predicted == "und"} == {5, 6, 7, 14, 16}
    assert identify_languages(docs, no_docs).where("language.predicted <> 'und'").count() == 0
    assert identify_languages(no_docs, docs).count() == 0
    labelled = docs.withColumn("toxic", F.lit(0)).withColumn("grade", F.lit(1))
    assert score_toxicity(docs, labelled).where("toxicity.score > 0.5").count() == 0
    assert grade_documents(docs, labelled, good=1).where("quality.good = 1").count() == docs.count()
    assert grade_documents(docs, labelled.limit(0), good=1).where("quality.good is null").count() == 16


PAGE = """<!doctype html><title>T</title><header>Site</header><div class="cookie-notice">Cookies</div>
<nav><a href="/">Home</a></nav><article><h1>A &lt;b&gt;</h1><p>One <b>two</b>
three&nbsp;four<p>Five<span class="ad">Buy</span><form>Mail</form>
<section class="comments"><p>First!</p></section></article><script>"</article>"</script><footer>F</foot"""


def test_main_text(spark):
    plain = PAGE.replace("article", "div")
    rows = [(1, "http://a.example/1", PAGE), (2, "http://b.example/", plain), (3, None, None), (4, "x", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_text(pages).collect()}
    text = "A <b>\nOne two three four\nFive"
    assert found == {1: text, 2: text, 3: "", 4: ""}
    assert extract_text(pages.limit(0)).count() == 0


LONG = "Rain fell on the hills all night and the river rose. " * 12


@pytest.mark.parametrize(
    "page",
    [
        "<div class=post><h1>Title {1}</h1><p>{0}<p>{0}<ul><li>Item {1}</ul>"
        "<blockquote>Said {1}</blockquote></div>",
        "<div class=post><div class=top><h1>Title {1}</h1></div><div class=text><p>{0}<p>{0}"
        "<ul><li>Item {1}</ul><blockquote>Said {1}</blockquote></div></div>",
    ],
)
def test_blocks_beside_long_paragraphs(spark, page):
    rows = [(k, f"http://a.example/{k}", page.format(f"{k} {LONG}", k)) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in extract_text(pages).collect():
        k = row.page_id
        text = f"{k} {LONG}".strip()
        assert row.text.split("\n") == [f"Title {k}", text, text, f"Item {k}", f"Said {k}"]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="no-sidebar"><article><h1>Title</h1><p>{0}</article>',
        '<body class="sidebar"><article><h1>Title</h1><p>{0}</article>',
        '<div class="with-sidebar"><article><h1>Title</h1><p>{0}</article></div>',
        '<article class="has-comments"><h1>Title</h1><p>{0}</article>',
        '<main class="comments-open"><h1>Title</h1><p>{0}</main>',
        '<div class="sidebar-layout"><h1>Title</h1><p>{0}<div class="sidebar">More</div></div>',
        '<div class="post"><h1>Title</h1><p>{0}</div><div class="comments"><p>{0}<p>{0}</div>',
    ],
)
def test_names_of_outer_elements(page):
    assert main_text(page.format(LONG), None) == f"Title\n{LONG.strip()}"


def test_fixed_text_of_a_host(spark):
    page = "<article><h1>Title {0}</h1><p>Our readers like us.<p>{0} {1}<p>Write to the editor.</article>"
    rows = [(k, f"http://a.example/{k}", page.format(k, LONG)) for k in range(4)]
    rows += [(k, f"http://copies.example/{k}", page.format(4, LONG)) for k in range(4, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text.split("\n") for row in extract_text(pages).collect()}
    assert all(found[k] == [f"Title {k}", f"{k} {LONG}".strip()] for k in range(4))
    assert all(len(found[k]) == 4 for k in range(4, 8))


def test_headings_and_items_that_all_pages_share(spark):
    page = (
        "<article><h1>Soup {0}</h1><p>Soup {0} is good.<h2>Ingredients</h2><ul><li>Flour<li>{0} eggs</ul>"
        "<h2>Method</h2><p>Mix {0} times.<p>Serve hot.<p>Keep {0} bowls.<p>Write to us.</article>"
    )
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in extract_text(pages).collect():
        text = "Soup {0}|Soup {0} is good.|Ingredients|Flour|{0} eggs|Method|Mix {0} times.|Serve hot.|Keep {0} bowls."
        assert row.text.split("\n") == text.format(row.page_id).split("|")


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="the-search-for-water">Water</h2>', "Water"),
        ('<section id="social-policy"><h2>Social policy</h2><p>Text</section>', "Social policy\nText"),
        ('<p title="a hidden gem">Gem</p>', "Gem"),
        ('<p data-id="menu">Soup</p>', "Soup"),
        ('<p hidden>No</p><p style="Display : none">No</p><p class=menu>No</p>', ""),
        ('<section id="related-articles"><h2>Related articles</h2><p>No</section>', ""),
        ('<section id="comments"><h2>Comments</h2><p>No</section>', ""),
    ],
)
def test_attributes_that_mark_other_parts(part, text):
    page = f"<article><h1>Title</h1><p>{LONG}{part}</article>"
    assert main_text(page, None) == f"Title\n{LONG.strip()}\n{text}".strip()


def test_repeated_containers_are_no_root():
    page = "<div class=post><div class=part>{0}</div><ul><li>Item</ul><div class=part>{0}</div></div>"
    assert main_text(page.format(LONG), None).split("\n") == [LONG.strip(), "Item", LONG.strip()]


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 24))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [1.0, None]), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found[query]))
    assert set(found) == set(range(0, 1500, 20)) and hits / (75 * 20) > 0.9


@pytest.mark.parametrize("number", ["float", "double"])
def test_vectors_that_take_no_part(spark, number):
    """Only whole, finite vectors other than zero are kept, and they are shuffled in their own precision."""
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [None, 1.0], [1.0, None], [None, None], [nan, 1.0], [nan, None], [inf, 1.0], [1.0, -inf],
           [inf, None], [0.0, 0.0], [-0.0, 0.0]]
    good = [[0.0, 0.1], [-0.3, 0.0], [-1.0, -2.0], [3e38, 1.0]]
    rows = [*enumerate(odd + good), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{number}>")
    found = nearest_vectors(table, F.lit(True))
    kind = np.float32 if number == "float" else np.float64
    own = {k: np.array(v, kind).astype(np.float64) for k, v in enumerate(good, len(odd))}
    scores = {(row.query_id, row.vec_id): row.score for row in found.collect()}
    assert scores == {(a, b): pytest.approx(own[a] @ own[b]) for a in own for b in own if a != b}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "as array<double>" not in plan


def test_nearest_vectors_among_equal_ones():
    """Equal vectors score the same wherever they lie in a block, and the smaller id comes first."""
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(size=(701, 64))] * 5)
    ids = random.permutation(len(vectors))
    queries = random.normal(size=(150, 64))
    found = nearest_in_block(np.arange(150) - 1000, queries, ids, vectors, 20)
    place = np.argsort(ids)
    for start in range(0, len(found), 5):
        _, near, scores = zip(*found[start : start + 5], strict=True)
        assert len({place[k] % 701 for k in near}) == 1 and len(set(scores)) == 1
        assert list(near) == sorted(near)


def test_distances_to_buckets_are_shared():
    """A query visits the buckets whose cells are nearest, as worked out bucket by bucket."""
    points = np.random.default_rng(7).normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = HashTable(points, seed=1)
    assert max(len(cells) for cells, _ in table.parts) < table.buckets / 4
    projected = table.project(points)
    low = np.floor(projected / WIDTH) * WIDTH
    for query, visited in zip(projected[:20], table.visit(projected[:20]).T, strict=True):
        distance = (np.maximum(np.maximum(low - query, query - low - WIDTH), 0) ** 2).sum(axis=1)
        assert distance[visited].max() < distance[~visited].min()
        assert len(np.unique(low[visited], axis=0)) == LEAST + int(SHARE * table.buckets) + 1
