"""Page texts, embedding neighbours and the whole pipeline on small made-up rows."""

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import annsearch, pagetext


def test_main_text_of_an_article(spark):
    page = ("<html><head><title>T</title><script>var a = '</p>';</script></head><body><nav><a href='/x'>Menu</a></nav>"
            "<div class='ad box'>Buy</div><article><h1>Head &amp; tail</h1><p>One <b>bold</b>\n word<br>more<p>Two"
            "<form><input>Mail</form><section id='comments'><article>First!</article></section></article><footer>&copy;</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>bare &lt;text")]
    out = {r["page_id"]: r["text"] for r in pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {1: "Head & tail\n\nOne bold word more\n\nTwo", 2: "", 3: "", 4: "bare <text"}


@pytest.mark.parametrize("page, text", [
    ("<article class='post comments-open'><p>All of it</p></article>", "All of it"),
    ("<article><div class='entry-header'><h1>Title</h1></div><p>Text</p></article>", "Title\n\nText"),
    ("<article><p class='related-work'>Work like this</p><div class='comment-list'>First!</div></article>", "Work like this"),
    ("<div class='site-header'>Name</div><main><div class='header'>Title</div><p>Text</p><div class='cookie-notice'>OK?</div></main>", "Title\n\nText")])
def test_class_names_do_not_cost_an_article_its_text(spark, page, text):
    out = pagetext.main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")).first()
    assert out["text"] == text


def test_template_of_a_site_without_articles_goes(spark):
    page = "<body><div><p>Welcome to our site</p></div><div><p>Story {0} begins</p><p>and ends {0}</p></div><div><p>Call us</p></div></body>"
    rows = [(i, "https://b.example/", page.format(i)) for i in range(8)] + [(9, "https://c.example/", page.format(9))]
    out = {r["page_id"]: r["text"] for r in pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Story 3 begins\n\nand ends 3"
    assert out[9] == "Welcome to our site\n\nStory 9 begins\n\nand ends 9\n\nCall us"  # a single page has no template


def test_template_inside_articles_goes(spark):
    page = ("<body><article id='post-{0}'><h1>Story {0}</h1><p>Begins {0}</p>{1}<p class='w-1/2'>Read our other stories</p><div class='x7'>Try our tea</div>"
            "</article></body>")
    rows = [(i, "https://d.example/", page.format(i, f"<p>Goes on {i}</p>" * (i % 3))) for i in range(8)]
    out = {r["page_id"]: r["text"] for r in pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Story 3\n\nBegins 3" and out[4] == "Story 4\n\nBegins 4\n\nGoes on 4"


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><p>Welcome to our site</p><div>{0}</div></body>"
    texts = ["The story with copies"] * 9 + [f"Story {i}" for i in range(5)]
    rows = [(i, "https://e.example/", f"<!-- {i} -->{page.format(text)}") for i, text in enumerate(texts)]
    out = {r["page_id"]: r["text"] for r in pagetext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == dict(enumerate(texts))


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(150, 24))
    points = np.concatenate([centres + random.normal(size=centres.shape) * s for s in (0, 0.1, 0.2)]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, points[0].tolist()), (901, None), (902, [0.0] * 24), (903, [float("nan")] * 24)]
    out = {r["vec_id"]: r for r in annsearch.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=16).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    unit = np.concatenate([unit, unit[:1]])
    near = unit @ unit.T >= 0.95
    ids = [*range(len(points)), 900]
    assert sum(out[i]["n_links"] for i in ids) >= 0.9 * (near.sum() - len(ids))
    assert all(out[i]["n_links"] <= near[k].sum() - 1 for k, i in enumerate(ids))
    assert out[900]["component_id"] == 0 and all(out[i]["n_links"] == 0 and out[i]["component_id"] == i for i in (901, 902, 903))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert annsearch.near_duplicates(empty).count() == 0


def test_links_count_for_both_vectors(spark):
    # Two clusters with one vector close to the border between them, which probes both; the vectors of the other cluster don't.
    angles = np.r_[[-0.26] * 20, [0.3] * 20, 0.045]
    points = np.zeros((len(angles), 64))
    points[:, 0], points[:, 1] = np.cos(angles), np.sin(angles)
    points[:, 2:] += np.random.default_rng(5).normal(size=(len(angles), 62)) * 0.001
    rows = [(i, v.tolist()) for i, v in enumerate(points.astype(np.float32))]
    out = {r["vec_id"]: r for r in annsearch.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [out[i]["n_links"] for i in range(len(rows))] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()
    assert {r["component_id"] for r in out.values()} == {0}


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, i / 100] + [0.5] * n) for i, n in enumerate((2, 2, 6, 6, 9))]
    out = annsearch.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out} == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (0, 4)}


def test_pipeline_keeps_document_columns_up_to_packing(spark, tmp_path):
    words = "amber basil cedar delta ember fjord grove heron inlet jetty knoll larch".split()
    pick = np.random.default_rng(2)
    rows = [(i, " ".join(pick.choice(words, 40)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(70, rows[0][1], "en", "s0", 1), (71, None, None, None, None), (None, "", None, "s1", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} <= {*range(60), 71, None} and len({r["doc_id"] for r in packed}) > 40
