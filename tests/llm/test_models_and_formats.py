"""Learned models on held-out rows, archives on round trips, page text on made-up pages, neighbours on brute force."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import jobs
from churnlens.llm.html_text import extract_text, main_text
from churnlens.llm.language import fit_languages, identify_languages, keep_identified
from churnlens.llm.neighbours import fit_graph, nearest_neighbours
from churnlens.llm.toxicity import fit_toxicity, score_toxicity
from churnlens.llm.warc import digest_of, read_archives, write_archives

DOCS = "doc_id long, text string"


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("lang").alias("truth"))
    found = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["truth"]).mean() > 0.98 and found["score"].between(0, 1).all()


def test_texts_in_no_known_language(spark, sf001):
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    # Made-up texts: null, empty, no letters, one word, another script, and a very long one.
    texts = [None, "", "12 + 3 !?", "The.", "Съешь же ещё этих мягких французских булок да выпей же чаю " * 3, "the and of to " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "and the", "x")], DOCS + ", score string")
    got = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and got[0]["score"] == 0
    assert [got[i]["rejected"] for i in range(6)] == [True, True, True, False, True, False] and got[5]["lang_pred"] == "en"
    assert {r["doc_id"] for r in keep_identified(docs, model).collect()} == {3, 5, None}


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], DOCS)
    model = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r["lang_pred"], r["rejected"]) for r in identify_languages(docs, model).collect()} == {("und", False), ("und", True)}
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up documents of neutral words; 'badword' marks one category, and with 'worse' another."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        words = [f"n{'abcdefghij'[j]}x" for j in rng.integers(0, 10, 40)]
        rude, severe = int(i % 4 == 0), int(i % 8 == 0)
        rows.append((i, " ".join(words + ["badword"] * rude + ["Worse,"] * severe), rude, severe))
    return spark.createDataFrame(rows, DOCS + ", rude int, severe int")


def test_chain_scores_unseen_documents(spark, rated):
    labels = rated.where("doc_id < 600").drop("text")
    labels = labels.unionByName(labels.limit(5)).unionByName(spark.createDataFrame([(None, 1, 1), (599, None, None), (-5, 1, 1)], labels.schema))
    model = fit_toxicity(rated, labels, ["rude", "severe"])
    assert len(model.weights[1]) == len(model.weights[0]) + 1
    scored = score_toxicity(rated.where("doc_id >= 600"), model).toPandas().sort_values("doc_id")
    assert ((scored["rude"] > 0.5) == (scored["doc_id"] % 4 == 0)).all() and ((scored["severe"] > 0.5) == (scored["doc_id"] % 8 == 0)).all()
    odd = score_toxicity(spark.createDataFrame([(None, None), (1, ""), (2, "badword " * 100_000)], DOCS), model).collect()
    assert [r["rude"] > 0.5 for r in odd] == [False, False, True]


def test_no_labels_means_no_toxicity(spark, rated):
    model = fit_toxicity(rated, rated.select("doc_id", "rude", "severe").limit(0), ["rude", "severe"])
    assert score_toxicity(rated, model).agg(F.max("rude"), F.max("severe")).first()[0] < 1e-6


def test_archives_round_trip(spark, tmp_path):
    big = "ü" * 400_000
    pages = [(5, "http://a/", "<p>x</p>"), (3, "http://a b/\r\nX: y", "<p>x</p>"), (7, None, None), (6, "u", ""), (9, "u", big), (8, "u", "Content-Length: 1\r\n\r\n"), (None, "n", "<p>x</p>"), (3, "again", "<p>x</p>")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, bundle string").repartition(3)
    index = write_archives(df, f"file://{tmp_path}/arc")
    got = sorted((r["page_id"] or -1, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in read_archives(index, f"file://{tmp_path}/arc").collect())
    first = {"<p>x</p>": 3, "": 6}
    want = []
    for i, _, html in pages:
        data, at = (html or "").encode(), first.get(html or "", i)
        want.append((i or -1, len(data), digest_of(data), "response" if i == at else "revisit", None if i == at else at))
    assert got == sorted(want)
    assert {r["frame"] for r in index.collect()} >= {0}
    kept = write_archives(df, f"file://{tmp_path}/all", min_bytes=100)
    assert {r["record_type"] for r in read_archives(kept, f"file://{tmp_path}/all").collect()} == {"response"}
    assert read_archives(write_archives(df.limit(0), f"file://{tmp_path}/none"), f"file://{tmp_path}/none").collect() == []


PROSE = "The cat sat on the mat and it was the best of all the mats that were to be found in the house."


@pytest.mark.parametrize("html, want", [
    (None, ""),
    ("", ""),
    ("<title>T</title><nav><a href=x>Home</a></nav><article><h1>Cats &amp; mats</h1><p>%s<p>Yes.</article><footer>&copy; me</footer>" % PROSE, f"Cats & mats\n{PROSE}\nYes."),
    ("<body><div id=sidebar><p>%s</p></div><div><p>%s</p><p>Short&nbsp; one</p></div><div class='reader-comments'><p>%s</p></div>" % ((PROSE,) * 3), f"{PROSE}\nShort one"),
    ("<article><header><h1>Title</h1></header>Only short.<script>var a = '<p>no</p>'</script><style>p{}</style></article>", "Title\nOnly short."),
    ("<main><p><b>%s<br>Next<p>a<i>b</i>c &lt;tag&gt; &#233;</main><form>%s</form>" % (PROSE, PROSE), f"{PROSE} Next\nabc <tag> é"),
    ("<div><ul><li><a>One link</a></li><li><a>Two links</a></li></ul></div><p>%s</p></div></section>" % PROSE, PROSE),
])
def test_main_text(html, want):
    assert main_text(html) == want


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body><p>%s",
    "<head><title>T</title><p>%s</p>",
    "<div><button>Share</div><p>%s</p><button>More</button>",
    "<div><svg><path d=''></div>\n<p>%s</p><svg><g></g></svg>",
    "<div><select><option>One</select><button><div>Buy</div> now</button></div><p>%s</p>",
    "<canvas>\n<p>%s</p>",
    "<object>\n<p>%s</p>",
])
def test_forgotten_end_tags_hide_nothing(html):
    assert main_text(html % PROSE) == PROSE


@pytest.mark.parametrize("html", [
    "<body class='no-sidebar'><p>%s</p></body>",
    "<main id=menu-page><p>%s</p></main>",
    "<article class='post comment-open'><p>%s</p></article>",
    "<div class='content-sidebar-wrap'><article><p>%s</p></article><div class=sidebar><p>{0}</p></div></div>",
    "<div class='content-sidebar-wrap'><main><p>%s</p></main></div><div class=cookie-notice><p>{0} {0}</p></div>",
    "<div class='ads-on'><p>%s</p><div id=comments><p>{0}</p><p>{0}</p></div></div><footer><p>{0}</p></footer>",
    "<main><div class='nav-open'><p>%s</p></div></main>",
    "<article><p>%s</p><div class=related><article><p>{0}</p></article></div></article><div id=comments><article class=comment><p>{0} {0}</p></article></div>",
    "<div><p>%s</p></div><div id=comments><article><p>{0} {0}</p></article></div>",
])
def test_names_on_what_holds_the_article(html):
    assert main_text(html.format("It is said that this is not a part of the article, but one of the things around it.") % PROSE) == PROSE


def test_page_rows_survive(spark):
    pages = spark.createDataFrame([(1, None, None, 3), (None, "u", f"<p>{PROSE}é", 3), (2, "u", "<", 3)], "page_id long, url string, html string, text int")
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in extract_text(pages).collect()}
    assert got[1] == (None, "", 0) and got[None] == ("u", PROSE + "é", len(PROSE) + 1) and extract_text(pages.limit(0)).collect() == []


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    x = (centres[rng.integers(0, 12, 3000)] + 0.7 * rng.standard_normal((3000, 16))).astype(np.float32)
    x[100:400] = x[100]  # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0]), (None, x[0].tolist()), (3005, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=5, list_rows=100).toPandas()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -9
        want = np.lexsort((np.arange(3000), -score.round(12)))[:5]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(mine["score"], score[mine["vec_id"]])
        hits += len(set(want) & set(mine["vec_id"]))
    assert hits / 300 > 0.95
    assert got[got["query_id"] == 200].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]


def test_centroids_are_fitted_in_little_memory(spark):
    rows = np.random.default_rng(4).standard_normal((20_000, 32)).astype("float32")
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "rep long, vector array<float>")
    tracemalloc.start()
    graph = fit_graph(df, len(rows), list_rows=4, max_rows=len(rows))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(graph.centroids) == 5_000
    assert peak < 80 << 20


def test_neighbours_are_found_among_many_lists(spark):
    """Vectors without clusters, whose neighbours lie scattered over many of the 1,200 lists."""
    x = np.random.default_rng(8).standard_normal((12_000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id % 40 = 0"), k=5, list_rows=10).toPandas().groupby("query_id")["vec_id"].agg(set)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = unit[::40] @ unit.T
    score[np.arange(300), np.arange(0, 12_000, 40)] = -9
    want = np.argsort(-score, axis=1)[:, :5]
    assert np.mean([len(got[40 * i] & set(w)) / 5 for i, w in enumerate(want)]) > 0.97


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(2, [1.0, 0.0]), (1, [2.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours(df, df.where("vec_id = 3"), k=5).orderBy("rank").collect()]
    assert got == [(3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and docs.count() * 0.7 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), sf0001).collect() == []
    out = corpus_pipeline.run(spark, sf0001)
    assert {"shard", "slot"} < set(out.columns) and out.select("doc_id").distinct().count() > 50


def test_article_keeps_its_links():
    # A made-up article with a linked heading, a paragraph that is one link, and a list of sources.
    lines = ["A linked heading", PROSE, "A paragraph that is one link", "Sources", "First source", "Second source"]
    html = "<h2><a href=x>{}</a></h2><p>{}</p><p><a href=y>{}</a></p><h3>{}</h3><ul><li><a href=1>{}</a></li><li><a href=2>{}</a></li></ul>"
    menu = "<nav><a href=m>Menu</a></nav>"
    assert main_text(f"{menu}<article>{html.format(*lines)}</article>") == "\n".join(lines)


def test_pages_in_other_languages():
    text = "Это первый абзац статьи, в котором рассказывается о том, как живут люди в этом городе и что они делают каждый день."
    page = f"<body><ul><li><a href=1>Меню</a><li><a href=2>Все новости нашего города за сегодня и за вчера, а также за весь год</a></ul><div><p>{text}</p><p>{text}</p></div></body>"
    assert main_text(page) == f"{text}\n{text}"


def test_only_letters_have_a_language(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(["½", "3² = 9", "the end", "Ⅷ"])], "doc_id int, text string, lang string")
    found = identify_languages(docs, fit_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "en", "und"]


def test_tiny_and_huge_vectors(spark):
    """The nearest of made-up vectors by direction, whatever their length."""
    rows = [(0, [1e-35, 0.0]), (1, [2e-35, 1e-37]), (2, [1e200, 1e200]), (3, [0.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3]
    assert [r.score for r in found] == pytest.approx([1 / (1 + 0.005**2) ** 0.5, 0.5**0.5, 0.0])
