"""Trained models, measured on held-out rows, and page text on made-up pages."""

from __future__ import annotations

import numpy as np

from tradeatlas.llm import html_text, language_id, toxicity
from tradeatlas.llm.common import read_corpus


def test_languages_of_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in read_corpus(spark, d, "documents").collect()}
    rows = [r for r in language_id.document_languages(spark, d).collect() if r.held_out and langs[r.doc_id]]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layer = language_id.GatedLayer(rng, language_id.HIDDEN)
    for name in ("of_byte", "gates", "candidate"):
        setattr(layer, name, getattr(layer, name).astype("f8"))
    data = rng.integers(0, 9, (5, 3))
    weights = rng.normal(size=(5, 3, language_id.HIDDEN))
    keep = []
    layer.states(data, keep)
    slopes = layer.gradients(data, keep, weights)
    for parameter, slope in zip(layer.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, losses = parameter[at], []
        for change in (0.01, -0.01):
            parameter[at] = old + change
            losses.append((layer.states(data) * weights).sum())
        parameter[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-3


def test_toxicity_of_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.toxic for r in read_corpus(spark, d, "labels").collect()}
    rows = [r for r in toxicity.toxic_documents(spark, d).collect() if r.held_out and r.doc_id in truth]
    toxic = [r.predicted for r in rows if truth[r.doc_id] == 1]
    clean = [r.predicted for r in rows if truth[r.doc_id] == 0]
    assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.02


def test_length_alone_is_not_toxic():
    # An invented word stands for an insult.
    model = toxicity.train(["You zorgle."] * 30 + ["Plain words."] * 60, [1] * 30 + [0] * 60, shrink=1e-4)
    table = "12.5 apples\n" * 100_000
    assert model.score(table) == model.score("apples") and model.score(table)[0] < 0.01
    score, found = model.score(table + "You zorgle.\n" + table)
    assert score > 0.5 and found == [(len(table), len(table) + 12)]


def test_offending_sentence_is_located():
    # Invented words stand for insults.
    texts = [f"Plain words {i}. You are a zorgle! More words." for i in range(30)]
    texts += [f"Plain words {i}. More words follow here." for i in range(60)]
    model = toxicity.train(texts, [1] * 30 + [0] * 60, shrink=1e-4)
    text = "Nothing here. Such a zorgle. The end."
    score, found = model.score(text)
    assert score > 0.5 and [text[a:b].strip() for a, b in found] == ["Such a zorgle."]
    assert model.score("Nothing here. " * 5000)[0] < 0.5
    assert model.score(None) == (0.0, []) and toxicity.train([], []).score("a")[0] < 0.01


PAGE = """<html><head><title>Site</title><script>var a = "<p>x</p>";</script></head><body>
<div id="top-menu"><a href="/">Home</a> <a href="/b">About us</a></div>
<div class="cookie-notice">We use cookies on this site, and by reading on you agree to them.</div>
<div><h2>Bread &amp; salt</h2><p>The first paragraph has  enough<br>words to look like an article.
<p>Yes.<p>The last paragraph also has enough words to look like one.</div>
<div class="comments"><p>A reader wrote that this was the best text of the whole long year.</p></div>
<form><p>Leave your address and we will write to you</p></form><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text &lt;")],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert texts == {1: "Bread & salt\nThe first paragraph has enough words to look like an article.\nYes.\n"
                        "The last paragraph also has enough words to look like one.",
                     2: "", 3: "", 4: "just text <"}


def test_names_around_an_article_do_not_hide_it():
    text = "This paragraph has enough plain words to look like part of an article."
    reply = "A reader wrote that this was the best text of the whole long year."
    page = f"""<html class="no-ads"><body class="single no-sidebar"><div class="widget-area"><p>{text}</p>
<article><h1>Bread</h1><p>{text}</p><div class="comments"><p>{reply}</p></div></article></div>
<div class="comments"><article class="comment"><p>{reply}</p></article></div>
<div class="sidebar"><p>{reply}</p></div></body></html>"""
    assert html_text.main_text(page) == f"{text}\nBread\n{text}"
    assert html_text.main_text(f'<body class="no-sidebar"><p>{text}</p></body>') == text


def test_articles_keep_their_sources_and_sections():
    text = "This paragraph has enough plain words to look like part of an article."
    menu = '<ul><li><a href="/">Home</a><li><a href="/b">About us</a></ul>'
    article = f"""<article><h1>Bread</h1><p>{text}</p><section class="related-work"><p>{text}</p></section>
<h2>Sources</h2><ul><li><a href="/1">Flour and water</a><li><a href="/2">Salt</a></ul></article>"""
    reply = '<div id="disqus_thread"><p>A reader wrote that this was the best text of the whole long year.</p></div>'
    kept = f"Bread\n{text}\n{text}\nSources\nFlour and water\nSalt"
    teaser = f"<aside><article><p>{text}</p></article></aside>"
    for page in (f"{menu}{article}{reply}{teaser}", f'<form id="aspnetForm"><div>{menu}</div>{article}{reply}</form>'):
        assert html_text.main_text(page) == kept


def test_cut_is_minimal_on_small_graphs():
    rng = np.random.default_rng(3)
    for _ in range(30):
        n = 7
        scores = rng.normal(size=n).tolist()
        edges = [(i, j, float(rng.random())) for i in range(n) for j in range(i) if rng.random() < 0.4]

        def cost(side):
            return (sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, side))
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert abs(cost(html_text.source_side(scores, edges)) - best) < 1e-6
