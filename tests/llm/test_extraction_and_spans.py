"""Main text behind misleading names, message passing on small trees, and spans of personal data (all made up)."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from stemflow.llm import main_text
from stemflow.llm.disclosure import passes_luhn, personal_data, personal_spans, sanitised
from stemflow.llm.main_text import AROUND, CONTENT, FEWEST, OTHER, PRIOR, PageModel, fit_pages, page_tree

PROSE = [f"Paragraph number {i} tells a little more of the story, and ends with a full stop." for i in range(8)]


@pytest.fixture(scope="module")
def model(spark):
    page = ("<html><body><nav class=menu><a href=/>Home</a> <a href=/b>More</a></nav><article>{}</article>"
            "<div class=comments><p>{}</p></div><footer>All rights reserved.</footer></body></html>")
    rows = [(i, page.format("".join(f"<p>{p}</p>" for p in PROSE[:i % 8 + 1]), "I do not agree at all.")) for i in range(60)]
    rows += [(1000 + i, "<p>unmarked</p>") for i in range(500)]
    return fit_pages(spark.createDataFrame(rows, "page_id long, html string"))


@pytest.mark.parametrize("name", ["col", "col has-sidebar", "no-header wide", "share-price", "tags-page"])
def test_an_article_survives_the_name_of_its_wrapper(model, name):
    page = (f'<html><body><ul class="menu"><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul>'
            f'<div class="{name}">{"".join(f"<p>{p}</p>" for p in PROSE)}</div>'
            f'<div class="comments"><p>What a strange thing to say.</p></div></body></html>')
    assert model.extract(page) == " ".join(PROSE)


def test_learning_does_not_depend_on_pages_without_a_mark(spark, model, monkeypatch):
    monkeypatch.setattr(main_text, "MAX_TRAINING_PAGES", 60)
    rows = [(i, f"<body><article><p>{PROSE[0]}</p></article></body>") for i in range(60)]
    few = fit_pages(spark.createDataFrame(rows, "page_id long, html string"))
    rows += [(60 + i, "<p>unmarked</p>") for i in range(600)]
    many = fit_pages(spark.createDataFrame(rows, "page_id long, html string"))
    assert np.allclose(few.weights, many.weights) and not np.allclose(few.weights, PRIOR)


def test_marginals_equal_a_sum_over_all_assignments():
    below = FEWEST / FEWEST.sum(axis=1, keepdims=True)
    model = PageModel(PRIOR, below)
    nodes, _ = page_tree("<div class=menu><p>One two three.<p>four</div><section><p>Some more words here.</section>")
    features = main_text.node_features(nodes)
    odds, aside = np.exp(np.clip(features @ PRIOR, -30, 30)), np.exp(PRIOR[1])
    totals, whole = np.zeros(len(nodes)), 0.0
    for kinds in product((OTHER, CONTENT, AROUND), repeat=len(nodes)):
        weight = 1.0
        for i, (kind, node) in enumerate(zip(kinds, nodes)):
            around = (aside if features[i, 1] else 1) * (1 if features[i, 5] else main_text.TEXT_AROUND)
            weight *= (1e-9 if node.tag in main_text.WHOLE else 1, odds[i], around)[kind]
            weight *= below[kinds[node.parent], kind] if i else 1
        whole += weight
        totals += weight * (np.array(kinds) == CONTENT)
    assert np.allclose(model.marginals(nodes, names_decide=False), totals / whole)


def spans_by_plain_patterns(text: str) -> list[tuple[int, int, str]]:
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19
                 and passes_luhn(re.sub("[ -]", "", m))),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    found = [(m.start(), m.end(), order, kind) for order, (kind, pattern, fits) in enumerate(patterns)
             for m in re.finditer(pattern, text) if fits(m[0])]
    return [(start, end, kind) for start, end, _, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def test_spans_equal_plain_patterns_on_random_text():
    rng = random.Random(4)
    parts = ["a.b", "@", "x-1", ".", "com", " ", "1", "255", "4111 1111 1111 1111", "+49", "(30)", "-", "0", "12345", "é", "..", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(20_000)]
    found = [personal_spans(text) for text in texts]
    assert found == [spans_by_plain_patterns(text) for text in texts] and sum(map(bool, found)) > 1000


def test_revealing_words_go_wherever_letters_change_length(spark):
    # Every mention of one address stands near the same two rare words, in unrelated places.
    rng = random.Random(7)
    def fill() -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))

    texts = [f"{fill()} zorblax {'x' * 500} mail me@example.com {fill()}" for _ in range(12)]
    texts += ["İİİİ here zorblax again and on", "nothing to hide"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert [texts[12][s.start:s.end] for s in found[12]] == ["zorblax"] and found[13] == []
    cleaned = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert cleaned[12] in ("İİİİ here [word] again and on", "İİİİ here  again and on")
