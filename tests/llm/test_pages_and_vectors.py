"""Page and vector operators on made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stemflow.llm import main_text, vector_search
from stemflow.llm.url_rules import judge_urls
from stemflow.llm.vector_duplicates import vector_duplicates
from stemflow.llm.vector_search import nearest_vectors

RULES = "host string, path string, verdict string"


def test_urls_equal_brute_force(spark):
    draw = random.Random(4)
    hosts = ["org", "example.org", "a.example.org", "com", "b.com", "x.b.com", "net", ""]
    paths = ["", "/", "/en/", "/en/1", "/en/12?q=/de/", "/de/x#/en/", "/EN/"]
    rules = list({(draw.choice(hosts), draw.choice(["/", "/en/", "/en/1", "/de/", ""]), None) for _ in range(14)})
    rules = [(h, p, draw.choice(["allow", "block"])) for h, p, _ in rules]
    urls = [f"http://{h.upper()}{p}" for h in hosts for p in paths] + [None, "", "no mark", "a://b://c/en/"]
    rows = [(i, u, "h", "p", "r", 1) for i, u in enumerate(urls + urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, path string, rule string, keys int")
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert len(got) == len(rows)
    for i, url, *_ in rows:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest[:min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[2:]), url
    assert judge_urls(pages, spark.createDataFrame([], RULES)).where("rule is not null").count() == 0


@pytest.fixture(scope="module")
def page_model(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    return main_text.fit_pages(pages)


def test_main_text_without_an_article_element(page_model):
    text = "These are made-up words of a story, and there are some more of them. " * 5
    page = f"""<html><head><title>No</title></head><body class="has-sidebar"><div id="topMenu"><ul><li><a href=x>Menu
        </a></li></ul></div><div class=cookie-notice>We set cookies here, accept them.</div><div class="post-body">
        <h1>Title &amp; more</h1><p>{text}<p>A <b>bo</b>ld
        end.</p><div class="comments"><p>{text} Nice!</p></div></div><form><label>Name</label></form>
        <script>var a = "</p>";</script><footer><p>All rights reserved by nobody at all.</p></footer></body></html>"""
    assert page_model.extract(page) == f"Title & more {text.strip()} A bold end."


def test_odd_pages(spark, page_model):
    pages = [None, "", "<", "<p", "<!--", "<script>x", "<div " * 2000, "<div>" * 3000 + "x", "</p></div>", "&#0;&bogus;"]
    rows = [(i, None, p, "t", 1) for i, p in enumerate(pages + pages[:2])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = main_text.main_texts(frame, page_model).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert main_text.main_texts(frame.limit(0), main_text.fit_pages(frame.limit(0))).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with copies and near copies, and rows that take no part."""
    random_ = np.random.default_rng(1)
    x = random_.normal(size=(900, 12))
    x[300:600] = x[:300] * 2 + random_.normal(size=(300, 12)) * 0.25
    x[600:700] = x[0]
    rows = [(i, [float(v) for v in row], i % 2, i, "u") for i, row in enumerate(x.astype(np.float32))]
    rows += [(900, None, 1, 0, "u"), (901, [0.0] * 12, 1, 0, "u"), (902, [float("nan")] * 12, 1, 0, "u"),
             (903, [None] + [1.0] * 11, 1, 0, "u"), (904, [1.0], 1, 0, "u"), (905, rows[0][1], None, 0, "u")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id int, vector string")
    return frame, x.astype(np.float32).astype(float)


def test_search_finds_nearly_all_neighbours(vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "VISITED_AT_LEAST", 100)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 200)
    frame, x = vectors
    x = np.vstack([x, x[0]])   # the vector without a label takes part in a search
    ids = np.array([*range(900), 905])
    got = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    found = 0
    for query, rows in got.items():
        scores = (x * x[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [r[0] for r in sorted(rows)] == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(scores[list(ids).index(i)]) for _, i, score in rows)
        found += len({i for _, i, _ in rows} & set(ids[order].tolist()))
    assert found >= 0.9 * 5 * len(got)
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [64, 4096])
def test_vector_duplicates_equal_brute_force(vectors, monkeypatch, tile):
    monkeypatch.setattr("stemflow.llm.vector_duplicates.TILE_VECTORS", tile)
    frame, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(900) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(900)
    for _ in range(900):
        wider = np.array([min([component[i], *component[linked[i]]]) for i in range(900)])
        if (wider == component).all():
            break
        component = wider
    got = {r.vec_id: r for r in vector_duplicates(frame).collect()}
    assert len(got) == 906
    assert [got[i].n_links for i in range(900)] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(900)] == component.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    assert vector_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 40, 4096])
def test_search_with_ties_repeated_rows_and_one_crowded_cell(spark, monkeypatch, size):
    """Whatever the size of a block, all rows are seen when all are to be visited."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", size)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    x = np.random.default_rng(3).integers(-2, 3, size=(90, 6)).astype(float)
    x[30:60] = x[0] = [1, 2, 0, 1, -1, 2]
    rows = [(i, row.tolist()) for i, row in enumerate(x)]
    frame = spark.createDataFrame(rows + rows[:10], "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, frame.where("vec_id % 4 = 0"), k=20).collect()
    usable = [i for i in range(90) if x[i].any()]
    want = {(q, rank, i, float(x[q] @ x[i])) for q in usable if q % 4 == 0 for rank, i in enumerate(
        sorted((i for i in usable if i != q), key=lambda i: (-(x[q] @ x[i]), i))[:20], start=1)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_a_query_meets_only_the_blocks_of_cells_it_visits():
    held = np.array([[3, 0, 2], [25, 1, 1], [4, 4, 4]])
    left, right = np.array([[0.0, 0], [1, 0], [2, 0]]), np.array([[0.0], [1], [2]])
    first, tiles = vector_search.stored_blocks(held, left, right, 10)
    assert tiles.reshape(3, 3)[1, 0] == 3 and tiles.sum() == 11
    filled = np.zeros(int((first + tiles).max()))
    for cell, count in enumerate(held.ravel()):
        filled[first[cell]:first[cell] + tiles[cell]] += count / tiles[cell]
    assert filled.max() <= 10 and filled.sum() == held.sum()


def test_vectors_sharing_an_id_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 2.0], 0), (3, [1.0, 1.0], 0), (None, [1.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_duplicates(frame).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 3), (None, None)}
