"""Near duplicates among texts that all share long passages; all texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from stemflow.llm import near_duplicates as nd
from stemflow.llm.shingles import shingle_set


def some_texts() -> list[str]:
    """Texts that take half of their words from one template, and near copies of some of them."""
    rng = random.Random(11)
    template = [f"t{rng.randrange(10**6)}" for _ in range(60)]
    texts = []
    for _ in range(260):
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        texts.append(template + own)
        for _ in range(rng.choice([0, 0, 0, 1, 3])):
            copy = template + own
            copy[rng.randrange(60, 120)] = "changed"
            texts.append(copy)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("tile", [100_000, 4])
def test_a_common_template_does_not_hold_texts_together(spark, monkeypatch, tile):
    monkeypatch.setattr(nd, "TILE_PRINTS", tile)
    texts = some_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = []
    plain = nd.confirmed_links
    monkeypatch.setattr(nd, "confirmed_links", lambda *a: (groups.append(a[-1]), plain(*a))[1])
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}

    sets = [set(shingle_set(text, 5).tolist()) for text in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root)) and len(set(root)) < len(root)
    assert max(r["count"] for r in groups[0].groupBy("group").count().collect()) < 12
