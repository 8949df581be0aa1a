"""Language centroids and window filling against plain versions on made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from stemflow.llm import language
from stemflow.llm.language import fit_languages, predict_languages, triple_counts
from stemflow.llm.packing import fullest

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "ung", "acht", "ig"], "cc": ["é", "oux", "ais", "que"]}


def made_up(name: str, number: int) -> str:
    """Invented words of one invented language."""
    draw = random.Random(f"{name}{number}")
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 4))) for _ in range(60))


def test_nearest_centroid_equals_brute_force_and_rejects_other_languages(spark):
    rows = [(i, made_up(n, i), n) for i in range(60) for n in ("aa", "bb")]
    rows += [(900, None, "aa"), (901, "12 34", "bb"), (902, made_up("cc", 1), None), (903, rows[0][1], "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert sorted(set(model.languages)) == ["aa", "bb"]
    assert len(model.languages) <= 2 * language.CENTROIDS
    learned = {t for _, t, n in rows if n and t and triple_counts(t) is not None}
    held = np.sum([triple_counts(t) > 0 for t in learned], axis=0)
    assert np.allclose(model.rarity, np.log((1 + len(learned)) / (1 + held)) + 1)

    new = [(i, made_up(n, 1000 + i), n) for i in range(30) for n in SYLLABLES]
    got = {(r.doc_id, r.text): r for r in predict_languages(
        spark.createDataFrame([(i * 3 + "abc".index(n[0]), t, n) for i, t, n in new], docs.schema), model)
        .withColumnRenamed("lang_pred", "text").collect()}
    assert len(got) == len(new)
    for i, text, name in new:
        weights = np.log1p(triple_counts(text)) * model.rarity
        near = [float(c @ weights / np.linalg.norm(weights) / np.linalg.norm(c)) for c in model.centroids]
        row = got[i * 3 + "abc".index(name[0]), model.languages[int(np.argmax(near))]]
        assert abs(row.score - max(near)) < 1e-9
        assert name == "cc" or row.text == name
    rejected = {n: sum(r.rejected for (i, _), r in got.items() if i % 3 == "abc".index(n[0])) for n in SYLLABLES}
    assert rejected["cc"] == 30 and rejected["aa"] + rejected["bb"] <= 6


def test_windows_are_filled_as_well_as_any_choice_could():
    draw = random.Random(8)
    for _ in range(300):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        capacity = draw.randint(1, 60)
        choices = itertools.product(*[range(n + 1) for n in counts.values()])
        sums = (sum(length * n for length, n in zip(counts, choice)) for choice in choices)
        chosen = fullest(counts, capacity)
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= capacity)
