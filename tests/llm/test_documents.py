"""Document operators on made-up rows, odd ones included, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stemflow.llm import disclosure, packing, toxicity
from stemflow.llm.components import connected_components
from stemflow.llm.curriculum import mix_sources, source_targets
from stemflow.llm.language import fit_languages, predict_languages
from stemflow.llm.near_duplicates import near_duplicates

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, words int, size int, label int, found int, key int, __spans int, __id int")
OPERATORS = {
    "near_duplicates": near_duplicates,
    "mix_sources": mix_sources,
    "personal_data": disclosure.personal_data,
    "sanitised": disclosure.sanitised,
    "pack_documents": packing.pack_documents,
    "predict_languages": lambda docs: predict_languages(docs, fit_languages(docs)),
    "score_toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity(
        docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
}


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], 0, "x", 1, 2, 3, 4, 5, 6, 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, tied and repeated texts, rows without an id or a source."""
    texts = [None, "", " \n\t", "one", "one two", "word " * 60_000, "x" * 200_000, "é, Ünï çødé 漢字 🙂 \x00 \x0b",
             "mail a@b.example.com now", "mail a@b.example.com now", "1 2 3"]
    docs = documents(spark, texts, ["a", None, "b"] * 3 + [None, "c"])
    extra = docs.where("doc_id in (0, 4, 8)")
    return docs.unionByName(extra).unionByName(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_rows_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).collect()
    assert len(rows) >= odd.count()
    assert {r.doc_id for r in rows} == {*range(11), None}
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(99, i) for i in range(70, 90)] + [(5, 5), (None, 3), (98, 99)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 10 for i in range(11, 61)} | {i: 70 for i in [*range(71, 90), 98, 99]}
    assert got == want


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("stemflow.llm.near_duplicates.TILE_TEXTS", 20)   # several tiles per group
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(80)]
    texts = []
    for n in range(120):
        words = list(base) if n % 3 else [f"v{draw.randrange(900)}" for _ in range(60)]
        for _ in range(n % 7):
            words[draw.randrange(len(words))] = f"u{draw.randrange(10_000)}"
        texts.append(" ".join(words).upper() if n % 5 == 0 else "\n".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)})
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_duplicates(documents(spark, texts), words=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert 1 < len(set(component)) < len(texts)


def test_maximal_segments_equal_brute_force():
    def split(scores, start=0):
        """The best segment, then the same on either side of it."""
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores))
                    for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, i, j = best
        return split(scores[:i], start) + [(start + i, start + j - 1, best[0])] + split(scores[j:], start + j)

    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.choice([-7, -5, -3, -1, 2, 4, 8, 16]) + draw.random() / 100 for _ in range(draw.randrange(14))]
        got = toxicity.maximal_segments(np.array(scores, dtype=float))
        assert [g[:2] for g in got] == [w[:2] for w in split(scores)]


def test_toxicity_and_language_on_held_out_documents(spark):
    from stemflow.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = jobs.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    right = (judged.predicted == 1) & (judged.toxic == 1)
    assert right.sum() / (judged.predicted == 1).sum() > 0.9
    assert right.sum() / (judged.toxic == 1).sum() > 0.85
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    told = jobs.document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert told.where("lang = lang_pred").count() > 0.98 * told.count()


def test_targets_share_out_the_excess(spark):
    sizes = {"a": 1, "b": 50, "c": 1000, None: 9}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    weight = {"a": 5, "b": 2, "c": 1, None: 5}
    want, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:   # cap one round after the other until none is above
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        for s in above or open_:
            want[s] = 3.0 * sizes[s] if above else share * weight[s]
        left -= sum(3.0 * sizes[s] for s in above)
        open_ = open_ - above if above else set()
    assert got == pytest.approx(want)


def test_mix_meets_its_targets_in_schedule_order(spark, monkeypatch):
    monkeypatch.setattr("stemflow.llm.curriculum.SUMMED_TOGETHER", 5)
    docs = documents(spark, ["w " * (1 + i * 7 % 23) for i in range(200)], ["abcd"[min(3, i % 9)] for i in range(200)])
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in "abcd":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).join(
        docs.select("doc_id", "source"), "doc_id").collect()))


def test_personal_data_patterns():
    # Made-up data; the card numbers only fit the check digit.
    text = ("x a.b@c.example.com_y@d.org or 10.0.0.256 or 1.2.3.4.5 or +1 (578) 555-6437 or 4918 1871 2863 5271 "
            "or 4918187128635272")
    found = [(text[a:b], kind) for a, b, kind in disclosure.personal_spans(text)]
    assert found == [("a.b@c.example.com", "email"), ("_y@d.org", "email"), ("1.2.3.4", "ip"),
                     ("+1 (578) 555-6437", "phone"), ("4918 1871 2863 5271", "card")]
    assert disclosure.personal_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def test_words_that_reveal_a_person_are_replaced(spark):
    # Made-up person: a nickname that only ever appears near one address.
    filler = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(40)]
    texts = [f"{f} reach zorblax at zed@mail.example.com {f[::-1]}" for f in filler[:8]] + filler + \
            ["zorblax again", "reach them at noon"] + [f"reach at {i}" for i in range(40)]
    clean = {r.doc_id: r for r in disclosure.sanitised(documents(spark, texts)).collect()}
    assert "zorblax" not in clean[48].text and clean[48].text.endswith("again")
    assert "[email]" in clean[0].text and clean[49].text == "reach them at noon"
    assert clean[10].text == texts[10] and clean[10].__getitem__("__id") == 7


def test_words_of_a_fixed_phrase_reveal_but_near_copies_prove_nothing(spark):
    # Made-up people: one always signs with the same words, the other is named in a single text and its near copies.
    filler = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(60)]
    before, after = (" ".join(f"{side}{j}" for j in range(10)) for side in ("greets", "signs"))
    signed = [f"{f} {before} zed@mail.example.com {after} {f}" for f in filler[:40]]
    copied = [f"{filler[50]} quibbix amy@mail.example.com {filler[51]} {filler[52]} copy{i}" for i in range(12)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(documents(spark, signed + copied + filler)).collect()}
    assert all("greets" not in clean[i] and "signs" not in clean[i] for i in range(40))
    assert all(clean[40 + i] == text.replace("amy@mail.example.com", "[email]") for i, text in enumerate(copied))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.expandvars(packing.TOKENIZER))
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["Word,", "and", "don't", "É.", "İ,", "42", "<|endoftext|>", "..."])
                      for _ in range(draw.randrange(400))) for _ in range(80)] + [None, "", "tail " * 3000]
    pieces = packing.pack_documents(documents(spark, texts), window=256).collect()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in used.values())
    assert sum(n < 256 for n in used.values()) <= 8


def test_one_copy_stays_of_texts_that_share_an_id_or_have_none(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(7, one), (7, two), (7, two), (3, f"{two} more"), (None, three), (None, three), (None, f"{three} more"),
            (None, one), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert len(kept) == 4 and {(7, one), (3, f"{two} more"), (None, "alone")} < set(kept)
    assert sum(text.startswith(three) for _, text in kept) == 1


def test_pipeline_stages_keep_their_promises(spark, odd, sf0001):
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    kept = corpus_pipeline.keep_one_copy(spark, odd, sf0001)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [*range(9), 10]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_packing_in_order_keeps_stretches_apart_and_every_id(odd):
    docs = odd.withColumn("stretch", F.coalesce(F.col("doc_id") % 3, F.lit(5)))
    whole = {(r.doc_id, r.doc_tokens) for r in packing.pack_documents(odd).collect()}
    found = packing.pack_in_order(docs, "stretch", window=64).collect()
    assert {(r.doc_id, r.doc_tokens) for r in found} == whole
    rows = Counter(r.doc_id for r in odd.collect())
    sequences, held = {}, Counter()
    for r in found:
        assert r.sequence_id >> packing.SEQUENCE_BITS == (5 if r.doc_id is None else r.doc_id % 3)
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        held[r.doc_id] += r.length
    assert held == {doc: rows[doc] * tokens for doc, tokens in whole}
    for places in map(sorted, sequences.values()):
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        total = sum(n for _, n in places)
        assert total == 64 or total & total - 1 == 0


def test_fullest_choice_equals_trying_all():
    rng = random.Random(8)
    for _ in range(300):
        counts = {rng.randint(1, 20): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        capacity = rng.randint(1, 40)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, capacity)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_training_sequences_follow_the_curriculum(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "PACKED_TOGETHER", 100)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = corpus_pipeline.mix_by_weight(spark, docs, sf001)
    mixed.write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    place = {r.doc_id: i for i, r in enumerate(mixed.select("doc_id").collect())}
    once = {r.doc_id for r in mixed.groupBy("doc_id").count().where("count = 1").collect()}
    packed = corpus_pipeline.pack(spark, stored, sf001).where("start = 0").collect()
    found = sorted((r.sequence_id, place[r.doc_id]) for r in packed if r.doc_id in once)
    files = {}
    for sequence, at in found:
        files.setdefault(sequence >> packing.SEQUENCE_BITS, []).append(at)
    stretches = [files[k] for k in sorted(files)]
    assert len(stretches) > 1 and all(max(a) < min(b) for a, b in zip(stretches, stretches[1:]))


def test_documents_that_share_an_id_are_mixed_apart(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (1, "three", "a"), (None, "four five six", "a"), (None, "x", "a")],
                                 "doc_id long, text string, source string")
    assert {r.text for r in corpus_pipeline.mix_by_weight(spark, docs, "").collect()} == {
        "one two", "three", "four five six", "x"}
