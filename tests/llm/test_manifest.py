"""The dataset manifest against a plain recursive Merkle tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from stemflow.llm.manifest import COLUMNS, folded, merkle_manifest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def top(digests: list[str], fanout: int) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i:i + fanout]) for i in range(0, len(digests), fanout)]
    return digests[0]


def some_rows() -> list[tuple]:
    rows = [(i, "ab"[i % 7 == 0], "en", i, f"Tëxt {i}", "other") for i in range(60)]
    rows += [(3, None, None, None, None, None), (None, None, "en", 1, "", ""), (None, None, "en", 1, "", "")]
    return rows + [(1, "é", "en", 1, "a lone row", ""), (2, "Z", "de", 5, "x" * 200_000, "")] + rows[:1]


def test_roots_equal_a_plain_tree_and_proofs_lead_there(spark):
    rows = some_rows()
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    subroots = {}
    for source, held in groups.items():
        held.sort(key=lambda r: (r[0] is not None, r[0] or 0, sha(*map(written, r[:5]))))
        subroots[source] = top([sha(*map(written, r[:5])) for r in held], 4)
    ordered = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root = top([subroots[s] for s in ordered], 4)

    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest(docs, carried=["source"], fanout=4).withColumn(
        "reached", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.leaf for r in found) == sorted(sha(*map(written, r[:5])) for r in rows)
    assert all(r.root == root == r.reached and r.subroot == subroots[r.source] for r in found)


def test_a_changed_row_misses_the_root(spark):
    docs = spark.createDataFrame(some_rows(), SCHEMA)
    late = row_digest(*[F.upper(c) if c == "text" else F.col(c) for c in COLUMNS])
    found = merkle_manifest(docs.withColumn("late", late), carried=["late"]).select(
        (F.col("late") == F.col("leaf")).alias("same"),
        (folded(F.col("late"), F.col("proof")) == F.col("root")).alias("verified")).collect()
    assert {r.same for r in found} == {True, False}
    assert all(r.same == r.verified for r in found)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
