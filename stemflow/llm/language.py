"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of letter triples. Each language is described by
a few centroids, as it comes in several kinds of text; a new text gets the
language of the centroid at the smallest angle, and is marked as rejected
when even that one is further away than texts of the language usually are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.session import work_root

TEXTS_PER_LANGUAGE = 500   # texts to learn each language from, about; the same ones on every run
DIMENSIONS = 4096          # letter triples are hashed to so many
CENTROIDS = 4              # per language
USUAL = 0.001              # share of the learned texts that may lie beyond the distance of rejection
LANGUAGES_SENT = 100_000   # up to so many, every task gets the whole list of languages; more are joined by shuffle
UNKNOWN = "und"


@lru_cache
def _letters() -> np.ndarray:
    """Which of the first 65,536 code points are letters."""
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def triple_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed letter triple occurs; None if the text has no letter.

    Everything but letters counts as one space between words.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    codes = np.where(letter, codes, 32)[np.concatenate([[True], letter[1:] | letter[:-1]])]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
             ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of unit length with the language of each and how near its texts usually lie."""

    languages: list[str]
    centroids: np.ndarray
    nearest_usual: np.ndarray
    rarity: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is too far from it."""
        counts = triple_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids @ _unit(np.log1p(counts) * self.rarity)
        best = int(near.argmax())
        score = float(min(max(near[best], 0.0), 1.0))
        return self.languages[best], score, score < float(self.nearest_usual[best])


def _clustered(rows: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of unit vectors, starting from mutually distant ones."""
    chosen = [_unit(rows.mean(axis=0))]
    while len(chosen) < min(count, len(rows)):
        chosen.append(rows[np.max(rows @ np.array(chosen).T, axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([_unit(rows[nearest == k].mean(axis=0)) if (nearest == k).any() else centroids[k]
                              for k in range(len(centroids))])
    return centroids


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` that name a language.

    About ``TEXTS_PER_LANGUAGE`` texts of each are used, picked by a hash of
    their id; equal ones count once. Rows without a language, or whose text
    has no letter, are left out. Without any row to learn from, all texts are
    of unknown language. Each language is clustered by one task, and only
    its centroids reach the driver.
    """
    work_root(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    shares = named.groupBy("lang").agg((TEXTS_PER_LANGUAGE / F.count(F.lit(1))).alias("share")).checkpoint()
    if shares.count() <= LANGUAGES_SENT:
        shares = F.broadcast(shares)
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = named.join(shares, "lang").where(draw < F.col("share"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [triple_counts(text) for text in batch.column(1).to_pylist()]
            packed = [None if c is None else np.minimum(c, 65535).astype(np.uint16).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                             names=["lang", "counts"])

    known = (picked.select("lang", "text").mapInArrow(vectors, "lang string, counts binary")
             .where("counts is not null").distinct().checkpoint())

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts of a partition each hashed triple occurs."""
        held = np.zeros(DIMENSIONS, dtype=np.int64)
        for batch in batches:
            held += (_unpacked(batch.column(0)) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(held)], names=["triple", "n"])

    held = np.zeros(DIMENSIONS)
    for row in (known.select("counts").mapInArrow(texts_with, "triple long, n long")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):   # at most one row per hashed triple
        held[row["triple"]] = row["n"]
    rarity = np.log((1 + known.count()) / (1 + held)) + 1

    def clustered(texts: pa.Table) -> pa.Table:
        counts = _unpacked(texts["counts"].sort())
        rows = _unit(np.log1p(counts) * rarity)
        found = _clustered(rows, CENTROIDS)
        usual = float(np.quantile((rows @ found.T).max(axis=1), USUAL))
        return pa.table({"lang": texts["lang"].slice(0, 1).to_pylist() * len(found), "number": np.arange(len(found)),
                         "usual": np.full(len(found), usual), "centroid": [row.tobytes() for row in found]})

    found = sorted(known.groupBy("lang").applyInArrow(
        clustered, "lang string, number long, usual double, centroid binary").collect())
    centroids = np.frombuffer(b"".join(r["centroid"] for r in found), np.float64).reshape(-1, DIMENSIONS)
    return LanguageModel([r["lang"] for r in found], centroids, np.array([r["usual"] for r in found]), rarity)


def _unpacked(counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed triple counts as the rows of a matrix."""
    return np.frombuffer(b"".join(counts.to_pylist()), np.uint16).reshape(-1, DIMENSIONS).astype(np.float64)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred``, ``score``, ``rejected``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. Texts that
    are null or have no letter are of the language ``und``, with score 0.
    Repeated rows get equal results; other columns, whatever their names,
    are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py()) for text in batch.column(1)]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, (pa.string(), pa.float64(), pa.bool_()))],
                names=["id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(per_batch, "id long, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("id", id_col))
