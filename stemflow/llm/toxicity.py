"""Toxic passages by maximum-scoring segments over learned word log-odds.

Labelled texts give every word the log-odds of occurring in toxic rather than
clean texts, smoothed by a Dirichlet prior shaped like the whole sample. A
text is then a row of scores: words with reliable toxic evidence count their
log-odds, every word costs a little, and one linear scan finds all segments
of maximal score. How high segments of clean texts reach by chance follows an
extreme-value distribution, which falls by e for each unit of a log-odds
score; what exceeds it is summed and mapped to a probability fitted on
labelled texts that the word scores have not seen.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.session import work_root

MAX_TRAINING_TEXTS = 20_000   # labelled texts used for fitting, about; the same ones on every run
PRIOR_TEXTS = 100.0           # weight of the Dirichlet prior, in texts
CERTAINTY = 1.5               # standard errors taken off each word's log-odds
WORD_COST = 0.1               # what every word costs a segment
FOLDS = 4                     # one fold in four fits the probability, the others its word scores

_BLANKED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; null and blank texts have none."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANKED).split()


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments ``(first, last, score)``, in order, in linear time.

    Only positions with a positive score can start or end one, so the scan
    visits those alone and reads what lies between them off running sums.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link
    for at in np.flatnonzero(scores > 0).tolist():
        first, before, after = at, float(sums[at]), float(sums[at + 1])
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= after:
                kept.append((first, at, before, after, j))
                break
            first, before = kept[j][0], kept[j][2]
            del kept[j:]
    return [(first, last, after - before) for first, last, before, after, _ in kept]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value level of clean texts and the final probability's fit."""

    words: dict[bytes, float]
    level: float = 1.0
    intercept: float = -20.0
    slope: float = 0.0

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        score = self.words.get
        scores = np.fromiter((score(w, 0.0) for w in words), np.float64, len(words)) - WORD_COST
        return maximal_segments(scores)

    def excess(self, score: float, length: int) -> float:
        """How far a segment's score exceeds what chance gives a clean text of this length."""
        return max(0.0, score - math.log(max(1.0, self.level * length)))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's probability of being toxic and its significant passages."""
        words = words_of(text)
        found = [(first, last, self.excess(score, len(words))) for first, last, score in self.segments(words)]
        found = [f for f in found if f[2] > 0]
        evidence = math.log1p(sum(f[2] for f in found))
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.intercept + self.slope * evidence)))), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (``id_col``, ``label_col`` 0 or 1) of rows in ``docs``.

    About ``MAX_TRAINING_TEXTS`` labelled texts are used, picked by a hash of
    their id; equal texts count once, as toxic if any is. Null ids, labels
    and texts are left out. If either class is missing, every text later
    scores next to 0.
    """
    spark = docs.sparkSession
    work_root(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)")
    share = min(1.0, MAX_TRAINING_TEXTS / max(1, known.count()))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(picked & F.col("text").isNotNull())
             .join(F.broadcast(known.where(picked)), "id")
             .groupBy("text").agg(F.max("label").alias("label"))
             .select("label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"), "text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for label, fold, text in zip(*(c.to_pylist() for c in batch.columns)):
                kind = 2 * label + (fold == 0)
                found.update((kind, w) for w in set(words_of(text)))
                found[kind, b""] += 1
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[1] for k in keys], pa.binary()), pa.array([k[0] for k in keys], pa.int32()),
                 pa.array(list(found.values()), pa.int64())], names=["word", "kind", "n"])

    of_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    counts = (texts.mapInArrow(count_words, "word binary, kind int, n long").groupBy("word").agg(*of_kind)
              .checkpoint())
    totals = counts.where(F.length("word") == 0).first()
    if not totals or not (totals.n0 + totals.n1 and totals.n2 + totals.n3):
        return ToxicityModel({})
    # only words commoner in toxic than in clean texts can score, so the others never leave the executors
    commoner = [toxic * F.lit(in_clean) > clean * F.lit(in_toxic) for toxic, clean, in_toxic, in_clean in (
        (F.col("n2"), F.col("n0"), totals.n2, totals.n0),
        (F.col("n2") + F.col("n3"), F.col("n0") + F.col("n1"), totals.n2 + totals.n3, totals.n0 + totals.n1))]
    telling = (F.col("n2") + F.col("n3") >= 2) & (commoner[0] | commoner[1]) & (F.length("word") > 0)
    table = [(bytes(r.word), r.n0, r.n1, r.n2, r.n3) for r in counts.where(telling).orderBy("word").collect()]
    training = ToxicityModel(_word_scores([(w, c, t) for w, c, _, t, _ in table], totals.n0, totals.n2))
    sent = spark.sparkContext.broadcast(training)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, words)), pa.int64()),
                 pa.array([[s for _, _, s in sent.value.segments(w)] for w in words], pa.list_(pa.float64()))],
                names=["label", "length", "scores"])

    unseen = (texts.where("fold = 0").select("label", "text")
              .mapInArrow(score_words, "label int, length long, scores array<double>").collect())
    model = ToxicityModel(_word_scores([(w, a + b, c + d) for w, a, b, c, d in table],
                                       totals.n0 + totals.n1, totals.n2 + totals.n3))
    return _calibrated(model, [(r.label, r.length, r.scores) for r in unseen])


def _word_scores(counts: list[tuple[bytes, int, int]], clean: int, toxic: int) -> dict[bytes, float]:
    """Log-odds per word, less ``CERTAINTY`` standard errors, where that leaves more than its cost."""
    scores = {}
    for word, in_clean, in_toxic in counts:
        prior = PRIOR_TEXTS * (in_clean + in_toxic + 0.5) / (clean + toxic + 1)
        t, c = in_toxic + prior, in_clean + prior
        odds = math.log(t / (toxic + PRIOR_TEXTS - t)) - math.log(c / (clean + PRIOR_TEXTS - c))
        odds -= CERTAINTY * math.sqrt(1 / t + 1 / c)
        if in_toxic >= 2 and odds > WORD_COST:
            scores[word] = odds
    return scores


def _calibrated(model: ToxicityModel, unseen: list[tuple[int, int, list[float]]]) -> ToxicityModel:
    """Fit the extreme-value level on clean texts and the probability on all of them."""
    clean = [(n, max(s, default=0.0)) for label, n, s in unseen if label == 0 and n]
    if clean:
        model.level = len(clean) / sum(n * math.exp(-s) for n, s in clean)
    evidence = np.array([sum(model.excess(s, n) for s in scores) for _, n, scores in unseen] or [0.0])
    evidence = np.log1p(evidence)
    label = np.array([label for label, _, _ in unseen] or [0], dtype=float)
    x, fit = np.stack([np.ones_like(evidence), evidence], axis=1), np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a slight pull towards 0
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * fit
        fit = fit + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    model.intercept, model.slope = float(fit[0]), max(float(fit[1]), 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``score`` (0 to 1), ``predicted`` (0 or 1), ``passages``.

    ``passages`` lists every significant passage as the positions of its first
    and last word and its score. Null, empty and blank texts have none and
    get the lowest score. Repeated rows get equal results; other columns,
    whatever their names, are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                score, found = model.score(text.as_py())
                scores.append(score)
                passages.append([dict(zip(("first_word", "last_word", "score"), f)) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                names=["id", "score", "passages"])

    scored = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(per_batch, "id long, score double, passages array<struct<"
                                     "first_word long, last_word long, score double>>"))
    return scored.select(F.col("id").alias(id_col), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is not predicted to be toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            yield batch.filter(pa.array([sent.value.score(t.as_py())[0] < 0.5 for t in texts], pa.bool_()))

    return docs.mapInArrow(per_batch, docs.schema)
