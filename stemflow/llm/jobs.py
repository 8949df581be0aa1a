"""Runnable jobs on text, page and vector collections: each takes a session and a table folder.

Every job reads its whole table (``<folder>/<table>.parquet``) and returns one
row or more per input row, so a result can be joined back to its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.llm.best_fit import pack_best_fit
from stemflow.llm.curriculum import mix_sources
from stemflow.llm.disclosure import KINDS, personal_data, span_list
from stemflow.llm.language import fit_languages, predict_languages
from stemflow.llm.main_text import fit_pages, main_texts
from stemflow.llm.near_duplicates import near_duplicates
from stemflow.llm.packing import pack_documents
from stemflow.llm.toxicity import fit_toxicity, score_toxicity
from stemflow.llm.url_rules import judge_urls
from stemflow.llm.vector_duplicates import vector_duplicates
from stemflow.llm.vector_search import nearest_vectors

# Hosts and path beginnings whose pages are taken or left.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold from 0 on for each id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; fold 0 of 5 is held out from learning, to measure by."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "passages")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that all sources meet their weights, and when."""
    return mix_sources(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    found = personal_data(_table(spark, folder, "documents"))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("found")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    return pack_documents(_table(spark, folder, "documents"))


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences as best-fit decreasing finds; only those longer than one are cut."""
    return pack_best_fit(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near copies each belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, threshold=0.85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; fold 1 of 3 is held out from learning, to measure by."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(_fold("doc_id", 3) != 1))
    return predict_languages(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    pages = _table(spark, folder, "pages")
    return main_texts(pages, fit_pages(pages))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be taken, by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the group of near copies each belongs to, within its label."""
    return vector_duplicates(_table(spark, folder, "embeddings"))
