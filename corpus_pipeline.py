"""From raw documents to packed training sequences, one written table after each stage.

Toxic documents go, one document of each group of near copies stays, personal
data is replaced, sources are mixed to their weights in the order of the
curriculum, and the result is packed into training sequences in that order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemflow.llm.curriculum import mix_sources, whole_copies
from stemflow.llm.disclosure import sanitised
from stemflow.llm.near_duplicates import near_duplicates
from stemflow.llm.packing import pack_in_order
from stemflow.llm.toxicity import fit_toxicity, without_toxic
from stemflow.session import work_root

PACKED_TOGETHER = 2_000   # documents that may share training sequences


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic by what the labelled ones teach.

    Null and empty texts stay; repeated rows share one fate.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, or one without an id if none has any.

    Documents are told apart by id and text, so different texts may share an id.
    """
    key = f"key_{uuid.uuid4().hex}"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, key).select(key, "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = (keyed.select("doc_id", key).distinct().join(groups, key)
            .groupBy("component_id").agg(first.alias("first")).select(f"first.{key}"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and words that would reveal it, replaced; ``n_chars``, if there, follows.

    Null texts stay null, with a null length. No row is added or lost.
    """
    cleaned = sanitised(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many whole copies of each document as its source's weight asks for, in training order.

    Documents are told apart by all their columns, so they may share an id or
    have none; rows repeated in full count as often as they occur. Texts
    without words are not trained on and go.
    """
    key, due = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "due"))
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    mixed = mix_sources(keyed, key)
    copies = mixed.select(key, F.explode(F.slice("positions", F.lit(1), whole_copies(mixed))).alias(due))
    return keyed.dropDuplicates([key]).join(copies, key).orderBy(due, "doc_id", key).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids in pieces, with their places in the training sequences.

    Sequences follow the order in which ``docs`` is stored, which is that of
    training: only documents that stand near each other share one. Null and
    empty texts consist of the closing id; repeated rows are packed as often
    as they occur.
    """
    file, row = (f"{name}_{uuid.uuid4().hex}" for name in ("file", "row"))
    stored = docs.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    files = docs.select(F.col("_metadata.file_name").alias(file)).distinct()
    numbered = files.withColumn("number", F.row_number().over(Window.orderBy(file)))   # one row per file
    stretch = F.col("number") * (1 << 22) + F.floor(F.col(row) / PACKED_TOGETHER)
    return pack_in_order(stored.join(numbered, file).select("doc_id", "text", stretch.alias("stretch")), "stretch")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("personal data", replace_personal_data),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's table."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
