"""Merging members of the label dimensions that are one real label spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.text import label_normal_form
from stemflow.operators import refresh
from stemflow.plans.production import BRAND, CUT_TYPE, ProductionTables, aliases_of


def surviving_ids(dimension: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``old_id``, ``label`` and ``new_id``: the smallest id among the spellings of one label.

    Spellings agree in Unicode NFC, upper case and with white space squashed; NULL is a label of its own.
    """
    members = dimension.select(F.col(id_col).alias("old_id"), F.col(label_col).alias("label"))
    members = members.withColumn("normal", label_normal_form("label")).checkpoint()
    smallest = members.groupBy("normal").agg(F.min("old_id").alias("new_id")).withColumnRenamed("normal", "its_normal")
    return (members.join(smallest, F.col("normal").eqNullSafe(F.col("its_normal")))
            .select("old_id", "label", "new_id"))


def merge_labels(spark: SparkSession, tables: ProductionTables, log_table: str) -> DataFrame:
    """Merge spellings in both label dimensions and move the production fact to the surviving ids.

    ``log_table`` is filled with one row per member before the merge and the
    stems the fact holds for it. Merged spellings are kept beside each
    dimension as aliases, so later loads find them there and don't add them
    again. The fact is rewritten before members go, and aliases are written
    first, so a run that stops halfway can be repeated. A second merge changes
    nothing.
    """
    fact = spark.table(tables.fact)
    parts, moves = [], {}
    for name, (id_col, label_col), dimension in (("brand", BRAND, tables.brands), ("cut_type", CUT_TYPE, tables.cut_types)):
        merged = surviving_ids(spark.table(dimension), id_col, label_col)
        stems = fact.groupBy(F.col(id_col).alias("used_id")).agg(F.sum("Tallos").alias("stems"))
        parts.append(merged.join(stems, F.col("old_id") == F.col("used_id"), "left")
                     .select(F.lit(name).alias("dimension"), "old_id", "label", "new_id", "stems"))
    refresh.overwrite(spark, parts[0].unionByName(parts[1]), log_table)
    log = spark.table(log_table)

    for name, (id_col, _), dimension in (("brand", BRAND, tables.brands), ("cut_type", CUT_TYPE, tables.cut_types)):
        moved = log.where((F.col("dimension") == name) & (F.col("old_id") != F.col("new_id")))
        moves[name] = moved.select(F.col("old_id").alias(f"old_{id_col}"), F.col("new_id").alias(f"new_{id_col}"))
        refresh.replace_keys(spark, moved.select("old_id", "label", "new_id"), aliases_of(dimension), ["old_id"])
    if all(moved.isEmpty() for moved in moves.values()):
        return log
    renewed = fact
    for moved, (id_col, _) in zip(moves.values(), (BRAND, CUT_TYPE)):
        renewed = (renewed.join(moved, F.col(id_col) == F.col(f"old_{id_col}"), "left")
                   .withColumn(id_col, F.coalesce(f"new_{id_col}", id_col)))
    refresh.overwrite(spark, renewed.select(*fact.columns), tables.fact)
    for moved, (id_col, _), dimension in zip(moves.values(), (BRAND, CUT_TYPE), (tables.brands, tables.cut_types)):
        members = spark.table(dimension)
        refresh.overwrite(spark, members.join(moved, F.col(id_col) == F.col(f"old_{id_col}"), "left_anti"), dimension)
    return log
