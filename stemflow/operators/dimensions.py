"""Label dimensions with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def empty_dimension(spark, id_col: str, label_col: str) -> DataFrame:
    return spark.createDataFrame([], f"`{id_col}` bigint, `{label_col}` string")


def new_members(labels: DataFrame, label_col: str, dimension: DataFrame, id_col: str,
                dim_label_col: str | None = None, start_after: int | None = None) -> DataFrame:
    """Labels of the batch that the dimension lacks, numbered after its largest id.

    Labels are exact text and NULL is a label; new ones are numbered in
    ascending binary order with NULL last, without gaps. Existing ids never
    change, so a second run with the same batch adds nothing.
    """
    dim_label_col = dim_label_col or label_col
    distinct = labels.select(F.col(label_col).alias("__label")).distinct()
    known = dimension.select(F.col(dim_label_col).alias("__known"))
    fresh = distinct.join(known, distinct["__label"].eqNullSafe(known["__known"]), "left_anti")
    offset = start_after if start_after is not None else int(dimension.agg(F.max(id_col)).first()[0] or 0)
    # New labels of one run are few, so one ordered window over them is cheap.
    order = Window.orderBy(F.col("__label").asc_nulls_last())
    return fresh.select((F.row_number().over(order) + F.lit(offset)).cast("bigint").alias(id_col),
                        F.col("__label").alias(dim_label_col))


def swap_labels(df: DataFrame, label_col: str, dimension: DataFrame, id_col: str,
                dim_label_col: str | None = None) -> DataFrame:
    """Replace a label column by its surrogate id, NULL matching NULL; drops the label."""
    dim_label_col = dim_label_col or label_col
    d = dimension.select(F.col(id_col).alias("__id"), F.col(dim_label_col).alias("__lbl"))
    return (df.join(d, df[label_col].eqNullSafe(d["__lbl"]), "left")
            .drop("__lbl", label_col).withColumnRenamed("__id", id_col))
