"""Stable row ids that do not depend on how data is split across files or tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemflow.session import work_root


def number_rows(df: DataFrame, group_cols: list[str], order_within: list[Column | str],
                group_order: list[Column | str] | None = None, start_after: int = 0,
                id_col: str = "row_id") -> DataFrame:
    """Number rows 1.. in the order (groups, then ``order_within``), after ``start_after``.

    A distributed zip-with-index: rows are range-sorted, so one large group
    (a huge file, say) is spread over many tasks; the sorted rows are
    checkpointed to fix their split, each task's rows are counted, and a
    row's id is its task's running offset plus its position in the task.
    Only the per-task counts (one row per task) meet in one place.
    """
    group_order = group_order or [F.col(c).asc_nulls_first() for c in group_cols]
    order = group_order + [F.col(c) if isinstance(c, str) else c for c in order_within]
    work_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("__task", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"),
                                         F.min("__pos").alias("__first"))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__task", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(offsets, "__task")
    row_id = F.lit(start_after) + F.col("__offset") + (F.col("__pos") - F.col("__first")) + 1
    return numbered.withColumn(id_col, row_id.cast("bigint")).drop(
        "__task", "__pos", "__first", "__offset")
