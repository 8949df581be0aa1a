"""Windowed extracts with literal bounds, so scans skip what they do not need."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.functions.dates import lookback_lower_bound, wall_clock, week_aligned_range


def scan(df: DataFrame, columns: list[str] | None = None, where: list | None = None) -> DataFrame:
    """Select ``columns`` (all when None) of the rows meeting every predicate.

    Predicates and the column list reach the Parquet reader as pushed filters
    and a pruned read schema.
    """
    for predicate in where or []:
        df = df.where(predicate)
    return df.select(*columns) if columns else df


def lookback_extract(movements: DataFrame, run_ts: datetime,
                     lookback: timedelta | None = timedelta(minutes=10)) -> tuple[DataFrame, datetime | None]:
    """Rows with ``system_ts`` from the look-back lower bound to ``run_ts``, both included.

    Without ``lookback`` there is no lower bound.
    """
    if lookback is None:
        return movements.where(F.col("system_ts") <= wall_clock(run_ts)), None
    lower = lookback_lower_bound(run_ts, lookback)
    window = F.col("system_ts").between(wall_clock(lower), wall_clock(run_ts))
    return movements.where(window), lower


def week_aligned_extract(df: DataFrame, date_col: str, first: datetime,
                         last: datetime) -> tuple[DataFrame, tuple]:
    """Rows whose date lies in the whole ISO weeks spanning ``first`` to ``last``."""
    lo, hi = week_aligned_range(first, last)
    return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi))), (lo, hi)


def query_scan(spark, sql: str, views: dict[str, DataFrame],
               args: dict[str, object] | None = None) -> DataFrame:
    """The result of a source query over named frames, as a DataFrame.

    Frames are registered as temporary views under their names; values are
    bound as named parameters (``:name``) rather than pasted into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args or {})
