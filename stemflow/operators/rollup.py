"""Hourly rollup of stem movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.functions.dates import hour_start

# Movement types that count as production, compared as exact text.
PRODUCTION_TYPES = ["EP", "RI", "AP"]

# The movement keys an hourly fact row is grouped by, besides the hour.
MOVEMENT_KEYS = ["movement_type", "kind", "work_date", "postharvest_id", "block_id", "farm_id",
                 "variety_id", "cut_type", "brand", "grade_id"]


def production_rows(movements: DataFrame) -> DataFrame:
    """Movements of the production types only; NULL and other spellings are excluded."""
    return movements.where(F.col("movement_type").isin(PRODUCTION_TYPES))


def hourly_rollup(movements: DataFrame) -> DataFrame:
    """Sum stems per movement keys and ``hour_start``.

    NULL keys form their own groups; a group whose stems are all NULL sums to
    NULL. Partial aggregation runs before the shuffle, so a hot farm or
    variety is combined map-side first.
    """
    return (movements
            .groupBy(*MOVEMENT_KEYS, hour_start("system_ts").alias("hour_start"))
            .agg(F.sum("stems").alias("stems")))


def rollup_by_hour_of_day(movements: DataFrame) -> DataFrame:
    """Sum stems per movement keys and hour of day (0-23) of the system time."""
    return (movements.groupBy(*MOVEMENT_KEYS, F.hour("system_ts").cast("int").alias("hour"))
            .agg(F.sum("stems").alias("stems")))
