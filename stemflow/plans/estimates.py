"""Current-week estimate fact and eight-week projection fact.

Both take whole ISO weeks of daily estimates, attach the validated company
and the farm's representative geography entry, stamp the run and replace the
fact from the week start on (no upper bound). The fact is partitioned by the
date key, so a run rewrites only the days it touches.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.dates import (date_key, py_date_key, wall_clock, week_aligned_range,
                                      week_monday)
from stemflow.operators import refresh
from stemflow.operators.columns import conform, drop_containing, rename_present
from stemflow.operators.lookups import attach_largest, enrich, farm_companies

ESTIMATE_COLUMNS = [
    ("Estado", "int"), ("Estimado", "bigint"), ("Estimado_1", "bigint"), ("Estimado_2", "bigint"),
    ("FechaInt", "int"), ("idGrado", "bigint"), ("idVariedad", "bigint"), ("p_Gra", "double"),
    ("p_Nal", "double"), ("IdEmpresa", "bigint"), ("idGeo", "bigint"),
    ("FechaEjecucion", "timestamp_ntz"),
]
PROJECTION_COLUMNS = [
    ("FechaInt", "int"), ("Tallos", "bigint"), ("idGrado", "bigint"), ("idVariedad", "bigint"),
    ("p_Nal", "double"), ("IdEmpresa", "bigint"), ("idGeo", "bigint"),
    ("FechaEjecucion", "timestamp_ntz"),
]

# Source names mapped to the fact's names.
PROJECTION_RENAMES = {"production_date": "FechaInt", "projection": "Tallos",
                      "master_grade_id": "idGrado", "variety_id": "idVariedad",
                      "national_share": "p_Nal"}


def _with_company_and_geo(df: DataFrame, farms: DataFrame, companies: DataFrame,
                          geography: DataFrame) -> DataFrame:
    companies_of = farm_companies(farms, companies).select("farm_id", "company_id")
    df = enrich(df, companies_of, ["farm_id"], {"company_id": "IdEmpresa"}, null_safe=False)
    return attach_largest(df, "farm_id", geography, "farm_id", "geo_id", "idGeo")


def estimate_rows(estimates: DataFrame, farms: DataFrame, companies: DataFrame,
                  geography: DataFrame, run_ts) -> DataFrame:
    """Daily estimates shaped as estimate-fact rows; ``run_ts`` may be a column."""
    stamp = wall_clock(run_ts)
    x = estimates.select(
        F.lit(1).alias("Estado"), F.col("estimate").alias("Estimado"),
        F.col("estimate_1").alias("Estimado_1"), F.col("estimate_2").alias("Estimado_2"),
        date_key("production_date").alias("FechaInt"), F.col("master_grade_id").alias("idGrado"),
        F.col("variety_id").alias("idVariedad"), F.lit(0.0).alias("p_Gra"),
        F.col("national_share").cast("double").alias("p_Nal"), "farm_id",
        stamp.cast("timestamp_ntz").alias("FechaEjecucion"))
    x = _with_company_and_geo(x, farms, companies, geography)
    return conform(drop_containing(x, ["farm"]), ESTIMATE_COLUMNS)


def projection_rows(estimates: DataFrame, farms: DataFrame, companies: DataFrame,
                    geography: DataFrame, run_ts: datetime) -> DataFrame:
    """Daily estimates shaped as projection-fact rows."""
    x = rename_present(estimates.withColumn("production_date", date_key("production_date")),
                       PROJECTION_RENAMES)
    x = x.withColumn("p_Nal", F.col("p_Nal").cast("double"))
    x = _with_company_and_geo(x, farms, companies, geography)
    x = x.withColumn("FechaEjecucion", wall_clock(run_ts))
    return conform(drop_containing(x, ["farm"]), PROJECTION_COLUMNS)


def conform_to_projection(estimates: DataFrame) -> DataFrame:
    """Rename, drop farm columns by fragment, reorder and add typed NULLs for the projection fact."""
    x = rename_present(estimates.withColumn("production_date", date_key("production_date")),
                       PROJECTION_RENAMES)
    if "p_Nal" in x.columns:
        x = x.withColumn("p_Nal", F.col("p_Nal").cast("double"))
    return conform(drop_containing(x, ["farm"]), PROJECTION_COLUMNS)


def estimate_window(run_ts: datetime) -> tuple[date, date]:
    """Whole ISO weeks of the run time and one minute later."""
    return week_aligned_range(run_ts, run_ts + timedelta(minutes=1))


def projection_window(run_ts: datetime, weeks_ahead: int = 8) -> tuple[date, date]:
    """From the run's ISO-week Monday to the Sunday ``weeks_ahead`` weeks later."""
    return week_aligned_range(run_ts, run_ts + timedelta(weeks=weeks_ahead))


def _in_range(estimates: DataFrame, lo: date, hi: date) -> DataFrame:
    return estimates.where(F.col("production_date").between(F.lit(lo), F.lit(hi)))


def run_estimate(spark: SparkSession, estimates: DataFrame, farms: DataFrame,
                 companies: DataFrame, geography: DataFrame, table: str, run_ts: datetime) -> bool:
    """Replace the estimate fact from the current ISO week's Monday on; skip an empty week."""
    lo, hi = estimate_window(run_ts)
    batch = estimate_rows(_in_range(estimates, lo, hi), farms, companies, geography, run_ts)
    return refresh.replace_where(spark, batch, table, F.col("FechaInt") >= F.lit(py_date_key(lo)),
                                 partition_by=["FechaInt"])


def run_projection(spark: SparkSession, estimates: DataFrame, farms: DataFrame,
                   companies: DataFrame, geography: DataFrame, table: str, run_ts: datetime,
                   weeks_ahead: int = 8) -> bool:
    """Replace the projection fact from the run's week start on with the next weeks' projections.

    One week-aligned start drives both the extract and the delete, so
    history before it is never duplicated.
    """
    lo, hi = projection_window(run_ts, weeks_ahead)
    batch = projection_rows(_in_range(estimates, lo, hi), farms, companies, geography, run_ts)
    return refresh.replace_where(spark, batch, table, F.col("FechaInt") >= F.lit(py_date_key(lo)),
                                 partition_by=["FechaInt"])


def replay_weekly_estimates(estimates: DataFrame, farms: DataFrame, companies: DataFrame,
                            geography: DataFrame, first_monday: date, last_monday: date,
                            run_hour: int = 12) -> DataFrame:
    """The estimate fact that weekly runs on every Monday in range leave behind, in one plan.

    A run deletes from its Monday on and appends its own week. Rows appended
    by earlier runs all lie before that Monday, so no run removes another's
    rows: the result is each covered week's rows, stamped with its Monday's run.
    """
    monday = week_monday("production_date")
    rows = estimates.where(F.col("production_date").between(
        F.lit(first_monday), F.lit(last_monday + timedelta(days=6))))
    run_ts = F.make_timestamp_ntz(F.year(monday), F.month(monday), F.dayofmonth(monday),
                                  F.lit(run_hour), F.lit(0), F.lit(0))
    return estimate_rows(rows, farms, companies, geography, run_ts)
