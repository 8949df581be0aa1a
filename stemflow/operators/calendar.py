"""Generated ISO-week calendar.

Weeks run Monday to Sunday; week 1 holds the year's first Thursday, and a
week belongs wholly to the year and month of its Thursday.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.dates import iso_week, iso_year, week_monday


def iso_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per day of the ISO years ``first_year`` to ``last_year``.

    Columns: Fecha, IniSem (Monday), FinSem (Sunday), MediaSem (Thursday),
    Ano (ISO year), Mes (month of the Thursday), Semana (ISO week).
    """
    start, end = date(first_year - 1, 12, 20), date(last_year + 1, 1, 10)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("Fecha"))
    monday = week_monday("Fecha")
    out = days.select(
        "Fecha",
        monday.alias("IniSem"),
        F.date_add(monday, 6).alias("FinSem"),
        F.date_add(monday, 3).alias("MediaSem"),
        iso_year("Fecha").alias("Ano"),
        F.month(F.date_add(monday, 3)).cast("int").alias("Mes"),
        iso_week("Fecha").alias("Semana"))
    return out.where(F.col("Ano").between(first_year, last_year))


def iso_weeks(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per ISO week: Ano, Semana, IniSem, FinSem, MediaSem, Mes."""
    return (iso_calendar(spark, first_year, last_year)
            .select("Ano", "Semana", "IniSem", "FinSem", "MediaSem", "Mes").distinct())
