"""System budget refresh and dating of uploaded budget rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.dates import wall_clock
from stemflow.functions.parse import parse_flag, source_timestamp
from stemflow.operators import refresh
from stemflow.operators.calendar import iso_weeks
from stemflow.operators.columns import audit_stamp

SYSTEM_ORIGIN = "Sistema"
UPLOAD_ORIGIN = "Usuario"
UNDATED = date(1990, 1, 1)   # date that marks an uploaded budget row as not yet dated

BUDGET_COLUMNS = ["year", "week", "farm_id", "variety_id", "FechaProyectada", "budget_stems",
                  "gross_stems", "Origen", "FechaEjecucion"]


def budget_years(extract: DataFrame, years: list[int]) -> DataFrame:
    """The procedure result restricted to the requested years (pushed to the scan)."""
    return extract.where(F.col("year").isin(years))


def parse_projected_dates(extract: DataFrame) -> DataFrame:
    """Add ``parsed`` (timestamp or NULL) and ``ok`` (false only for non-blank unreadable text)."""
    return extract.withColumns({"parsed": source_timestamp("projected_date"),
                                "ok": parse_flag("projected_date")})


def system_budget_batch(extract: DataFrame, years: list[int],
                        run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows to load and rows rejected for an unreadable projected date."""
    parsed = parse_projected_dates(budget_years(extract, years))
    good = (audit_stamp(parsed.where(F.col("ok")), origin=SYSTEM_ORIGIN, run_ts=run_ts)
            .withColumnRenamed("parsed", "FechaProyectada").select(*BUDGET_COLUMNS))
    rejects = (parsed.where(~F.col("ok"))
               .select("year", "week", "farm_id", "variety_id", "projected_date",
                       F.lit("unparseable_projected_date").alias("reason"),
                       wall_clock(run_ts).alias("FechaEjecucion")))
    return good, rejects


def refresh_system_budget(spark: SparkSession, extract: DataFrame, table: str, rejects_table: str,
                          years: list[int], run_ts: datetime) -> bool:
    """Replace exactly the requested years; report unreadable dates; skip an empty batch."""
    good, rejects = system_budget_batch(extract, years, run_ts)
    refresh.replace_where(spark, rejects, rejects_table, F.col("year").isin(years), skip_empty=False)
    return refresh.replace_where(spark, good, table, F.col("year").isin(years),
                                 partition_by=["year"])


def date_uploaded_rows(uploaded: DataFrame, spark: SparkSession, run_year: int,
                       span_years: int = 10) -> DataFrame:
    """Give sentinel rows their ISO week's Thursday (``FechaProyectada``) and its month (``idMes``).

    Weeks come from the generated ISO calendar of ``run_year`` plus or minus
    ``span_years``; one row per week, so a week spanning two months never
    doubles a row. Unmatched sentinel rows get NULL date and month; other rows
    keep their values with ``idMes`` NULL when they had none.
    """
    weeks = iso_weeks(spark, run_year - span_years, run_year + span_years).select(
        F.col("Ano").alias("__y"), F.col("Semana").alias("__w"), F.col("MediaSem").alias("__thu"),
        F.col("Mes").alias("__m"))
    has_month = "idMes" in uploaded.columns
    base = uploaded if has_month else uploaded.withColumn("idMes", F.lit(None).cast("int"))
    sentinel = F.col("FechaProyectada") == F.lit(UNDATED)
    joined = base.join(weeks, (base["idYear"] == weeks["__y"])
                       & (base["idSemana"] == weeks["__w"]) & sentinel, "left")
    out = joined.withColumns({
        "idMes": F.when(sentinel, F.col("__m")).otherwise(F.col("idMes")).cast("int"),
        "FechaProyectada": F.when(sentinel, F.col("__thu")).otherwise(F.col("FechaProyectada")),
    })
    return out.drop("__y", "__w", "__thu", "__m")


def date_uploaded_budget(spark: SparkSession, table: str, run_year: int) -> bool:
    """Date the sentinel rows of the uploaded-budget table in place; skip when there are none."""
    stored = spark.table(table)
    sentinel = F.col("FechaProyectada") == F.lit(UNDATED)
    if stored.where(sentinel).isEmpty():
        return False
    if "idMes" not in stored.columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (idMes INT)")
        stored = spark.table(table)
    dated = date_uploaded_rows(stored.where(sentinel), spark, run_year)
    return refresh.replace_where(spark, dated, table, sentinel)
