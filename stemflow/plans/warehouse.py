"""One run that fills the whole warehouse and says what each table holds."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.plans import budget, estimates, production, products
from stemflow.sources.raw import Sources


def _held(spark: SparkSession, target: str, table: str, stems: str | None = None,
          company: str | None = None) -> DataFrame:
    """One line of the load log; a load without rows has left no table."""
    if not refresh.table_exists(spark, table):
        return spark.createDataFrame([(target, 0, None, 0 if company else None)],
                                     "target string, rows bigint, total_stems bigint, no_company bigint")
    nothing = F.max(F.lit(None).cast("bigint"))
    return spark.table(table).agg(
        F.count(F.lit(1)).alias("rows"), (F.sum(stems) if stems else nothing).alias("total_stems"),
        (F.count_if(F.col(company).isNull()) if company else nothing).alias("no_company")
    ).select(F.lit(target).alias("target"), "rows", "total_stems", "no_company")


def fill_warehouse(spark: SparkSession, src: Sources, database: str, run_ts: datetime,
                   budget_years: list[int]) -> DataFrame:
    """Load every table of ``database`` from the source systems; returns the load log.

    The product dimension comes first, then the brand and cut-type dimensions
    with the production fact, the estimate and projection facts and the system
    budget. The log has one row per table, counted from what is stored:
    ``rows``, ``total_stems`` and ``no_company`` (rows whose farm leads to no
    company). Budget rows with unreadable dates are in ``budget_rejects``.
    """
    def named(table: str) -> str:
        return f"{database}.{table}"

    lookups = (src.farms, src.companies, src.geography)
    tables = production.ProductionTables.in_database(database)
    products.load_product_dimension(spark, src.varieties, src.products, src.product_masters, src.colours,
                                    src.colour_groups, named("product_dim"), named("product_orphans"))
    production.run_hour(spark, src.stem_movements, *lookups, tables, run_ts, lookback=None)
    estimates.run_estimate(spark, src.daily_estimates, *lookups, named("estimate_fact"), run_ts)
    estimates.run_projection(spark, src.daily_estimates, *lookups, named("projection_fact"), run_ts)
    budget.refresh_system_budget(spark, src.budget_extract, named("budget"), named("budget_rejects"),
                                 budget_years, run_ts)
    held = [
        _held(spark, "product", named("product_dim")),
        _held(spark, "brand", tables.brands),
        _held(spark, "cut_type", tables.cut_types),
        _held(spark, "production", tables.fact, "Tallos", "IdEmpresa"),
        _held(spark, "estimate", named("estimate_fact"), "Estimado", "IdEmpresa"),
        _held(spark, "projection", named("projection_fact"), "Tallos", "IdEmpresa"),
        _held(spark, "budget", named("budget"), "budget_stems"),
    ]
    return reduce(DataFrame.unionByName, held)
