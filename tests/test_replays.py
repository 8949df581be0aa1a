"""One-plan replays equal running the jobs one run after another."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from stemflow.plans import estimates, production
from stemflow.session import scratch_database
from stemflow.sources.raw import Sources

from compare import rows_of


def test_hourly_replay_equals_sequential_runs(spark, sf001):
    src = Sources(spark, sf001)
    first, last = datetime(2024, 6, 10, 21, 5), datetime(2024, 6, 11, 9, 5)
    tables = production.ProductionTables.in_database(scratch_database(spark, "replay"))
    run = first
    while run <= last:
        visible = src.stem_movements.where(F.col("ingest_ts") <= F.lit(run).cast("timestamp_ntz"))
        production.run_hour(spark, visible, src.farms, src.companies, src.geography, tables, run)
        run += timedelta(hours=1)
    sequential = production.read_fact(spark, tables.fact)
    replayed = production.replay_hours(src.stem_movements, src.farms, src.companies, src.geography,
                                       first, last)
    got = rows_of(replayed)
    assert got == rows_of(sequential)
    assert len(got) > 0
    runs = {r.FechaEjecucion for r in replayed.select("FechaEjecucion").distinct().collect()}
    assert len(runs) > 1


def test_weekly_replay_equals_sequential_runs(spark, sf001):
    src = Sources(spark, sf001)
    table = f"{scratch_database(spark, 'weekly')}.estimate_fact"
    mondays = [date(2024, 5, 6) + timedelta(weeks=i) for i in range(4)]
    for monday in mondays:
        estimates.run_estimate(spark, src.daily_estimates, src.farms, src.companies,
                               src.geography, table,
                               datetime.combine(monday, datetime.min.time()) + timedelta(hours=12))
    replayed = estimates.replay_weekly_estimates(src.daily_estimates, src.farms, src.companies,
                                                 src.geography, mondays[0], mondays[-1])
    assert rows_of(replayed) == rows_of(spark.table(table).select(
        *[c for c, _ in estimates.ESTIMATE_COLUMNS]))


def test_brand_replay_equals_daily_runs(spark, sf0001):
    src = Sources(spark, sf0001)
    movements = src.stem_movements.where(F.col("work_date") <= F.lit(date(2024, 1, 20)))
    table = f"{scratch_database(spark, 'brands')}.brand_dim"
    days = sorted(r[0] for r in movements.select("work_date").distinct().collect())
    for day in days:
        production.grow_dimension(spark, movements.where(F.col("work_date") == F.lit(day)),
                                  "brand", table, "idMarca", "Marca")
    replayed = production.replay_brand_dimension(movements).select("idMarca", "Marca")
    assert rows_of(replayed) == rows_of(spark.table(table))
