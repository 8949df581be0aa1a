"""Properties of re-runnable jobs and table refreshes."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.operators.rollup import hourly_rollup, production_rows
from stemflow.plans import production
from stemflow.session import scratch_database
from stemflow.sources.raw import Sources

from compare import rows_of


def test_hourly_runs_are_idempotent_and_keep_history(spark, sf001):
    src = Sources(spark, sf001)
    tables = production.ProductionTables.in_database(scratch_database(spark, "props"))

    def run(ts):
        production.run_hour(spark, src.stem_movements, src.farms, src.companies, src.geography,
                            tables, ts)

    run(datetime(2024, 6, 12, 0, 5))
    fact1 = rows_of(production.read_fact(spark, tables.fact))
    brands1 = rows_of(spark.table(tables.brands))
    run(datetime(2024, 6, 12, 0, 5))
    assert rows_of(production.read_fact(spark, tables.fact)) == fact1
    assert rows_of(spark.table(tables.brands)) == brands1

    run(datetime(2024, 6, 12, 11, 5))
    later = production.read_fact(spark, tables.fact)
    lower = datetime(2024, 6, 12, 10, 0)
    before = [r for r in fact1 if r[-1] < lower]
    kept = rows_of(later.where(F.col("hour_start") < F.lit(lower).cast("timestamp_ntz")))
    assert kept == before
    brands = spark.table(tables.brands)
    assert brands.select("idMarca").distinct().count() == brands.count()
    assert set(brands1) <= set(rows_of(brands))


def test_rollup_preserves_total(spark, sf001):
    rows = production_rows(Sources(spark, sf001).stem_movements)
    assert (hourly_rollup(rows).agg(F.sum("stems")).first()[0]
            == rows.agg(F.sum("stems")).first()[0])


keys = st.sampled_from(["a", "b", "c", None])
rows_st = st.lists(st.tuples(keys, st.integers(1, 5), st.integers(-3, 3)), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_st, batch=rows_st)
def test_replace_by_keys_properties(spark, target, batch):
    schema = "k string, d int, v int"
    t, b = spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema)
    once = refresh.replaced_by_keys(t, b, ["k"])
    assert rows_of(refresh.replaced_by_keys(once, b, ["k"])) == rows_of(once)
    batch_keys = {r[0] for r in batch}
    survivors = [r for r in target if r[0] not in batch_keys]
    assert sorted(rows_of(once), key=str) == sorted(rows_of(spark.createDataFrame(
        survivors + batch, schema)), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_st, batch=rows_st, day=st.integers(1, 5))
def test_replace_slice_properties(spark, target, batch, day):
    schema = "k string, d int, v int"
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame([r for r in batch if r[1] >= day], schema)
    once = refresh.replaced_where(t, b, F.col("d") >= day)
    outside = [r for r in target if r[1] < day]
    assert sorted(rows_of(once.where(F.col("d") < day)), key=str) == sorted(
        rows_of(spark.createDataFrame(outside, schema)), key=str)
    assert rows_of(refresh.replaced_where(once, b, F.col("d") >= day)) == rows_of(once)
