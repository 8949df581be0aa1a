"""Odd values and repeated runs that the raw tables rarely show; all input here is made up."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stemflow import jobs, session
from stemflow.functions.parse import number_text, source_timestamp
from stemflow.operators import refresh
from stemflow.plans import inbox, products, summaries
from stemflow.session import scratch_database
from stemflow.sources.delimited import read_delimited, write_delimited
from stemflow.sources.raw import Sources

from compare import rows_of


def test_numbers_and_times_that_only_look_right_are_null(spark):
    texts = spark.createDataFrame([("7d",), ("12f",), (" 12500.0 ",), ("1e3",), ("NaN",), ("",)], "t string")
    assert [r[0] for r in texts.select(number_text("t")).collect()] == [None, None, 12500.0, 1000.0, None, None]
    texts = spark.createDataFrame([("2024-02-03 10:00:60",), ("2024-02-03\n",), ("2024-02-03 10:00:59",)], "t string")
    assert [r[0] is None for r in texts.select(source_timestamp("t")).collect()] == [True, True, False]


def test_export_keeps_a_stored_null_marker(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "a\\N")], "id int, t string")
    write_delimited(rows, str(tmp_path / "out"), ["id"])
    assert rows_of(read_delimited(spark, str(tmp_path / "out"), rows.schema)) == rows_of(rows)


def test_sample_does_not_depend_on_the_layout(spark, sf0001):
    movements = Sources(spark, sf0001).stem_movements
    twice = movements.unionByName(movements)
    first = rows_of(summaries.stratified_sample(twice, 0.05))
    assert first and first == rows_of(summaries.stratified_sample(twice.repartition(7), 0.05))
    assert first != sorted(2 * rows_of(summaries.stratified_sample(movements, 0.05)), key=str)


def test_sample_numbers_only_the_copies_of_equal_rows(spark, sf0001):
    movements = Sources(spark, sf0001).stem_movements
    some = movements.where("movement_id % 3 = 0")
    unnamed = some.withColumn("movement_id", F.lit(None).cast("long"))
    rows = movements.unionByName(some).unionByName(some.withColumn("stems", F.lit(7).cast("long"))).unionByName(unnamed)
    copy = F.row_number().over(Window.partitionBy(*rows.columns).orderBy(F.lit(0))).cast("long")
    draw = F.pmod(F.xxhash64(F.lit(42), "copy", *rows.columns), F.lit(1 << 31))
    want = rows.withColumn("copy", copy).where(draw < int(0.05 * (1 << 31))).drop("copy")
    found = rows_of(summaries.stratified_sample(rows, 0.05))
    assert found and found == rows_of(want)


def test_rejects_stay_the_same_on_a_second_run(spark, sf0001):
    db = scratch_database(spark, "rejects")
    rows = Sources(spark, sf0001).workbook_rows
    seen = []
    for _ in range(2):
        for feed in inbox.BUDGET_FEEDS:
            inbox.ingest_feed(spark, rows, feed, f"{db}.{feed.name}", f"{db}.rejects", date(2024, 6, 12))
        seen.append([rows_of(spark.table(f"{db}.{t}")) for t in ("rejects", "ppt", "cor", "nof")])
    assert seen[0] == seen[1]


def test_a_later_product_load_adds_only_new_varieties_and_lists_orphans(spark, sf0001):
    s = Sources(spark, sf0001)
    db = scratch_database(spark, "products")
    for reading in (s.varieties, s.varieties_next):
        products.load_product_dimension(spark, reading, s.products, s.product_masters, s.colours,
                                        s.colour_groups, f"{db}.dim", f"{db}.orphans")
    old = {r[0] for r in s.varieties.select("variety_id").collect()}
    new = {r[0] for r in s.varieties_next.select("variety_id").collect()}
    stored = [r[0] for r in spark.table(f"{db}.dim").select("idVariedad").collect()]
    assert new - old and sorted(stored) == sorted(old | new)
    assert {r[0] for r in spark.table(f"{db}.orphans").collect()} == old - new


def test_drift_lists_changed_attributes(spark, sf0001):
    s = Sources(spark, sf0001)
    got = jobs.product_dimension_drift(spark, sf0001).collect()
    old = {r.variety_id: r for r in s.varieties.collect()}
    new = {r.variety_id: r for r in s.varieties_next.collect()}
    want = {(v, c) for v in old.keys() & new.keys() for c in products.DRIFTING if old[v][c] != new[v][c]}
    assert got and {(r.variety_id, r.attribute) for r in got} == want


def test_an_empty_batch_writes_no_table(spark):
    db = scratch_database(spark, "empty")
    batch = spark.range(0)
    assert not refresh.replace_where(spark, batch, f"{db}.t", F.lit(True))
    assert spark.sql(f"SHOW TABLES IN {db}").where("not isTemporary").count() == 0


def test_replay_stores_dimensions_and_fact(spark, sf0001):
    before = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    fact = jobs.production_hourly_replay(spark, sf0001)
    db, = {r[0] for r in spark.sql("SHOW DATABASES").collect()} - before
    brands = {r.idMarca for r in spark.table(f"{db}.brand_dim").collect()}
    assert {r.idMarca for r in fact.select("idMarca").collect()} <= brands


@pytest.mark.parametrize("job", ["production_hourly_replay", "estimate_vs_actual", "budget_vs_production",
                                 "production_year_to_date", "production_forecast", "estimate_bias_model",
                                 "estimate_weekly_replay"])
def test_date_ranges_reach_the_scan(spark, sf0001, job, capsys):
    if job == "production_hourly_replay":
        from stemflow.plans.production import replay_hours
        s = Sources(spark, sf0001)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("pyspark.sql.classic.dataframe.DataFrame.checkpoint", lambda df, eager=True: df)
            replay_hours(s.stem_movements, s.farms, s.companies, s.geography, jobs.REPLAY_FIRST_RUN,
                         jobs.REPLAY_LAST_RUN).explain("formatted")
    else:
        getattr(jobs, job)(spark, sf0001).explain("formatted")
    assert "GreaterThanOrEqual(" in capsys.readouterr().out


def test_a_cluster_without_a_shared_folder_is_refused(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(Session())
