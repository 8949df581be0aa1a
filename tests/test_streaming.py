"""Streams over movements split into several files, stopped and restarted midway.

After the whole input has been read, each sink must equal the batch result
whatever the micro-batch split.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stemflow import jobs
from stemflow.operators.rollup import MOVEMENT_KEYS, hourly_rollup, production_rows
from stemflow.plans import inbox
from stemflow.plans.quality import validate
from stemflow.session import scratch_database
from stemflow.sources.raw import STEM_MOVEMENTS, WORKBOOK_ROWS, Sources
from stemflow.streaming import movements as sm
from stemflow.streaming.common import checkpoint_location, file_stream, run_until_caught_up
from stemflow.streaming.inbox import inbox_sink

from compare import rows_of, sorted_rows

PIECES = 4


@pytest.fixture(scope="module")
def split_input(sf0001):
    """The movements cut into pieces in arrival order; returns (landing folder, pieces)."""
    table = pq.read_table(os.path.join(sf0001, "stem_movements.parquet"))
    step = -(-table.num_rows // PIECES)
    pieces = [table.slice(i * step, step) for i in range(PIECES)]
    return tempfile.mkdtemp(prefix="stemflow-landing-"), pieces


def _land(folder: str, pieces, upto: int) -> None:
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pieces[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_twice(spark, split_input, start):
    """Land half the files, run, land the rest, run again on the same checkpoint."""
    landing, pieces = split_input
    folder = tempfile.mkdtemp(prefix="stemflow-arrivals-", dir=landing)
    checkpoint = checkpoint_location(spark, "test")
    for upto in (PIECES // 2, PIECES):
        _land(folder, pieces, upto)
        stream = file_stream(spark, folder, STEM_MOVEMENTS, max_files_per_trigger=1)
        run_until_caught_up(start(stream, checkpoint))


def test_hourly_rollup_survives_restart(spark, split_input, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = f"{scratch_database(spark, 'stream')}.hourly"
    _run_twice(spark, split_input, lambda s, c: sm.start_batch_sink(
        s, sm.hourly_totals_sink(table), c))
    batch = hourly_rollup(production_rows(Sources(spark, sf0001).stem_movements))
    want = batch.select("hour_start", *MOVEMENT_KEYS, "stems")
    got = spark.table(table).select("hour_start", "IdTipoMovimiento", "Tipo", "idPostcosecha",
                                    "idBloque", "idFinca", "idVariedad", "TipoCorte", "Marca",
                                    "idGradodeCalidad", "Tallos")
    want = want.select("hour_start", "movement_type", "kind", "postharvest_id", "block_id",
                       "farm_id", "variety_id", "cut_type", "brand", "grade_id", "stems")
    assert rows_of(got) == rows_of(want)


def test_daily_totals_survive_restart(spark, split_input, sf0001):
    table = f"{scratch_database(spark, 'stream')}.daily"
    _run_twice(spark, split_input, lambda s, c: sm.start_upsert(
        sm.daily_farm_totals(s), table, ["work_date", "farm_id"], c))
    rows = production_rows(Sources(spark, sf0001).stem_movements)
    want = rows.groupBy("work_date", "farm_id").agg(
        F.count(F.lit(1)), F.sum("stems"), F.max("system_ts"))
    assert rows_of(spark.table(table).select("work_date", "farm_id", "movements", "stems",
                                             "last_system_ts")) == rows_of(want)


def test_brand_dimension_ids_stable_and_dense(spark, split_input, sf0001):
    table = f"{scratch_database(spark, 'stream')}.brands"
    _run_twice(spark, split_input, lambda s, c: sm.start_batch_sink(
        s, sm.brand_dimension_sink(table), c))
    dim = spark.table(table)
    labels = Sources(spark, sf0001).stem_movements.select("brand").distinct()
    n = labels.count()
    assert sorted(r[0] for r in dim.select("idMarca").collect()) == list(range(1, n + 1))
    assert dim.select("Marca").distinct().count() == n
    assert labels.join(dim, labels["brand"].eqNullSafe(dim["Marca"]), "left_anti").count() == 0


def test_quarantine_equals_batch_rules(spark, split_input, sf0001):
    db = scratch_database(spark, "stream")
    src = Sources(spark, sf0001)
    sink = sm.quarantine_sink(src.farms, src.geography, src.varieties, f"{db}.clean",
                              f"{db}.quarantine", f"{db}.seen")
    _run_twice(spark, split_input, lambda s, c: sm.start_batch_sink(s, sink, c))
    got = (spark.table(f"{db}.clean").select("movement_id", F.lit(None).cast("string").alias("r"))
           .unionByName(spark.table(f"{db}.quarantine").select("movement_id", F.col("reason").alias("r"))))
    want = validate(src.stem_movements, src.farms, src.geography, src.varieties).select(
        "movement_id", F.col("reason").alias("r"))
    assert rows_of(got) == rows_of(want)


def test_merge_totals_ignores_a_replayed_batch(spark):
    table = f"{scratch_database(spark, 'stream')}.totals"
    delta = spark.createDataFrame([(1, "a", 5, 3), (1, None, None, 4)], "p int, k string, s long, m long")
    sm.merge_totals(spark, delta, table, ["p", "k"], ["s"], ["m"], 0, partition_col="p")
    sm.merge_totals(spark, delta, table, ["p", "k"], ["s"], ["m"], 1, partition_col="p")
    sm.merge_totals(spark, delta, table, ["p", "k"], ["s"], ["m"], 1, partition_col="p")
    got = rows_of(spark.table(table).select("p", "k", "s", "m", "last_batch_id"))
    assert got == sorted_rows([(1, "a", 10, 3, 1), (1, None, None, 4, 1)])


@pytest.mark.parametrize("files", [1, 4])
def test_strict_rollup_drops_rows_later_than_ten_minutes(spark, files):
    from datetime import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def movement(mid, happened, arrived, stems):
        # Made-up movement: farm 1, block 2, variety 3, production type EP.
        return (mid, "EP", "NACIONAL", happened.date(), happened, 1, 2, 1, 3, "C", "B", 1, stems, arrived)

    rows = [movement(1, dt(2024, 6, 1, 10, 0), dt(2024, 6, 1, 10, 10), 10),
            movement(2, dt(2024, 6, 1, 12, 0), dt(2024, 6, 1, 12, 1), 20),
            movement(3, dt(2024, 6, 1, 10, 30), dt(2024, 6, 1, 10, 41), 5),
            movement(4, dt(2024, 6, 1, 12, 5), dt(2024, 6, 1, 12, 5), 7)]
    folder = os.path.join(tempfile.mkdtemp(prefix="stemflow-strict-"), "movements")
    spark.createDataFrame(rows, STEM_MOVEMENTS).repartition(files).write.parquet(folder)
    db = scratch_database(spark, "strict")
    sink = sm.strict_hourly_sink(f"{db}.hourly", f"{db}.late", 10)
    stream = file_stream(spark, folder, STEM_MOVEMENTS, max_files_per_trigger=1)
    run_until_caught_up(sm.start_batch_sink(stream, sink, checkpoint_location(spark, "strict")))
    assert {r.Hora: r.Tallos for r in spark.table(f"{db}.hourly").collect()} == {10: 10, 12: 27}
    assert [r.movement_id for r in spark.table(f"{db}.late").collect()] == [3]


STREAM_JOBS = ["stream_hourly_rollup", "stream_hourly_rollup_strict", "stream_daily_farm_totals",
               "stream_approx_distinct_varieties", "stream_brand_dimension", "stream_movement_quarantine",
               "stream_workbook_inbox"]


@pytest.fixture(scope="module")
def foldered(spark, sf0001):
    """The tables as folders of several part files, and again without any row."""
    full, empty = tempfile.mkdtemp(prefix="stemflow-parts-"), tempfile.mkdtemp(prefix="stemflow-empty-")
    src = Sources(spark, sf0001)
    for name in ("stem_movements", "workbook_rows", "farms", "geography", "varieties"):
        table = getattr(src, name)
        table.repartition(3).write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_jobs_read_folder_tables_and_empty_ones(spark, sf0001, foldered, name):
    full, empty = foldered
    job = getattr(jobs, name)
    got = job(spark, full)
    assert got.count() > 0
    assert rows_of(got) == rows_of(job(spark, sf0001))
    assert job(spark, empty).count() == 0


def test_a_workbook_version_split_over_batches_loses_no_row(spark):
    from datetime import datetime as dt

    # Made-up uploads: week 7 of farm A, corrected by a later version of the same file.
    def row(modified, number, *cells):
        return ("/in/ppt_a.xlsx", modified, 10, "Base", number, list(cells))

    header = ("idYear", "idSemana", "Finca", "Tallos")
    old, new = dt(2024, 1, 1), dt(2024, 1, 2)
    batches = [[row(old, 0, *header), row(old, 1, "2024", "7", "A", "1")],
               [row(new, 0, *header), row(new, 1, "2024", "7", "A", "5")],
               [row(new, 2, "2024", "7", "A", "6"), row(old, 2, "2024", "8", "A", "2")]]
    db = scratch_database(spark, "split")
    sink = inbox_sink(inbox.PPT, f"{db}.uploads", f"{db}.arrived", f"{db}.versions")
    for number, rows in [*enumerate(batches), (2, batches[2])]:  # the last batch is replayed
        sink(spark.createDataFrame(rows, WORKBOOK_ROWS), number)
    got = spark.table(f"{db}.uploads").select("idSemana", "Tallos")
    assert sorted(map(tuple, got.collect())) == [(7, 5.0), (7, 6.0), (8, 2.0)]


def test_distinct_varieties_stream_equals_batch(spark, split_input, sf0001):
    table = f"{scratch_database(spark, 'stream')}.pairs"
    _run_twice(spark, split_input, lambda s, c: sm.start_upsert(
        sm.variety_pairs(s), table, ["work_date", "farm_id", "variety_id"], c))
    got = sm.distinct_varieties_from_pairs(spark.table(table))
    rows = Sources(spark, sf0001).stem_movements.where(F.col("variety_id").isNotNull())
    want = rows.groupBy("work_date", "farm_id").agg(F.count(F.lit(1)),
                                                   F.countDistinct("variety_id"))
    assert rows_of(got) == rows_of(want)
