"""Tables stored by a hash of their key, and tables switched to new contents; all rows are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.plans import inbox, production
from stemflow.session import scratch_database

from compare import rows_of, sorted_rows


@pytest.fixture
def table(spark):
    return f"{scratch_database(spark, 'keyed')}.t"


def files_of(spark, table: str) -> set[str]:
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_a_small_batch_rewrites_only_its_buckets(spark, table):
    stored = spark.range(1000).select((F.col("id") % 100).cast("int").alias("k"), F.lit(None).cast("string").alias("o"),
                                      F.col("id").alias("v"))
    assert refresh.replace_keys(spark, stored, table, ["k", "o"])
    before = files_of(spark, table)
    batch = spark.createDataFrame([(7, None, -1), (7, "x", -2)], "k long, o string, v long")   # another integer type
    for _ in range(2):
        refresh.replace_keys(spark, batch, table, ["k", "o"])
        want = [r for r in rows_of(stored) if r[0] != 7] + [(7, None, -1), (7, "x", -2)]
        assert rows_of(spark.table(table).drop(refresh.KEY_BUCKET)) == sorted_rows(want)
    assert len(before - files_of(spark, table)) <= 2 < len(before)
    found = refresh.rows_with_keys(spark, table, batch.where("o is null"), ["k", "o"])
    assert rows_of(found) == [(7, None, -1)]


def test_equal_fractions_share_a_bucket(spark, table):
    refresh.replace_keys(spark, spark.createDataFrame([(0.0, 1)], "k double, v int"), table, ["k"])
    refresh.replace_keys(spark, spark.createDataFrame([(-0.0, 2)], "k double, v int"), table, ["k"])
    assert [r.v for r in spark.table(table).collect()] == [2]


def test_an_empty_batch_leaves_nothing_behind(spark, table):
    assert not refresh.replace_keys(spark, spark.range(0), table, ["id"])
    assert not refresh.truncate_and_load(spark, spark.range(0), table, skip_empty=True)
    assert spark.sql(f"SHOW TABLES IN {table.split('.')[0]}").where("not isTemporary").count() == 0


def test_a_batch_is_computed_once(spark, table):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    for run in (1, 2):
        refresh.replace_where(spark, spark.range(50).mapInArrow(counted, "id long"), table, F.lit(True))
        assert seen.value == 50 * run


def test_a_failed_reload_leaves_the_old_rows(spark, table):
    refresh.create_table(spark, spark.range(5), table)
    bad = spark.range(3).select(F.raise_error(F.lit("broken source")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken source"):
        refresh.truncate_and_load(spark, bad, table)
    assert spark.table(table).count() == 5
    refresh.truncate_and_load(spark, spark.table(table).where("id > 2"), table)   # it may read the table itself
    refresh.append(spark, spark.range(1), table)
    assert rows_of(spark.table(table)) == [(0,), (3,), (4,)]
    assert spark.sql(f"SHOW TABLES IN {table.split('.')[0]}").where("not isTemporary").count() == 1


def test_soil_readings_with_impossible_dates_and_long_block_numbers(spark, table):
    header = ["Fecha", "Bloque", "Profundidad", "Lectura"]
    cells = [header, ["45000.5", "B-1", "30", "10"], ["45000000000", "B-1", "30", "10"], ["45001", "B-" + "9" * 30, "30", "4"],
             ["45001", "B-2x", "30", "4"], ["45001", None, "30", "4"], ["45001", "B-1", "30", "ERR"]]
    when = datetime(2024, 1, 1)
    rows = spark.createDataFrame([("in/tensiometria_a.xlsx", when, 1, "Base", i, c) for i, c in enumerate(cells)],
                                 "file_path string, file_modified timestamp_ntz, file_size long, sheet string, "
                                 "row_num int, cells array<string>")
    geography = spark.createDataFrame([(1, 1, 77)], "geo_id long, block_id long, farm_id long")
    found = inbox.soil_moisture(spark, rows, geography, table)
    assert rows_of(found.select("farm_id", "depth", "month", "readings", "mean_reading")) == sorted(
        [(77, 30, date(2023, 3, 1), 1, 10.0), (None, 30, date(2023, 3, 1), 1, 4.0)], key=str)
    assert rows_of(spark.table(table).select("row_num", "reason")) == [
        (2, "bad_date"), (4, "bad_block"), (5, "bad_block"), (6, "bad_reading")]


def test_a_run_without_lookback_takes_all_earlier_movements(spark, table):
    movement = "EP", "EXPORTACION", date(2022, 5, 1), 1, 1, 1, 1, "a", "b", 1, 25
    rows = spark.createDataFrame([(*movement, datetime(2022, 5, 1, 8)), (*movement, datetime(2024, 6, 12, 9, 1)),
                                  (*movement, datetime(2024, 6, 12, 9, 6))],
                                 "movement_type string, kind string, work_date date, postharvest_id long, block_id long, "
                                 "farm_id long, variety_id long, cut_type string, brand string, grade_id long, "
                                 "stems long, system_ts timestamp_ntz")
    farms = spark.createDataFrame([(1, "f", 1)], "farm_id long, farm_name string, company_id long")
    companies = spark.createDataFrame([(1, "c")], "company_id long, company_name string")
    geography = spark.createDataFrame([(1, 1, 1)], "geo_id long, block_id long, farm_id long")
    tables = production.ProductionTables.in_database(table.split(".")[0])
    production.run_hour(spark, rows, farms, companies, geography, tables, datetime(2024, 6, 12, 9, 5), None)
    hours = [r.hour_start for r in production.read_fact(spark, tables.fact).orderBy("hour_start").collect()]
    assert hours == [datetime(2022, 5, 1, 8), datetime(2024, 6, 12, 9)]
