"""Operators on small hand-built frames: dimensions, refreshes, row ids, lookups, calendar."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.operators.calendar import iso_weeks
from stemflow.operators.columns import conform, drop_containing, rename_present
from stemflow.operators.dimensions import empty_dimension, new_members, swap_labels
from stemflow.operators.lookups import attach_largest, farm_companies, reconcile
from stemflow.operators.row_ids import number_rows
from stemflow.plans.budget import date_uploaded_rows
from stemflow.session import scratch_database

from compare import rows_of, sorted_rows


@pytest.fixture()
def db(spark):
    return scratch_database(spark, "test")


def test_new_members_after_largest_id(spark):
    dim = spark.createDataFrame([(1, "B"), (5, "D")], "id bigint, label string")
    batch = spark.createDataFrame([("C",), ("A",), ("B",), ("A",), (None,)], "label string")
    fresh = new_members(batch, "label", dim, "id")
    assert rows_of(fresh) == sorted_rows([(6, "A"), (7, "C"), (8, None)])
    grown = dim.unionByName(fresh)
    assert new_members(batch, "label", grown, "id").count() == 0


def test_new_members_empty_dimension(spark):
    batch = spark.createDataFrame([("B",), ("A",)], "label string")
    fresh = new_members(batch, "label", empty_dimension(spark, "id", "label"), "id")
    assert rows_of(fresh) == sorted_rows([(1, "A"), (2, "B")])


def test_new_members_binary_order(spark):
    batch = spark.createDataFrame([("b",), ("B",), ("B ",), ("É",), ("E",)], "label string")
    fresh = new_members(batch, "label", empty_dimension(spark, "id", "label"), "id")
    assert [r[1] for r in fresh.orderBy("id").collect()] == ["B", "B ", "E", "b", "É"]


def test_swap_labels_null_matches_null(spark):
    dim = spark.createDataFrame([(1, "A"), (2, None)], "id bigint, label string")
    df = spark.createDataFrame([(10, "A"), (11, None), (12, "Z")], "k long, label string")
    out = swap_labels(df, "label", dim, "id")
    assert out.columns == ["k", "id"]
    assert rows_of(out) == sorted_rows([(10, 1), (11, 2), (12, None)])


def test_replaced_by_keys(spark):
    target = spark.createDataFrame([("k1", 10), ("k1", 20), ("k2", 30), (None, 40)], "k string, v long")
    batch = spark.createDataFrame([("k1", 5), ("k1", 5), (None, 1)], "k string, v long")
    out = refresh.replaced_by_keys(target, batch, ["k"])
    assert rows_of(out) == sorted_rows([("k1", 5), ("k1", 5), ("k2", 30), (None, 1)])
    assert rows_of(refresh.replaced_by_keys(out, batch, ["k"])) == rows_of(out)


def test_replaced_where_keeps_unknown(spark):
    target = spark.createDataFrame([(14,), (15,), (16,), (None,)], "day int")
    batch = spark.createDataFrame([(15,)], "day int")
    out = refresh.replaced_where(target, batch, F.col("day") >= 15)
    assert rows_of(out) == sorted_rows([(14,), (15,), (None,)])


def test_deleted_where_both_bounds(spark):
    target = spark.createDataFrame([(15, 9), (15, 10), (16, 3), (None, 11)], "day int, hour int")
    out = refresh.deleted_where(target, (F.col("day") >= 15) & (F.col("hour") >= 10))
    assert rows_of(out) == sorted_rows([(15, 9), (16, 3), (None, 11)])


def test_stored_refreshes(spark, db):
    table = f"{db}.facts"
    first = spark.createDataFrame([(20240101, 1, 1), (20240102, 2, 1), (20240103, 3, 1)],
                                  "day int, v long, run int")
    refresh.append(spark, first, table, partition_by=["day"])
    batch = spark.createDataFrame([(20240102, 20, 2)], "day int, v long, run int")
    slice_from = F.col("day") >= 20240102
    assert refresh.replace_where(spark, batch, table, slice_from, partition_by=["day"])
    expected = [(20240101, 1, 1), (20240102, 20, 2)]
    assert rows_of(spark.table(table).select("day", "v", "run")) == expected
    refresh.replace_where(spark, batch, table, slice_from, partition_by=["day"])
    assert rows_of(spark.table(table).select("day", "v", "run")) == expected
    assert not refresh.replace_where(spark, batch.limit(0), table, F.lit(True))
    assert rows_of(spark.table(table).select("day", "v", "run")) == expected
    refresh.delete_where(spark, table, [F.col("v") >= 20])
    assert rows_of(spark.table(table).select("day", "v", "run")) == [(20240101, 1, 1)]


def test_truncate_keeps_definition(spark, db):
    table = f"{db}.names"
    refresh.create_table(spark, spark.createDataFrame([(1, "old")], "id bigint, name string"), table)
    before = spark.table(table).schema
    refresh.truncate_and_load(spark, spark.createDataFrame([("new", 2)], "name string, id bigint"), table)
    assert spark.table(table).schema == before
    assert rows_of(spark.table(table)) == [(2, "new")]


def test_replace_keys_stored(spark, db):
    table = f"{db}.budget"
    refresh.create_table(spark, spark.createDataFrame([("k1", 10), ("k2", 30)], "k string, v long"), table)
    batch = spark.createDataFrame([("k1", 5), ("k3", 7)], "k string, v long")
    refresh.replace_keys(spark, batch, table, ["k"])
    refresh.replace_keys(spark, batch, table, ["k"])
    assert rows_of(spark.table(table)) == [("k1", 5), ("k2", 30), ("k3", 7)]


def test_number_rows_ignores_layout(spark):
    rows = [(f"f{i % 3}", i % 2, i) for i in range(40)]
    df = spark.createDataFrame(rows, "file string, sheet int, row int")
    a = number_rows(df, ["file", "sheet"], [F.col("row")], start_after=1000)
    b = number_rows(df.repartition(7), ["file", "sheet"], [F.col("row")], start_after=1000)
    assert rows_of(a) == rows_of(b)
    ordered = sorted(rows)
    ids = {r: i + 1001 for i, r in enumerate(ordered)}
    assert all(ids[(r.file, r.sheet, r.row)] == r.row_id for r in a.collect())


def test_lookups(spark):
    farms = spark.createDataFrame([(1, "a", 10), (2, "b", 99), (3, "c", None)],
                                  "farm_id bigint, farm_name string, company_id bigint")
    companies = spark.createDataFrame([(10, "x")], "company_id bigint, company_name string")
    assert rows_of(farm_companies(farms, companies)) == sorted_rows([(1, "a", 10), (2, "b", None), (3, "c", None)])
    geo = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, None)], "geo_id bigint, block_id bigint")
    blocks = spark.createDataFrame([(5,), (None,), (6,)], "block_id bigint")
    out = attach_largest(blocks, "block_id", geo, "block_id", "geo_id", "geo_id")
    assert rows_of(out) == sorted_rows([(5, 2), (6, None), (None, 4)])


def test_reconcile(spark):
    used = spark.createDataFrame([(1, 3), (2, 1), (9, 2)], "k bigint, used_rows bigint")
    master = spark.createDataFrame([(1,), (2,), (3,)], "k bigint")
    assert rows_of(reconcile(used, master, "k")) == [(1, "both", 3), (2, "both", 1),
                                                      (3, "master_only", 0), (9, "used_only", 2)]


def test_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "idFinca long, IdFinca long, v long")
    assert drop_containing(df, ["Finca"]).columns == ["v"]
    assert rename_present(df, {"v": "w", "absent": "x"}).columns == ["idFinca", "IdFinca", "w"]
    out = conform(df, [("v", "double"), ("gone", "bigint")])
    assert out.columns == ["v", "gone"] and out.first() == (3.0, None)


def test_iso_weeks_one_row_per_week(spark):
    weeks = iso_weeks(spark, 2020, 2025)
    assert weeks.count() == weeks.select("Ano", "Semana").distinct().count()
    assert weeks.where((F.col("Ano") == 2020) & (F.col("Semana") == 53)).count() == 1
    assert weeks.where((F.col("Ano") == 2021) & (F.col("Semana") == 53)).count() == 0


def test_dating_examples(spark):
    rows = [(2024, 5, date(1990, 1, 1)), (2020, 53, date(1990, 1, 1)), (2025, 1, date(1990, 1, 1)),
            (2021, 53, date(1990, 1, 1)), (2013, 10, date(1990, 1, 1)), (None, None, date(1990, 1, 1)),
            (2024, 7, date(2024, 2, 15))]
    df = spark.createDataFrame(rows, "idYear int, idSemana int, FechaProyectada date")
    out = date_uploaded_rows(df, spark, 2024)
    got = rows_of(out.select("idYear", "idSemana", "FechaProyectada", "idMes"))
    assert got == sorted_rows([(2024, 5, date(2024, 2, 1), 2), (2020, 53, date(2020, 12, 31), 12),
                               (2025, 1, date(2025, 1, 2), 1), (2021, 53, None, None),
                               (2013, 10, None, None), (None, None, None, None),
                               (2024, 7, date(2024, 2, 15), None)])


def test_scratch_databases_are_distinct(spark):
    assert scratch_database(spark, "a") != scratch_database(spark, "a")


def test_query_scan_binds_parameters(spark):
    from stemflow.operators.extracts import query_scan
    farms = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "farm_id bigint, farm_name string")
    out = query_scan(spark, "SELECT farm_id FROM farms_view WHERE farm_id >= :lo AND farm_name IS NOT NULL",
                     {"farms_view": farms}, {"lo": 2})
    assert rows_of(out) == [(2,)]


def test_date_partitions_emptied_by_a_slice_are_dropped(spark, db):
    table = f"{db}.dated"
    rows = [(date(2024, 1, d), d) for d in (1, 2, 3)]
    refresh.create_table(spark, spark.createDataFrame(rows, "day date, v int"), table, ["day"])
    batch = spark.createDataFrame([(date(2024, 1, 2), 20)], "day date, v int")
    refresh.replace_where(spark, batch, table, F.col("day") >= F.lit(date(2024, 1, 2)))
    assert rows_of(spark.table(table).select("day", "v")) == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 20)]
