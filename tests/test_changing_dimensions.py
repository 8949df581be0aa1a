"""Dimensions that change over time: merged labels and product versions; all rows are made up."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from stemflow.plans import labels, production, products
from stemflow.session import scratch_database
from stemflow.sources.raw import Sources

from compare import rows_of

LOOKUPS = [("farm_id long, farm_name string, company_id long", (1, "f", 1)), ("company_id long, company_name string", (1, "c")),
           ("geo_id long, block_id long, farm_id long", (1, 1, 1))]


def movements(spark, brands: list, hour: int):
    rows = [("EP", "K", date(2024, 5, 1), 1, 1, 1, 1, "cut", b, 1, 10 + i, datetime(2024, 5, 1, hour, i)) for i, b in enumerate(brands)]
    return spark.createDataFrame(rows, "movement_type string, kind string, work_date date, postharvest_id long, block_id long, "
                                 "farm_id long, variety_id long, cut_type string, brand string, grade_id long, "
                                 "stems long, system_ts timestamp_ntz")


def test_merged_spellings_stay_merged(spark):
    db = scratch_database(spark, "merge")
    tables = production.ProductionTables.in_database(db)
    lookups = [spark.createDataFrame([row], schema) for schema, row in LOOKUPS]
    first = movements(spark, ["Sol", " sol", "SOL ", "Luna", None, "Rosé", "Rosé"], 8)
    production.run_hour(spark, first, *lookups, tables, datetime(2024, 5, 1, 9), None)
    log = labels.merge_labels(spark, tables, f"{db}.log")
    moved = {r.label: r.new_id for r in log.where("dimension = 'brand'").collect()}
    assert moved == {" sol": 1, "Luna": 2, "Rosé": 3, "Rosé": 3, "SOL ": 1, "Sol": 1, None: 7}
    stored = {r.idMarca for r in spark.table(tables.brands).collect()}
    assert stored == {1, 2, 3, 7} == {r.idMarca for r in spark.table(tables.fact).collect()}
    assert spark.table(tables.fact).agg(F.sum("Tallos")).first()[0] == sum(range(10, 17))

    before = rows_of(production.read_fact(spark, tables.fact))
    again = labels.merge_labels(spark, tables, f"{db}.log")
    assert again.where("old_id != new_id").count() == 0
    assert rows_of(production.read_fact(spark, tables.fact)) == before

    production.run_hour(spark, movements(spark, ["SOL ", "Mar"], 10), *lookups, tables, datetime(2024, 5, 1, 10, 30))
    assert {(r.idMarca, r.Marca) for r in spark.table(tables.brands).where("idMarca in (1, 8)").collect()} == {
        (1, " sol"), (8, "Mar")}
    latest = production.read_fact(spark, tables.fact).where("Hora = 10")
    assert {(r.idMarca, r.Tallos) for r in latest.collect()} == {(1, 10), (8, 11)}


def test_a_repeated_load_adds_no_version(spark, sf0001):
    s, table = Sources(spark, sf0001), f"{scratch_database(spark, 'history')}.t"
    loads = [products.history_rows(v, s.products, s.product_masters, s.colours, s.colour_groups)
             for v in (s.varieties, s.varieties_next)]
    products.load_history(spark, loads[0], table, date(2024, 1, 1))
    held = []
    for day in (date(2024, 7, 1), date(2024, 7, 1), date(2024, 8, 1)):
        products.load_history(spark, loads[1], table, day)
        held.append(rows_of(spark.table(table).select(*products.HISTORY_COLUMNS, "valid_from", "valid_to")))
    assert held[0] == held[1] == held[2]
    current = spark.table(table).where("valid_to is null").select(*products.HISTORY_COLUMNS)
    assert rows_of(current) == rows_of(loads[1])


def test_every_column_of_the_product_dimension(spark, sf0001):
    s = Sources(spark, sf0001)
    lookups = (s.products, s.product_masters, s.colours, s.colour_groups)
    product, master, colour, group = ({r[0]: r.asDict() for r in t.collect()} for t in (
        s.products, s.product_masters, s.colours, s.colour_groups))
    want = []
    for v in s.varieties.collect():
        p = product.get(v.product_id, {})
        m, c = master.get(p.get("master_id"), {}), colour.get(v.colour_id, {}).get("colour")
        kind = "SPRAY" if p.get("product") == "ROSES SPRAY" else "ROJOS" if c == "RED" else "COLORES"
        want.append((p.get("master_id"), m.get("master"), m.get("master_es"), m.get("botanical_name"), m.get("type_id"),
                     m.get("type_name"), p.get("product_id"), p.get("product"), p.get("abbreviation"), p.get("name_es"),
                     p.get("name_es"), v.variety_id, v.variety, v.colour_id, c, v.colour_group_id,
                     group.get(v.colour_group_id, {}).get("colour_group"), int(bool(v.active)), v.breeder_nit,
                     int(bool(v.dyed)), v.owner, v.owner_since, m.get("grouping"), kind))
    found = products.product_dimension_rows(s.varieties, *lookups)
    assert found.columns == products.DIMENSION_COLUMNS
    assert sorted(map(tuple, found.collect()), key=lambda r: r[11]) == sorted(want, key=lambda r: r[11])
