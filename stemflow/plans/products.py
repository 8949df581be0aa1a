"""Product master data: the flattened snowflake and the product dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.classify import flag_as_int, reclassify, red_spray_class
from stemflow.operators import refresh
from stemflow.operators.lookups import reconcile, semi_join


def _lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            take: dict[str, str]) -> DataFrame:
    """Plain-equality left lookup on a unique right key; never multiplies rows."""
    r = right.select(F.col(right_key).alias(f"__k_{right_key}"),
                     *[F.col(s).alias(d) for s, d in take.items()])
    return left.join(r, left[left_key] == r[f"__k_{right_key}"], "left").drop(f"__k_{right_key}")


def flatten_snowflake(varieties: DataFrame, products: DataFrame, masters: DataFrame,
                      colours: DataFrame, colour_groups: DataFrame) -> DataFrame:
    """One wide row per variety: product, master, type, grouping, colour and colour group.

    Lookups use plain equality, so a NULL key matches nothing; product
    columns come from the matched product and master columns from its master.
    """
    v = varieties
    v = _lookup(v, products, "product_id", "product_id",
                {"product_id": "p_product_id", "product": "product", "name_es": "product_es",
                 "abbreviation": "abbreviation", "master_id": "master_id"})
    v = _lookup(v, masters, "master_id", "master_id",
                {"master": "master", "master_es": "master_es", "botanical_name": "botanical_name",
                 "type_id": "type_id", "type_name": "type_name", "grouping": "grouping"})
    v = _lookup(v, colours, "colour_id", "colour_id", {"colour": "colour"})
    v = _lookup(v, colour_groups, "colour_group_id", "colour_group_id",
                {"colour_group": "colour_group"})
    return v


def snowflake_flatten(varieties: DataFrame, products: DataFrame, masters: DataFrame,
                      colours: DataFrame, colour_groups: DataFrame) -> DataFrame:
    """The flattened product rows, ordered by variety id."""
    flat = flatten_snowflake(varieties, products, masters, colours, colour_groups)
    return (flat.select("variety_id", "variety", F.col("p_product_id").alias("product_id"),
                        "product", "abbreviation", "master_id", "master", "type_id", "type_name",
                        "grouping", "colour", "colour_group")
            .orderBy("variety_id"))


def reclassified_products(products: DataFrame, masters: DataFrame) -> DataFrame:
    """Products with Maestro, Agrupador, idTipoProducto and Tipo after the substring rules."""
    p = _lookup(products, masters, "master_id", "master_id",
                {"master": "master", "grouping": "grouping", "type_id": "type_id",
                 "type_name": "type_name"})
    out = reclassify(F.col("product"), F.col("master"), F.col("grouping"), F.col("type_id"),
                     F.col("type_name"))
    return p.select("product_id", *[e.alias(n) for n, e in out.items()])


# Product dimension ------------------------------------------------------------------

DIMENSION_COLUMNS = [
    "idMaestro", "Maestro", "Maestro ES", "Maestro Nom Botanico", "idTipoProducto", "Tipo",
    "idProducto", "Producto", "Prod", "Producto ES", "Producto Nom Botanico", "idVariedad",
    "Variedad", "idColor", "Color", "idColorAgrupado", "ColorAgrupado", "Activo", "NitBreeder",
    "snTinturada", "Owner", "DateOwner", "ProductoAgrupador", "Color-Rojo-Spray",
]


def product_dimension_rows(varieties: DataFrame, products: DataFrame, masters: DataFrame,
                           colours: DataFrame, colour_groups: DataFrame) -> DataFrame:
    """Dimension rows for the given varieties, ordered by variety id."""
    f = flatten_snowflake(varieties, products, masters, colours, colour_groups)
    out = f.select(
        F.col("master_id").alias("idMaestro"), F.col("master").alias("Maestro"),
        F.col("master_es").alias("Maestro ES"),
        F.col("botanical_name").alias("Maestro Nom Botanico"),
        F.col("type_id").alias("idTipoProducto"), F.col("type_name").alias("Tipo"),
        F.col("p_product_id").alias("idProducto"), F.col("product").alias("Producto"),
        F.col("abbreviation").alias("Prod"), F.col("product_es").alias("Producto ES"),
        # The botanical product name is a second copy of the Spanish name.
        F.col("product_es").alias("Producto Nom Botanico"),
        F.col("variety_id").alias("idVariedad"), F.col("variety").alias("Variedad"),
        F.col("colour_id").alias("idColor"), F.col("colour").alias("Color"),
        F.col("colour_group_id").alias("idColorAgrupado"),
        F.col("colour_group").alias("ColorAgrupado"),
        flag_as_int("active").alias("Activo"), F.col("breeder_nit").alias("NitBreeder"),
        flag_as_int("dyed").alias("snTinturada"), F.col("owner").alias("Owner"),
        F.col("owner_since").alias("DateOwner"), F.col("grouping").alias("ProductoAgrupador"),
        red_spray_class(F.col("product"), F.col("colour")).alias("Color-Rojo-Spray"))
    return out.orderBy("idVariedad")


def missing_varieties(varieties: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Source varieties the dimension lacks (plain equality on the variety id)."""
    known = dimension_keys.select(F.col("idVariedad").alias("__k")).distinct()
    return varieties.join(known, varieties["variety_id"] == known["__k"], "left_anti")


def load_product_dimension(spark: SparkSession, varieties: DataFrame, products: DataFrame,
                           masters: DataFrame, colours: DataFrame, colour_groups: DataFrame,
                           table: str, orphans_table: str) -> None:
    """Append the varieties the dimension lacks (all of them on the first load).

    ``orphans_table`` then lists the dimension's varieties that are no longer
    in the source.
    """
    if refresh.table_exists(spark, table):
        keys = spark.table(table).select("idVariedad")
    else:
        keys = spark.createDataFrame([], "idVariedad bigint")
    new = missing_varieties(varieties, keys)
    rows = product_dimension_rows(new, products, masters, colours, colour_groups)
    with refresh.StagedTable(spark, rows, table) as staged:
        if not staged.is_empty():
            refresh.append(spark, staged.frame(), table)
    stored = spark.table(table).select("idVariedad")
    orphans = reconcile(stored.groupBy(F.col("idVariedad").alias("variety_id"))
                     .agg(F.count(F.lit(1)).alias("used_rows")),
                     varieties, "variety_id").where(F.col("status") == "used_only")
    refresh.overwrite(spark, orphans.select("variety_id"), orphans_table)


HISTORY_COLUMNS = ["variety_id", "variety", "product_id", "product", "master_id", "master", "colour", "colour_group",
                   "colour_class", "active", "dyed", "breeder_nit", "owner", "owner_since"]


def history_rows(varieties: DataFrame, products: DataFrame, masters: DataFrame, colours: DataFrame,
                 colour_groups: DataFrame) -> DataFrame:
    """The flattened attributes whose changes are kept, one row per variety."""
    flat = flatten_snowflake(varieties, products, masters, colours, colour_groups)
    return flat.withColumn("product_id", F.col("p_product_id")).withColumns({
        "colour_class": red_spray_class("product", "colour"), "active": flag_as_int("active"),
        "dyed": flag_as_int("dyed")}).select(*HISTORY_COLUMNS)


def load_history(spark: SparkSession, rows: DataFrame, table: str, load_date: date) -> None:
    """Bring a table of all versions up to a full load of ``rows``.

    A version holds from the load that first shows its values (``valid_from``)
    until the one that shows others or lacks the variety (``valid_to``, null
    while current). Only varieties that changed are read again and rewritten,
    so loading the same rows twice changes nothing.
    """
    opened = rows.withColumns({"valid_from": F.lit(load_date), "valid_to": F.lit(None).cast("date")})
    if not refresh.table_exists(spark, table):
        refresh.create_keyed_table(spark, opened, table, ["variety_id"])
        return
    stored = spark.table(table).drop(refresh.KEY_BUCKET)
    held = F.struct(*HISTORY_COLUMNS)
    before = stored.where("valid_to is null").select(F.col("variety_id").alias("id"), held.alias("old"))
    now = rows.select(F.col("variety_id").alias("id"), held.alias("new"))
    changed = before.join(now, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("id").alias("variety_id"))
    closed = stored.withColumn("valid_to", F.coalesce("valid_to", F.lit(load_date))).where("valid_from < valid_to")
    renewed = closed.unionByName(opened).join(changed, "variety_id", "left_semi")
    refresh.replace_keys(spark, renewed, table, ["variety_id"])


DRIFTING = ["variety", "product_id", "colour_id", "colour_group_id", "active", "breeder_nit", "dyed", "owner",
            "owner_since"]


def dimension_drift(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Attributes whose value has changed between two readings of the variety master.

    One row per variety found in both and changed attribute, values as text;
    NULL differs from every value.
    """
    def values(master: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                          for c in DRIFTING])
        return master.select("variety_id", pairs.alias(name))

    both = values(loaded, "old").join(values(current, "new"), "variety_id")
    changed = both.select("variety_id", F.explode(F.arrays_zip("old", "new")).alias("pair")).where(
        ~F.col("pair.old.value").eqNullSafe(F.col("pair.new.value")))
    return changed.select("variety_id", F.col("pair.old.attribute").alias("attribute"),
                          F.col("pair.old.value").alias("old_value"), F.col("pair.new.value").alias("new_value"))


def key_reconciliation(movements: DataFrame, estimates: DataFrame, budget: DataFrame,
                       varieties: DataFrame) -> DataFrame:
    """Variety ids of the facts against the variety master: both, used_only or master_only."""
    used = (movements.select("variety_id").unionAll(estimates.select("variety_id"))
            .unionAll(budget.select("variety_id")).where(F.col("variety_id").isNotNull())
            .groupBy("variety_id").agg(F.count(F.lit(1)).alias("used_rows")))
    return reconcile(used, varieties, "variety_id")


def key_semi_join(varieties: DataFrame, movements: DataFrame) -> DataFrame:
    """Varieties referenced by at least one movement, each once."""
    return semi_join(varieties, movements, "variety_id", "variety_id").select(
        "variety_id", "variety", "product_id")
