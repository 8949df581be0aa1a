"""Declared schemas of the raw source tables and readers that apply them.

Reading with a declared schema (rather than whatever a file says) keeps a
changed upstream type from silently flowing into the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STEM_MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("system_ts", T.TimestampNTZType()),
    T.StructField("postharvest_id", T.LongType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("farm_id", T.LongType()),
    T.StructField("variety_id", T.LongType()),
    T.StructField("cut_type", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("grade_id", T.LongType()),
    T.StructField("stems", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

DAILY_ESTIMATES = T.StructType([
    T.StructField("production_date", T.DateType()),
    T.StructField("estimate", T.LongType()),
    T.StructField("estimate_1", T.LongType()),
    T.StructField("estimate_2", T.LongType()),
    T.StructField("projection", T.LongType()),
    T.StructField("master_grade_id", T.LongType()),
    T.StructField("variety_id", T.LongType()),
    T.StructField("national_share", T.DecimalType(9, 4)),
    T.StructField("farm_id", T.LongType()),
])

WORKBOOK_ROWS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

BUDGET_EXTRACT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("farm_id", T.LongType()),
    T.StructField("variety_id", T.LongType()),
    T.StructField("projected_date", T.StringType()),
    T.StructField("budget_stems", T.LongType()),
    T.StructField("gross_stems", T.LongType()),
])

FARMS = T.StructType([
    T.StructField("farm_id", T.LongType()),
    T.StructField("farm_name", T.StringType()),
    T.StructField("company_id", T.LongType()),
])

COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
])

GEOGRAPHY = T.StructType([
    T.StructField("geo_id", T.LongType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("farm_id", T.LongType()),
    T.StructField("block_name", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("valid_from", T.DateType()),
])

VARIETIES = T.StructType([
    T.StructField("variety_id", T.LongType()),
    T.StructField("variety", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("colour_id", T.LongType()),
    T.StructField("colour_group_id", T.LongType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("breeder_nit", T.StringType()),
    T.StructField("dyed", T.BooleanType()),
    T.StructField("owner", T.StringType()),
    T.StructField("owner_since", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("name_es", T.StringType()),
    T.StructField("master_id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
])

PRODUCT_MASTERS = T.StructType([
    T.StructField("master_id", T.LongType()),
    T.StructField("master", T.StringType()),
    T.StructField("master_es", T.StringType()),
    T.StructField("botanical_name", T.StringType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("grouping", T.StringType()),
])

COLOURS = T.StructType([
    T.StructField("colour_id", T.LongType()),
    T.StructField("colour", T.StringType()),
])

COLOUR_GROUPS = T.StructType([
    T.StructField("colour_group_id", T.LongType()),
    T.StructField("colour_group", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "stem_movements": STEM_MOVEMENTS,
    "daily_estimates": DAILY_ESTIMATES,
    "workbook_rows": WORKBOOK_ROWS,
    "budget_extract": BUDGET_EXTRACT,
    "farms": FARMS,
    "companies": COMPANIES,
    "geography": GEOGRAPHY,
    "varieties": VARIETIES,
    "varieties_next": VARIETIES,
    "products": PRODUCTS,
    "product_masters": PRODUCT_MASTERS,
    "colours": COLOURS,
    "colour_groups": COLOUR_GROUPS,
}


def table_path(folder: str, name: str) -> str:
    """Location of a raw table inside a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Filters and column selections applied afterwards reach the Parquet scan
    (pushed filters, pruned read schema).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Sources:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)
