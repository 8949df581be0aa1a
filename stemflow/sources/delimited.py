"""Semicolon-delimited UTF-8 exports and their exact read-back.

NULL is written as an explicit marker so it stays distinct from the empty
string; a text that itself begins with a backslash gets a second one in front.
White space is never trimmed, quotes are escaped by doubling, and zone-less
timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"   # text standing for NULL in the exported files
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": NULL_MARKER, "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
}


def _texts_changed(df: DataFrame, change) -> DataFrame:
    """Apply ``change`` to every text column's values that begin with a backslash."""
    texts = [f.name for f in df.schema if f.dataType == T.StringType()]
    return df.withColumns({name: F.when(F.col(f"`{name}`").startswith("\\"), change(F.col(f"`{name}`")))
                           .otherwise(F.col(f"`{name}`")) for name in texts}) if texts else df


def write_delimited(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Export to ``path``, replacing an earlier export; rows ordered when asked."""
    out = df.orderBy(*order_by) if order_by else df
    out = _texts_changed(out, lambda text: F.concat(F.lit("\\"), text))
    # An empty string is written as "" so it reads back as empty, not NULL.
    out.write.mode("overwrite").options(**_COMMON, emptyValue='""').csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the declared schema; values may span lines."""
    stored = spark.read.options(**_COMMON, multiLine="true", mode="FAILFAST").schema(schema).csv(path)
    return _texts_changed(stored, lambda text: F.substring(text, 2, 2**31 - 1))


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Load a staged delimited export into a catalog table with parallel writers.

    The export is read with its declared schema (decimals keep their scale,
    NULL stays NULL) and appended; the table is created on first load.
    Returns the table read back.
    """
    from stemflow.operators import refresh
    refresh.append(spark, read_delimited(spark, path, schema), table)
    return spark.table(table)
