"""Decoded spreadsheet uploads: discovery, versions, headers and per-row fields.

The inbox is a table of sheet rows (file path, modification time, size,
sheet, row number, cell texts), one set per uploaded file version. A file
re-uploaded under the same name appears as a second version with a later
modification time. Everything here is a DataFrame plan: header rows are
small (one per file version) and are joined back, so that while they fit
Spark's broadcast limit no data row is shuffled to meet its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


VERSION = ["file_path", "file_modified"]
LISTING = ["file_path", "file_size", "file_modified"]


def file_name(path: Column | str = "file_path") -> Column:
    """Text after the last '/' of a path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"[^/]*$", 0)


def name_matches(fragment: str | None = None, extension: str = "xlsx",
                 prefix: str | None = None) -> Column:
    """Literal, case-sensitive test on the file name: fragment anywhere, prefix, extension."""
    name = file_name()
    cond = name.endswith(f".{extension}")
    if fragment is not None:
        cond = cond & name.contains(fragment)
    if prefix is not None:
        cond = cond & name.startswith(prefix)
    return cond


def listing(rows: DataFrame) -> DataFrame:
    """Distinct file versions with their listing attributes."""
    return rows.select(*LISTING).distinct()


def discover(rows: DataFrame, fragment: str | None, extension: str = "xlsx",
             prefix: str | None = None) -> DataFrame:
    """One row per matching file path describing its latest version; no match gives no rows."""
    return (rows.where(name_matches(fragment, extension, prefix))
            .groupBy("file_path")
            .agg(F.max("file_modified").alias("file_modified"),
                 F.max_by("file_size", "file_modified").alias("file_size")))


def latest_versions(rows: DataFrame) -> DataFrame:
    """Only the rows of each path's latest version."""
    latest = rows.groupBy("file_path").agg(F.max("file_modified").alias("__latest"))
    latest = latest.withColumnRenamed("file_path", "__path")
    cond = (rows["file_path"] == latest["__path"]) & (rows["file_modified"] == latest["__latest"])
    return rows.join(latest, cond, "left_semi")


def version_status(rows: DataFrame, sheet: str = "Base", header_row: int = 0,
                   required: list[str] | None = None) -> DataFrame:
    """Per file version: its header cells and why it cannot be loaded (NULL when it can).

    Reasons, first that applies: 'unreadable' (a single row with no sheet),
    'no_base_sheet' (no row of ``sheet``), 'missing_columns' (the header row
    lacks a required name, matched exactly). ``error`` is what the decoder
    said about an unreadable file.
    """
    is_header = (F.col("sheet") == sheet) & (F.col("row_num") == header_row)
    per_version = rows.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max(F.col("sheet").isNull().cast("int")).alias("__null_sheet"),
        F.max(F.coalesce(F.col("sheet") == sheet, F.lit(False)).cast("int")).alias("__has_sheet"),
        F.first(F.when(is_header, F.col("cells")), ignorenulls=True).alias("header"),
        F.max(F.when(F.col("sheet").isNull(), F.try_element_at("cells", F.lit(1)))).alias("__error"))
    reason = (F.when((F.col("__rows") == 1) & (F.col("__null_sheet") == 1), F.lit("unreadable"))
              .when(F.col("__has_sheet") == 0, F.lit("no_base_sheet")))
    if required:
        wanted = F.array(*[F.lit(r) for r in required])
        header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
        reason = reason.when(F.size(F.array_except(wanted, header)) > 0, F.lit("missing_columns"))
    error = F.when(F.col("__null_sheet") == 1, F.col("__error"))
    return per_version.select(*VERSION, "header", reason.alias("reason"), error.alias("error"))


def cell_under(header: Column, cells: Column, name: str) -> Column:
    """The cell below the leftmost header cell with exactly this text; NULL when absent or short."""
    pos = F.coalesce(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def fields_map(header: Column, cells: Column) -> Column:
    """Map from each non-empty header text to the cell at its position; leftmost wins."""
    positions = F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))
    entries = F.transform(positions, lambda p: F.struct(
        F.try_element_at(header, p).alias("key"), F.try_element_at(cells, p).alias("value"),
        p.alias("pos")))
    kept = F.filter(entries, lambda e: e["key"].isNotNull() & (e["key"] != F.lit(""))
                    & (F.array_position(header, e["key"]) == e["pos"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))


def data_rows(rows: DataFrame, status: DataFrame, sheet: str = "Base", header_row: int = 0,
              skip_blank: bool = False) -> DataFrame:
    """Rows of ``sheet`` below the header of loadable versions, with the ``header`` attached."""
    ok = status.where(F.col("reason").isNull()).select(
        F.col("file_path").alias("__p"), F.col("file_modified").alias("__m"), "header")
    body = rows.where((F.col("sheet") == sheet) & (F.col("row_num") > header_row))
    if skip_blank:
        body = body.where(~is_blank_row(F.col("cells")))
    cond = (body["file_path"] == ok["__p"]) & (body["file_modified"] == ok["__m"])
    return body.join(ok, cond, "inner").drop("__p", "__m")


def is_blank_row(cells: Column) -> Column:
    """True when a row has no cells or only blank (NULL) cells."""
    return F.coalesce(F.forall(cells, lambda c: c.isNull()), F.lit(True))


def unprocessed(listing_df: DataFrame, processed: DataFrame) -> DataFrame:
    """Listing entries with no processed entry equal in path, size and modification time."""
    p = processed.select(*[F.col(c).alias(f"__{c}") for c in LISTING]).distinct()
    cond = None
    for c in LISTING:
        part = listing_df[c] == p[f"__{c}"]
        cond = part if cond is None else cond & part
    return listing_df.join(p, cond, "left_anti")
