"""Workbook feeds from the planning inbox.

Each feed is a file-name fragment, a sheet, required header names and typed
columns. A run takes the latest version of every matching file, rejects the
versions it cannot load with a reason (so the rest still load), converts the
cell texts and replaces earlier rows by year, week, farm and origin.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.parse import integer_text, number_text
from stemflow.operators import refresh
from stemflow.operators.lookups import enrich, validated_parent
from stemflow.operators.row_ids import number_rows
from stemflow.plans.names import name_keys, resolve_keys, resolve_names
from stemflow.sources import workbooks as wb

UPLOAD_ORIGIN = "Usuario"
UNDATED = date(1990, 1, 1)   # marks an uploaded budget row whose week has no date yet


@dataclass(frozen=True)
class Feed:
    """A workbook feed: which files, which sheet, and the typed columns it loads."""
    name: str
    fragment: str
    columns: tuple[tuple[str, str], ...]   # (header text, 'int' | 'number' | 'text'), output order
    required: tuple[str, ...]
    keys: tuple[str, ...]
    undated: bool = False
    sheet: str = "Base"
    extension: str = "xlsx"


PPT = Feed("ppt", "ppt_",
           (("idYear", "int"), ("idSemana", "int"), ("Finca", "text"), ("Producto", "text"),
            ("Tallos", "number"), ("Observacion", "text")),
           required=("idYear", "idSemana", "Finca"), keys=("idYear", "idSemana", "Finca", "Origen"),
           undated=True)
COR = Feed("cor", "cor_",
           (("IYEAR", "int"), ("IDWEEK", "int"), ("FINCA", "text"), ("PRODUCTO", "text"),
            ("TALLOS", "number")),
           required=("IYEAR", "IDWEEK", "FINCA"), keys=("IYEAR", "IDWEEK", "FINCA", "Origen"))
NOF = Feed("nof", "nof_",
           (("IDYEAR", "int"), ("IDWEEK", "int"), ("FINCA", "text"), ("PRODUCTO", "text"),
            ("TALLOS", "number")),
           required=("IDYEAR", "IDWEEK", "FINCA"), keys=("IDYEAR", "IDWEEK", "FINCA", "Origen"))
BUDGET_FEEDS = (PPT, COR, NOF)

FIRST_AND_LAST_DAY = (-693_593, 2_958_465)   # spreadsheet days of 0001-01-01 and 9999-12-31
NAMED_PREFIX = "tensiometria_"   # soil-moisture readings, reloaded whole on every run


def _typed(cell, kind: str):
    if kind == "int":
        return integer_text(cell)
    if kind == "number":
        return number_text(cell)
    return cell


def feed_candidates(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.where(wb.name_matches(feed.fragment, feed.extension))


def feed_batch(rows: DataFrame, feed: Feed, run_date: date | None,
               latest_only: bool = True) -> DataFrame:
    """Typed rows of the feed's loadable file versions; blank rows are skipped.

    With ``latest_only`` only each path's latest version is read. Without a
    ``run_date`` the rows carry no run stamp.
    """
    candidates = feed_candidates(rows, feed)
    latest = wb.latest_versions(candidates) if latest_only else candidates
    status = wb.version_status(latest, feed.sheet, 0, list(feed.required))
    body = wb.data_rows(latest, status, feed.sheet, 0, skip_blank=True)
    cols = [_typed(wb.cell_under(F.col("header"), F.col("cells"), name), kind)
            .cast({"int": "int", "number": "double", "text": "string"}[kind]).alias(name)
            for name, kind in feed.columns]
    extra = []
    if feed.undated:
        extra.append(F.lit(UNDATED).alias("FechaProyectada"))
    if run_date is not None:
        extra = extra + [F.lit(UPLOAD_ORIGIN).alias("Origen"),
                         F.lit(run_date).alias("FechaEjecucion")]
    else:
        extra = extra + [F.lit(UPLOAD_ORIGIN).alias("Origen")]
    return body.select(*cols, *extra, F.col("file_path").alias("source_file"),
                       F.col("row_num").alias("source_row"), F.col("file_modified"))


def feed_rejects(rows: DataFrame, feeds: tuple[Feed, ...] = BUDGET_FEEDS) -> DataFrame:
    """Every version of the feeds' files that cannot be loaded, with feed and reason.

    A name holding several fragments belongs to the first feed listed.
    """
    parts = []
    claimed = F.lit(False)
    for feed in feeds:
        mine = wb.name_matches(feed.fragment, feed.extension) & ~claimed
        status = wb.version_status(rows.where(mine), feed.sheet, 0, list(feed.required))
        parts.append(status.where(F.col("reason").isNotNull())
                     .select(*wb.VERSION, F.lit(feed.fragment).alias("feed"), "reason", "error"))
        claimed = claimed | wb.name_matches(feed.fragment, feed.extension)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_rejects(spark: SparkSession, rejects: DataFrame, table: str, run_date: date) -> None:
    """Record rejected file versions; one recorded before is replaced, so a re-run adds nothing."""
    stamped = rejects.withColumn("FechaEjecucion", F.lit(run_date))
    refresh.replace_keys(spark, stamped, table, [*wb.VERSION, "feed"], skip_empty=False)


def ingest_feed(spark: SparkSession, rows: DataFrame, feed: Feed, table: str,
                rejects_table: str | None, run_date: date) -> bool:
    """Load a feed: write its rejects (unless the caller does), then replace rows by key."""
    if rejects_table:
        write_rejects(spark, feed_rejects(rows, (feed,)), rejects_table, run_date)
    batch = feed_batch(rows, feed, run_date).drop("file_modified")
    return refresh.replace_keys(spark, batch, table, list(feed.keys))


def named_rows(rows: DataFrame, run_date: date, prefix: str = NAMED_PREFIX,
               sheet: str = "Base") -> DataFrame:
    """Header-named fields of every data row of the latest named workbooks, with row ids."""
    latest = wb.latest_versions(rows.where(wb.name_matches(None, "xlsx", prefix)))
    status = wb.version_status(latest, sheet, 0)
    body = wb.data_rows(latest, status, sheet, 0)
    shaped = body.select(wb.fields_map(F.col("header"), F.col("cells")).alias("fields"),
                         F.col("file_path").alias("source_file"),
                         F.col("row_num").alias("source_row"),
                         F.lit(UPLOAD_ORIGIN).alias("Origen"),
                         F.lit(run_date).alias("FechaEjecucion"))
    numbered = number_rows(shaped, ["source_file"], [F.col("source_row")])
    return numbered.select("row_id", "fields", "source_file", "source_row", "Origen",
                           "FechaEjecucion")


def reload_named(spark: SparkSession, rows: DataFrame, table: str, rejects_table: str,
                 run_date: date, prefix: str = NAMED_PREFIX) -> bool:
    """Truncate-and-reload the named workbook's table; an empty load changes nothing."""
    candidates = rows.where(wb.name_matches(None, "xlsx", prefix))
    status = wb.version_status(candidates, "Base", 0)
    rejects = status.where(F.col("reason").isNotNull()).select(
        *wb.VERSION, F.lit(prefix).alias("feed"), "reason", "error")
    write_rejects(spark, rejects, rejects_table, run_date)
    batch = named_rows(rows, run_date, prefix)
    return refresh.truncate_and_load(spark, batch, table, skip_empty=True)


def soil_moisture(spark: SparkSession, rows: DataFrame, geography: DataFrame, rejects_table: str) -> DataFrame:
    """Monthly mean soil-moisture readings per farm and depth from the named workbooks.

    Rows whose date, block or reading can't be read go to ``rejects_table``
    with their file, row number and first reason; so do days outside the years
    1 to 9999. Readings of blocks that ``geography`` lacks have no farm.
    """
    latest = wb.latest_versions(rows.where(wb.name_matches(None, "xlsx", NAMED_PREFIX)))
    body = wb.data_rows(latest, wb.version_status(latest), "Base", 0)
    cell = {name: F.trim(wb.cell_under(F.col("header"), F.col("cells"), name))
            for name in ("Fecha", "Bloque", "Profundidad", "Lectura")}
    read = body.select("file_path", "row_num", number_text(cell["Fecha"]).alias("day"),
                       F.coalesce(cell["Bloque"].rlike(r"\AB-\d+\z"), F.lit(False)).alias("is_block"),
                       F.regexp_extract(cell["Bloque"], r"\d+\z", 0)
                       .try_cast("bigint").alias("block_id"),
                       integer_text(cell["Profundidad"]).alias("depth"), number_text(cell["Lectura"]).alias("reading"))
    known_day = F.col("day").between(*FIRST_AND_LAST_DAY)
    reason = (F.when(~F.coalesce(known_day, F.lit(False)), "bad_date").when(~F.col("is_block"), "bad_block")
              .when(F.col("reading").isNull(), "bad_reading"))
    judged = read.withColumn("reason", reason)
    refresh.overwrite(spark, judged.where("reason is not null").select("file_path", "row_num", "reason"), rejects_table)
    farm_of = geography.where("block_id is not null").groupBy("block_id").agg(
        F.max_by("farm_id", "geo_id").alias("farm_id"))
    seconds = F.round(F.col("day") * 86_400).cast("bigint")
    start = date(1899, 12, 30)
    return (enrich(judged.where("reason is null"), farm_of, ["block_id"], {"farm_id": "farm_id"}, null_safe=False)
            .groupBy("farm_id", "depth",
                     F.trunc(F.date_add(F.lit(start), F.floor("day").cast("int")), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_reading"),
                 F.max(F.timestamp_add("SECOND", seconds, F.lit(start).cast("timestamp_ntz")))
                 .alias("last_reading_at")))


def ingest_all(spark: SparkSession, rows: DataFrame, database: str, run_date: date) -> DataFrame:
    """Run every configured feed into ``database`` with one shared reject table.

    Returns one row per feed with its table and stored row count.
    """
    rejects = f"{database}.workbook_rejects"
    write_rejects(spark, feed_rejects(rows), rejects, run_date)
    summary = []
    for feed in BUDGET_FEEDS:
        table = f"{database}.{feed.name}_uploads"
        ingest_feed(spark, rows, feed, table, None, run_date)
        summary.append((feed.name, table))
    named = f"{database}.soil_moisture"
    reload_named(spark, rows, named, rejects, run_date)
    summary.append(("tensiometria", named))
    frames = []
    for feed_name, table in summary:
        if spark.catalog.tableExists(table):
            count = spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
        else:
            count = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        frames.append(count.select(F.lit(feed_name).alias("feed"), F.lit(table).alias("table"),
                                   "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reports over uploads ----------------------------------------------------------------

def sheet_fields(rows: DataFrame, sheet: str = "Base") -> DataFrame:
    """Header-named fields of every data row of each .xlsx file's latest version."""
    latest = wb.latest_versions(rows.where(wb.file_name().endswith(".xlsx")))
    status = wb.version_status(latest, sheet, 0)
    body = wb.data_rows(latest, status, sheet, 0)
    return body.select("file_path", "row_num",
                       wb.fields_map(F.col("header"), F.col("cells")).alias("fields"))


DIRECTORY_COLUMNS = ["idYear", "idSemana", "Finca", "Producto", "Tallos", "Observacion",
                     "Comentario"]


def directory_union(rows: DataFrame, feed: Feed = PPT,
                    columns: list[str] = DIRECTORY_COLUMNS) -> DataFrame:
    """All latest files of a feed as one text table aligned by header name, blanks included."""
    latest = wb.latest_versions(feed_candidates(rows, feed))
    status = wb.version_status(latest, feed.sheet, 0)
    body = wb.data_rows(latest, status, feed.sheet, 0)
    return body.select(*[wb.cell_under(F.col("header"), F.col("cells"), c).alias(c)
                         for c in columns],
                       F.col("file_path").alias("source_file"),
                       F.col("row_num").alias("source_row"))


def uploaded_budget(rows: DataFrame, farms: DataFrame) -> DataFrame:
    """Data rows of the latest uploaded budgets: ``year``, ``week``, ``product``, ``stems`` and resolved ``farm_id``."""
    latest = wb.latest_versions(feed_candidates(rows, PPT))
    status = wb.version_status(latest, PPT.sheet, 0, list(PPT.required))
    body = wb.data_rows(latest, status, PPT.sheet, 0)

    def cell(name: str):
        return wb.cell_under(F.col("header"), F.col("cells"), name)

    typed = body.select(integer_text(cell("idYear")).alias("year"),
                        integer_text(cell("idSemana")).alias("week"), cell("Producto").alias("product"),
                        cell("Finca").alias("name"), number_text(cell("Tallos")).alias("stems"))
    return resolve_names(typed, "name", farms).drop("name")


def uploaded_budget_by_farm_week(rows: DataFrame, farms: DataFrame) -> DataFrame:
    """Uploaded budget stems per ISO year, week and resolved farm."""
    return (uploaded_budget(rows, farms).groupBy("year", "week", "farm_id")
            .agg(F.sum("stems").alias("stems"), F.count(F.lit(1)).alias("rows")))


def upload_vs_system(rows: DataFrame, system: DataFrame, farms: DataFrame, varieties: DataFrame,
                     products: DataFrame, masters: DataFrame) -> DataFrame:
    """Uploaded and system budget stems per ISO week, farm and master product, and their difference.

    Typed products are resolved by either name of a master; the system
    budget's varieties lead to theirs through the product. A side without the
    group is NULL and counts as 0 in the difference.
    """
    typed = uploaded_budget(rows, farms).where("stems is not null")
    typed = resolve_keys(typed, "product", name_keys(masters, ["master", "master_es"], "master_id"), "master_id")
    of_product = validated_parent(products, "master_id", masters, "master_id")
    of_variety = enrich(varieties, of_product, ["product_id"], {"master_id": "master_id"}, null_safe=False)
    planned = enrich(system, of_variety, ["variety_id"], {"master_id": "master_id"}, null_safe=False)
    keys = ["year", "week", "farm_id", "master_id"]
    both = (typed.select(*keys, F.col("stems").alias("up"), F.lit(None).cast("bigint").alias("sys"))
            .unionByName(planned.select(*keys, F.lit(None).cast("double").alias("up"), F.col("budget_stems").alias("sys"))))
    totals = both.groupBy(*keys).agg(F.sum("up").alias("uploaded_stems"), F.sum("sys").alias("system_stems"))
    zero = F.lit(0)
    return totals.withColumn("difference", (F.coalesce("uploaded_stems", zero) - F.coalesce("system_stems", zero))
                             .cast("double"))
