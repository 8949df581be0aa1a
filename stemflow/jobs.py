"""Runnable jobs: each takes a session and a folder of raw tables and returns its result.

Every job reads whole tables from the folder (``<folder>/<table>.parquet``),
fixes its run parameters in the constants below so a run is reproducible,
and, where it maintains tables, writes them into a fresh database under the
session's shared checkpoint folder and returns the table read back.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemflow.functions.dates import date_key, wall_clock
from stemflow.operators.dimensions import empty_dimension, new_members, swap_labels
from stemflow.operators import extracts
from stemflow.operators.lookups import attach_largest, enrich, farm_companies
from stemflow.operators.rollup import PRODUCTION_TYPES, production_rows, rollup_by_hour_of_day
from stemflow.plans import budget as budget_plan
from stemflow.plans import estimates as estimate_plan
from stemflow.plans import inbox, labels, models, names, quality, summaries, warehouse
from stemflow.plans import production, reports
from stemflow.plans import products as product_plan
from stemflow.session import scratch_database
from stemflow.sources.raw import Sources

# Run configurations ------------------------------------------------------------
HOURLY_RUN_TS = datetime(2024, 6, 12, 0, 5)        # first run after midnight: re-reads the previous day
BACKFILL_RUN_TS = datetime(2025, 1, 10, 0, 0)
LOOKBACK_RUN_TS = datetime(2024, 3, 1, 0, 5)
EXTRACT_FROM = datetime(2024, 6, 11, 0, 0)
EXTRACT_TO = datetime(2024, 6, 12, 0, 5)
REPLAY_FIRST_RUN = datetime(2024, 6, 10, 0, 5)
REPLAY_LAST_RUN = datetime(2024, 6, 13, 0, 5)
REPORT_YEAR = 2024
ESTIMATE_RUN_TS = datetime(2024, 6, 12, 12, 0)
WEEK_EDGE_RUN_TS = datetime(2024, 12, 29, 23, 59, 30)   # last minute of an ISO week
WEEKLY_FIRST_MONDAY = date(2024, 1, 1)
WEEKLY_LAST_MONDAY = date(2024, 12, 30)
BUDGET_YEARS = list(range(2018, 2027))
BUDGET_RUN_TS = datetime(2024, 6, 12, 12, 0)
UPLOAD_RUN_DATE = date(2024, 6, 12)
DATING_RUN_YEAR = 2024


def _prepare(spark: SparkSession) -> None:
    # Zone-less wall-clock timestamps are converted through the session zone in
    # a few places (windows, watermarks); pin it so results never shift.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Production ---------------------------------------------------------------------

def production_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly production job for one run on an empty fact and empty dimensions."""
    _prepare(spark)
    src = Sources(spark, folder)
    tables = production.ProductionTables.in_database(scratch_database(spark, "production"))
    production.run_hour(spark, src.stem_movements, src.farms, src.companies, src.geography,
                        tables, HOURLY_RUN_TS)
    if not spark.catalog.tableExists(tables.fact):
        return production.conform(spark.createDataFrame([], "x int"), production.FACT_COLUMNS)
    return production.read_fact(spark, tables.fact)


def production_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the whole production fact and its dimensions from every movement."""
    _prepare(spark)
    src = Sources(spark, folder)
    tables = production.ProductionTables.in_database(scratch_database(spark, "backfill"))
    production.backfill(spark, src.stem_movements, src.farms, src.companies, src.geography,
                        tables, BACKFILL_RUN_TS)
    return production.read_fact(spark, tables.fact)


def production_hourly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The production fact and its dimensions as three days of hourly runs leave them."""
    _prepare(spark)
    src = Sources(spark, folder)
    tables = production.ProductionTables.in_database(scratch_database(spark, "hourly_replay"))
    return production.replay_hours(src.stem_movements, src.farms, src.companies, src.geography,
                                   REPLAY_FIRST_RUN, REPLAY_LAST_RUN, tables=tables)


def production_fact_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """An hourly run repeated on a filled fact, then the next hour; a repeat must change no table."""
    _prepare(spark)
    src = Sources(spark, folder)
    db = scratch_database(spark, "rerun")
    tables = production.ProductionTables.in_database(db)

    def load(hour: int, lookback: timedelta | None = timedelta(minutes=10)) -> None:
        production.run_hour(spark, src.stem_movements, src.farms, src.companies, src.geography, tables,
                            datetime(2024, 6, 12, hour, 5), lookback)

    load(9, None)   # fills the fact with all that came before
    load(10)
    stored = [t for t in (tables.fact, tables.brands, tables.cut_types) if spark.catalog.tableExists(t)]
    for table in stored:
        spark.table(table).write.saveAsTable(f"{table}_before")
    load(10)
    for table in stored:
        now, before = spark.table(table), spark.table(f"{table}_before")
        if not (now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty()):
            raise RuntimeError(f"repeating an hourly load changed {table}")
    load(11)
    return _read_or_empty(spark, tables.fact, production.FACT_COLUMNS)


def label_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge spellings of one label in the dimensions of a filled fact; each former member and where it went."""
    _prepare(spark)
    src = Sources(spark, folder)
    db = scratch_database(spark, "label_merge")
    tables = production.ProductionTables.in_database(db)
    production.backfill(spark, src.stem_movements, src.farms, src.companies, src.geography, tables, BACKFILL_RUN_TS)
    return labels.merge_labels(spark, tables, f"{db}.merged_labels")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the whole empty warehouse in one run; the load log says what each table holds."""
    _prepare(spark)
    return warehouse.fill_warehouse(spark, Sources(spark, folder), scratch_database(spark, "warehouse"),
                                    BUDGET_RUN_TS, BUDGET_YEARS)


def product_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the flattened products across two loads of the variety master."""
    s = Sources(spark, folder)
    table = f"{scratch_database(spark, 'product_history')}.product_history"
    for varieties, day in ((s.varieties, date(2024, 1, 1)), (s.varieties_next, date(2024, 7, 1))):
        rows = product_plan.history_rows(varieties, s.products, s.product_masters, s.colours, s.colour_groups)
        product_plan.load_history(spark, rows, table, day)
    return spark.table(table).select(*product_plan.HISTORY_COLUMNS, "valid_from", "valid_to")


def production_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the fact's hours that miss movements which arrived after their last load; what changed."""
    _prepare(spark)
    src = Sources(spark, folder)
    tables = production.ProductionTables.in_database(scratch_database(spark, "late_repair"))
    lookups = (src.farms, src.companies, src.geography)
    production.backfill(spark, src.stem_movements.where(~production.arrived_too_late()), *lookups, tables,
                        BACKFILL_RUN_TS)
    return production.repair_late_hours(spark, src.stem_movements, *lookups, tables, BACKFILL_RUN_TS)


PEAK_QUERY = """
    WITH hours AS (SELECT work_date, postharvest_id, date_trunc('HOUR', system_ts) AS hour, sum(stems) AS stems
                   FROM stem_movements WHERE array_contains(:types, movement_type) GROUP BY ALL)
    SELECT work_date, postharvest_id, sum(stems) AS stems,
           CAST(max_by(hour, struct(stems, -unix_micros(CAST(hour AS TIMESTAMP)))) FILTER (WHERE stems IS NOT NULL)
                AS TIMESTAMP_NTZ) AS peak_hour,
           max(stems) AS peak_stems
    FROM hours GROUP BY work_date, postharvest_id"""


def postharvest_peak_query(spark: SparkSession, folder: str) -> DataFrame:
    """A planner's saved query with bound parameters: each site's busiest hour of every working day."""
    _prepare(spark)
    return extracts.query_scan(spark, PEAK_QUERY, {"stem_movements": Sources(spark, folder).stem_movements},
                               {"types": F.array(*map(F.lit, PRODUCTION_TYPES))})


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stems of the production movement types per working day, hour of day and movement keys."""
    _prepare(spark)
    rolled = rollup_by_hour_of_day(production_rows(Sources(spark, folder).stem_movements))
    return rolled.select(date_key("work_date").alias("date_key"), "hour", "movement_type", "kind",
                         "postharvest_id", "block_id", "farm_id", "variety_id", "cut_type",
                         "brand", "grade_id", "stems")


def lookback_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Movements in one hourly run's look-back window, any type, with the window start."""
    _prepare(spark)
    rows, lower = extracts.lookback_extract(Sources(spark, folder).stem_movements, LOOKBACK_RUN_TS)
    return rows.select("movement_id", "system_ts", "work_date", "stems",
                       wall_clock(lower).alias("lower_bound"))


def movement_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Production movements in a system-time range, with a column list pushed to the scan."""
    _prepare(spark)
    return extracts.scan(Sources(spark, folder).stem_movements,
                ["movement_id", "movement_type", "system_ts", "farm_id", "variety_id", "brand",
                 "stems"],
                [F.col("movement_type").isin(PRODUCTION_TYPES),
                 F.col("system_ts").between(wall_clock(EXTRACT_FROM), wall_clock(EXTRACT_TO))])


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each movement with its farm's validated company."""
    src = Sources(spark, folder)
    companies_of = farm_companies(src.farms, src.companies).select("farm_id", "company_id")
    out = enrich(src.stem_movements.select("movement_id", "farm_id"), companies_of,
                 ["farm_id"], {"company_id": "company_id"}, null_safe=False)
    return out.select("movement_id", "farm_id", "company_id")


def farm_company_view(spark: SparkSession, folder: str) -> DataFrame:
    """Farms with their company id kept only when the company exists."""
    src = Sources(spark, folder)
    return farm_companies(src.farms, src.companies)


def geography_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The highest geography id per block used by the movements (NULL block included)."""
    src = Sources(spark, folder)
    blocks = src.stem_movements.select("block_id").distinct()
    return attach_largest(blocks, "block_id", src.geography, "block_id", "geo_id", "geo_id")


def farm_geography_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The highest geography id per farm used by the daily estimates (NULL farm included)."""
    src = Sources(spark, folder)
    farms = src.daily_estimates.select("farm_id").distinct()
    return attach_largest(farms, "farm_id", src.geography, "farm_id", "geo_id", "geo_id")


def surrogate_key_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Movements with cut-type and brand labels swapped for ids of dimensions grown from them."""
    mv = Sources(spark, folder).stem_movements.select("movement_id", "cut_type", "brand")
    cuts = new_members(mv, "cut_type", empty_dimension(spark, "idTipoCorte", "cut_type"),
                       "idTipoCorte", start_after=0)
    brands = new_members(mv, "brand", empty_dimension(spark, "idMarca", "brand"), "idMarca",
                         start_after=0)
    out = swap_labels(swap_labels(mv, "cut_type", cuts, "idTipoCorte"), "brand", brands, "idMarca")
    return out.select("movement_id", "idTipoCorte", "idMarca")


# Reports ------------------------------------------------------------------------

def estimate_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated against produced stems per farm, variety and ISO week of the report year, to
    judge the estimates.
    """
    src = Sources(spark, folder)
    return reports.estimate_vs_actual(src.daily_estimates, src.stem_movements, REPORT_YEAR)


def budget_vs_production(spark: SparkSession, folder: str) -> DataFrame:
    """System budget against produced stems per farm and ISO week of the report year."""
    src = Sources(spark, folder)
    return reports.budget_vs_production(src.budget_extract, src.stem_movements, REPORT_YEAR)


def weekly_planning_board(spark: SparkSession, folder: str) -> DataFrame:
    """Budgeted, estimated, projected and produced stems per ISO week, company and master product."""
    s = Sources(spark, folder)
    return reports.weekly_planning_board(s.budget_extract, s.daily_estimates, s.stem_movements, s.farms,
                                         s.companies, s.varieties, s.products, s.product_masters)


def production_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and running year-to-date produced stems per farm through the report year."""
    return reports.production_year_to_date(Sources(spark, folder).stem_movements, REPORT_YEAR)


def top_varieties_by_farm_week(spark: SparkSession, folder: str) -> DataFrame:
    """The three most produced varieties of each farm in each ISO week."""
    return reports.top_varieties_by_farm_week(Sources(spark, folder).stem_movements)


def movement_type_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stems per working day with one column per movement type, for the daily movements board."""
    return reports.movement_type_mix_by_day(Sources(spark, folder).stem_movements)


def block_yield_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Produced stems per square metre per block and ISO week, using each block's latest
    survey.
    """
    src = Sources(spark, folder)
    return reports.block_yield_per_area(src.stem_movements, src.geography)


def grade_distribution_by_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each quality grade in every variety's produced stems."""
    return reports.grade_distribution_by_variety(Sources(spark, folder).stem_movements)


def hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Farm hours more than three standard deviations from the farm's mean hourly production."""
    _prepare(spark)
    return reports.hourly_anomalies(Sources(spark, folder).stem_movements)


def production_by_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """Produced stems per farm and ISO-calendar month (a week belongs to its Thursday's month)."""
    return reports.production_by_calendar_month(Sources(spark, folder).stem_movements)


def production_by_company_week(spark: SparkSession, folder: str) -> DataFrame:
    """Stems and movements per validated company and ISO week of the working day."""
    src = Sources(spark, folder)
    return reports.production_by_company_week(src.stem_movements, src.farms, src.companies)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per working day, movements that reached the source after the hourly job's look-back
    allowance.
    """
    return reports.late_arrivals(Sources(spark, folder).stem_movements)


def booked_day_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Movements booked to another working day than their system time implies (they escape
    slice replacement).
    """
    _prepare(spark)
    return reports.booked_day_mismatch(Sources(spark, folder).stem_movements)


def duplicate_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movement ids delivered more than once, with copies, whether identical, and arrival span."""
    return reports.duplicate_movements(Sources(spark, folder).stem_movements)


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """References to ids missing from their lookup tables, counted per column and id."""
    s = Sources(spark, folder)
    return reports.referential_orphans(s.stem_movements, s.daily_estimates, s.budget_extract,
                                       s.farms, s.companies, s.geography, s.varieties, s.products)


# Estimates and projections --------------------------------------------------------

def estimate_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Current-week estimate job on an empty fact."""
    _prepare(spark)
    src = Sources(spark, folder)
    table = f"{scratch_database(spark, 'estimates')}.estimate_fact"
    estimate_plan.run_estimate(spark, src.daily_estimates, src.farms, src.companies,
                               src.geography, table, ESTIMATE_RUN_TS)
    return _read_or_empty(spark, table, estimate_plan.ESTIMATE_COLUMNS)


def projection_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-week projection job on an empty fact."""
    _prepare(spark)
    src = Sources(spark, folder)
    table = f"{scratch_database(spark, 'projections')}.projection_fact"
    estimate_plan.run_projection(spark, src.daily_estimates, src.farms, src.companies,
                                 src.geography, table, ESTIMATE_RUN_TS)
    return _read_or_empty(spark, table, estimate_plan.PROJECTION_COLUMNS)


def estimate_weekly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The estimate fact that the Monday runs of 2024 leave behind."""
    _prepare(spark)
    src = Sources(spark, folder)
    return estimate_plan.replay_weekly_estimates(src.daily_estimates, src.farms, src.companies,
                                                 src.geography, WEEKLY_FIRST_MONDAY,
                                                 WEEKLY_LAST_MONDAY)


def week_aligned_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Daily estimates of the whole ISO weeks around a run in a week's last minute."""
    est = Sources(spark, folder).daily_estimates
    lo, hi = estimate_plan.estimate_window(WEEK_EDGE_RUN_TS)
    rows = est.where(F.col("production_date").between(F.lit(lo), F.lit(hi)))
    return rows.select("production_date", "farm_id", "variety_id", "master_grade_id", "estimate",
                       "projection", F.lit(lo).alias("range_from"), F.lit(hi).alias("range_to"))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily estimates shaped to the projection fact's column list."""
    return estimate_plan.conform_to_projection(Sources(spark, folder).daily_estimates)


def _read_or_empty(spark: SparkSession, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    from stemflow.operators.columns import conform
    if spark.catalog.tableExists(table):
        return conform(spark.table(table), columns)
    return conform(spark.createDataFrame([], "__none int"), columns)


# Budget ------------------------------------------------------------------------------

def budget_year_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The budget procedure's rows for the requested years."""
    return budget_plan.budget_years(Sources(spark, folder).budget_extract, BUDGET_YEARS)


def budget_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Projected-date text parsed, with a flag on every unreadable value."""
    return budget_plan.parse_projected_dates(Sources(spark, folder).budget_extract).select(
        "year", "week", "farm_id", "variety_id", "projected_date", "parsed", "ok")


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows stamped with origin, state and one run time."""
    from stemflow.operators.columns import audit_stamp as stamp
    return stamp(Sources(spark, folder).budget_extract, origin=budget_plan.SYSTEM_ORIGIN,
                 run_ts=BUDGET_RUN_TS, state=1)


def budget_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """System budget refresh of the requested years on an empty target."""
    _prepare(spark)
    db = scratch_database(spark, "budget")
    budget_plan.refresh_system_budget(spark, Sources(spark, folder).budget_extract,
                                      f"{db}.system_budget", f"{db}.budget_rejects",
                                      BUDGET_YEARS, BUDGET_RUN_TS)
    return _read_or_empty(spark, f"{db}.system_budget", [
        ("year", "int"), ("week", "int"), ("farm_id", "bigint"), ("variety_id", "bigint"),
        ("FechaProyectada", "timestamp_ntz"), ("budget_stems", "bigint"),
        ("gross_stems", "bigint"), ("Origen", "string"), ("FechaEjecucion", "timestamp_ntz")])


# Products ---------------------------------------------------------------------------

def snowflake_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The product snowflake flattened into one wide row per variety, ordered by variety id."""
    s = Sources(spark, folder)
    return product_plan.snowflake_flatten(s.varieties, s.products, s.product_masters, s.colours,
                                          s.colour_groups)


def substring_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Products after the ordered propagation and potted reclassification rules."""
    s = Sources(spark, folder)
    return product_plan.reclassified_products(s.products, s.product_masters)


def key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Variety ids used by movements, estimates and budgets against the variety master."""
    s = Sources(spark, folder)
    return product_plan.key_reconciliation(s.stem_movements, s.daily_estimates, s.budget_extract,
                                           s.varieties)


def key_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """The variety master restricted to varieties the movements reference, each once."""
    s = Sources(spark, folder)
    return product_plan.key_semi_join(s.varieties, s.stem_movements)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the product dimension, read back in variety order."""
    return _product_dimension(spark, folder, ["varieties"])


def product_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after a later load of the changed master: only new varieties are added."""
    return _product_dimension(spark, folder, ["varieties", "varieties_next"])


def _product_dimension(spark: SparkSession, folder: str, readings: list[str]) -> DataFrame:
    s = Sources(spark, folder)
    db = scratch_database(spark, "products")
    for reading in readings:
        product_plan.load_product_dimension(
            spark, getattr(s, reading), s.products, s.product_masters, s.colours, s.colour_groups,
            f"{db}.product_dim", f"{db}.product_orphans")
    return spark.table(f"{db}.product_dim").select(*[F.col(f"`{c}`") for c in product_plan.DIMENSION_COLUMNS])


def product_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Variety attributes that the append-only dimension keeps outdated since its load."""
    s = Sources(spark, folder)
    return product_plan.dimension_drift(s.varieties, s.varieties_next)


# Workbook inbox -----------------------------------------------------------------------

UPLOADED_BUDGET_COLUMNS = [
    ("idYear", "int"), ("idSemana", "int"), ("Finca", "string"), ("Producto", "string"),
    ("Tallos", "double"), ("Observacion", "string"), ("FechaProyectada", "date"),
    ("Origen", "string"), ("FechaEjecucion", "date"), ("source_file", "string"),
    ("source_row", "int")]


def _feed_columns(feed: inbox.Feed) -> list[tuple[str, str]]:
    types = {"int": "int", "number": "double", "text": "string"}
    cols = [(n, types[k]) for n, k in feed.columns]
    if feed.undated:
        cols.append(("FechaProyectada", "date"))
    return cols + [("Origen", "string"), ("FechaEjecucion", "date"), ("source_file", "string"),
                   ("source_row", "int")]


def _ingest(spark: SparkSession, folder: str, feed: inbox.Feed) -> DataFrame:
    db = scratch_database(spark, f"{feed.name}_inbox")
    table = f"{db}.{feed.name}_uploads"
    inbox.ingest_feed(spark, Sources(spark, folder).workbook_rows, feed, table,
                      f"{db}.workbook_rejects", UPLOAD_RUN_DATE)
    return _read_or_empty(spark, table, _feed_columns(feed))


def ppt_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ppt_ budget workbooks into an empty uploaded-budget table."""
    return _ingest(spark, folder, inbox.PPT)


def cor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cor_ workbooks into an empty table."""
    return _ingest(spark, folder, inbox.COR)


def nof_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nof_ workbooks into an empty table."""
    return _ingest(spark, folder, inbox.NOF)


def named_workbook_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate-and-reload of the soil-moisture workbook table, rows numbered by a row id."""
    db = scratch_database(spark, "named_reload")
    table = f"{db}.soil_moisture"
    inbox.reload_named(spark, Sources(spark, folder).workbook_rows, table,
                       f"{db}.workbook_rejects", UPLOAD_RUN_DATE)
    if spark.catalog.tableExists(table):
        return spark.table(table).select("row_id", "fields", "source_file", "source_row",
                                         "Origen", "FechaEjecucion")
    return inbox.named_rows(Sources(spark, folder).workbook_rows, UPLOAD_RUN_DATE).limit(0)


def soil_moisture_by_farm(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean soil-moisture readings per farm and depth, for irrigation planning."""
    s = Sources(spark, folder)
    return inbox.soil_moisture(spark, s.workbook_rows, s.geography,
                               f"{scratch_database(spark, 'soil')}.soil_rejects")


def budget_upload_vs_system(spark: SparkSession, folder: str) -> DataFrame:
    """What planners uploaded against the system budget, per ISO week, farm and master product."""
    s = Sources(spark, folder)
    return inbox.upload_vs_system(s.workbook_rows, s.budget_extract, s.farms, s.varieties, s.products,
                                  s.product_masters)


def inbox_ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured feed in one pass; returns each feed's table and row count."""
    db = scratch_database(spark, "inbox")
    return inbox.ingest_all(spark, Sources(spark, folder).workbook_rows, db, UPLOAD_RUN_DATE)


def workbook_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the budget feeds and list every file version that could not be, with the reason."""
    db = scratch_database(spark, "rejects")
    rows = Sources(spark, folder).workbook_rows
    inbox.write_rejects(spark, inbox.feed_rejects(rows), f"{db}.workbook_rejects", UPLOAD_RUN_DATE)
    for feed in inbox.BUDGET_FEEDS:
        inbox.ingest_feed(spark, rows, feed, f"{db}.{feed.name}_uploads", None, UPLOAD_RUN_DATE)
    return spark.table(f"{db}.workbook_rejects").select("file_path", "file_modified", "feed", "reason")


def workbook_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The ppt_ workbooks currently in the inbox, latest version of each."""
    from stemflow.sources.workbooks import discover
    return discover(Sources(spark, folder).workbook_rows, inbox.PPT.fragment).select(
        "file_path", "file_modified", "file_size")


def workbook_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header-named fields of every Base data row of the current workbooks."""
    return inbox.sheet_fields(Sources(spark, folder).workbook_rows)


def workbook_directory_union(spark: SparkSession, folder: str) -> DataFrame:
    """All current ppt_ workbooks as one table aligned by header name."""
    return inbox.directory_union(Sources(spark, folder).workbook_rows)


def uploaded_budget_by_farm_week(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded ppt_ budget stems per ISO year, week and resolved farm, to set beside the
    system budget.
    """
    s = Sources(spark, folder)
    return inbox.uploaded_budget_by_farm_week(s.workbook_rows, s.farms)


def farm_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Farm names typed in Base sheets resolved to farm ids, ignoring case, accents and
    spacing.
    """
    s = Sources(spark, folder)
    return names.farm_name_resolution(s.workbook_rows, s.farms)


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and cut-type spellings that differ only by case, outer spaces or Unicode form."""
    return names.label_variants(Sources(spark, folder).stem_movements)


def budget_dating(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ppt_ uploads into an empty table, then date their sentinel rows."""
    db = scratch_database(spark, "dating")
    table = f"{db}.ppt_uploads"
    inbox.ingest_feed(spark, Sources(spark, folder).workbook_rows, inbox.PPT, table,
                      f"{db}.workbook_rejects", UPLOAD_RUN_DATE)
    cols = UPLOADED_BUDGET_COLUMNS[:7] + [("idMes", "int")] + UPLOADED_BUDGET_COLUMNS[7:]
    if not spark.catalog.tableExists(table):
        return _read_or_empty(spark, table, cols)
    budget_plan.date_uploaded_budget(spark, table, DATING_RUN_YEAR)
    return _read_or_empty(spark, table, cols)


# Delimited export ---------------------------------------------------------------------

def delimited_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export varieties as ';' text ordered by id, then read the export back."""
    import uuid

    from stemflow.session import work_root
    from stemflow.sources.delimited import read_delimited, write_delimited
    from stemflow.sources.raw import VARIETIES
    path = f"{work_root(spark)}/stemflow_exports/{uuid.uuid4().hex[:12]}/varieties"
    write_delimited(Sources(spark, folder).varieties, path, ["variety_id"])
    return read_delimited(spark, path, VARIETIES)


# Summaries, models and checks -----------------------------------------------------------

VALIDATION_LOAD_TS = datetime(2024, 6, 12, 12, 0)


def approx_distinct_varieties(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and distinct varieties per farm and ISO week, for planning boards."""
    return summaries.distinct_varieties(Sources(spark, folder).stem_movements)


def approx_stem_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of stems per movement for each farm, from a quantile sketch."""
    return summaries.stem_quantiles(Sources(spark, folder).stem_movements)


def approx_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brand labels on the most movement rows."""
    return summaries.top_brands(Sources(spark, folder).stem_movements)


def movement_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of movements, at the same rate in every farm, for
    manual audit.
    """
    return summaries.stratified_sample(Sources(spark, folder).stem_movements).select(
        "movement_id", "farm_id", "work_date", "stems")


def production_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each farm's weekly production for the last quarter, from a linear trend over earlier
    weeks.
    """
    return models.linear_trend_forecast(Sources(spark, folder).stem_movements, REPORT_YEAR)


def estimate_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per farm, the factor that best scales weekly estimates to weekly production."""
    s = Sources(spark, folder)
    return models.estimate_bias(s.daily_estimates, s.stem_movements, REPORT_YEAR)


def movement_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all movements into clean and quarantine tables; return id and reason of each."""
    s = Sources(spark, folder)
    db = scratch_database(spark, "validation")
    clean, quarantine = f"{db}.clean_movements", f"{db}.quarantined_movements"
    quality.split_clean(spark, s.stem_movements, s.farms, s.geography, s.varieties, clean,
                        quarantine, VALIDATION_LOAD_TS)
    return (spark.table(clean).select("movement_id", F.lit(None).cast("string").alias("reason"))
            .unionByName(spark.table(quarantine).select("movement_id", "reason")))


def brand_dimension_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The brand dimension as daily runs would have grown it, with each label's first working
    day.
    """
    return production.replay_brand_dimension(Sources(spark, folder).stem_movements)


# Streaming ---------------------------------------------------------------------------

def _either_form(folder: str, table: str) -> str:
    """A path pattern that a stream can read whether the table is one file or a folder of part files."""
    return f"{folder}/{{{table}.parquet}}"


def _movement_stream(spark: SparkSession, folder: str) -> DataFrame:
    from stemflow.sources.raw import STEM_MOVEMENTS
    from stemflow.streaming.common import file_stream
    return file_stream(spark, _either_form(folder, "stem_movements"), STEM_MOVEMENTS)


def _run_upsert(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> str:
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up, use_rocksdb_state
    from stemflow.streaming.movements import start_upsert
    use_rocksdb_state(spark)
    table = f"{scratch_database(spark, name)}.{name}"
    query = start_upsert(stream, table, keys, checkpoint_location(spark, name))
    run_until_caught_up(query)
    return table


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup kept continuously without losing late rows; the sink read back."""
    from stemflow.streaming import movements as sm
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up
    _prepare(spark)
    table = f"{scratch_database(spark, 'stream_hourly')}.hourly_production"
    query = sm.start_batch_sink(_movement_stream(spark, folder), sm.hourly_totals_sink(table),
                                checkpoint_location(spark, "hourly"))
    run_until_caught_up(query)
    return _read_or_empty(spark, table, sm.HOURLY_TYPES)


def stream_hourly_rollup_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup that, like the hourly job, allows ten minutes of lateness only."""
    from stemflow.streaming import movements as sm
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up
    _prepare(spark)
    db = scratch_database(spark, "stream_hourly_strict")
    table = f"{db}.hourly_production"
    sink = sm.strict_hourly_sink(table, f"{db}.late_movements", 10)
    query = sm.start_batch_sink(_movement_stream(spark, folder), sink,
                                checkpoint_location(spark, "hourly_strict"))
    run_until_caught_up(query)
    return _read_or_empty(spark, table, sm.HOURLY_TYPES)


def stream_daily_farm_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running stems and movements per working day and farm, kept by a stream; the sink read
    back.
    """
    from stemflow.streaming import movements as sm
    _prepare(spark)
    table = _run_upsert(spark, sm.daily_farm_totals(_movement_stream(spark, folder)),
                        "stream_daily_totals", ["work_date", "farm_id"])
    return _read_or_empty(spark, table, [("work_date", "date"), ("farm_id", "bigint"), ("movements", "bigint"),
                                         ("stems", "bigint"), ("last_system_ts", "timestamp_ntz")])


def stream_approx_distinct_varieties(spark: SparkSession, folder: str) -> DataFrame:
    """Running movements and distinct varieties per working day and farm, kept by a stream."""
    from stemflow.streaming import movements as sm
    _prepare(spark)
    table = _run_upsert(spark, sm.variety_pairs(_movement_stream(spark, folder)),
                        "stream_variety_pairs", ["work_date", "farm_id", "variety_id"])
    return sm.distinct_varieties_from_pairs(_read_or_empty(spark, table, [
        ("work_date", "date"), ("farm_id", "bigint"), ("variety_id", "bigint"), ("movements", "bigint")]))


def stream_brand_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The brand dimension grown continuously from arriving movements; ids never change once
    given.
    """
    from stemflow.streaming import movements as sm
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up
    table = f"{scratch_database(spark, 'stream_brands')}.brand_dim"
    query = sm.start_batch_sink(_movement_stream(spark, folder), sm.brand_dimension_sink(table),
                                checkpoint_location(spark, "brands"))
    run_until_caught_up(query)
    return _read_or_empty(spark, table, [("idMarca", "bigint"), ("Marca", "string")])


def stream_movement_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving movements validated continuously into clean and quarantine tables; id and
    reason of each.
    """
    from stemflow.streaming import movements as sm
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up
    s = Sources(spark, folder)
    db = scratch_database(spark, "stream_quarantine")
    clean, quarantine, seen = f"{db}.clean", f"{db}.quarantine", f"{db}.seen_ids"
    sink = sm.quarantine_sink(s.farms, s.geography, s.varieties, clean, quarantine, seen)
    query = sm.start_batch_sink(_movement_stream(spark, folder), sink,
                                checkpoint_location(spark, "quarantine"))
    run_until_caught_up(query)
    columns = [("movement_id", "bigint"), ("reason", "string")]
    return _read_or_empty(spark, clean, columns).unionByName(_read_or_empty(spark, quarantine, columns))


def stream_workbook_inbox(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """ppt_ workbook versions applied as they arrive, each once and in order, replacing rows by key.

    Consumed files of the inbox move to the folder ``archive``, if given.
    """
    from stemflow.sources.raw import WORKBOOK_ROWS
    from stemflow.streaming.common import (checkpoint_location, file_stream,
                                           run_until_caught_up)
    from stemflow.streaming.inbox import inbox_sink
    from stemflow.streaming.movements import start_batch_sink
    db = scratch_database(spark, "stream_inbox")
    table = f"{db}.ppt_uploads"
    stream = file_stream(spark, _either_form(folder, "workbook_rows"), WORKBOOK_ROWS, archive_dir=archive)
    sink = inbox_sink(inbox.PPT, table, f"{db}.arrived_rows", f"{db}.file_versions")
    run_until_caught_up(start_batch_sink(stream, sink, checkpoint_location(spark, "inbox")))
    cols = [c for c in UPLOADED_BUDGET_COLUMNS if c[0] != "FechaEjecucion"]
    return _read_or_empty(spark, table, cols)
