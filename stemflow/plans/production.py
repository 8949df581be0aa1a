"""Hourly production fact with its brand and cut-type dimensions.

One run extracts the look-back window of stem movements, rolls them up per
movement keys and hour, attaches the validated company, the block's
representative geography entry and the surrogate ids of brand and cut type,
and replaces the fact from the window start on. Aggregation happens before
any lookup, so the joins see hourly groups rather than raw movements, and
every lookup side is small.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemflow.functions.dates import date_key, hour_of, hour_start, wall_clock
from stemflow.operators import refresh
from stemflow.operators.columns import conform
from stemflow.operators.dimensions import empty_dimension, new_members, swap_labels
from stemflow.operators.extracts import lookback_extract
from stemflow.operators.lookups import attach_largest, enrich, farm_companies
from stemflow.operators.rollup import MOVEMENT_KEYS, hourly_rollup, production_rows
from stemflow.session import work_root

FACT_COLUMNS = [
    ("FechaInt", "int"), ("Hora", "int"), ("IdTipoMovimiento", "string"), ("Tallos", "bigint"),
    ("Tipo", "string"), ("idGradodeCalidad", "bigint"), ("idPostcosecha", "bigint"),
    ("idVariedad", "bigint"), ("IdEmpresa", "bigint"), ("idGeo", "bigint"),
    ("idTipoCorte", "bigint"), ("idMarca", "bigint"), ("FechaEjecucion", "timestamp_ntz"),
    ("hour_start", "timestamp_ntz"),
]
FACT_NAMES = [c for c, _ in FACT_COLUMNS]

# Stored facts are partitioned by the day of hour_start: each hourly run
# replaces hours from its window start on, so it touches only the partitions
# of that day and later (usually one or two), found by partition pruning.
STORAGE_PARTITION = "hour_day"

BRAND = ("idMarca", "Marca")
CUT_TYPE = ("idTipoCorte", "TipoCorte")


@dataclass(frozen=True)
class ProductionTables:
    """Catalog names of the fact and the two label dimensions it refers to."""
    fact: str
    brands: str
    cut_types: str

    @classmethod
    def in_database(cls, database: str) -> "ProductionTables":
        return cls(f"{database}.production_fact", f"{database}.brand_dim",
                   f"{database}.cut_type_dim")


def read_dimension(spark: SparkSession, table: str, id_col: str, label_col: str) -> DataFrame:
    if refresh.table_exists(spark, table):
        return spark.table(table).select(id_col, label_col)
    return empty_dimension(spark, id_col, label_col)


def aliases_of(table: str) -> str:
    """Where the merged spellings of a label dimension are kept: ``old_id``, ``label``, ``new_id``."""
    return f"{table}_aliases"


def grow_dimension(spark: SparkSession, labels: DataFrame, label_col: str, table: str,
                   id_col: str, dim_label_col: str) -> DataFrame:
    """Append the batch's unknown labels to a stored dimension; return the whole dimension.

    Spellings merged into another member are known labels with that member's
    id; the ids they once had are not given again.
    """
    current, merged, last = read_dimension(spark, table, id_col, dim_label_col), None, None
    if refresh.table_exists(spark, aliases_of(table)):
        aliases = spark.table(aliases_of(table))
        merged = aliases.select(F.col("new_id").alias(id_col), F.col("label").alias(dim_label_col))
        last = current.select(id_col).union(aliases.select("old_id")).agg(F.max(id_col)).first()[0]
        current = current.unionByName(merged)
    fresh = new_members(labels, label_col, current, id_col, dim_label_col, start_after=last)
    if not refresh.table_exists(spark, table):
        refresh.create_table(spark, fresh, table)
    else:
        with refresh.StagedTable(spark, fresh, table) as staged:
            if not staged.is_empty():
                refresh.append(spark, staged.frame(), table)
    members = spark.table(table).select(id_col, dim_label_col)
    return members.unionByName(merged) if merged is not None else members


def shape_fact(hourly: DataFrame, farms: DataFrame, companies: DataFrame, geography: DataFrame,
               brands: DataFrame, cut_types: DataFrame, run_ts) -> DataFrame:
    """Attach company, geography and label ids to hourly groups and lay out the fact columns.

    ``run_ts`` is the run time stamped on every row, or a column holding it.
    Farm and block are dropped after the lookups without regrouping, so fact
    rows may repeat; a fact is never deduplicated.
    """
    stamp = wall_clock(run_ts)
    companies_of = farm_companies(farms, companies).select("farm_id", "company_id")
    x = enrich(hourly, companies_of, [("farm_id", "farm_id")], {"company_id": "IdEmpresa"},
               null_safe=False)
    x = attach_largest(x, "block_id", geography, "block_id", "geo_id", "idGeo")
    x = swap_labels(x, "brand", brands, BRAND[0], BRAND[1])
    x = swap_labels(x, "cut_type", cut_types, CUT_TYPE[0], CUT_TYPE[1])
    x = x.select(
        date_key("work_date").alias("FechaInt"), hour_of("hour_start").alias("Hora"),
        F.col("movement_type").alias("IdTipoMovimiento"), F.col("stems").alias("Tallos"),
        F.col("kind").alias("Tipo"), F.col("grade_id").alias("idGradodeCalidad"),
        F.col("postharvest_id").alias("idPostcosecha"), F.col("variety_id").alias("idVariedad"),
        "IdEmpresa", "idGeo", "idTipoCorte", "idMarca",
        stamp.cast("timestamp_ntz").alias("FechaEjecucion"), "hour_start")
    return conform(x, FACT_COLUMNS)


def run_hour(spark: SparkSession, movements: DataFrame, farms: DataFrame, companies: DataFrame,
             geography: DataFrame, tables: ProductionTables, run_ts: datetime,
             lookback: timedelta | None = timedelta(minutes=10)) -> bool:
    """One hourly run. Returns False when the window holds no rows and nothing was written.

    Without ``lookback`` the window reaches back to the first movement.

    Order of writes: brand dimension, cut-type dimension, then the fact slice
    from the window start on (partitions by date key, only touched ones rewritten).
    """
    window_rows, lower = lookback_extract(production_rows(movements), run_ts, lookback)
    hourly = hourly_rollup(window_rows)
    with refresh.StagedTable(spark, hourly, tables.fact) as staged:
        if staged.is_empty():
            return False
        hourly = staged.frame()
        brands = grow_dimension(spark, hourly, "brand", tables.brands, *BRAND)
        cut_types = grow_dimension(spark, hourly, "cut_type", tables.cut_types, *CUT_TYPE)
        fact = with_storage_partition(
            shape_fact(hourly, farms, companies, geography, brands, cut_types, run_ts))
        slice_from = F.lit(True) if lower is None else (
            (F.col(STORAGE_PARTITION) >= F.lit(lower.date())) & (F.col("hour_start") >= wall_clock(lower)))
        refresh.replace_where(spark, fact, tables.fact, slice_from,
                              partition_by=[STORAGE_PARTITION])
        return True


def backfill(spark: SparkSession, movements: DataFrame, farms: DataFrame, companies: DataFrame,
             geography: DataFrame, tables: ProductionTables, run_ts: datetime) -> None:
    """Rebuild the whole fact from every movement; dimensions are grown first."""
    hourly = hourly_rollup(production_rows(movements))
    with refresh.StagedTable(spark, hourly, tables.fact) as staged:
        hourly = staged.frame()
        brands = grow_dimension(spark, hourly, "brand", tables.brands, *BRAND)
        cut_types = grow_dimension(spark, hourly, "cut_type", tables.cut_types, *CUT_TYPE)
        fact = with_storage_partition(
            shape_fact(hourly, farms, companies, geography, brands, cut_types, run_ts))
        refresh.overwrite(spark, fact, tables.fact, partition_by=[STORAGE_PARTITION])


def with_storage_partition(fact: DataFrame) -> DataFrame:
    """Add the storage partition column (day of ``hour_start``) to fact rows."""
    return fact.withColumn(STORAGE_PARTITION, F.to_date("hour_start"))


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The stored fact in its published column order, without the storage partition."""
    return spark.table(table).select(*FACT_NAMES)


def missed_hours(movements: DataFrame) -> DataFrame:
    """Hours with production movements that arrived after the hour's last load.

    An hour is loaded for the last time five minutes after the midnight that
    ends its day. ``stems_before`` is what the fact held then.
    """
    rows = production_rows(movements).withColumn("missed", arrived_too_late())
    return (rows.groupBy(hour_start("system_ts").alias("hour_start"))
            .agg(F.count_if("missed").alias("missed_rows"),
                 F.sum(F.when(~F.col("missed"), F.col("stems"))).alias("stems_before"),
                 F.sum("stems").alias("stems_after")).where("missed_rows > 0"))


def arrived_too_late():
    """Whether a movement reached the source after its hour's last load."""
    last_load = F.timestamp_add("MINUTE", F.lit(24 * 60 + 5), F.to_date("system_ts").cast("timestamp_ntz"))
    return F.col("ingest_ts") > last_load


def repair_late_hours(spark: SparkSession, movements: DataFrame, farms: DataFrame, companies: DataFrame,
                      geography: DataFrame, tables: ProductionTables, run_ts: datetime) -> DataFrame:
    """Replace exactly the fact's hours that miss late movements; returns what changed per hour."""
    missed = missed_hours(movements)
    hourly = hourly_rollup(production_rows(movements)).join(missed.select("hour_start"), "hour_start", "left_semi")
    with refresh.StagedTable(spark, hourly, tables.fact) as staged:
        hourly = staged.frame()
        brands = grow_dimension(spark, hourly, "brand", tables.brands, *BRAND)
        cut_types = grow_dimension(spark, hourly, "cut_type", tables.cut_types, *CUT_TYPE)
        fact = with_storage_partition(shape_fact(hourly, farms, companies, geography, brands, cut_types, run_ts))
        refresh.replace_keys(spark, fact, tables.fact, [STORAGE_PARTITION, "hour_start"])
    return missed


# Replay ----------------------------------------------------------------------

def _lower_bound_col(run_ts, lookback_minutes: int):
    back = F.timestamp_add("MINUTE", F.lit(-lookback_minutes), run_ts)
    midnight = F.make_timestamp_ntz(F.year(back), F.month(back), F.dayofmonth(back),
                                    F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.to_date(back) < F.to_date(run_ts), midnight).otherwise(hour_start(back))


def replay_hours(movements: DataFrame, farms: DataFrame, companies: DataFrame,
                 geography: DataFrame, first_run: datetime, last_run: datetime,
                 lookback_minutes: int = 10, tables: ProductionTables | None = None) -> DataFrame:
    """The fact that hourly runs from ``first_run`` to ``last_run`` leave behind, in one plan.

    Each run sees rows ingested by its run time, replaces the fact from its
    window start on and is skipped when its window is empty. So the rows that
    survive for an hour are those of the latest non-skipped run whose window
    starts at or before that hour (the first run after midnight starts a whole
    day back, so window starts are not monotone in run time).
    A movement can only belong to the next two runs after it and to the run
    just after the following midnight, so it is expanded to at most three
    candidate runs and filtered exactly; no row is compared with every run.
    Label ids follow the first run that saw each label, then binary order.
    With ``tables`` both dimensions and then the fact are stored and the fact
    is read back.
    """
    first = wall_clock(first_run)
    last = wall_clock(last_run)
    t = F.col("system_ts")

    def next_run_at_or_after(ts):
        secs = F.timestamp_diff("SECOND", first, ts)
        k = F.greatest(F.ceil(secs / F.lit(3600.0)), F.lit(0)).cast("int")
        return F.timestamp_add("HOUR", k, first)

    c1 = next_run_at_or_after(t)
    next_midnight = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t),
                                         F.lit(0), F.lit(0), F.lit(0))
    next_midnight = F.timestamp_add("DAY", F.lit(1), next_midnight)
    candidates = F.array_distinct(F.array(c1, F.timestamp_add("HOUR", F.lit(1), c1),
                                          next_run_at_or_after(next_midnight)))
    # no window starts before the first run's own or the midnight before it
    earliest = datetime.combine((first_run - timedelta(minutes=lookback_minutes)).date(), datetime.min.time())
    rows = (production_rows(movements).where(t.between(wall_clock(earliest), last))
            .withColumn("run_ts", F.explode(candidates))
            .withColumn("lower", _lower_bound_col(F.col("run_ts"), lookback_minutes))
            .where(F.col("run_ts").between(first, last)
                   & (t >= F.col("lower")) & (t <= F.col("run_ts"))
                   & (F.col("ingest_ts") <= F.col("run_ts"))))
    per_run = (rows.groupBy("run_ts", "lower", *MOVEMENT_KEYS,
                            hour_start("system_ts").alias("hour_start"))
               .agg(F.sum("stems").alias("stems")))
    # The per-run groups feed four branches (surviving rows, run timeline and
    # both dimensions); write them once to the shared checkpoint folder so the
    # movements are scanned and aggregated a single time.
    work_root(movements.sparkSession)
    per_run = per_run.checkpoint(eager=True)

    # Which run's rows survive for each hour. The timeline holds one entry per
    # run and per hour in range, so it is bounded by the schedule, not the data.
    runs = per_run.select("run_ts", "lower").distinct()
    hours = per_run.select("hour_start").distinct()
    timeline = (runs.select(F.col("lower").alias("at"), F.lit(0).alias("kind"), "run_ts")
                .unionByName(hours.select(F.col("hour_start").alias("at"), F.lit(1).alias("kind"),
                                          F.lit(None).cast("timestamp_ntz").alias("run_ts"))))
    upto = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    owner = (timeline.withColumn("owner", F.max("run_ts").over(upto))
             .where(F.col("kind") == 1).select(F.col("at").alias("__h"), "owner"))
    kept = per_run.join(F.broadcast(owner), (per_run["hour_start"] == owner["__h"])
                        & (per_run["run_ts"] == owner["owner"]), "left_semi")

    def dimension(label: str, id_col: str, label_out: str) -> DataFrame:
        first_seen = per_run.groupBy(label).agg(F.min("run_ts").alias("__first"))
        order = Window.orderBy("__first", F.col(label).asc_nulls_last())
        return first_seen.select(F.row_number().over(order).cast("bigint").alias(id_col),
                                 F.col(label).alias(label_out))

    brands = dimension("brand", *BRAND)
    cut_types = dimension("cut_type", *CUT_TYPE)
    if tables:
        for frame, table in ((brands, tables.brands), (cut_types, tables.cut_types)):
            refresh.create_table(movements.sparkSession, frame, table)
        brands, cut_types = (movements.sparkSession.table(t) for t in (tables.brands, tables.cut_types))
    fact = shape_fact(kept, farms, companies, geography, brands, cut_types, F.col("run_ts"))
    if not tables:
        return fact
    refresh.create_table(movements.sparkSession, with_storage_partition(fact), tables.fact, [STORAGE_PARTITION])
    return read_fact(movements.sparkSession, tables.fact)


def replay_brand_dimension(movements: DataFrame) -> DataFrame:
    """The brand dimension as daily runs, one working day at a time, would have grown it.

    A label gets its id on the first working day it appears; labels new on the
    same day are numbered in binary order with NULL last. This equals running
    the daily job in date order, computed in one pass over the distinct labels.
    """
    first_seen = movements.groupBy("brand").agg(F.min("work_date").alias("first_work_date"))
    order = Window.orderBy("first_work_date", F.col("brand").asc_nulls_last())
    return first_seen.select(F.row_number().over(order).cast("bigint").alias("idMarca"),
                             F.col("brand").alias("Marca"), "first_work_date")
