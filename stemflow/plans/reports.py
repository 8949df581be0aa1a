"""Planning and monitoring reports over the raw tables.

All of them are declarative DataFrame plans: filters reach the Parquet scan
and aggregation is partial before each shuffle, so a farm holding a large share of the rows is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemflow.functions.dates import hour_start, in_iso_year, iso_week, iso_year, week_thursday, working_day
from stemflow.operators.lookups import enrich, farm_companies, latest_per_key, validated_parent
from stemflow.operators.rollup import production_rows

MOVEMENT_TYPES = ["EP", "RI", "AP", "TR", "DV", "AJ"]


def side_by_side(left: DataFrame, right: DataFrame, keys: list, left_sum: tuple[str, str],
                 right_sum: tuple[str, str]) -> DataFrame:
    """Totals of two sources per key, one row per key found on either side.

    Both sides are projected to the keys plus their own measure and unioned,
    then grouped once: grouping treats NULL keys as equal, a side missing from
    a key sums to NULL, and partial aggregation runs before the single
    shuffle, so this replaces a null-safe full outer join of two aggregates.
    ``left_sum``/``right_sum`` are (source column, output name).
    """
    (lsrc, lout), (rsrc, rout) = left_sum, right_sum
    l_rows = left.select(*keys, F.col(lsrc).alias(lout), F.lit(None).cast("bigint").alias(rout))
    r_rows = right.select(*keys, F.lit(None).cast("bigint").alias(lout), F.col(rsrc).alias(rout))
    key_names = l_rows.columns[:len(keys)]
    return (l_rows.unionByName(r_rows.toDF(*l_rows.columns)).groupBy(*key_names)
            .agg(F.sum(lout).alias(lout), F.sum(rout).alias(rout)))


def estimate_vs_actual(estimates: DataFrame, movements: DataFrame, year: int = 2024) -> DataFrame:
    """Estimated against produced stems per ISO week, farm and variety of one calendar year."""
    est = estimates.where(F.col("production_date").between(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))).select(
        iso_year("production_date").alias("iso_year"), iso_week("production_date").alias("iso_week"),
        "farm_id", "variety_id", "estimate")
    prod = production_rows(movements).select(
        iso_year("work_date").alias("iso_year"), iso_week("work_date").alias("iso_week"),
        "farm_id", "variety_id", "stems")
    keys = ["iso_year", "iso_week", "farm_id", "variety_id"]
    return side_by_side(est, prod, keys, ("estimate", "estimated"), ("stems", "produced")).select(
        *keys, "estimated", "produced")


def budget_vs_production(budget: DataFrame, movements: DataFrame, year: int = 2024) -> DataFrame:
    """System budget against produced stems per ISO week and farm of one ISO year."""
    bud = budget.where(F.col("year") == year).select("week", "farm_id", "budget_stems")
    prod = (production_rows(movements).where(in_iso_year("work_date", year))
            .select(iso_week("work_date").alias("week"), "farm_id", "stems"))
    return side_by_side(bud, prod, ["week", "farm_id"], ("budget_stems", "budget"),
                        ("stems", "produced")).select("week", "farm_id", "budget", "produced")


def production_year_to_date(movements: DataFrame, year: int = 2024) -> DataFrame:
    """Weekly and running year-to-date stems per farm within one ISO year."""
    weekly = (production_rows(movements).where(in_iso_year("work_date", year))
              .groupBy("farm_id", iso_week("work_date").alias("iso_week"))
              .agg(F.sum("stems").alias("week_stems")))
    # At most 53 weeks per farm: the window partitions are small and bounded.
    running = Window.partitionBy("farm_id").orderBy("iso_week").rowsBetween(
        Window.unboundedPreceding, 0)
    return weekly.select("farm_id", "iso_week", "week_stems",
                         F.sum("week_stems").over(running).alias("ytd_stems"))


def top_varieties_by_farm_week(movements: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most produced varieties per farm and ISO week; ties by variety id."""
    rows = production_rows(movements).where(
        F.col("farm_id").isNotNull() & F.col("variety_id").isNotNull() & F.col("stems").isNotNull())
    sums = (rows.groupBy("farm_id", iso_year("work_date").alias("iso_year"),
                         iso_week("work_date").alias("iso_week"), "variety_id")
            .agg(F.sum("stems").alias("stems")))
    rank = Window.partitionBy("farm_id", "iso_year", "iso_week").orderBy(
        F.col("stems").desc(), F.col("variety_id").asc())
    return (sums.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)
            .select("farm_id", "iso_year", "iso_week", F.col("rank").cast("int"), "variety_id",
                    "stems"))


def movement_type_mix_by_day(movements: DataFrame) -> DataFrame:
    """Stems per working day, one column per movement type (trimmed, upper case) plus other."""
    kind = F.upper(F.trim(F.col("movement_type")))
    stems = F.coalesce(F.col("stems"), F.lit(0))
    cols = [F.sum(F.when(kind == t, stems).otherwise(F.lit(0))).cast("bigint").alias(t)
            for t in MOVEMENT_TYPES]
    other = F.sum(F.when(kind.isin(MOVEMENT_TYPES), F.lit(0)).otherwise(stems)).cast("bigint")
    return movements.groupBy("work_date").agg(*cols, other.alias("other"))


def block_yield_per_area(movements: DataFrame, geography: DataFrame) -> DataFrame:
    """Stems per square metre per block and ISO week, with the block's latest geography entry."""
    sums = (production_rows(movements).where(F.col("block_id").isNotNull())
            .groupBy("block_id", iso_year("work_date").alias("iso_year"),
                     iso_week("work_date").alias("iso_week"))
            .agg(F.sum("stems").alias("stems")))
    latest = latest_per_key(geography.where(F.col("block_id").isNotNull()), "block_id", "geo_id")
    areas = latest.join(geography.select("geo_id", "area_m2"), "geo_id").select("block_id",
                                                                                "area_m2")
    out = enrich(sums, areas, ["block_id"], {"area_m2": "area_m2"}, null_safe=False)
    ratio = F.when(F.col("area_m2") != 0, F.col("stems") / F.col("area_m2"))
    return out.select("block_id", "iso_year", "iso_week", "stems", "area_m2",
                      ratio.alias("stems_per_m2"))


def grade_distribution_by_variety(movements: DataFrame) -> DataFrame:
    """Share of each grade (NULL a grade of its own) in every variety's produced stems."""
    rows = production_rows(movements).where(F.col("variety_id").isNotNull()
                                            & F.col("stems").isNotNull())
    sums = rows.groupBy("variety_id", "grade_id").agg(F.sum("stems").alias("stems"))
    totals = sums.groupBy("variety_id").agg(F.sum("stems").alias("__total"))
    out = sums.join(totals, "variety_id")
    share = F.when(F.col("__total") != 0, F.col("stems") / F.col("__total"))
    return out.select("variety_id", "grade_id", "stems", share.alias("share"))


def hourly_anomalies(movements: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Farm hours whose stems lie more than ``threshold`` population deviations from the farm mean."""
    rows = production_rows(movements).where(F.col("farm_id").isNotNull()
                                            & F.col("stems").isNotNull())
    hourly = (rows.groupBy("farm_id", hour_start("system_ts").alias("hour_start"))
              .agg(F.sum("stems").alias("stems")))
    stats = hourly.groupBy("farm_id").agg(F.avg("stems").alias("__mean"),
                                          F.stddev_pop("stems").alias("__sd"))
    z = (F.col("stems") - F.col("__mean")) / F.col("__sd")
    return (hourly.join(stats, "farm_id").where(F.col("__sd") > 0)
            .select("farm_id", "hour_start", "stems", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def production_by_calendar_month(movements: DataFrame) -> DataFrame:
    """Stems per farm and ISO-calendar month, where a week belongs to its Thursday's month."""
    thursday = week_thursday("work_date")
    return (production_rows(movements)
            .groupBy("farm_id", F.year(thursday).cast("int").alias("Ano"),
                     F.month(thursday).cast("int").alias("Mes"))
            .agg(F.sum("stems").alias("stems"),
                 F.countDistinct("work_date").cast("bigint").alias("days")))


def production_by_company_week(movements: DataFrame, farms: DataFrame,
                               companies: DataFrame) -> DataFrame:
    """Stems and movements per ISO week of the working day and validated company."""
    weekly = (production_rows(movements)
              .groupBy(iso_year("work_date").alias("iso_year"), iso_week("work_date").alias("iso_week"),
                       "farm_id")
              .agg(F.sum("stems").alias("stems"), F.count(F.lit(1)).alias("movements")))
    companies_of = farm_companies(farms, companies).select("farm_id", "company_id")
    with_company = enrich(weekly, companies_of, ["farm_id"], {"company_id": "company_id"},
                          null_safe=False)
    return (with_company.groupBy("iso_year", "iso_week", "company_id")
            .agg(F.sum("stems").alias("stems"), F.sum("movements").cast("bigint").alias("movements")))


def late_arrivals(movements: DataFrame, allowance_minutes: int = 10) -> DataFrame:
    """Per working day: rows, rows that reached the source after the look-back allowance, delays."""
    delay = F.timestamp_diff("MICROSECOND", F.col("system_ts"), F.col("ingest_ts"))
    late = delay > F.lit(allowance_minutes * 60 * 1_000_000)
    seconds = F.expr("timestampdiff(MICROSECOND, system_ts, ingest_ts) div 1000000")
    return movements.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.sum(F.when(late, F.col("stems"))).alias("late_stems"),
        F.max(seconds).alias("max_delay_seconds"))


def booked_day_mismatch(movements: DataFrame, day_start_hour: int = 6) -> DataFrame:
    """Movements booked to another working day than their system time implies."""
    expected = working_day("system_ts", day_start_hour)
    return (movements.withColumn("expected_date", expected)
            .where(F.col("work_date") != F.col("expected_date"))
            .select("movement_id", "work_date", "expected_date", "system_ts",
                    F.datediff("work_date", "expected_date").cast("int").alias("day_gap")))


def duplicate_movements(movements: DataFrame) -> DataFrame:
    """Movement ids delivered more than once: copies, whether identical, first and last arrival.

    Ids are counted first, so whole rows are only compared where an id
    repeats. Copies are identical when the id's smallest and largest row are
    equal (NULL equal to NULL).
    """
    repeated = movements.groupBy(F.col("movement_id").alias("__id")).agg(
        F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    whole = F.struct(*[F.col(c) for c in movements.columns])
    return (movements.join(repeated, F.col("movement_id").eqNullSafe(F.col("__id")))
            .groupBy("movement_id", "copies").agg(
                F.min(whole).eqNullSafe(F.max(whole)).alias("identical"),
                F.min("ingest_ts").alias("first_ingest_ts"), F.max("ingest_ts").alias("last_ingest_ts")))


def referential_orphans(movements: DataFrame, estimates: DataFrame, budget: DataFrame,
                        farms: DataFrame, companies: DataFrame, geography: DataFrame,
                        varieties: DataFrame, products: DataFrame) -> DataFrame:
    """Non-NULL references with no row in their lookup table, counted per column and missing id.

    Each referencing table is scanned once: its checked columns are unpivoted
    into (reference, id) pairs, all pairs are counted in one aggregation, and
    the counts are anti-joined with one broadcast set of known keys.
    """
    sources = [
        ("stem_movements", movements, ["farm_id", "block_id", "variety_id"]),
        ("daily_estimates", estimates, ["farm_id", "variety_id"]),
        ("budget_extract", budget, ["farm_id", "variety_id"]),
        ("farms", farms, ["company_id"]),
        ("varieties", varieties, ["product_id"]),
    ]
    lookups = {"farm_id": (farms, "farm_id"), "block_id": (geography, "block_id"),
               "variety_id": (varieties, "variety_id"), "company_id": (companies, "company_id"),
               "product_id": (products, "product_id")}
    pairs = None
    for table, df, cols in sources:
        refs = F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("reference"),
                                            F.col(c).cast("bigint").alias("missing_id"))
                                   for c in cols])).alias("__p")
        part = df.select(refs).select("__p.*").where(F.col("missing_id").isNotNull())
        pairs = part if pairs is None else pairs.unionByName(part)
    counts = pairs.groupBy("reference", "missing_id").agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for table, _, cols in sources:
        for c in cols:
            lookup, key = lookups[c]
            part = lookup.select(F.lit(f"{table}.{c}").alias("__ref"),
                                 F.col(key).cast("bigint").alias("__key"))
            known = part if known is None else known.unionByName(part)
    known = known.where(F.col("__key").isNotNull()).distinct()
    cond = (counts["reference"] == known["__ref"]) & (counts["missing_id"] == known["__key"])
    return counts.join(known, cond, "left_anti")


BOARD_MEASURES = ["budget_stems", "estimated_stems", "projected_stems", "produced_stems"]


def weekly_planning_board(budget: DataFrame, estimates: DataFrame, movements: DataFrame, farms: DataFrame,
                          companies: DataFrame, varieties: DataFrame, products: DataFrame,
                          masters: DataFrame) -> DataFrame:
    """Budgeted, estimated, projected and produced stems per ISO week, company and master product.

    The three sources are summed per farm and variety first, so the lookups
    join totals, not rows. A farm without a valid company and a variety
    without a valid master count under NULL, so every total is kept.
    """
    def totals(rows: DataFrame, year, week, sums: dict[str, str]) -> DataFrame:
        measures = [(F.sum(sums[m]) if m in sums else F.lit(None)).cast("bigint").alias(m) for m in BOARD_MEASURES]
        return rows.groupBy(year.alias("iso_year"), week.alias("iso_week"), "farm_id", "variety_id").agg(*measures)

    stems = (totals(budget, F.col("year"), F.col("week"), {"budget_stems": "budget_stems"})
             .unionByName(totals(estimates, iso_year("production_date"), iso_week("production_date"),
                                 {"estimated_stems": "estimate", "projected_stems": "projection"}))
             .unionByName(totals(production_rows(movements), iso_year("work_date"), iso_week("work_date"),
                                 {"produced_stems": "stems"})))
    valid = validated_parent(products.select("product_id", "master_id"), "master_id", masters, "master_id")
    master_of = enrich(varieties.select("variety_id", "product_id"), valid, ["product_id"],
                       {"master_id": "master_id"}, null_safe=False)
    company_of = farm_companies(farms, companies)
    placed = enrich(stems, company_of, ["farm_id"], {"company_id": "company_id"}, null_safe=False)
    placed = enrich(placed, master_of, ["variety_id"], {"master_id": "master_id"}, null_safe=False)
    return placed.groupBy("iso_year", "iso_week", "company_id", "master_id").agg(
        *[F.sum(m).alias(m) for m in BOARD_MEASURES])
