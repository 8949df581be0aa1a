"""Sketch-style summaries of the movements for planning boards and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemflow.functions.dates import iso_week, iso_year


def distinct_varieties(movements: DataFrame, group: list | None = None,
                       method: str = "pairs", relative_error: float = 0.02) -> DataFrame:
    """Movements and distinct varieties per farm and ISO week (or ``group``).

    ``pairs`` first reduces rows to distinct (group, variety) pairs with a
    map-side partial aggregation, then counts them: exact, and the pair table
    is bounded by the variety domain rather than by the row count.
    ``sketch`` uses a HyperLogLog++ estimate for very large domains.
    """
    group = group or ["farm_id", iso_year("work_date").alias("iso_year"),
                      iso_week("work_date").alias("iso_week")]
    rows = movements.where(F.col("variety_id").isNotNull())
    if method == "sketch":
        return rows.groupBy(*group).agg(
            F.count(F.lit(1)).alias("movements"),
            F.approx_count_distinct("variety_id", relative_error).alias("approx_varieties"))
    pairs = rows.groupBy(*group, "variety_id").agg(F.count(F.lit(1)).alias("__n"))
    keys = [c for c in pairs.columns if c not in ("variety_id", "__n")]
    return pairs.groupBy(*keys).agg(F.sum("__n").cast("bigint").alias("movements"),
                                    F.count(F.lit(1)).alias("approx_varieties"))


def stem_quantiles(movements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of stems per farm from a mergeable quantile sketch.

    The rank error is at most n / ``accuracy``; the values returned occur in the data.
    """
    rows = movements.where(F.col("farm_id").isNotNull() & F.col("stems").isNotNull())
    q = F.percentile_approx("stems", [0.5, 0.9], accuracy)
    return (rows.groupBy("farm_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("farm_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def top_brands(movements: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` brand labels on the most rows.

    Counts per label are combined map-side before the shuffle, so even one
    label holding a third of the rows costs one small partial count per task;
    the label domain is small, so the counts are exact.
    """
    counts = (movements.where(F.col("brand").isNotNull()).groupBy("brand")
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("brand").asc()).limit(top)


def stratified_sample(movements: DataFrame, fraction: float = 0.01, seed: int = 42,
                      id_col: str = "movement_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, the same in every farm.

    A row is drawn by a hash of the seed, its values and, where equal rows
    repeat, its number among them. So the same input gives the same sample
    however it is split into files and tasks. Rows whose id occurs once,
    nearly all of them, are drawn where they are read; only rows of repeated
    ids are grouped to number their copies.
    """
    columns = movements.columns

    def drawn(copy) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), copy, *columns), F.lit(1 << 31)) < F.lit(int(fraction * (1 << 31)))

    repeated = (movements.groupBy(F.col(id_col).alias("__repeated")).agg(F.count(F.lit(1)).alias("__n"))
                .where("__n > 1").select("__repeated"))
    repeats = F.col(id_col).eqNullSafe(F.col("__repeated"))
    single = movements.where(drawn(F.lit(1).cast("long"))).join(repeated, repeats, "left_anti")
    copies = (movements.join(repeated, repeats, "left_semi")
              .groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
              .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy")))
    return single.unionByName(copies.where(drawn(F.col("__copy"))).select(*columns))
