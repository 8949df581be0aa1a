"""Validation of arriving stem movements: the first failed rule of every row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stemflow.functions.dates import wall_clock
from stemflow.operators import refresh

VALID_TYPES = ["EP", "RI", "AP", "TR", "DV", "AJ"]


def _known(df: DataFrame, key: str, values: DataFrame, value_key: str, flag: str) -> DataFrame:
    k = values.where(F.col(value_key).isNotNull()).select(F.col(value_key).alias(f"__{flag}")).distinct()
    return (df.join(k, df[key] == k[f"__{flag}"], "left")
            .withColumn(flag, F.col(f"__{flag}").isNotNull()).drop(f"__{flag}"))


def rule_reason(repeated: Column) -> Column:
    """The first failing rule, in order; NULL for a clean row."""
    return (F.when(repeated, F.lit("repeated"))
            .when(F.col("movement_type").isNull() | ~F.col("movement_type").isin(VALID_TYPES),
                  F.lit("bad_type"))
            .when(F.col("farm_id").isNull() | F.col("block_id").isNull()
                  | F.col("variety_id").isNull(), F.lit("missing_key"))
            .when(~F.col("__farm_ok"), F.lit("unknown_farm"))
            .when(~F.col("__block_ok"), F.lit("unknown_block"))
            .when(~F.col("__variety_ok"), F.lit("unknown_variety"))
            .when(F.col("stems").isNull(), F.lit("missing_stems")))


def with_lookup_flags(movements: DataFrame, farms: DataFrame, geography: DataFrame,
                      varieties: DataFrame) -> DataFrame:
    x = _known(movements, "farm_id", farms, "farm_id", "__farm_ok")
    x = _known(x, "block_id", geography, "block_id", "__block_ok")
    return _known(x, "variety_id", varieties, "variety_id", "__variety_ok")


def validate(movements: DataFrame, farms: DataFrame, geography: DataFrame,
             varieties: DataFrame, seen_before: DataFrame | None = None) -> DataFrame:
    """Every movement with ``reason``: the first failed rule, NULL when clean.

    One copy of each movement id (the earliest ingested) is judged by the
    rules; every other copy is 'repeated', as is every copy of an id listed in
    ``seen_before`` (column ``movement_id``). Ids delivered once, nearly all
    of them, pass straight through. For repeated ids, identical rows are first
    counted per input partition, so even an id whose copies fill a third of
    the table is reduced map-side; choosing the first copy then looks at one
    small row per partition, and each count is expanded back in its own task.
    """
    cols = movements.columns
    per_id = movements.groupBy("movement_id").agg(F.count(F.lit(1)).alias("__copies"))
    repeated_ids = (per_id.where(F.col("__copies") > 1)
                    .select(F.col("movement_id").alias("__dup"), F.lit(True).alias("__repeats")))
    told = movements.join(repeated_ids, movements["movement_id"].eqNullSafe(repeated_ids["__dup"]),
                          "left").drop("__dup")
    single = (told.where(F.col("__repeats").isNull()).drop("__repeats")
              .withColumns({"__first": F.lit(True), "__n": F.lit(1).cast("bigint")}))
    multi = told.where("__repeats").drop("__repeats")
    counted = (multi.withColumn("__part", F.spark_partition_id())
               .groupBy(*cols, "__part").agg(F.count(F.lit(1)).alias("__n")))
    order = Window.partitionBy("movement_id").orderBy(
        F.col("ingest_ts").asc_nulls_last(), "__part",
        *[F.col(c).asc_nulls_last() for c in cols if c not in ("movement_id", "ingest_ts")])
    ranked = (counted.withColumn("__first", F.row_number().over(order) == 1).drop("__part")
              .unionByName(single))
    if seen_before is not None:
        seen = seen_before.select(F.col("movement_id").alias("__seen")).distinct()
        ranked = (ranked.join(seen, ranked["movement_id"] == seen["__seen"], "left")
                  .withColumn("__first", F.col("__first") & F.col("__seen").isNull())
                  .drop("__seen"))
    flagged = with_lookup_flags(ranked, farms, geography, varieties)
    copies = F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))).alias("__k")
    expanded = flagged.select(*cols, "__first", "__farm_ok", "__block_ok", "__variety_ok", copies)
    repeated = ~(F.col("__first") & (F.col("__k") == 1))
    return expanded.withColumn("reason", rule_reason(repeated)).drop(
        "__first", "__k", "__farm_ok", "__block_ok", "__variety_ok")


def split_clean(spark: SparkSession, movements: DataFrame, farms: DataFrame,
                geography: DataFrame, varieties: DataFrame, clean_table: str,
                quarantine_table: str, load_ts: datetime) -> None:
    """Write clean rows and quarantined rows (with reason and load time) to their tables."""
    judged = validate(movements, farms, geography, varieties)
    with refresh.StagedTable(spark, judged, clean_table) as staged:
        rows = staged.frame()
        refresh.append(spark, rows.where(F.col("reason").isNull()).drop("reason"), clean_table)
        refresh.append(spark, rows.where(F.col("reason").isNotNull())
                       .withColumn("loaded_at", wall_clock(load_ts)),
                       quarantine_table)
