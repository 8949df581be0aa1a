"""Continuous jobs over arriving stem movements.

Hourly totals are merged per micro-batch into the sink table, which is itself
the state: every group remembers the last batch merged into it, so a replayed
batch is not counted twice. Redelivered copies can arrive days after newer
movements, so the lenient rollup keeps every row; the strict rollup drops rows
that reached the source too long after they happened and keeps them aside. Daily totals and variety counts keep their running
state in Spark's state store (their keys bound it) and publish changed groups,
which the sink replaces by full key. Jobs that need the history of earlier
batches (dimension growth, repeated ids) keep it in tables and tag what they
write with the batch id, so a replay rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemflow.functions.dates import date_key, hour_of, hour_start
from stemflow.operators import refresh
from stemflow.operators.rollup import MOVEMENT_KEYS, production_rows
from stemflow.plans.production import grow_dimension
from stemflow.plans.quality import validate

HOURLY_TYPES = [
    ("hour_start", "timestamp_ntz"), ("FechaInt", "int"), ("Hora", "int"), ("IdTipoMovimiento", "string"),
    ("Tipo", "string"), ("idPostcosecha", "bigint"), ("idBloque", "bigint"), ("idFinca", "bigint"),
    ("idVariedad", "bigint"), ("TipoCorte", "string"), ("Marca", "string"), ("idGradodeCalidad", "bigint"),
    ("Tallos", "bigint")]
HOURLY_COLUMNS = [name for name, _ in HOURLY_TYPES]
HOURLY_KEY = HOURLY_COLUMNS[:-1]


def _event_time(df: DataFrame, lateness: str) -> DataFrame:
    # Watermarks need a zoned timestamp; with the session in UTC the wall clock is unchanged.
    return df.withColumn("__event", F.col("system_ts").cast("timestamp")).withWatermark(
        "__event", lateness)


def hourly_delta(batch: DataFrame) -> DataFrame:
    """One micro-batch's stem sums per hour and movement keys, in the sink's columns."""
    rows = production_rows(batch)
    agg = rows.groupBy(hour_start("system_ts").alias("hour_start"), *MOVEMENT_KEYS).agg(
        F.sum("stems").alias("Tallos"))
    return agg.select(
        "hour_start", date_key("work_date").alias("FechaInt"), hour_of("hour_start").alias("Hora"),
        F.col("movement_type").alias("IdTipoMovimiento"), F.col("kind").alias("Tipo"),
        F.col("postharvest_id").alias("idPostcosecha"), F.col("block_id").alias("idBloque"),
        F.col("farm_id").alias("idFinca"), F.col("variety_id").alias("idVariedad"),
        F.col("cut_type").alias("TipoCorte"), F.col("brand").alias("Marca"),
        F.col("grade_id").alias("idGradodeCalidad"), "Tallos")


def _nullable_sum(a, b):
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def merge_totals(spark: SparkSession, delta: DataFrame, table: str, keys: list[str],
                 sums: list[str], maxes: list[str], batch_id: int,
                 partition_col: str | None = None) -> None:
    """Add one batch's totals to the stored totals of the same groups.

    A group whose stored ``last_batch_id`` is already this batch keeps its
    row, so replaying a batch after a failure changes nothing. Only the sink
    partitions the batch touches are read and rewritten.
    """
    delta = delta.withColumn("last_batch_id", F.lit(batch_id).cast("bigint"))
    if not refresh.table_exists(spark, table):
        refresh.create_table(spark, delta, table, [partition_col] if partition_col else None)
        return
    with refresh.StagedTable(spark, delta, table) as staged:
        d = staged.frame()
        stored = spark.table(table)
        if partition_col:
            touched = [r[0] for r in d.select(partition_col).distinct().collect()]
            stored = stored.where(F.col(partition_col).isin(touched))
        t = stored.select(*[F.col(c).alias(f"__t_{c}") for c in stored.columns])
        cond = None
        for k in keys:
            c = d[k].eqNullSafe(t[f"__t_{k}"])
            cond = c if cond is None else cond & c
        j = d.join(t, cond, "left")
        applied = F.coalesce(F.col("__t_last_batch_id"), F.lit(-1)) >= F.lit(batch_id)
        out = {}
        for c in sums:
            out[c] = F.when(applied, F.col(f"__t_{c}")).otherwise(
                _nullable_sum(F.col(f"__t_{c}"), F.col(c)))
        for c in maxes:
            out[c] = F.when(applied, F.col(f"__t_{c}")).otherwise(
                F.greatest(F.col(f"__t_{c}"), F.col(c)))
        out["last_batch_id"] = F.when(applied, F.col("__t_last_batch_id")).otherwise(
            F.col("last_batch_id"))
        merged = j.select(*keys, *[e.alias(n) for n, e in out.items()])
        refresh.replace_keys(spark, merged, table, keys)


def hourly_totals_sink(table: str):
    """foreachBatch function merging each micro-batch into the hourly totals table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_totals(batch.sparkSession, hourly_delta(batch), table, HOURLY_KEY, ["Tallos"], [],
                     batch_id, partition_col="FechaInt")
    return write


def strict_hourly_sink(table: str, late_table: str, lateness_minutes: int = 10):
    """foreachBatch function for an hourly rollup that drops rows arriving too late.

    A row is late when it reached the source more than ``lateness_minutes``
    after it happened, however the input is cut into batches. Late rows are
    kept aside in ``late_table``, the rest are merged into the hourly totals;
    a replayed batch changes neither.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = production_rows(batch)
        late = F.col("ingest_ts") > F.timestamp_add("MINUTE", F.lit(lateness_minutes), F.col("system_ts"))
        refresh.replace_partition(spark, rows.where(late).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                                  late_table, "batch_id", batch_id)
        merge_totals(spark, hourly_delta(rows.where(~late)), table, HOURLY_KEY, ["Tallos"], [],
                     batch_id, partition_col="FechaInt")
    return write


def daily_farm_totals(movements: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Running movements, stems and latest system time per working day and farm."""
    rows = _event_time(production_rows(movements), lateness)
    return rows.groupBy("work_date", "farm_id").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("stems").alias("stems"),
        F.max("system_ts").alias("last_system_ts"))


def variety_pairs(movements: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Running row counts per working day, farm and variety (non-NULL variety)."""
    rows = _event_time(movements.where(F.col("variety_id").isNotNull()), lateness)
    return rows.groupBy("work_date", "farm_id", "variety_id").agg(
        F.count(F.lit(1)).alias("movements"))


def distinct_varieties_from_pairs(pairs: DataFrame) -> DataFrame:
    """Movements and distinct varieties per working day and farm from the pair table."""
    return pairs.groupBy("work_date", "farm_id").agg(
        F.sum("movements").cast("bigint").alias("movements"),
        F.count(F.lit(1)).alias("approx_varieties"))


def upsert_sink(table: str, keys: list[str]):
    """foreachBatch function replacing stored rows by full key with the batch's rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        refresh.replace_keys(batch.sparkSession, batch, table, keys)
    return write


def start_upsert(stream: DataFrame, table: str, keys: list[str], checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Publish updated groups of a streaming aggregation into ``table`` by full key."""
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(table, keys)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def brand_dimension_sink(table: str):
    """foreachBatch function appending the micro-batch's new brand labels to the dimension."""
    def write(batch: DataFrame, batch_id: int) -> None:
        grow_dimension(batch.sparkSession, batch.select("brand"), "brand", table, "idMarca",
                       "Marca")
    return write


def quarantine_sink(farms: DataFrame, geography: DataFrame, varieties: DataFrame,
                    clean_table: str, quarantine_table: str, seen_table: str):
    """foreachBatch function judging each micro-batch against the ids seen in earlier ones.

    Every table is partitioned by batch id and a batch rewrites only its own
    partition, so replaying a batch after a failure gives the same result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        earlier = None
        if refresh.table_exists(spark, seen_table):
            # Only ids of this batch matter.
            batch_ids = tagged.select("movement_id").distinct()
            earlier = (spark.table(seen_table).where(F.col("batch_id") < batch_id)
                       .join(batch_ids, "movement_id", "left_semi").select("movement_id"))
        judged = validate(tagged, farms, geography, varieties, seen_before=earlier)
        with refresh.StagedTable(spark, judged, clean_table) as staged:
            rows = staged.frame()
            for table, part in (
                    (clean_table, rows.where(F.col("reason").isNull()).drop("reason")),
                    (quarantine_table, rows.where(F.col("reason").isNotNull())),
                    (seen_table, rows.select("movement_id", "batch_id").distinct())):
                refresh.replace_partition(spark, part, table, "batch_id", batch_id)
    return write


def start_batch_sink(stream: DataFrame, sink, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

