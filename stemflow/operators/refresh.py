"""Re-runnable table refreshes on catalog tables.

Every change is a pure function ``(target, batch) -> new contents`` plus a
writer. New rows are written to a staging table first, so a batch is computed
once and ready before anything is deleted, and a write never reads the table
it overwrites. A partitioned table rewrites only the partitions a change
touches; partitions left with no rows are dropped through the catalog. A table
without partitions is switched to its new contents in one catalog step, so
readers never meet it empty.

Tables that are refreshed by key are stored by a hash of the key
(``KEY_BUCKET``), so a small batch reads and rewrites a few buckets only.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BUCKET = "key_bucket"   # storage partition of tables refreshed by key
KEY_BUCKETS = 16            # buckets of a new table; for large ones, about its size / 1 GB
BUCKET_KEYS, BUCKET_COUNT = "stemflow.bucket_keys", "stemflow.buckets"   # table properties


# Pure forms ----------------------------------------------------------------

def deleted_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Rows that survive deleting where ``predicate`` is true; unknown (NULL) keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def replaced_where(target: DataFrame, batch: DataFrame, predicate: Column) -> DataFrame:
    """Delete the slice where ``predicate`` holds, then append the batch."""
    return deleted_where(target, predicate).unionByName(batch)


def replaced_by_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Remove target rows whose key tuple occurs in the batch (NULL equals NULL), then append it."""
    return _key_join(target, batch, keys, "left_anti").unionByName(batch)


# Catalog helpers -------------------------------------------------------------

def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Reorder and cast ``df`` to the stored column order (partition columns last).

    Rows headed for a partitioned table are rebalanced by its partition columns.
    """
    stored = spark.table(table).schema
    ordered = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in stored])
    return rebalanced(ordered, partition_columns(spark, table))


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by table partition before writing, in tasks of bounded size.

    Adaptive execution merges small table partitions into one task and splits
    a large one (one busy day, say) across several, so a write neither
    scatters every day over every task nor sends a whole day to one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_table(spark: SparkSession, df: DataFrame, table: str,
                 partition_by: list[str] | None = None, keep_empty: bool = True) -> bool:
    """Create a Parquet catalog table holding ``df``.

    Without ``keep_empty`` a frame that turns out to hold no rows leaves no
    table, and the answer is False. What was written is looked at, so ``df``
    is computed once.
    """
    writer = rebalanced(df, partition_by or []).write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    if keep_empty or not spark.table(table).isEmpty():
        return True
    spark.sql(f"DROP TABLE {table}")
    return False


def key_bucket(schema: T.StructType, keys: list[str], buckets: int) -> Column:
    """Bucket of a row's key values, taken as the types in ``schema``; equal keys share one."""
    typed = []
    for key in keys:
        value = F.col(f"`{key}`").cast(schema[key].dataType)
        # -0.0 equals 0.0 but hashes differently
        typed.append(value + F.lit(0.0) if isinstance(schema[key].dataType, T.FractionalType) else value)
    return F.pmod(F.xxhash64(*typed), F.lit(buckets)).cast("int")


def create_keyed_table(spark: SparkSession, df: DataFrame, table: str, keys: list[str],
                       buckets: int = KEY_BUCKETS, keep_empty: bool = True) -> bool:
    """Create a table stored by a hash of ``keys``; False if it was empty and isn't kept."""
    created = create_table(spark, df.withColumn(KEY_BUCKET, key_bucket(df.schema, keys, buckets)), table,
                           [KEY_BUCKET], keep_empty)
    if created:
        names = ",".join(keys)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKET_KEYS}'='{names}', '{BUCKET_COUNT}'='{buckets}')")
    return created


def with_key_bucket(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Add the bucket each row has in a table stored by key."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return df.withColumn(KEY_BUCKET, key_bucket(spark.table(table).schema, properties[BUCKET_KEYS].split(","),
                                                int(properties[BUCKET_COUNT])))


def rows_with_keys(spark: SparkSession, table: str, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of a table stored by key whose key tuple occurs in ``wanted``; reads their buckets only."""
    placed = with_key_bucket(spark, wanted, table)
    buckets = [r[0] for r in placed.select(KEY_BUCKET).distinct().collect()]
    stored = spark.table(table).where(F.col(KEY_BUCKET).isin(buckets)).drop(KEY_BUCKET)
    return _key_join(stored, wanted, keys, "left_semi")


class StagedTable:
    """A staging table written from a frame and dropped after use.

    Writing new rows once before touching the target makes them ready before
    anything is deleted, cuts the lineage (a failed task recomputes from the
    staged files, not from the sources) and lets a write replace the very
    table its rows were computed from.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, table: str):
        db = table.rsplit(".", 1)[0] + "." if "." in table else ""
        self.spark = spark
        self.name = f"{db}__staging_{uuid.uuid4().hex[:12]}"
        create_table(spark, df, self.name)

    def frame(self) -> DataFrame:
        return self.spark.table(self.name)

    def is_empty(self) -> bool:
        return self.frame().isEmpty()

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def switch_with(self, table: str) -> None:
        """Give ``table`` these rows in one catalog step; its former rows go when this table is dropped."""
        own, former = _location(self.spark, self.name), _location(self.spark, table)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{own}'")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{former}'")

    def __enter__(self) -> "StagedTable":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc_type is None:
            self.drop()
        elif exc is not None:
            # Keep the complete new contents: an overwrite that failed half-way
            # can be finished from them.
            exc.add_note(f"staged rows kept in {self.name}")
        return False


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first().data_type.replace("'", "\\'")


# Writers -----------------------------------------------------------------------

def append(spark: SparkSession, batch: DataFrame, table: str,
           partition_by: list[str] | None = None) -> None:
    """Append the batch, creating the table with the batch's columns when absent."""
    if not table_exists(spark, table):
        create_table(spark, batch, table, partition_by)
    else:
        in_table_order(spark, batch, table).write.insertInto(table)


def truncate_and_load(spark: SparkSession, batch: DataFrame, table: str, skip_empty: bool = False) -> bool:
    """Replace all rows but keep the table definition.

    With ``skip_empty`` an empty batch changes nothing. Returns False when skipped.
    """
    return overwrite(spark, batch, table, skip_empty=skip_empty)


def overwrite(spark: SparkSession, contents: DataFrame, table: str,
              partition_by: list[str] | None = None, skip_empty: bool = False) -> bool:
    """Replace the whole table with ``contents``, which may read the table itself."""
    if not table_exists(spark, table):
        return create_table(spark, contents, table, partition_by, keep_empty=not skip_empty)
    with StagedTable(spark, in_table_order(spark, contents, table), table) as staged:
        if skip_empty and staged.is_empty():
            return False
        if partition_columns(spark, table):
            with _overwrite_mode(spark, "static"):
                staged.frame().write.insertInto(table, overwrite=True)
        else:
            staged.switch_with(table)
        return True


def _rewrite_partitions(spark: SparkSession, table: str, new_rows: DataFrame,
                        touched: DataFrame, keep: DataFrame, part: str) -> None:
    """Rewrite the partitions listed in ``touched`` with ``keep`` plus ``new_rows``.

    The touched partition values are the only thing brought to the driver; they
    are bounded by the number of partitions a slice spans.
    """
    values = [r[0] for r in touched.distinct().collect()]
    if not values:
        return
    non_null = [v for v in values if v is not None]
    in_touched = F.col(part).isin(non_null) if non_null else F.lit(False)
    if None in values:
        in_touched = in_touched | F.col(part).isNull()
    contents = keep.where(in_touched).unionByName(new_rows)
    with StagedTable(spark, in_table_order(spark, contents, table), table) as staged:
        remaining = {r[0] for r in staged.frame().select(part).distinct().collect()}
        emptied = [v for v in values if v not in remaining]
        if None in emptied:
            # A NULL partition cannot be named in DDL: rewrite the whole table.
            everything = keep.where(~in_touched).unionByName(staged.frame())
            overwrite(spark, everything, table)
            return
        with _overwrite_mode(spark, "dynamic"):
            staged.frame().write.insertInto(table, overwrite=True)
        for v in emptied:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
                      f"(`{part}` = {_partition_literal(v)})")


def replace_where(spark: SparkSession, batch: DataFrame, table: str, predicate: Column,
                  partition_by: list[str] | None = None, skip_empty: bool = True) -> bool:
    """Delete the target's rows where ``predicate`` holds, then append the batch.

    With ``skip_empty`` an empty batch changes nothing, not even the delete.
    The batch is staged before any row is removed. Returns False when skipped.
    """
    if not table_exists(spark, table):
        return create_table(spark, batch, table, partition_by, keep_empty=not skip_empty)
    with StagedTable(spark, batch, table) as staged_batch:
        if skip_empty and staged_batch.is_empty():
            return False
        new_rows = staged_batch.frame()
        target = spark.table(table)
        parts = partition_columns(spark, table)
        if len(parts) == 1:
            part = parts[0]
            touched = (deleted_rows(target, predicate).select(part)
                       .unionByName(new_rows.select(part)))
            _rewrite_partitions(spark, table, new_rows, touched,
                                deleted_where(target, predicate), part)
        else:
            overwrite(spark, replaced_where(target, new_rows, predicate), table)
        return True


def deleted_rows(target: DataFrame, predicate: Column) -> DataFrame:
    return target.where(F.coalesce(predicate, F.lit(False)))


def _partition_literal(value) -> str:
    if isinstance(value, (int, float)):
        return str(value)
    return "'{}'".format(str(value).replace("'", "\\'"))


def replace_partition(spark: SparkSession, batch: DataFrame, table: str, column: str,
                      value) -> None:
    """Make one partition of ``table`` hold exactly ``batch``; other partitions stay.

    Meant for outputs owned by one unit of work (a stream batch, say): the
    partition is dropped if present and the batch appended, so repeating the
    unit of work leaves the same rows. ``batch`` must not read that partition.
    """
    if not table_exists(spark, table):
        create_table(spark, batch, table, [column])
        return
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
              f"(`{column}` = {_partition_literal(value)})")
    append(spark, batch, table)


def delete_where(spark: SparkSession, table: str, predicates: list[Column]) -> None:
    """Delete stored rows where every predicate is true; rows with an unknown predicate stay."""
    predicate = reduce(lambda a, b: a & b, predicates)
    target = spark.table(table)
    parts = partition_columns(spark, table)
    if len(parts) == 1:
        empty = target.limit(0)
        _rewrite_partitions(spark, table, empty, deleted_rows(target, predicate).select(parts[0]),
                            deleted_where(target, predicate), parts[0])
    else:
        overwrite(spark, deleted_where(target, predicate), table)


def replace_keys(spark: SparkSession, batch: DataFrame, table: str, keys: list[str],
                 skip_empty: bool = True, bucket_keys: list[str] | None = None) -> bool:
    """Upsert by key groups: remove stored rows whose key tuple is in the batch, append the batch.

    A new table is stored by a hash of ``bucket_keys`` (some of ``keys``, by
    default all). Of such a table, and of one partitioned by one of the keys,
    only the partitions the batch touches are read and rewritten.
    """
    if not table_exists(spark, table):
        return create_keyed_table(spark, batch, table, bucket_keys or keys, keep_empty=not skip_empty)
    parts = partition_columns(spark, table)
    if parts == [KEY_BUCKET]:
        batch = with_key_bucket(spark, batch, table)
    with StagedTable(spark, batch, table) as staged_batch:
        if skip_empty and staged_batch.is_empty():
            return False
        new_rows = staged_batch.frame()
        target = spark.table(table)
        if len(parts) == 1 and parts[0] in [KEY_BUCKET, *keys]:
            survivors = _key_join(target, new_rows, keys, "left_anti")
            _rewrite_partitions(spark, table, new_rows, new_rows.select(parts[0]), survivors,
                                parts[0])
        else:
            overwrite(spark, replaced_by_keys(target, new_rows, keys), table)
        return True


def _key_join(target: DataFrame, batch: DataFrame, keys: list[str], how: str) -> DataFrame:
    batch_keys = batch.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [target[k].eqNullSafe(batch_keys[f"__k{i}"]) for i, k in enumerate(keys)])
    return target.join(batch_keys, cond, how)
