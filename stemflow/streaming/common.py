"""Stream sources, checkpoints and idempotent micro-batch sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stemflow.session import work_root

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, directory: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                archive_dir: str | None = None) -> DataFrame:
    """Parquet files arriving in ``directory`` as a stream, oldest first.

    With ``archive_dir`` consumed files are moved there once their batch commits.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(directory)


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A new checkpoint folder for a stream under the shared checkpoint folder."""
    return f"{work_root(spark)}/stemflow_streams/{name}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large aggregation state off the JVM heap, unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
