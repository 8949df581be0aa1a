"""Workbook inbox as a stream: every arriving file version applied once, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.plans import inbox
from stemflow.sources import workbooks as wb


def last_version_per_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest version holding each key tuple.

    Applying versions one after another, each replacing rows by key, leaves
    exactly the rows whose key tuple no later version holds; versions are
    ordered by modification time, then path. The newest version per key is an
    aggregate (combined map-side) joined back, so a key carried by many rows
    is never gathered into one task.
    """
    version = F.struct(F.col("file_modified"), F.col("source_file"))
    newest = batch.groupBy(*keys).agg(F.max(version).alias("__newest"))
    newest = newest.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__newest")
    cond = F.lit(True)
    for k in keys:
        cond = cond & batch[k].eqNullSafe(newest[f"__k_{k}"])
    cond = cond & (version == newest["__newest"])
    return batch.join(newest, cond, "left_semi")


def inbox_sink(feed: inbox.Feed, table: str, arrived_table: str, versions_table: str):
    """foreachBatch function loading each file version of a feed once, from all its rows.

    A version may reach the stream in several batches: each time it is judged
    and applied anew with everything that has arrived of it. For the keys it
    holds, the newest version holding them decides, so neither the split into
    batches nor a replay changes the result.

    Sheet rows are kept in ``arrived_table``, stored by file version; what
    each version loads in ``<table>_history``, stored by key like ``table``
    itself; and every version in ``versions_table``, with a reason if it
    cannot be loaded. A batch reads and rewrites only the buckets that its own
    versions and keys fall into, however much has arrived before.
    """
    keys = list(feed.keys)
    history = f"{table}_history"

    def with_arrived(came: DataFrame) -> DataFrame:
        """All rows of the versions in ``came`` that have arrived, each once."""
        spark = came.sparkSession
        if refresh.table_exists(spark, arrived_table):
            came = came.unionByName(refresh.rows_with_keys(spark, arrived_table, came, wb.VERSION))
        return came.dropDuplicates([*wb.VERSION, "sheet", "row_num"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(wb.name_matches(feed.fragment, feed.extension))
        with refresh.StagedTable(spark, rows, table) as came:
            if came.is_empty():
                return
            with refresh.StagedTable(spark, with_arrived(came.frame()), table) as staged:
                current = staged.frame()
                refresh.replace_keys(spark, current, arrived_table, wb.VERSION)
                status = wb.version_status(current, feed.sheet, 0, list(feed.required))
                # Once all of a version has arrived, it may turn out to be loadable: its reason is null then.
                refresh.replace_keys(spark, status.select(*wb.VERSION, F.lit(feed.fragment).alias("feed"), "reason",
                                                          "error"), versions_table, wb.VERSION)
                typed = inbox.feed_batch(current, feed, None, latest_only=False)
                with refresh.StagedTable(spark, typed, table) as loaded:
                    if not loaded.is_empty():
                        refresh.replace_keys(spark, loaded.frame(), history, [*keys, "source_file", "file_modified"],
                                             bucket_keys=keys)
                        held = refresh.rows_with_keys(spark, history, loaded.frame(), keys)
                        refresh.replace_keys(spark, last_version_per_key(held, keys).drop("file_modified"), table, keys)
    return write


def start_inbox_stream(spark, inbox_dir: str, feed: inbox.Feed, table: str, arrived_table: str,
                       versions_table: str, checkpoint: str, archive_dir: str | None = None,
                       available_now: bool = True):
    """Load a feed's workbooks as they land: decode per file, apply each version once, archive."""
    from stemflow.sources.xlsx import stream_workbooks
    rows = stream_workbooks(spark, inbox_dir, archive_dir=archive_dir)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(inbox_sink(feed, table, arrived_table, versions_table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
