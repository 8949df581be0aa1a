"""Exact round trips: delimited export and read-back, streamed inbox against ordered versions."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from stemflow.operators import refresh
from stemflow.plans import inbox
from stemflow.session import scratch_database
from stemflow.sources.delimited import read_delimited, write_delimited
from stemflow.sources.raw import VARIETIES, WORKBOOK_ROWS, Sources
from stemflow.streaming.common import checkpoint_location, file_stream, run_until_caught_up
from stemflow.streaming.inbox import inbox_sink
from stemflow.streaming.movements import start_batch_sink
from stemflow.sources import workbooks as wb

from compare import rows_of


def test_delimited_round_trip_is_exact(spark):
    # Made-up rows with the characters that break naive delimited files.
    rows = [(1, "  padded ; semi \"quoted\" ", 2, None, 3, True, "", False, "línea\\nnueva", datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, None, None, None, None, None, None, None, None, None),
            (3, "ñ" * 400, 1, 1, 1, False, " ", True, "multi\nline", datetime(2024, 6, 1))]
    df = spark.createDataFrame(rows, VARIETIES)
    path = os.path.join(tempfile.mkdtemp(prefix="stemflow-csv-"), "varieties")
    write_delimited(df, path, ["variety_id"])
    write_delimited(df, path, ["variety_id"])
    assert rows_of(read_delimited(spark, path, VARIETIES)) == rows_of(df)


def test_delimited_round_trip_of_tables(spark, sf001):
    for folder in (sf001, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        src = Sources(spark, folder).varieties
        path = os.path.join(tempfile.mkdtemp(prefix="stemflow-csv-"), "varieties")
        write_delimited(src, path, ["variety_id"])
        assert rows_of(read_delimited(spark, path, VARIETIES)) == rows_of(src)


def test_streamed_inbox_equals_versions_in_order(spark, sf001):
    rows = Sources(spark, sf001).workbook_rows
    db = scratch_database(spark, "inbox")
    table = f"{db}.ppt_stream"
    stream = file_stream(spark, sf001, WORKBOOK_ROWS, file_glob="workbook_rows.parquet")
    sink = inbox_sink(inbox.PPT, table, f"{db}.arrived", f"{db}.versions")
    run_until_caught_up(start_batch_sink(stream, sink, checkpoint_location(spark, "inbox")))

    ordered = f"{db}.ppt_ordered"
    versions = (rows.where(wb.name_matches(inbox.PPT.fragment)).select(*wb.VERSION).distinct()
                .orderBy("file_modified", "file_path").collect())
    for v in versions:
        one = rows.where((F.col("file_path") == v.file_path)
                         & (F.col("file_modified") == F.lit(v.file_modified)))
        batch = inbox.feed_batch(one, inbox.PPT, None, latest_only=False).drop("file_modified")
        refresh.replace_keys(spark, batch, ordered, list(inbox.PPT.keys))
    assert rows_of(spark.table(table)) == rows_of(spark.table(ordered).select(*spark.table(table).columns))
    assert spark.table(f"{db}.versions").count() == len(versions)   # every version is recorded


def test_staged_export_loads_unchanged(spark, sf001):
    from stemflow.sources.delimited import load_delimited
    from stemflow.sources.raw import DAILY_ESTIMATES
    for folder in (sf001, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        src = Sources(spark, folder).daily_estimates
        path = os.path.join(tempfile.mkdtemp(prefix="stemflow-stage-"), "estimates")
        write_delimited(src, path)
        table = f"{scratch_database(spark, 'bulk')}.daily_estimates"
        loaded = load_delimited(spark, path, DAILY_ESTIMATES, table)
        assert loaded.schema == src.schema
        assert rows_of(loaded) == rows_of(src)


def test_inbox_sink_never_reloads_a_recorded_version(spark, sf0001):
    rows = Sources(spark, sf0001).workbook_rows
    db = scratch_database(spark, "inbox_replay")
    sink = inbox_sink(inbox.PPT, f"{db}.ppt", f"{db}.arrived", f"{db}.versions")
    sink(rows, 0)
    first = rows_of(spark.table(f"{db}.ppt"))
    done = spark.table(f"{db}.versions").count()
    sink(rows, 0)
    sink(rows, 1)
    assert rows_of(spark.table(f"{db}.ppt")) == first
    assert spark.table(f"{db}.versions").count() == done
