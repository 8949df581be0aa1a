"""Workbook inbox: discovery, versions, rejects, typed feed rows and header maps.

The file names, farm names and cell values below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stemflow.plans import inbox
from stemflow.sources import workbooks as wb
from stemflow.sources.raw import WORKBOOK_ROWS
from stemflow.streaming.inbox import last_version_per_key

from compare import rows_of, sorted_rows

T1, T2 = datetime(2024, 5, 1, 8), datetime(2024, 6, 2, 9)
PPT_HEADER = ["idYear", "idSemana", "Finca", "Producto", "Tallos", "Observacion"]


def _rows():
    r = []

    def sheet(path, ts, name, rows, size=100):
        for i, cells in enumerate(rows):
            r.append((path, ts, size, name, i, cells))

    sheet("in/ppt_a.xlsx", T1, "Base", [PPT_HEADER, ["2024", "5", "Finca A", "ROSES", "12500.0", None],
                                        [None, None, None, None, None, None],
                                        [" 2024 ", "53", " finca á ", None, "NA", "nota"], ["2024"]])
    sheet("in/ppt_a.xlsx", T2, "Base", [["Tallos", "Finca", "idSemana", "idYear"],
                                        ["100", "Finca B", "6", "2024"]], size=120)
    sheet("in/ppt_a.xlsx", T2, "Notas", [["Nota"], ["corregido"]], size=120)
    sheet("in/x_ppt_b.xlsx", T1, "Base", [["idYear", "idSemana", "Producto"], ["2024", "1", "ROSES"]])
    r.append(("in/ppt_c.xlsx", T1, 10, None, None, None))
    sheet("in/ppt_d.xlsx", T1, "Hoja1", [PPT_HEADER, ["2024", "1", "Finca A", "X", "1", None]])
    sheet("in/ppt_e.csv", T1, "Base", [PPT_HEADER, ["2024", "1", "Finca A", "X", "1", None]])
    sheet("in/PPT_f.xlsx", T1, "Base", [PPT_HEADER, ["2024", "1", "Finca A", "X", "1", None]])
    sheet("in/cor_g.xlsx", T1, "Base", [["IYEAR", "IDWEEK", "FINCA", "TALLOS"], ["2024", "2", "FINCA A", "7"]])
    sheet("in/tensiometria_h.xlsx", T1, "Base", [["Fecha", "Bloque", "Lectura", "Bloque", None, ""],
                                                 ["45000.5", "B-1", "ERR", "B-9", "x", "y"], ["45001"]])
    return r


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(_rows(), WORKBOOK_ROWS)


def test_discovery_is_literal_and_latest(rows):
    found = {r.file_path: (r.file_modified, r.file_size) for r in wb.discover(rows, "ppt_").collect()}
    assert set(found) == {"in/ppt_a.xlsx", "in/x_ppt_b.xlsx", "in/ppt_c.xlsx", "in/ppt_d.xlsx"}
    assert found["in/ppt_a.xlsx"] == (T2, 120)
    assert wb.discover(rows, "zzz_").count() == 0


def test_rejects_with_reasons(rows):
    got = rows_of(inbox.feed_rejects(rows).drop("error"))
    assert got == sorted_rows([("in/ppt_c.xlsx", T1, "ppt_", "unreadable"),
                               ("in/ppt_d.xlsx", T1, "ppt_", "no_base_sheet"),
                               ("in/x_ppt_b.xlsx", T1, "ppt_", "missing_columns")])


def test_feed_batch_reads_latest_version(rows):
    batch = inbox.feed_batch(rows, inbox.PPT, date(2024, 6, 12)).drop("file_modified")
    assert rows_of(batch) == [(2024, 6, "Finca B", None, 100.0, None, date(1990, 1, 1), "Usuario",
                               date(2024, 6, 12), "in/ppt_a.xlsx", 1)]


def test_feed_batch_typing_all_versions(rows):
    batch = inbox.feed_batch(rows, inbox.PPT, None, latest_only=False).where(
        F.col("file_modified") == F.lit(T1))
    got = rows_of(batch.select("idYear", "idSemana", "Finca", "Tallos", "Observacion", "source_row"))
    assert got == sorted_rows([(2024, None, None, None, None, 4),
                               (2024, 5, "Finca A", 12500.0, None, 1),
                               (2024, 53, " finca á ", None, "nota", 3)])


def test_corrections_replace_by_key_in_order(spark, rows):
    typed = inbox.feed_batch(rows, inbox.PPT, None, latest_only=False)
    kept = last_version_per_key(typed, list(inbox.PPT.keys))
    assert {(r.idSemana, r.file_modified) for r in kept.collect()} == {(5, T1), (53, T1), (None, T1),
                                                                       (6, T2)}


def test_header_maps(rows):
    named = inbox.named_rows(rows, date(2024, 6, 12))
    got = {r.source_row: (r.row_id, dict(r.fields)) for r in named.collect()}
    assert got[1] == (1, {"Fecha": "45000.5", "Bloque": "B-1", "Lectura": "ERR"})
    assert got[2] == (2, {"Fecha": "45001", "Bloque": None, "Lectura": None})


def test_directory_union_aligns_headers(rows):
    union = inbox.directory_union(rows)
    got = rows_of(union.select("idYear", "Finca", "Tallos", "Comentario", "source_file"))
    assert ("2024", "Finca B", "100", None, "in/ppt_a.xlsx") in got
    assert ("2024", None, None, None, "in/x_ppt_b.xlsx") in got
    assert all(r[4] in ("in/ppt_a.xlsx", "in/x_ppt_b.xlsx") for r in got)


def test_unprocessed_versions(spark, rows):
    listing = wb.listing(rows)
    processed = listing.where(F.col("file_modified") < F.lit(T2).cast("timestamp_ntz"))
    fresh = wb.unprocessed(listing, processed)
    assert rows_of(fresh) == [("in/ppt_a.xlsx", 120, T2)]
