"""Decoding .xlsx workbooks written by the test itself (made-up contents)."""

from __future__ import annotations

import os
import tempfile
import tracemalloc
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from stemflow.functions.dates import spreadsheet_serial_timestamp
from stemflow.plans import inbox
from stemflow.sources.xlsx import read_workbooks, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet_xml(rows: list[str]) -> str:
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>'


def write_workbook(path: str, sheets: dict[str, list[str]], shared: list[str]) -> None:
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                       f'Type="{REL}/worksheet"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows))


def test_decode_and_load(spark):
    folder = tempfile.mkdtemp(prefix="stemflow-inbox-")
    shared = ["idYear", "idSemana", "Finca", "Tallos", "Finca Arrayán", "nota"]
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>' \
             '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
    data = '<row r="2"><c r="A2"><v>2024</v></c><c r="B2"><v>5</v></c>' \
           '<c r="C2" t="s"><v>4</v></c><c r="D2"><v>12500</v></c></row>'
    sparse = '<row r="4"><c r="A4"><v>2024</v></c><c r="C4" t="inlineStr"><is><t>Otra</t></is></c></row>'
    notes = '<row r="1"><c r="A1" t="s"><v>5</v></c><c r="B1" t="b"><v>1</v></c>' \
            '<c r="C1"><f>1+1</f><v>2</v></c><c r="D1"><v>45000.75</v></c></row>'
    write_workbook(os.path.join(folder, "ppt_a.xlsx"), {"Base": [header, data, sparse], "Notas": [notes]},
                   shared)
    with open(os.path.join(folder, "ppt_broken.xlsx"), "wb") as f:
        f.write(b"not a zip archive")
    with open(os.path.join(folder, "ppt_ignored.csv"), "w") as f:
        f.write("idYear;idSemana\n")

    rows = read_workbooks(spark, folder)
    got = {(os.path.basename(r.file_path), r.sheet, r.row_num): r.cells for r in rows.collect()}
    assert got[("ppt_a.xlsx", "Base", 0)] == ["idYear", "idSemana", "Finca", "Tallos"]
    assert got[("ppt_a.xlsx", "Base", 1)] == ["2024", "5", "Finca Arrayán", "12500"]
    assert got[("ppt_a.xlsx", "Base", 3)] == ["2024", None, "Otra"]
    assert got[("ppt_a.xlsx", "Notas", 0)] == ["nota", "TRUE", "2", "45000.75"]
    assert len(got[("ppt_broken.xlsx", None, None)]) == 1   # why it could not be opened
    assert not any(k[0].endswith(".csv") for k in got)

    rejects = [(r.file_path.rsplit("/", 1)[-1], r.reason, r.error) for r in inbox.feed_rejects(rows).collect()]
    assert [r[:2] for r in rejects] == [("ppt_broken.xlsx", "unreadable")]
    assert "BadZipFile" in rejects[0][2]
    batch = inbox.feed_batch(rows, inbox.PPT, None).select("idYear", "idSemana", "Finca", "Tallos")
    assert sorted(batch.collect(), key=str) == sorted(
        [(2024, 5, "Finca Arrayán", 12500.0), (2024, None, "Otra", None)], key=str)


def test_rows_and_cells_without_positions_follow_each_other():
    folder = tempfile.mkdtemp(prefix="stemflow-inbox-")
    path = os.path.join(folder, "a.xlsx")
    rows = ['<row><c t="s"><v>0</v></c><c><v>7</v></c></row>', '<row r="5"><c r="B5"><v>1</v></c><c><v>2</v></c></row>',
            "<row/>", "<row><c/></row>"]
    write_workbook(path, {"Base": rows}, ["x"])
    with open(path, "rb") as file:
        assert list(workbook_rows(file.read())) == [
            ("Base", 0, ["x", "7"]), ("Base", 4, [None, "1", "2"]), ("Base", 5, []), ("Base", 6, [None])]


def test_long_sheets_load_whole_and_a_late_fault_rejects_the_file(spark):
    folder = tempfile.mkdtemp(prefix="stemflow-inbox-")
    rows = [f"<row><c><v>{i}</v></c></row>" for i in range(12_345)]
    write_workbook(os.path.join(folder, "long.xlsx"), {"Base": rows}, [])
    missing_text = '<row><c t="s"><v>9</v></c></row>'
    write_workbook(os.path.join(folder, "broken.xlsx"), {"Base": [*rows, missing_text]}, [])
    held = read_workbooks(spark, folder).select(F.regexp_extract("file_path", "[a-z]+[.]xlsx", 0).alias("name"),
                                                "row_num", F.element_at("cells", 1).alias("cell")).collect()
    assert sorted(r.row_num for r in held if r.name == "long.xlsx") == list(range(12_345))
    assert all(r.cell == str(r.row_num) for r in held if r.name == "long.xlsx")
    assert [(r.row_num, r.cell[:10]) for r in held if r.name == "broken.xlsx"] == [(None, "IndexError")]


def test_decoding_memory_does_not_grow_with_the_sheet():
    def peak(rows: int) -> int:
        path = os.path.join(tempfile.mkdtemp(prefix="stemflow-inbox-"), "a.xlsx")
        write_workbook(path, {"Base": ["<row><c><v>1</v></c><c><v>2</v></c></row>"] * rows}, [])
        with open(path, "rb") as file:
            content = file.read()
        tracemalloc.start()
        assert sum(1 for _ in workbook_rows(content)) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(60_000) < 1.5 * peak(6_000) + 1_000_000


def test_serial_dates(spark):
    df = spark.createDataFrame([("45000.75",), ("1",), (None,)], "s string")
    got = [r[0] for r in df.select(spreadsheet_serial_timestamp(F.col("s"))).collect()]
    assert got == [datetime(2023, 3, 15, 18, 0), datetime(1899, 12, 31), None]


def test_inbox_stream_applies_corrections_and_archives(spark):
    from stemflow.session import scratch_database
    from stemflow.streaming.common import checkpoint_location, run_until_caught_up
    from stemflow.streaming.inbox import start_inbox_stream

    root = tempfile.mkdtemp(prefix="stemflow-stream-inbox-")
    landing, archive = os.path.join(root, "in"), os.path.join(root, "archive")
    os.makedirs(landing)
    shared = ["idYear", "idSemana", "Finca", "Tallos", "Finca Sol"]
    header = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCD")) + "</row>"

    def data(stems: int) -> str:
        return (f'<row r="2"><c r="A2"><v>2024</v></c><c r="B2"><v>5</v></c>'
                f'<c r="C2" t="s"><v>4</v></c><c r="D2"><v>{stems}</v></c></row>')

    db = scratch_database(spark, "stream_inbox")
    table, arrived, versions = f"{db}.ppt", f"{db}.arrived", f"{db}.versions"
    checkpoint = checkpoint_location(spark, "inbox")
    for name, stems in (("ppt_sol_v1.xlsx", 100), ("ppt_sol_v2.xlsx", 250)):
        write_workbook(os.path.join(landing, name), {"Base": [header, data(stems)]}, shared)
        run_until_caught_up(start_inbox_stream(spark, landing, inbox.PPT, table, arrived, versions,
                                               checkpoint, archive_dir=archive))
    got = [(r.idYear, r.idSemana, r.Finca, r.Tallos) for r in spark.table(table).collect()]
    assert got == [(2024, 5, "Finca Sol", 250.0)]
    assert spark.table(versions).count() == 2
    archived = [f for _, _, files in os.walk(archive) for f in files]
    assert "ppt_sol_v1.xlsx" in archived
