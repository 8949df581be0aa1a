"""Decode spreadsheet uploads (.xlsx) into sheet rows, in parallel per file.

A workbook is a zip of XML parts and cannot be split, so files are the unit
of parallelism: Spark lists and reads them as binary files and each task
decodes its files row by row, so that memory holds a few rows however long a
sheet is. The output has the inbox shape (file_path, file_modified, file_size,
sheet, row_num, cells) with every cell as text, exactly as typed or cached; a
file that cannot be read to its end becomes one row with NULL sheet and row
number that says why, so it can be rejected downstream.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stemflow.sources.raw import WORKBOOK_ROWS

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINKS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PARTS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROWS_AT_ONCE = 5_000


def _text(node: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _elements(book: zipfile.ZipFile, part: str, parent: str, tag: str) -> Iterator[ElementTree.Element]:
    """The ``tag`` elements of a part, each forgotten once the next is asked for."""
    with book.open(part) as source:
        held = None
        for event, node in ElementTree.iterparse(source, events=("start", "end")):
            if event == "start" and node.tag == parent:
                held = node
            elif event == "end" and node.tag == tag:
                yield node
                held.clear()


def _column(reference: str) -> int:
    """Position of a cell named like ``AB12``, from 0."""
    number = 0
    for letter in re.match(r"[A-Z]+", reference).group(0):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.find(f"{MAIN}v")
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN}is")
        return None if inline is None else _text(inline)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    return value.text


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """(sheet, 0-based row number, cell texts) for every row of every sheet.

    Rows and cells that carry no position follow the one before them.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    names = set(book.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(item) for item in _elements(book, "xl/sharedStrings.xml", f"{MAIN}sst", f"{MAIN}si")]
    targets = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{PARTS}Relationship"):
            target = link.get("Target", "").lstrip("/")
            targets[link.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet"):
        part = targets.get(sheet.get(f"{LINKS}id"))
        if part not in names:
            continue
        number = 0
        for row in _elements(book, part, f"{MAIN}sheetData", f"{MAIN}row"):
            number = int(row.get("r", number + 1))
            cells: list[str | None] = []
            for cell in row.iter(f"{MAIN}c"):
                at = _column(cell.get("r")) if cell.get("r") else len(cells)
                cells += [None] * (at + 1 - len(cells))
                cells[at] = _cell_text(cell, shared)
            yield sheet.get("name"), number - 1, cells


def _chunks(content: bytes) -> Iterator[list[tuple]]:
    """A workbook's rows, some thousand at a time; a file with a fault anywhere gives one row that says so."""
    try:
        rows = workbook_rows(content)
        first = list(islice(rows, ROWS_AT_ONCE))
        for _ in rows:   # read on to the end before anything is loaded
            pass
    except Exception as error:
        yield [(None, None, [f"{type(error).__name__}: {error}"])]
        return
    yield first
    if len(first) == ROWS_AT_ONCE:
        rows = islice(workbook_rows(content), ROWS_AT_ONCE, None)
        while chunk := list(islice(rows, ROWS_AT_ONCE)):
            yield chunk


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int32(), pa.list_(pa.string())]
    for batch in batches:
        for at in range(batch.num_rows):
            listed = [batch.column(c)[at] for c in range(3)]
            for chunk in filter(None, _chunks(batch.column(3)[at].as_py())):
                same = [pa.repeat(value, len(chunk)) for value in listed]
                read = [pa.array(column, kind) for column, kind in zip(zip(*chunk), types)]
                yield pa.RecordBatch.from_arrays(same + read, names=WORKBOOK_ROWS.names)


def _decoded(files: DataFrame) -> DataFrame:
    listed = files.select("path", files["modificationTime"].cast("timestamp_ntz"), "length", "content")
    return listed.mapInArrow(_decode, WORKBOOK_ROWS)


def read_workbooks(spark: SparkSession, inbox: str, name_glob: str = "*.xlsx",
                   recursive: bool = True) -> DataFrame:
    """Sheet rows of every workbook under ``inbox`` whose file name matches ``name_glob``."""
    return _decoded(spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
                    .option("recursiveFileLookup", str(recursive).lower()).load(inbox))


def stream_workbooks(spark: SparkSession, inbox: str, name_glob: str = "*.xlsx",
                     archive_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbooks landing in ``inbox`` as a stream of sheet rows, oldest first.

    With ``archive_dir`` each consumed file is moved there once its batch has
    committed; give each upload a new name, since a path seen once is not read again.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", name_glob).option("latestFirst", "false"))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _decoded(reader.load(inbox))
