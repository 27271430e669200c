"""Cells of uploaded ``.xlsx`` workbooks, read on the executors one file at a time.

A workbook is a zip archive of XML parts: a list of sheets, a table of shared
texts, and one part per sheet with its filled cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = "file_id bigint, path string, sheet string, row_idx int, col_idx int, cell_value string, is_text boolean"
#: What reading raises when a file is no workbook, broke off during upload, or is encrypted.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, NotImplementedError, RuntimeError)
PLACE = re.compile(r"([A-Z]+)([0-9]+)")
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
STRICT_RELATION_ID = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"


def _name(node: ElementTree.Element) -> str:
    """An element's name without its namespace, which differs between kinds of workbooks."""
    return node.tag.rpartition("}")[2]


def _text(node: ElementTree.Element) -> str:
    """A text whose parts may have different formats. Reading aids for pronunciation are left out."""
    parts = [part for child in node for part in (child if _name(child) == "r" else [child])]
    return "".join(part.text or "" for part in parts if _name(part) == "t")


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _targets(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Kind and path of every part that ``part`` refers to, by relation."""
    folder, name = posixpath.split(part)
    relations = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {r.get("Id"): (r.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in relations}


def _sheet_cells(xml: IO[bytes], shared: list[str]) -> Iterator[tuple[int, int, str, bool]]:
    """Row, column, value and whether it is text, of every filled cell. Cells without a place follow the one before."""
    row = column = 0
    for event, node in ElementTree.iterparse(xml, events=("start", "end")):
        kind = _name(node)
        if event == "start":
            if kind == "row":
                row, column = int(node.get("r", row + 1)), 0
        elif kind == "row":
            node.clear()
        elif kind == "c":
            place = PLACE.fullmatch(node.get("r", ""))
            column = _column(place[1]) if place else column + 1
            parts, stored = {_name(child): child for child in node}, node.get("t", "n")
            if stored == "inlineStr":
                value = _text(parts["is"]) if "is" in parts else ""
            else:
                value = (parts["v"].text or "") if "v" in parts else ""
                if stored == "s" and value:
                    value = shared[int(value)]
            if value:
                yield row, column, value, stored != "n"


def read_workbook(content: bytes) -> list[tuple[str, int, int, str, bool]]:
    """Sheet, row, column, value and whether it is text, of every filled cell of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        main = next(path for kind, path in _targets(book, "").values() if kind == "officeDocument")
        targets = _targets(book, main)
        texts = next((path for kind, path in targets.values() if kind == "sharedStrings"), None)
        shared = [_text(item) for item in ElementTree.fromstring(book.read(texts))] if texts else []
        cells = []
        for sheet in ElementTree.fromstring(book.read(main)).iter():
            kind, path = targets.get(sheet.get(RELATION_ID) or sheet.get(STRICT_RELATION_ID), (None, None)) if _name(sheet) == "sheet" else (None, None)
            if kind == "worksheet":
                with book.open(path) as xml:
                    cells += [(sheet.get("name"), *cell) for cell in _sheet_cells(xml, shared)]
        return cells


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per filled cell of every workbook in ``files`` (file_id, path, content).

    Numbers stay as the file writes them, so dates are day counts; a formula
    counts with its last result. A file that cannot be read whole gives a single
    row without a sheet, so that callers can report it. A task holds the cells of
    one file at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.bool_()]
        names = [column.split()[0] for column in CELLS.split(", ")]
        for batch in batches:
            for file_id, path, content in zip(*batch.columns, strict=True):
                try:
                    cells = read_workbook(content.as_py() or b"")
                except (*UNREADABLE, StopIteration):
                    cells = [(None,) * 5]
                if cells:
                    columns = [[file_id.as_py()] * len(cells), [path.as_py()] * len(cells), *zip(*cells, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return files.select("file_id", "path", "content").mapInArrow(read, CELLS)
