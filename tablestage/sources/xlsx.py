"""Cells of ``.xlsx`` files: each file is opened on an executor and gives one row per non-empty cell.

Such a file is a zip archive of XML parts. The workbook part names the sheets, and its relations say which part
holds each of them. One workbook at a time is held in memory.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestage.operators.shipping import ship_package

CELLS_SCHEMA = (
    "file_path string, readable boolean, sheet string, row_idx int, col_idx int, cell_type string, value string"
)
_BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, ValueError, IndexError, EOFError, NotImplementedError, RuntimeError)


def _tag(element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _children(element, tag: str) -> list:
    return [e for e in element if _tag(e) == tag]


def _relations(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relation id to (kind, path of the related part) for ``part``; an empty name stands for the whole file."""
    folder, name = posixpath.split(part)
    root = ElementTree.fromstring(archive.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {
        r.get("Id"): (r.get("Type").rsplit("/", 1)[-1], posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
        for r in root
    }


def _text(element) -> str:
    """The text of a string item: its own, or that of its differently formatted runs together."""
    runs = [t for e in element for t in ([e] if _tag(e) == "t" else _children(e, "t") if _tag(e) == "r" else [])]
    return "".join(t.text or "" for t in runs)


def _column(reference: str) -> int:
    n = 0
    for letter in re.match("[A-Z]+", reference).group():
        n = n * 26 + ord(letter) - ord("A") + 1
    return n - 1


def _cell(element, shared: list[str]) -> tuple[str, str] | None:
    """(type, text) of a cell, or None for an empty one."""
    kind = element.get("t", "n")
    if kind == "inlineStr":
        return kind, "".join(_text(i) for i in _children(element, "is"))
    values = _children(element, "v")
    if not values or (values[0].text is None and kind != "str"):
        return None
    text = values[0].text or ""
    return kind, shared[int(text)] if kind == "s" else text


def _sheet_cells(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple]:
    row_no = 0
    with archive.open(part) as content:
        for _, row in ElementTree.iterparse(content):
            if _tag(row) != "row":
                continue
            row_no = int(row.get("r", row_no + 1))
            col = -1
            for element in _children(row, "c"):
                col = _column(element.get("r")) if element.get("r") else col + 1
                cell = _cell(element, shared)
                if cell is not None:
                    yield row_no - 1, col, *cell
            row.clear()


def workbook_cells(content: bytes) -> list[tuple] | None:
    """(sheet, row, column, type, text) of every non-empty cell, or None when the bytes are no complete workbook."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if archive.testzip() is not None:
                return None
            book = next(path for kind, path in _relations(archive, "").values() if kind == "officeDocument")
            parts = _relations(archive, book)
            shared = [
                _text(item)
                for kind, path in parts.values() if kind == "sharedStrings"
                for item in ElementTree.fromstring(archive.read(path))
            ]
            sheets = [s for e in _children(ElementTree.fromstring(archive.read(book)), "sheets") for s in e]
            cells = []
            for sheet in sheets:
                kind, path = parts[next(v for k, v in sheet.attrib.items() if k.endswith("}id"))]
                if kind == "worksheet":
                    cells += [(sheet.get("name"), *cell) for cell in _sheet_cells(archive, path, shared)]
            return cells
    except (*_BROKEN, StopIteration, AttributeError, TypeError):
        return None


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CELLS_SCHEMA.split(", ")]
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"]):
            cells = workbook_cells(content) if content is not None else None
            rows = [(path, False, *[None] * 5)] if cells is None else [(path, True, *c) for c in cells]
            yield pd.DataFrame(rows, columns=columns)


def cells_of_files(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of the workbooks in ``content``; ``workbook_id`` is the ``file_path``.

    A file that is no complete workbook gives a single row with ``readable`` false and no cell. An empty workbook
    gives none.
    """
    ship_package(files.sparkSession)
    cells = files.select("file_path", "content").mapInPandas(_read_batches, CELLS_SCHEMA)
    return cells.withColumn("workbook_id", F.col("file_path"))
