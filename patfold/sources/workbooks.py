"""Reading vendor spreadsheet exports (``.xlsx``) as ordered sheet rows.

An ``.xlsx`` file is a zip of XML parts.  Executor tasks read whole files of
their partition inside ``mapInArrow``, each XML part as a stream of finished
elements that are dropped once used.  A file gives either all its rows or one
row that says why it has none.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.session import ship_package

SHEET = "Results"
SHEET_ROWS = "path string, has_sheet boolean, problem string, row_no int, cells array<string>, header array<string>"


class WorkbookError(ValueError):
    """Why a file gives no rows."""


class Workbook:
    """One open workbook; parts are read when asked for."""

    def __init__(self, content: bytes | None):
        try:
            self.archive = zipfile.ZipFile(io.BytesIO(content or b""))
        except zipfile.BadZipFile:
            raise WorkbookError("not a workbook") from None

    def elements(self, part: str) -> Iterator[tuple[str, ET.Element]]:
        """Local name and element, for each element of a part as it closes."""
        try:
            with self.archive.open(part) as stream:
                for _, element in ET.iterparse(stream):
                    yield element.tag.rpartition("}")[2], element
        except KeyError:
            raise WorkbookError(f"part {part} is missing") from None
        except (ET.ParseError, zipfile.BadZipFile, EOFError) as error:
            raise WorkbookError(f"part {part} is damaged: {error}") from None

    def sheet_part(self, sheet: str) -> str:
        """The part that holds the named sheet."""
        names = {
            element.get("name"): value
            for tag, element in self.elements("xl/workbook.xml") if tag == "sheet"
            for key, value in element.items() if key.endswith("}id")
        }
        if sheet not in names:
            raise WorkbookError(f"no sheet named {sheet}")
        targets = {element.get("Id"): element.get("Target") for _, element in self.elements("xl/_rels/workbook.xml.rels")}
        if not targets.get(names[sheet]):
            raise WorkbookError(f"sheet {sheet} has no part")
        return posixpath.normpath(posixpath.join("/xl", targets[names[sheet]])).lstrip("/")

    def shared_strings(self) -> list[str]:
        """Texts that cells refer to by number."""
        if "xl/sharedStrings.xml" not in self.archive.namelist():
            return []
        strings = []
        for tag, element in self.elements("xl/sharedStrings.xml"):
            if tag == "si":
                strings.append(joined_runs(element))
                element.clear()
        return strings

    def rows(self, sheet: str) -> Iterator[list[str | None]]:
        """The cells of each row by position, from column A to the last cell present."""
        part, strings = self.sheet_part(sheet), self.shared_strings()
        cells: list[str | None] = []
        for tag, element in self.elements(part):
            if tag == "c":
                at = column_number(element.get("r", "").rstrip("0123456789")) or len(cells) + 1
                cells.extend([None] * (at - len(cells)))
                cells[at - 1] = cell_text(element, strings)
            elif tag == "row":
                yield cells
                cells = []
                element.clear()


@lru_cache(maxsize=4096)
def column_number(letters: str) -> int:
    """1 for A, 27 for AA; 0 without letters."""
    return column_number(letters[:-1]) * 26 + int(letters[-1], 36) - 9 if letters else 0


def joined_runs(element: ET.Element) -> str:
    """All text runs below an element."""
    return "".join(run.text or "" for run in element.iterfind(".//{*}t"))


def cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    """A cell's string, or its stored value as written."""
    if cell.get("t") == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else joined_runs(inline)
    stored = cell.findtext("{*}v") or None
    if stored is None or cell.get("t") != "s":
        return stored
    if not stored.isdecimal() or int(stored) >= len(strings):
        raise WorkbookError(f"cell {cell.get('r')} refers to string {stored} of {len(strings)}")
    return strings[int(stored)]


def read_sheet(content: bytes | None, sheet: str = SHEET) -> list[list[str | None]]:
    """All rows of the named sheet; raises :class:`WorkbookError` if they can't all be read."""
    return list(Workbook(content).rows(sheet))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"path": pa.string(), "has_sheet": pa.bool_(), "problem": pa.string(), "row_no": pa.int32(),
             "cells": pa.list_(pa.string()), "header": pa.list_(pa.string())}
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            try:
                rows = read_sheet(content.as_py())
                header = rows[0] if rows else []
                found = [(path.as_py(), True, None, n, cells, header) for n, cells in enumerate(rows, 1)]
            except WorkbookError as error:
                found = [(path.as_py(), False, str(error), None, None, None)]
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values), kind) for values, kind in zip(columns, types.values(), strict=True)], names=list(types)
            )


def sheet_rows(files: DataFrame) -> DataFrame:
    """Read ``(path, content)`` rows into sheet rows; a file without the sheet gives one row with its ``problem``.

    Output: ``path, has_sheet, problem, row_no, cells, header`` where ``header`` is the
    file's first row, repeated on each of its rows so that later steps need
    no join back to the header.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_read_files, SHEET_ROWS)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files of a folder as ``(path, modification_time, length, content)``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )
