"""Records of the workbooks in the test data, found by looking at the sheets directly."""

from __future__ import annotations

import pytest

from patfold.plans import workbooks
from patfold.sources.workbooks import WorkbookError, read_sheet
from tests.conftest import data

SOURCE = data("sf0.01")


@pytest.fixture(scope="module")
def sheets(spark):
    found = {}
    for file in spark.read.parquet(f"{SOURCE}/workbook_files.parquet").collect():
        try:
            found[file.path] = read_sheet(bytes(file.content))
        except WorkbookError as error:
            assert str(error) == "no sheet named Results"
    return found


@pytest.fixture(scope="module")
def records(sheets):
    """``(path, row_no, publication number, is_start)`` of all rows that belong to a record with a number."""
    found = []
    for path, rows in sheets.items():
        at = rows[0].index("Publication number")
        starts = [n for n, cells in enumerate(rows) if n and cells and cells[0]]
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            number = dict(enumerate(rows[start])).get(at)
            if number:
                found += [(path, n + 1, number, n == start) for n in range(start, end)]
    return found


def test_rows_match(spark, sheets):
    got = {(r.path, r.row_no): list(r.cells) for r in workbooks.read_workbooks(spark, SOURCE).collect()}
    assert got == {(path, n): cells for path, rows in sheets.items() for n, cells in enumerate(rows, 1)}


def test_records_match(spark, records):
    assert sorted(tuple(r) for r in workbooks.assign_records(spark, SOURCE).collect()) == sorted(records)


def test_latest_match(spark, records):
    latest = {number: (path, n) for path, n, number, start in sorted(records) if start}
    got = {r.publication_number: (r.path, r.row_no) for r in workbooks.latest_records(spark, SOURCE).collect()}
    assert got == latest
