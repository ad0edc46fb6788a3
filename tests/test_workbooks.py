"""Vendor workbook loading over made-up export files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.operators import workbooks as ops
from patfold.plans import workbooks
from patfold.sources.workbooks import WorkbookError, column_number, read_sheet, sheet_rows
from patfold.streaming.workbooks import stream_vendor_workbooks
from tests.fixtures import golden_workbooks, write_source, xlsx


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("books")), workbook_files=golden_workbooks())


def test_reads_shared_inline_and_sparse_cells():
    assert read_sheet(xlsx([["a", None, "c"], [None, 1.5]], shared=False)) == [["a", None, "c"], [None, "1.5"]]
    assert read_sheet(xlsx([["a", None, "c"], ["a"]])) == [["a", None, "c"], ["a"]]


def test_column_letters():
    assert [column_number(x) for x in ("", "A", "Z", "AA", "AZ", "BA", "ZZ", "AAA")] == [0, 1, 26, 27, 52, 53, 702, 703]


def test_every_skipped_file_is_named_with_its_reason(spark, tmp_path):
    good = xlsx([["", "Title"], ["1.", "Lamp"]])
    # Made-up damage: a cut file, no file at all, and 25 files without the sheet.
    files = [("/good", good), ("/cut", good[: len(good) // 2]), ("/none", None)]
    files += [(f"/other{k:02}", xlsx([["x"]], sheet="Other")) for k in range(25)]
    rows = sheet_rows(spark.createDataFrame([(p, c and bytearray(c)) for p, c in files], "path string, content binary"))
    problems = {r.path: r.problem for r in workbooks.skipped_files(rows).collect()}
    assert problems == {"/cut": "not a workbook", "/none": "not a workbook"} | {f"/other{k:02}": "no sheet named Results" for k in range(25)}
    assert rows.where("has_sheet").count() == 2
    with pytest.raises(WorkbookError):
        read_sheet(b"")


def test_headers(spark):
    # A made-up export header row.
    files = spark.createDataFrame(
        [("/f.xlsx", bytearray(xlsx([["", "Title", "Title", "Pub. date", "IPC code(s)"]])))], "path string, content binary"
    )
    names = [r.name for r in ops.workbook_headers(sheet_rows(files)).orderBy("position").collect()]
    assert names == ["col_0", "title", "title_1", "pub_date", "ipc_code_s"]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (["", "Title", "title ", "Title 1"], ["col_0", "title", "title_1", "title_1_1"]),
        (["**", "A--B", "Übersicht"], ["col_0", "a_b", "bersicht"]),
        ([None, None, "col 1"], ["col_0", "col_1", "col_1_1"]),
    ],
)
def test_header_names_are_safe_and_unique(spark, header, names):
    row = spark.createDataFrame([(header,)], "header array<string>")
    assert row.select(ops.header_names()).first()[0] == names


def test_records_and_latest(spark, source):
    recs = {(r.path[-6], r.row_no): (r.publication_number, r.is_start)
            for r in workbooks.assign_records(spark, source).collect()}
    assert recs == {
        ("1", 2): ("DOC1", True), ("1", 3): ("DOC1", False), ("1", 6): ("DOC2", True), ("2", 3): ("DOC1", True),
    }
    latest = {r.publication_number: (r.path[-6], r.row_no) for r in workbooks.latest_records(spark, source).collect()}
    assert latest == {"DOC1": ("2", 3), "DOC2": ("1", 6)}


def test_serial_dates(spark, source):
    got = {(r.path[-6], r.row_no): (r.raw, r.value) for r in workbooks.convert_serial_dates(spark, source).collect()}
    assert got[("1", 2)] == ("45000.75", "2023-03-15")
    assert got[("2", 3)] == ("45001", "2023-03-16")
    assert got[("1", 6)] == ("n.a.", "n.a.")


def test_load(spark, source, tmp_path):
    patent = {r.publication_number: r["values"] for r in
              workbooks.load_vendor_workbooks(spark, source, out_dir=str(tmp_path)).collect()}
    assert sorted(patent) == ["DOC1", "DOC2"]
    assert patent["DOC1"]["filing_date"] == "2023-03-16" and patent["DOC1"]["owner"] is None
    assert patent["DOC2"]["filing_date"] == "n.a." and patent["DOC2"]["owner"] == "BETA"
    assert set(patent["DOC1"]) == set(patent["DOC2"])
    texts = sorted(r.text for r in workbooks.unpivot_texts(spark, source).collect())
    assert texts == ["Lamp", "Lamp", "Lampe", "Pump"]


def test_load_twice_same_result(spark, source, tmp_path):
    a = workbooks.load_vendor_workbooks(spark, source, out_dir=str(tmp_path / "a"))
    b = workbooks.load_vendor_workbooks(spark, source, out_dir=str(tmp_path / "b"))
    key = F.to_json(F.col("values"))
    assert sorted(a.select("publication_number", key).collect()) == sorted(b.select("publication_number", key).collect())


def test_stream_equals_batch(spark, source, tmp_path):
    root = str(tmp_path / "stream")
    streamed = stream_vendor_workbooks(spark, source, root=root)
    batch = workbooks.load_vendor_workbooks(spark, source, out_dir=str(tmp_path / "batch"))
    key = F.to_json(F.map_entries(F.col("values")))
    got = sorted(streamed.select("publication_number", key).collect())
    assert got == sorted(batch.select("publication_number", key).collect())
    # A second run finds no new files and changes nothing.
    again = stream_vendor_workbooks(spark, source, root=root)
    assert sorted(again.select("publication_number", key).collect()) == got
