"""Vendor workbook jobs: read, normalise, assign records, load patent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import vendor
from patfold.operators import workbooks as ops
from patfold.plans import dataset, storage
from patfold.plans.citations import open_forward_citations
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.session import fresh_dir, materialize
from patfold.sources.publications import read_publications
from patfold.sources.tables import read_workbook_files
from patfold.sources.workbooks import sheet_rows


def parsed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheet_rows(read_workbook_files(spark, source_dir))


def skipped_files(rows: DataFrame) -> DataFrame:
    """``path`` and ``problem`` of every file that gave no rows."""
    return rows.where(~F.col("has_sheet")).select("path", "problem")


def read_workbooks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered rows of the Results sheet of every workbook.

    Files are read once, into the tables ``sheet_rows`` and ``skipped_file``
    below ``out_dir``.  The latter names each file without rows, and why.
    """
    ts = storage.new_version(spark, out_dir or fresh_dir(spark, "workbooks"))
    rows = ts.write("sheet_rows", parsed_rows(spark, source_dir))
    skipped = ts.write("skipped_file", skipped_files(rows)).count()
    ts.publish({"unit": "sheet row", "skipped_files": skipped})
    print(f"{skipped} workbook file(s) skipped; table skipped_file says why")
    return rows.where("has_sheet").select("path", "row_no", "cells")


def workbook_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.workbook_headers(parsed_rows(spark, source_dir))


def assign_records(spark: SparkSession, source_dir: str) -> DataFrame:
    records = ops.assign_records(parsed_rows(spark, source_dir))
    return records.select("path", "row_no", "publication_number", "is_start")


def latest_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.latest_records(ops.assign_records(parsed_rows(spark, source_dir)))


def convert_serial_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.convert_serial_dates(ops.assign_records(parsed_rows(spark, source_dir)))


def union_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = parsed_rows(spark, source_dir)
    return ops.union_exports(ops.assign_records(rows), ops.header_union(rows))


def unpivot_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.unpivot_texts(ops.assign_records(parsed_rows(spark, source_dir)))


def load_rows(ts: storage.TableSet, rows: DataFrame) -> storage.TableSet:
    """Publish the ``patent``, ``patent_text`` and ``skipped_file`` tables of stored sheet rows as ``ts``."""
    skipped = ts.write("skipped_file", skipped_files(rows)).count()
    records = ops.assign_records(rows)
    latest = ops.latest_records(records)
    values = ops.union_exports(records, ops.header_union(rows))
    patent = latest.join(values, ["publication_number", "path", "row_no"]).select("publication_number", "values")
    ts.write("patent", patent)
    ts.write("patent_text", ops.unpivot_texts(records).select("publication_number", "kind", "language", "text"))
    counts = {name: ts.read(name).count() for name in ("patent", "patent_text")}
    print(f"vendor patents: {counts['patent']}, text rows: {counts['patent_text']}, skipped files: {skipped}")
    ts.publish({"unit": "vendor record", "skipped_files": skipped, **counts})
    return ts


def load(spark: SparkSession, files: DataFrame, out_dir: str) -> storage.TableSet:
    """Load workbook files into ``patent`` and ``patent_text`` tables under ``out_dir``.

    Files are parsed once into a stored table of sheet rows; records,
    latest records, values and texts derive from it.
    """
    return load_rows(storage.new_version(spark, out_dir), materialize(sheet_rows(files)))


def load_vendor_workbooks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all vendor workbooks; returns the patent table (latest record per number)."""
    ts = load(spark, read_workbook_files(spark, source_dir), out_dir or fresh_dir(spark, "vendor"))
    return ts.read("patent")


def listed_patents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and owner of every patent in the vendor workbooks."""
    patents = load_vendor_workbooks(spark, source_dir)
    return patents.select(F.col("publication_number").alias("vendor_number"), F.col("values")[vendor.OWNER].alias("owner"))


def link_vendor_patents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The public family of every vendor-listed patent, with its year, status and forward citations.

    Patents without a publication stay, and their number is printed.
    """
    pubs = read_publications(spark, source_dir)
    linked = materialize(vendor.resolve_numbers(listed_patents(spark, source_dir), pubs))
    print(f"vendor patents without a publication: {linked.where('publication_number is null').count()}")
    return vendor.attach_families(linked, pubs, open_forward_citations(spark, source_dir))


def firm_patent_panel(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Yearly patent output of every vendor-listed company, matched to applicants by name."""
    ds = dataset.open_dataset(spark, source_dir, scope)
    return vendor.firm_patent_panel(
        listed_patents(spark, source_dir), ds.read("family_assignee"), ds.read("patent_family"), open_forward_citations(spark, source_dir)
    )
