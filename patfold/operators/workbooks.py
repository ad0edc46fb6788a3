"""Vendor export records: headers, record assignment, latest records, texts.

Sheet rows come from :func:`patfold.sources.workbooks.sheet_rows`.  A record
starts at a row whose first cell is filled and continues over the rows
below it; continuation rows carry titles and abstracts in other languages.
The record state of a file is a running window over its rows, so files
are processed independently and in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfold.functions.dates import serial_to_iso

# Normalised header name -> safe, unique column name (see workbook_headers).
_HEADER_NAMES = """
aggregate(
  transform(header, (h, i) -> coalesce(
      nullif(regexp_replace(regexp_replace(lower(coalesce(h, '')), '[^a-z0-9]+', '_'), '^_+|_+$', ''), ''),
      concat('col_', cast(i as string)))),
  cast(array() as array<string>),
  (taken, b) -> concat(taken, array(
      CASE WHEN NOT array_contains(taken, b) THEN b
           ELSE element_at(
               filter(transform(sequence(1, size(taken) + 1), k -> concat(b, '_', cast(k as string))),
                      c -> NOT array_contains(taken, c)), 1)
      END)))
"""


def header_names() -> Column:
    """The file's normalised, de-duplicated column names, from the ``header`` column."""
    return F.expr(_HEADER_NAMES)


def is_date_column(name: Column) -> Column:
    """Date-named columns: the name contains 'date' and not 'language' (so last_update counts)."""
    return name.contains("date") & ~name.contains("language")


def cell(cells: Column, names: Column, name: str) -> Column:
    """The cell of a row under the column named ``name``; NULL if absent."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))


def with_names(rows: DataFrame) -> DataFrame:
    return rows.where("has_sheet").withColumn("names", header_names())


def workbook_headers(rows: DataFrame) -> DataFrame:
    """One row per header position of each file: raw text and normalised name."""
    first = with_names(rows).where(F.col("row_no") == 1)
    return first.select(
        "path",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("names").alias("name"))).alias("position", "h"),
    ).select("path", F.col("position").cast("int"), F.col("h.raw").alias("raw"), F.col("h.name").alias("name"))


def assign_records(rows: DataFrame) -> DataFrame:
    """Data rows with the publication number of the record they belong to.

    A row whose first cell is neither NULL nor '' starts a record, numbered
    by its cell under ``publication_number``; other rows continue the
    current record.  Rows without a current number (orphans before the
    first record, and a numberless record with its continuation rows) are
    dropped.  Output keeps ``cells`` and ``names`` for later steps.
    """
    data = with_names(rows).where(F.col("row_no") > 1)
    first = F.get(F.col("cells"), 0)
    is_start = first.isNotNull() & (first != "")
    number = cell(F.col("cells"), F.col("names"), "publication_number")
    marked = data.withColumn("is_start", is_start).withColumn(
        "_rec", F.when(F.col("is_start"), F.struct(F.nullif(number, F.lit("")).alias("pub")))
    )
    w = Window.partitionBy("path").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = F.last("_rec", ignorenulls=True).over(w)
    return (
        marked.withColumn("publication_number", current["pub"])
        .where(F.col("publication_number").isNotNull())
        .select("path", "row_no", "publication_number", "is_start", "cells", "names")
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Per publication number, the start row of its latest record (last file, then last row)."""
    starts = records.where("is_start")
    return starts.groupBy("publication_number").agg(F.max(F.struct("path", "row_no")).alias("_r")).select(
        "publication_number", F.col("_r.path").alias("path"), F.col("_r.row_no").alias("row_no")
    )


def convert_serial_dates(records: DataFrame) -> DataFrame:
    """Raw and converted value of every date column of every kept start row."""
    starts = records.where("is_start")
    cols = starts.select(
        "path", "row_no", "cells", F.posexplode("names").alias("pos", "column_name")
    ).where(is_date_column(F.col("column_name")))
    raw = F.get(F.col("cells"), F.col("pos"))
    return cols.select("path", "row_no", "column_name", raw.alias("raw"), serial_to_iso(raw).alias("value"))


def record_values(names: Column, cells: Column) -> Column:
    """A start row's own columns as a map, date columns converted."""
    values = F.transform(
        names,
        lambda n, i: F.when(is_date_column(n), serial_to_iso(F.get(cells, i))).otherwise(F.get(cells, i)),
    )
    return F.map_from_arrays(names, values)


def union_exports(records: DataFrame, all_names: Column) -> DataFrame:
    """Kept start rows with values over the union of all files' column names.

    ``all_names`` is an array column of every normalised header name of any
    file; a name missing from a row's own file maps to NULL.
    """
    starts = (
        records.where("is_start")
        .withColumn("_own", record_values(F.col("names"), F.col("cells")))
        .withColumn("_all", all_names)
    )
    keys = F.col("_all")
    values = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(F.col("_own"), k)))
    return starts.select("path", "row_no", "publication_number", values.alias("values"))


def header_union(rows: DataFrame) -> Column:
    """Scalar subquery: the sorted distinct column names over all files."""
    names = workbook_headers(rows).select(F.array_sort(F.collect_set("name")))
    return names.scalar()


def unpivot_texts(records: DataFrame) -> DataFrame:
    """One row per non-empty title or abstract of every kept row, with its language."""
    def kind_row(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            cell(F.col("cells"), F.col("names"), f"{kind}_language").alias("language"),
            cell(F.col("cells"), F.col("names"), kind).alias("text"),
        )

    out = records.select(
        "path", "row_no", "publication_number", F.inline(F.array(kind_row("title"), kind_row("abstract")))
    )
    return out.where(F.col("text").isNotNull() & (F.col("text") != "")).select(
        "path", "row_no", "kind", "publication_number", "language", "text"
    )
