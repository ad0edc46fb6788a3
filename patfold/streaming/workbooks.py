"""Loading vendor workbooks as they land: each file is parsed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patfold import schemas
from patfold.plans import storage, workbooks
from patfold.session import fresh_dir
from patfold.sources.tables import table_path
from patfold.sources.workbooks import sheet_rows
from patfold.streaming.tables import arriving, keep_rows


def stream_vendor_workbooks(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load workbook files as they arrive; returns the current patent table.

    The tables ``patent``, ``patent_text`` and ``skipped_file`` lie in the folder
    ``tables`` below ``root``, in a new version after each run.  A path that
    arrives again is not loaded again.
    """
    root = root or fresh_dir(spark, "streams", "vendor_workbooks")
    files = arriving(spark, table_path(source_dir, "workbook_files"), schemas.WORKBOOK_FILES, files_per_batch)
    rows = keep_rows(sheet_rows(files.dropDuplicates(["path"])), f"{root}/sheet_rows")
    return workbooks.load_rows(storage.new_version(spark, f"{root}/tables"), rows).read("patent")
