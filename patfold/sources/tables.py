"""Location and reading of the input tables of a source folder.

A source folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of part files).  Every table is read with its declared
schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patfold import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_mirror_families(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "mirror_families", schemas.MIRROR_FAMILIES)


def read_mirror_assignees(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "mirror_assignees", schemas.MIRROR_ASSIGNEES)


def read_sync_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sync_log", schemas.SYNC_LOG)


def read_search_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "search_requests", schemas.SEARCH_REQUESTS)


def read_workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "workbook_files", schemas.WORKBOOK_FILES)
