"""Stream jobs end equal to their batch jobs, across batches and a restart."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from patfold.operators import families
from patfold.plans import dataset, storage, workbooks
from patfold.schemas import WORKBOOK_FILES
from patfold.sources.publications import read_publications
from patfold.sources.tables import read_workbook_files
from patfold.streaming import publications as streams
from patfold.streaming import workbooks as workbook_streams
from tests.compare import spark_rows
from tests.conftest import data

PARTS = 3


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    """The odd tables, with publications split into files; copies and late rows land in later files."""
    base = str(tmp_path_factory.mktemp("stream-src"))
    src = data("odd")
    for name in ("tech_rules", "mirror_families", "mirror_assignees", "sync_log", "search_requests", "workbook_files"):
        shutil.copytree(f"{src}/{name}.parquet", f"{base}/{name}.parquet") if os.path.isdir(
            f"{src}/{name}.parquet") else shutil.copy(f"{src}/{name}.parquet", f"{base}/{name}.parquet")
    pubs = spark.read.parquet(f"{src}/publications.parquet")
    parts = pubs.withColumn("_part", F.pmod(F.xxhash64("publication_number"), F.lit(PARTS))).cache()
    staged = f"{base}/_parts"
    for i in range(PARTS):
        chunk = parts.where(F.col("_part") == i).drop("_part")
        if i == PARTS - 1:
            chunk = chunk.unionByName(parts.where(F.col("_part") == 0).drop("_part").limit(50))  # repeats
        chunk.coalesce(1).write.parquet(f"{staged}/{i}")
    return base, staged


def _arrive(base: str, staged: str, i: int) -> None:
    target = f"{base}/publications.parquet"
    os.makedirs(target, exist_ok=True)
    (part,) = [f for f in os.listdir(f"{staged}/{i}") if f.endswith(".parquet")]
    shutil.copy(f"{staged}/{i}/{part}", f"{target}/part-{i:05d}.parquet")


@pytest.fixture(scope="module")
def arrived(split_source):
    base, staged = split_source
    for i in range(PARTS):
        _arrive(base, staged, i)
    return base


def test_mirror_stream(spark, arrived, tmp_path):
    root = str(tmp_path / "mirror")
    got = {r.family_id for r in streams.stream_mirror_sync(spark, arrived, root=root, files_per_batch=1).collect()}
    built = {r.family_id for r in dataset.build(spark, arrived, audit=False).read("patent_family").collect()}
    seeded = {r.family_id for r in spark.read.parquet(f"{arrived}/mirror_families.parquet").collect()}
    assert built | seeded <= got
    # Insert-only: a family inserted while in scope stays mirrored even if later
    # rows (an earlier priority date) move it out of the year scope.
    extra = got - built - seeded
    if extra:
        roll = families.rollup_families(read_publications(spark, arrived)).where(F.col("family_id").isin(list(extra)))
        assert all(not (2000 <= (r.filing_year or 0) <= 2026) for r in roll.collect())
    again = {r.family_id for r in streams.stream_mirror_sync(spark, arrived, root=root, files_per_batch=1).collect()}
    assert again == got
    # The published tables hold one set of applicant rows of each inserted family, copied
    # at insertion time; leftovers of an interrupted copy are gone.
    mirror = storage.latest_complete(spark, f"{root}/mirror")
    assert {r.family_id for r in mirror.read("patent_family").collect()} == got
    mirrored = [tuple(r) for r in mirror.read("family_assignee").collect()]
    final = {tuple(r) for r in dataset.open_dataset(spark, arrived).read("family_assignee").collect()}
    copied = [row for row in mirrored if row[0] in got - seeded]
    assert copied and len(copied) == len(set(copied)) and all(row in final for row in copied if row[0] in built)
    leftovers = {tuple(r) for r in spark.read.parquet(f"{arrived}/mirror_assignees.parquet").collect()}
    assert any(row[0] in got - seeded for row in leftovers)


def test_workbook_stream_writes_the_tables_of_the_batch_job(spark, tmp_path):
    """Files arrive in two deliveries, the second of which repeats some of the first."""
    source, root = str(tmp_path / "src"), str(tmp_path / "vendor")
    files = spark.read.parquet(f"{data('sf0.001')}/workbook_files.parquet").orderBy("path").toPandas()
    half = len(files) // 2
    spark.createDataFrame(files[: half + 1], WORKBOOK_FILES).coalesce(1).write.parquet(f"{source}/workbook_files.parquet")
    workbook_streams.stream_vendor_workbooks(spark, source, root=root)
    spark.createDataFrame(files[half:], WORKBOOK_FILES).coalesce(1).write.mode("append").parquet(f"{source}/workbook_files.parquet")
    got = workbook_streams.stream_vendor_workbooks(spark, source, root=root)
    batch = workbooks.load(spark, read_workbook_files(spark, data("sf0.001")), str(tmp_path / "batch"))
    tables = storage.latest_complete(spark, f"{root}/tables")
    assert spark_rows(got) == spark_rows(batch.read("patent"))
    for name in ("patent_text", "skipped_file"):
        assert spark_rows(tables.read(name)) == spark_rows(batch.read(name))
