"""Mirror jobs: seed a mirror, full re-baseline, incremental insert-only sync.

A mirror is a versioned table set.  Every sync writes a new version and
publishes it last, so readers never see a half-written mirror and a sync
stopped at any point can simply be run again: the unpublished version is
ignored and the new run starts from the last published one.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import children
from patfold.operators import mirror as ops
from patfold.plans import dataset, storage
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.schemas import PATENT_FAMILY, PATENT_FAMILY_COLUMNS
from patfold.session import fresh_dir
from patfold.sources.tables import read_mirror_assignees, read_mirror_families, read_sync_log


def seed_mirror(spark: SparkSession, source_dir: str, root: str | None = None) -> storage.TableSet:
    """A mirror holding the given downstream state: families, applicants and the sync log.

    Other child tables start empty; family rows carry only the mirrored columns.
    """
    ts = storage.new_version(spark, root or fresh_dir(spark, "mirrors"))
    fams = read_mirror_families(spark, source_dir)
    ds_schema = {f.name: f.dataType for f in PATENT_FAMILY}
    cols = [
        F.col(c).cast(ds_schema[c]).alias(c) if c in fams.columns else F.lit(None).cast(ds_schema[c]).alias(c)
        for c in PATENT_FAMILY_COLUMNS
    ]
    ts.write("patent_family", fams.select(*cols, "synced_at", F.lit(0).alias("added_by_run")))
    ts.write("family_assignee", read_mirror_assignees(spark, source_dir))
    empty = {
        "family_field": "family_id string, field_number int, weight double",
        "family_inventor_country": "family_id string, country_code string",
        "family_class": "family_id string, scheme string, code string",
        "field": "field_number int, field_name string, sector_number int, sector_name string",
    }
    for name, ddl in empty.items():
        ts.write(name, spark.createDataFrame([], ddl))
    ts.write("sync_log", read_sync_log(spark, source_dir))
    ts.publish({"seeded_from": source_dir})
    return ts


def runs_done(mirror: storage.TableSet) -> int:
    """How many syncs a mirror has had since it was seeded."""
    return mirror.manifest().get("runs", 0)


def _stamped(families: DataFrame, current: storage.TableSet) -> DataFrame:
    """Families as the run after ``current`` adds them, with its time and number."""
    return families.withColumns({"synced_at": F.current_timestamp(), "added_by_run": F.lit(runs_done(current) + 1)})


def _summaries(nxt: storage.TableSet) -> None:
    fam = nxt.read("patent_family")
    stored = {"patent_family": fam, "family_assignee": nxt.read("family_assignee"), "family_class": nxt.read("family_class")}
    nxt.write("family_country", children.family_country(stored["family_assignee"], fam))
    for name, df in dataset.summaries(stored, nxt.read("field")).items():
        nxt.write(name, df)


def full_sync(spark: SparkSession, source: storage.TableSet, current: storage.TableSet) -> storage.TableSet:
    """Replace every mirrored table with a copy of the source dataset and log the run."""
    started = time.time()
    nxt = storage.new_version(spark, current.root)
    pushed = 0
    for name in ops.MIRRORED_TABLES:
        df = source.read(name)
        if name == "patent_family":
            df = _stamped(df, current)
        pushed += nxt.write(name, df).count()
    _summaries(nxt)
    families = nxt.read("patent_family").count()
    nxt.write("sync_log", ops.log_entry(current.read("sync_log"), "full", families, pushed, time.time() - started, None))
    nxt.publish({"mode": "full", "source_version": source.version, "runs": runs_done(current) + 1})
    return nxt


def incremental_sync(spark: SparkSession, source: storage.TableSet, current: storage.TableSet) -> storage.TableSet:
    """Insert only unseen families and their child rows; refresh summaries; log the run."""
    started = time.time()
    nxt = storage.new_version(spark, current.root)
    new_ids = nxt.write("_new_ids", ops.new_families(source.read("patent_family"), current.read("patent_family")))
    n_new = new_ids.count()
    pushed = 0
    if n_new:
        # New families are absent from the mirror's family table: append them.
        added = _stamped(source.read("patent_family").join(new_ids, "family_id", "left_semi"), current)
        nxt.link("patent_family", current)
        nxt.append("patent_family", added)
        pushed += n_new
        for name in ops.FAMILY_CHILD_TABLES:
            rows = source.read(name).join(new_ids, "family_id", "left_semi")
            leftovers = current.read(name).join(new_ids, "family_id", "left_semi")
            if leftovers.isEmpty():
                nxt.link(name, current)
                nxt.append(name, rows)
            else:
                nxt.write(name, ops.insert_new(current.read(name), source.read(name), new_ids))
            pushed += nxt.read(name).join(new_ids, "family_id", "left_semi").count()
        if current.read("field").isEmpty():
            pushed += nxt.write("field", source.read("field")).count()
        else:
            nxt.link("field", current)
    else:
        for name in ops.MIRRORED_TABLES:
            nxt.link(name, current)
    nxt.drop("_new_ids")
    _summaries(nxt)
    families = nxt.read("patent_family").count()
    note = None if n_new else "no new families"
    nxt.write("sync_log", ops.log_entry(current.read("sync_log"), "incremental", families, pushed, time.time() - started, note))
    nxt.publish({"mode": "incremental", "source_version": source.version, "added": n_new, "runs": runs_done(current) + 1})
    return nxt


def new_families(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Families of the built dataset not yet present in the downstream mirror."""
    src = dataset.open_dataset(spark, source_dir, scope).read("patent_family")
    return ops.new_families(src, read_mirror_families(spark, source_dir))


def mirror_full(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Seed the mirror from its current state, re-baseline it, return its family rows."""
    src = dataset.open_dataset(spark, source_dir, scope)
    out = full_sync(spark, src, seed_mirror(spark, source_dir))
    return out.read("patent_family").select("family_id", "rep_publication", "filing_year", "granted", "n_publications")


def mirror_incremental(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Seed the mirror from its current state, sync new families, report each mirrored family."""
    src = dataset.open_dataset(spark, source_dir, scope)
    seeded = seed_mirror(spark, source_dir)
    out = incremental_sync(spark, src, seeded)
    before = seeded.read("patent_family").select("family_id")
    counts = out.read("family_assignee").groupBy("family_id").agg(F.count("*").alias("n_assignee_rows"))
    fams = out.read("patent_family").select("family_id")
    status = F.when(F.col("_before"), F.lit("kept")).otherwise(F.lit("added"))
    return (
        fams.join(before.withColumn("_before", F.lit(True)), "family_id", "left")
        .join(counts, "family_id", "left")
        .select(
            "family_id",
            status.alias("status"),
            F.coalesce(F.col("n_assignee_rows"), F.lit(0)).cast("long").alias("n_assignee_rows"),
        )
    )


def mirror_drift(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Missing, outdated, vanished and orphaned families of the downstream mirror, and its applicant differences."""
    src = dataset.open_dataset(spark, source_dir, scope)
    return ops.compare(
        src.read("patent_family"), src.read("family_assignee"), read_mirror_families(spark, source_dir), read_mirror_assignees(spark, source_dir)
    )


@dataclass(frozen=True)
class Run:
    """One planned sync: all of a dataset, or only what the mirror lacks."""

    scope: Scope
    full: bool = False


#: Start with the early years, add the rest, and make sure that nothing is left.
RUNS = (Run(Scope(2000, 2012), full=True), Run(WORLDWIDE), Run(WORLDWIDE))


def sync_runs(spark: SparkSession, source_dir: str, runs: Sequence[Run], root: str) -> storage.TableSet:
    """Bring the mirror at ``root`` through all planned runs, each from what the last one left.

    Runs that the mirror has had before are not repeated, so after a stop at any
    point the same call goes on with the run that was cut short.  A mirror that
    doesn't exist yet starts from the downstream tables of the source folder.
    """
    current = storage.latest_complete(spark, root) or seed_mirror(spark, source_dir, root)
    for run in runs[runs_done(current) :]:
        source = dataset.open_dataset(spark, source_dir, run.scope)
        current = (full_sync if run.full else incremental_sync)(spark, source, current)
    return current


def maintain_mirror(spark: SparkSession, source_dir: str, runs: Sequence[Run] = RUNS, root: str | None = None) -> DataFrame:
    """Keep one stored mirror over several syncs; returns its families and the run that added each.

    ``root`` names the mirror's folder; without it a new mirror is made.
    """
    mirror = sync_runs(spark, source_dir, runs, root or fresh_dir(spark, "mirrors"))
    counts = mirror.read("family_assignee").groupBy("family_id").agg(F.count("*").alias("n"))
    return mirror.read("patent_family").join(counts, "family_id", "left").select(
        "family_id", *ops.COMPARED, "added_by_run", F.coalesce("n", F.lit(0)).alias("n_assignee_rows")
    )
