"""Mirroring the built dataset into a downstream copy.

The mirror holds six base tables (field, patent_family, family_assignee,
family_field, family_inventor_country, family_class) plus summaries and a
sync log.  A full sync replaces every table; an incremental sync only
inserts families the mirror has never seen, together with their child
rows, after removing child rows an interrupted earlier run left behind.
Families already mirrored are never updated, stale or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIRRORED_TABLES = (
    "field", "patent_family", "family_assignee", "family_field", "family_inventor_country", "family_class",
)
FAMILY_CHILD_TABLES = ("family_assignee", "family_field", "family_inventor_country", "family_class")


def new_families(source_families: DataFrame, mirror_families: DataFrame) -> DataFrame:
    """Source family ids absent from the mirror (exact text comparison)."""
    return source_families.select("family_id").join(
        mirror_families.select("family_id"), "family_id", "left_anti"
    )


def insert_new(mirror_table: DataFrame, source_table: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Mirror rows after inserting the new families' source rows.

    Rows of the new families already in the mirror (leftovers of an
    interrupted run) are removed first, so the new rows replace them.
    """
    kept = mirror_table.join(new_ids, "family_id", "left_anti")
    added = source_table.join(new_ids, "family_id", "left_semi")
    return kept.unionByName(added, allowMissingColumns=True)


def log_entry(log: DataFrame, mode: str, families: int, rows_pushed: int, seconds: float, note: str | None) -> DataFrame:
    """The sync log with one more row; its id is one above the largest existing id."""
    next_id = log.select(F.coalesce(F.max("sync_id"), F.lit(0)) + 1).scalar()
    row = log.sparkSession.range(1).select(
        next_id.cast("long").alias("sync_id"),
        F.current_timestamp().alias("synced_at"),
        F.lit(mode).alias("mode"),
        F.lit(families).cast("long").alias("families"),
        F.lit(rows_pushed).cast("long").alias("rows_pushed"),
        F.lit(float(seconds)).alias("seconds"),
        F.lit(note).cast("string").alias("note"),
    )
    return log.unionByName(row)


COMPARED = ("rep_publication", "filing_year", "granted", "n_publications")


def compare(families: DataFrame, assignees: DataFrame, mirror_families: DataFrame, mirror_assignees: DataFrame) -> DataFrame:
    """State of every family found in the source or the mirror, and differences of its applicants.

    ``missing`` families are only in the source, ``gone`` ones only in the mirror,
    ``orphan`` ones only among the mirror's applicants; ``stale`` ones differ in
    ``stale_columns``.  NULL equals only NULL, and repeated rows count once.
    """
    here = families.select("family_id", F.struct(*COMPARED).alias("here"))
    there = mirror_families.select("family_id", *COMPARED).distinct().select("family_id", F.struct(*COMPARED).alias("there"))
    pair = ["family_id", "name", "country_code"]
    pairs = assignees.select(*pair, F.lit(1).alias("side")).union(mirror_assignees.select(*pair, F.lit(2).alias("side")))
    applicants = pairs.groupBy(*pair).agg(F.bit_or("side").alias("side")).groupBy("family_id").agg(
        F.count_if(F.col("side") == 1).alias("missing_applicants"), F.count_if(F.col("side") == 2).alias("extra_applicants")
    )
    changed = F.array_compact(F.array(*(F.when(~F.col(f"here.{c}").eqNullSafe(F.col(f"there.{c}")), F.lit(c)) for c in COMPARED)))
    both = F.col("here").isNotNull() & F.col("there").isNotNull()
    stale = F.when(both, changed).otherwise(F.array().cast("array<string>"))
    state = (
        F.when(F.col("here").isNotNull() & F.col("there").isNull(), "missing").when(F.col("here").isNull() & F.col("there").isNotNull(), "gone")
        .when(F.col("here").isNull(), "orphan").when(F.size(stale) > 0, "stale").otherwise("current")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return here.join(there, "family_id", "full").join(applicants, "family_id", "full").select(
        "family_id", state.alias("state"), stale.alias("stale_columns"), count("missing_applicants"), count("extra_applicants")
    )
