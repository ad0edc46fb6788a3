"""Dataset builds and maintenance: enriched models, summary refresh, SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import children
from patfold.plans import dataset, storage
from patfold.plans.dataset import US_EUROPE, WORLDWIDE, Scope
from patfold.schemas import PATENT_FAMILY_COLUMNS
from patfold.session import fresh_dir
from patfold.sources.publications import read_publications

BRIDGE_AND_SUMMARIES = ("family_country",) + dataset.SUMMARY_TABLES


def build_family_dataset(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Build and store the enriched model of 2000-2026 worldwide families with a named applicant.

    Returns the stored patent_family table.
    """
    return dataset.build(spark, source_dir, scope).read("patent_family")


def build_us_europe_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the enriched model of families with a US or European applicant."""
    return dataset.build(spark, source_dir, US_EUROPE).read("patent_family")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each family differs between two states of ``patent_family``; NULL equals only NULL."""
    values = [c for c in PATENT_FAMILY_COLUMNS if c != "family_id"]
    old, new = (rows.select("family_id", F.struct(*values).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    differs = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    columns = F.when(both, differs).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(columns) > 0, "changed").otherwise("same")
    return old.join(new, "family_id", "full").select("family_id", change.alias("change"), columns.alias("changed_columns"))


def update_family_dataset(spark: SparkSession, source_dir: str, since: int = 20240101, scope: Scope = WORLDWIDE) -> DataFrame:
    """Build the dataset without publications from ``since`` on, apply these as a delivery, and list what changed."""
    pubs = read_publications(spark, source_dir)
    late = F.coalesce(F.col("publication_date"), F.lit(0)) >= since
    first = dataset.build(spark, source_dir, scope, root=fresh_dir(spark, "datasets", "deliveries"), audit=False, pubs=pubs.where(~late))
    second = dataset.update(spark, source_dir, first, pubs.where(late), pubs, scope)
    return changes(first.read("patent_family"), second.read("patent_family"))


def refresh(spark: SparkSession, current: storage.TableSet) -> storage.TableSet:
    """Rewrite the bridge and summary tables from a version's stored family tables.

    The new tables go to a new version that links the unchanged base tables
    of ``current``; publishing it switches readers to all seven rewritten
    tables at once.
    """
    nxt = storage.new_version(spark, current.root)
    for name in current.names():
        if name not in BRIDGE_AND_SUMMARIES:
            nxt.link(name, current)
    fam = current.read("patent_family")
    stored = {
        "patent_family": fam,
        "family_assignee": current.read("family_assignee"),
        "family_class": current.read("family_class"),
    }
    nxt.write("family_country", children.family_country(stored["family_assignee"], fam))
    for name, df in dataset.summaries(stored, current.read("field")).items():
        nxt.write(name, df)
    provenance = {k: v for k, v in current.manifest().items() if k not in ("tables", "version", "published_at")}
    nxt.publish({**provenance, "refreshed_from": current.version})
    return nxt


def refresh_summaries(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Rebuild the summary and bridge tables of the stored dataset; returns its meta_stats row."""
    ts = refresh(spark, dataset.open_dataset(spark, source_dir, scope))
    return ts.read("meta_stats")


VIEW_TABLES = (
    "patent_family", "family_assignee", "family_field", "family_inventor_country", "family_class",
    "family_country", "field", "company_stats", "country_stats", "year_stats", "field_stats",
    "meta_stats", "class_index",
)


def register_views(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Expose the stored family tables as temporary SQL views under their table names.

    Returns one row per view with its row count, itself computed by SQL over
    the views.
    """
    ts = dataset.open_dataset(spark, source_dir, scope)
    for name in VIEW_TABLES:
        ts.read(name).createOrReplaceTempView(name)
    union = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}" for n in VIEW_TABLES)
    return spark.sql(union)
