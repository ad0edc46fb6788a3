"""The enriched family dataset: build, store and open.

Build order (each step reads the previous step's stored output, so lineage
stays short and a lost executor recomputes at most one step):

1. The roll-up of all families, a work table: each row also holds the
   family's codes, classes and fields, so that codes are moved and grouped once.
2. Tables that are cut from its rows without moving them: ``family_code``
   (distinct code texts with first appearance), ``patent_family`` (scoped by
   years and origins), ``family_class`` and ``family_field``.
3. Further child tables: ``family_assignee``, ``family_inventor_country`` and
   ``family_country``.
4. Summaries: ``company_stats``, ``country_stats``, ``year_stats``,
   ``field_stats``, ``meta_stats``, ``class_index``; plus ``field``.
5. The manifest with provenance is written last, publishing the version.

Search tables are written sorted within each file by their lookup columns
(class code, country code, filing year), so Parquet row-group statistics
let pushed-down prefix and equality filters skip row groups.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import children, classify, families, stats
from patfold.plans import storage
from patfold.schemas import PATENT_FAMILY_COLUMNS
from patfold.session import fresh_dir, materialize, work_dir
from patfold.sources.publications import family_publications, read_publications
from patfold.sources.rules import Concordance, load_concordance, read_rules
from patfold.sources.tables import table_path


@dataclass(frozen=True)
class Scope:
    """Which families a dataset holds: filing years and applicant origins."""

    y0: int = 2000
    y1: int = 2026
    origins: tuple[str, ...] | None = None
    require_assignee: bool = True

    def key(self) -> str:
        digest = hashlib.sha1(",".join(self.origins or ()).encode()).hexdigest()[:8]
        origins = "world" if self.origins is None else f"o{digest}"
        return f"y{self.y0}-{self.y1}-{origins}-{'named' if self.require_assignee else 'all'}"

    def describe(self) -> dict:
        return {
            "year_range": [self.y0, self.y1],
            "origins": list(self.origins) if self.origins is not None else "worldwide",
            "require_assignee": self.require_assignee if self.origins is None else None,
        }


WORLDWIDE = Scope()
US_EUROPE = Scope(origins=families.US_EU)

CHILD_TABLES = ("family_field", "family_assignee", "family_inventor_country", "family_class", "family_country")
SUMMARY_TABLES = (
    "company_stats", "country_stats", "year_stats", "field_stats", "meta_stats", "class_index",
)


def concordance(spark: SparkSession, source_dir: str, expected_fields: int = 35) -> Concordance:
    return load_concordance(read_rules(spark, source_dir), expected_fields)


def enrich(roll: DataFrame, conc: Concordance) -> DataFrame:
    """patent_family rows from roll-up rows with primary field and field count: add the field's name."""
    names = conc.field_names().select(
        F.col("field_number").alias("primary_field_number"), F.col("field_name").alias("primary_field_name")
    )
    out = roll.join(names, "primary_field_number", "left").withColumn("n_fields", F.coalesce(F.col("n_fields"), F.lit(0)))
    return out.select(*PATENT_FAMILY_COLUMNS)


def in_scope(roll: DataFrame, scope: Scope) -> DataFrame:
    """Roll-up rows (carrying the scope's origin flag) that fall in ``scope``."""
    flags = families.origin_flags(scope.origins, scope.require_assignee)
    return families.scope_years(roll, scope.y0, scope.y1).where(families.origin_condition(flags))


def rolled_families(pubs: DataFrame, conc: Concordance, scope: Scope, gathered: bool | int = False) -> DataFrame:
    """Roll-up rows of all families with the origin flag of ``scope``, the primary field, and their codes, classes and fields."""
    flags = families.origin_flags(scope.origins, scope.require_assignee)
    ipc = F.col("scheme") == "ipc"
    codes = families.family_codes(pubs, gathered)
    classified = classify.with_field(codes.withColumn("ipc", F.when(ipc, F.col("code"))), conc, "ipc")
    measures = classify.primary_measures(F.when(ipc, F.struct("first_pub", "first_pos")))
    sets = [families.code_entries(), children.class_set(), classify.field_set()]
    return families.rollup_families(pubs, classified, flags, gathered, [*measures, *sets])


def summaries(tables: dict[str, DataFrame], fields: DataFrame) -> dict[str, DataFrame]:
    """The six summary tables from stored family, applicant and class tables."""
    fam, app, cls = tables["patent_family"], tables["family_assignee"], tables["family_class"]
    return {
        "company_stats": stats.company_stats(app),
        "country_stats": stats.country_stats(app),
        "year_stats": stats.year_stats(fam),
        "field_stats": stats.field_stats(fam, fields),
        "meta_stats": stats.meta_stats(fam, app),
        "class_index": stats.class_index(cls),
    }


def dataset_root(spark: SparkSession, source_dir: str, scope: Scope, name: str = "families") -> str:
    inputs = [table_path(source_dir, "publications"), table_path(source_dir, "tech_rules")]
    return work_dir(spark, "datasets", name, scope.key(), storage.fingerprint(spark, inputs))


def build(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = WORLDWIDE,
    root: str | None = None,
    expected_fields: int = 35,
    audit: bool = True,
    pubs: DataFrame | None = None,
    summarised: bool = True,
) -> storage.TableSet:
    """Build and publish a new version of the enriched family dataset.

    ``pubs`` gives the publications to build from, all those of the source unless given.
    Summary tables can be left out where the families only go into another dataset.
    """
    conc = concordance(spark, source_dir, expected_fields)
    pubs = read_publications(spark, source_dir) if pubs is None else pubs
    ts = storage.new_version(spark, root or dataset_root(spark, source_dir, scope))

    large = materialize(families.large_families(pubs))
    tasks = families.gathering_tasks(pubs)
    rolled = materialize(families.by_size(pubs, large, lambda rows, gathered: rolled_families(rows, conc, scope, gathered), tasks))
    scoped = in_scope(rolled, scope)
    fam = ts.write("patent_family", enrich(scoped, conc).sortWithinPartitions("filing_year"))
    ids = fam.select("family_id")

    stored: dict[str, DataFrame] = {"patent_family": fam}
    stored.update(ts.write_all({
        "family_code": rolled.select("family_id", F.inline("codes")),
        "family_field": classify.weighted_fields(scoped),
        "family_assignee": families.by_size(pubs, large, lambda rows, gathered: children.family_assignees(rows, ids, gathered), tasks),
        "family_inventor_country": families.by_size(pubs, large, lambda rows, gathered: children.family_inventor_countries(rows, ids, gathered), tasks),
        "family_class": children.listed_classes(scoped).sortWithinPartitions("scheme", "code"),
        "field": conc.fields,
    }))
    stored["family_country"] = ts.write(
        "family_country", children.family_country(stored["family_assignee"], fam).sortWithinPartitions("country_code")
    )
    if summarised:
        stored.update(ts.write_all(summaries(stored, stored["field"])))

    if audit:
        counts = stats.load_audit(fam, stored["family_assignee"], stored["family_class"], stored["family_country"])
        for row in counts.collect():
            print(f"audit {row['metric']}: {row['value']}")
    ts.publish(
        {
            "source": table_path(source_dir, "publications"),
            "unit": "family",
            "rule_table": table_path(source_dir, "tech_rules"),
            "rules": conc.n_rules,
            "fields": conc.n_fields,
            **scope.describe(),
        }
    )
    return ts


def open_dataset(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> storage.TableSet:
    """The newest complete dataset built from these inputs, building one if none exists."""
    root = dataset_root(spark, source_dir, scope)
    ts = storage.latest_complete(spark, root)
    return ts if ts is not None else build(spark, source_dir, scope, root=root, audit=False)


def update(
    spark: SparkSession, source_dir: str, current: storage.TableSet, delivery: DataFrame, pubs: DataFrame, scope: Scope = WORLDWIDE
) -> storage.TableSet:
    """Apply newly delivered publications to a stored dataset, as a new version below the same root.

    ``pubs`` holds all publications up to this delivery.  Only families that the
    delivery has members of are rolled up again, and each is replaced with all its
    child rows.  Applying a delivery again gives the same tables.
    """
    touched = materialize(family_publications(delivery).select("family_id").distinct())
    members = pubs.join(touched, "family_id", "left_semi")
    renewed = build(spark, source_dir, scope, root=fresh_dir(spark, "datasets", "renewed"), audit=False, pubs=members, summarised=False)
    ts = storage.new_version(spark, current.root)
    ts.link("field", renewed)
    merged = {
        name: current.read(name).join(touched, "family_id", "left_anti").unionByName(renewed.read(name))
        for name in ("family_code", "patent_family", *CHILD_TABLES)
    }
    stored = ts.write_all(merged)
    ts.write_all(summaries(stored, ts.read("field")))
    provenance = {k: v for k, v in current.manifest().items() if k not in ("tables", "version", "published_at")}
    ts.publish({**provenance, "updated_from": current.version})
    return ts
