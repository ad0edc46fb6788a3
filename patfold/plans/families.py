"""Jobs over the publication source: scan, roll-up, scope, classify, children.

Each job reads only the columns it needs from the source folder and runs
its operator chain from the raw rows.  Jobs that need "the families of the
dataset" scope them the same way the dataset build does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.functions.dates import iso_text
from patfold.operators import children, classify, families
from patfold.plans.dataset import WORLDWIDE, Scope, concordance
from patfold.sources import publications as source
from patfold.sources.publications import read_publications


def scoped_families(pubs: DataFrame, scope: Scope = WORLDWIDE) -> DataFrame:
    """family_id, filing_year, granted of the families in ``scope``.

    Computes only the dates, status and origin flags, not the code lists.
    """
    flags = families.origin_flags(scope.origins, scope.require_assignee)
    per_pub = families.per_publication(pubs.select(
        "family_id", "publication_number", "application_number", "priority_date", "filing_date",
        "publication_date", "grant_date", "citation", "assignee_harmonized",
    ), flags)
    fam = per_pub.groupBy("family_id").agg(
        F.min("priority_date").alias("priority_date"),
        F.min("filing_date").alias("filing_date"),
        F.max(F.when(F.col("grant_date").isNotNull(), 1).otherwise(0)).cast("int").alias("granted"),
        *[F.bool_or(name).alias(name) for name in flags],
    ).withColumn("filing_year", families.filing_year(F.col("priority_date"), F.col("filing_date")))
    fam = families.scope_years(fam, scope.y0, scope.y1).where(families.origin_condition(flags))
    return fam.select("family_id", "filing_year", "granted")


def scan_publications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct publications that belong to a family, NULL lists made empty."""
    return source.scan_publications(read_publications(spark, source_dir))


def inspect_publications(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """A sample of n family publications with IPC codes, applicants and inventors."""
    return source.inspect_publications(read_publications(spark, source_dir), n)


def load_concordance(spark: SparkSession, source_dir: str, expected_fields: int = 35) -> DataFrame:
    """The technology field dimension; fails unless the rules name ``expected_fields`` fields."""
    return concordance(spark, source_dir, expected_fields).fields


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct IPC code text with its subclass and main group."""
    codes = classify.distinct_ipc_texts(read_publications(spark, source_dir))
    return classify.normalize_codes(codes).select("code", "subclass", F.col("maingroup").cast("int"))


def classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct IPC code text with its technology field."""
    return classify.classify_codes(read_publications(spark, source_dir), concordance(spark, source_dir))


def rollup_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per family of every publication with a valid family."""
    return families.rollup_families(read_publications(spark, source_dir))


def scope_years(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Families whose filing year (priority first) lies in [y0, y1]."""
    pubs = read_publications(spark, source_dir)
    return scoped_families(pubs, Scope(y0=y0, y1=y1, origins=None, require_assignee=False)).select(
        "family_id", "filing_year"
    )


def scope_origins(
    spark: SparkSession,
    source_dir: str,
    origins: tuple[str, ...] | None = None,
    require_assignee: bool = True,
) -> DataFrame:
    """Families with an applicant from ``origins``; worldwide, optionally a named one."""
    return families.scope_origins(read_publications(spark, source_dir), origins, require_assignee)


def _scoped_codes(pubs: DataFrame, scope: Scope) -> DataFrame:
    ids = scoped_families(pubs, scope).select("family_id")
    return families.family_codes(pubs).join(ids, "family_id", "left_semi")


def family_fields(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Distinct technology fields per scoped family, weighted 1/N."""
    pubs = read_publications(spark, source_dir)
    ipc = _scoped_codes(pubs, scope).where(F.col("scheme") == "ipc")
    return classify.family_fields(classify.with_field(ipc, concordance(spark, source_dir)))


def primary_field(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Primary field and number of distinct fields per scoped family."""
    pubs = read_publications(spark, source_dir)
    ids = scoped_families(pubs, scope).select("family_id")
    codes = families.family_codes(pubs).join(ids, "family_id", "left_semi")
    ipc = classify.with_field(codes.where(F.col("scheme") == "ipc"), concordance(spark, source_dir))
    out = ids.join(classify.primary_field(ipc), "family_id", "left")
    return out.select(
        "family_id", "primary_field_number",
        F.coalesce(F.col("n_fields"), F.lit(0)).cast("int").alias("n_fields"),
    )


def family_assignees(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Distinct named applicants of each scoped family."""
    pubs = read_publications(spark, source_dir)
    return children.family_assignees(pubs, scoped_families(pubs, scope))


def family_inventor_countries(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Distinct non-empty inventor countries of each scoped family."""
    pubs = read_publications(spark, source_dir)
    return children.family_inventor_countries(pubs, scoped_families(pubs, scope))


def family_classes(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Distinct IPC and CPC subclasses of each scoped family."""
    pubs = read_publications(spark, source_dir)
    return children.family_classes(families.family_codes(pubs), scoped_families(pubs, scope))


def family_country(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Bridge from scoped family to each applicant country, with status and year."""
    pubs = read_publications(spark, source_dir)
    fams = scoped_families(pubs, scope)
    return children.family_country(children.family_assignees(pubs, fams), fams)


def count_families_by_year(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Families per earliest filing year in [y0, y1], with a total row."""
    return families.count_families_by_year(read_publications(spark, source_dir), y0, y1)


def rollup_families_lean(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Lean families by earliest filing year, with code and country sets."""
    return families.rollup_families_lean(read_publications(spark, source_dir), y0, y1)


def format_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four dates of every distinct publication printed as ISO text."""
    pubs = read_publications(spark, source_dir).select(
        "publication_number", "filing_date", "priority_date", "publication_date", "grant_date"
    ).dropDuplicates(["publication_number"])
    return pubs.select(
        "publication_number",
        *[iso_text(F.col(c)).alias(c) for c in ("filing_date", "priority_date", "publication_date", "grant_date")],
    )



def family_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families per filing year and member count, with their share of all publications."""
    pubs = read_publications(spark, source_dir).select(
        "family_id", "publication_number", "application_number", "priority_date", "filing_date",
        "publication_date", "grant_date", "citation",
    )
    scalars = families.family_scalars(pubs).withColumn(
        "filing_year", families.filing_year(F.col("priority_date"), F.col("filing_date"))
    )
    return families.family_size_profile(scalars)
