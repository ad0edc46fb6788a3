"""Search, ranking, detail and summary jobs over the stored family dataset.

These jobs answer from the newest complete dataset built from the source
folder (building it first if none exists), the way an application serves
many requests from one load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import children, families, search, stats
from patfold.operators.search import SearchFilter
from patfold.plans import dataset
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.plans.families import scoped_families
from patfold.sources.publications import read_publications

NO_FILTER = SearchFilter()


def _ds(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE):
    return dataset.open_dataset(spark, source_dir, scope)


def filter_families(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    """Ids of the families matching the eight-part filter."""
    return search.filter_families(_ds(spark, source_dir), flt).select("family_id")


def filter_attributes(
    spark: SparkSession, source_dir: str, field: int = 0, status: str = "", y0: int = 0, y1: int = 0
) -> DataFrame:
    """Families by primary field, grant status and filing-year bounds."""
    flt = SearchFilter(field=field, status=status, y0=y0, y1=y1)
    return search.filter_attributes(_ds(spark, source_dir).read("patent_family"), flt).select("family_id")


def filter_ipc(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """Families with an IPC subclass starting with the prefix."""
    return filter_families(spark, source_dir, SearchFilter(ipc=prefix))


def filter_cpc(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """Families with a CPC subclass starting with the prefix."""
    return filter_families(spark, source_dir, SearchFilter(cpc=prefix))


def filter_country(spark: SparkSession, source_dir: str, country: str = "") -> DataFrame:
    """Families with a named applicant from the country (exact code)."""
    return filter_families(spark, source_dir, SearchFilter(country=country))


def filter_company(spark: SparkSession, source_dir: str, q: str = "") -> DataFrame:
    """Families with an applicant name matching the upper-cased search text."""
    return filter_families(spark, source_dir, SearchFilter(q=q))


def candidate_families(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    """Candidate set for fast counting: class, country and company matches intersected."""
    return search.candidate_families(_ds(spark, source_dir), flt)


def count_matches(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    return search.count_matches(_ds(spark, source_dir), flt)


def trend_year(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    return search.trend_year(_ds(spark, source_dir), flt)


def trend_field(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    return search.trend_field(_ds(spark, source_dir), flt)


def trend_country(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER) -> DataFrame:
    return search.trend_country(_ds(spark, source_dir), flt)


def list_families(
    spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER, limit: int = 50, offset: int = 0
) -> DataFrame:
    return search.list_families(_ds(spark, source_dir), flt, limit, offset)


def top_companies(spark: SparkSession, source_dir: str, flt: SearchFilter = NO_FILTER, limit: int = 25) -> DataFrame:
    return search.top_companies(_ds(spark, source_dir), flt, limit)


def family_detail(spark: SparkSession, source_dir: str, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Full detail of a set of families; by default every family of the dataset."""
    ds = _ds(spark, source_dir)
    if ids is None:
        id_df = ds.read("patent_family").select("family_id")
    elif isinstance(ids, DataFrame):
        id_df = ids.select("family_id")
    else:
        id_df = spark.createDataFrame([(i,) for i in ids], "family_id string")
    return search.family_detail(ds, id_df)


def attach_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset family with its applicants as one printable text."""
    ds = _ds(spark, source_dir)
    rows = ds.read("patent_family").select("family_id")
    return search.attach_applicants(rows, ds.read("family_assignee")).select("family_id", "applicants")


def entry_computing_de_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Granted and pending computing families (IPC G06) with a German applicant, per year.

    Runs end to end from the publication source over filing years
    1930-2026: roll-up and scope, class index and country bridge, two
    semi-joins, then the yearly split.
    """
    pubs = read_publications(spark, source_dir)
    fams = scoped_families(pubs, Scope(y0=1930, y1=2026))
    classes = children.family_classes(families.family_codes(pubs), fams)
    bridge = children.family_country(children.family_assignees(pubs, fams), fams)
    flt = SearchFilter(ipc="G06", country="DE")
    matched = fams.join(search.class_matches(classes, "ipc", flt.ipc_prefix), "family_id", "left_semi").join(
        search.country_matches(bridge, flt.country), "family_id", "left_semi"
    )
    return (
        matched.groupBy(F.col("filing_year").cast("int").alias("label"))
        .agg(F.sum("granted").cast("long").alias("granted"), F.sum(1 - F.col("granted")).cast("long").alias("pending"))
        .orderBy("label")
    )


# Summary tables computed live from the stored family tables.


def company_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.company_stats(_ds(spark, source_dir).read("family_assignee"))


def country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.country_stats(_ds(spark, source_dir).read("family_assignee"))


def year_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.year_stats(_ds(spark, source_dir).read("patent_family"))


def field_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = _ds(spark, source_dir)
    return stats.field_stats(ds.read("patent_family"), ds.read("field"))


def meta_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = _ds(spark, source_dir)
    return stats.meta_stats(ds.read("patent_family"), ds.read("family_assignee"))


def class_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.class_index(_ds(spark, source_dir).read("family_class"))


def facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter choices: fields, countries by size, IPC and CPC subclasses, headline totals."""
    ds = _ds(spark, source_dir)
    return stats.facets(ds.read("field"), ds.read("country_stats"), ds.read("class_index"), ds.read("meta_stats"))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = _ds(spark, source_dir)
    return stats.load_audit(
        ds.read("patent_family"), ds.read("family_assignee"), ds.read("family_class"), ds.read("family_country")
    )
