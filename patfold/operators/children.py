"""Child tables of the enriched family model: applicants, inventor countries,
class index and the country bridge.

Each is a distinct set, so copies of publications need no separate
deduplication: the distinct aggregate absorbs them (with map-side partial
aggregation).  The restriction to scoped families is a semi-join on
``family_id`` written after the distinct step, so the join sees one row
per distinct entry, not one per publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.functions.codes import class_index_code
from patfold.operators.families import gather
from patfold.sources.publications import family_publications


def _scoped(df: DataFrame, family_ids: DataFrame | None) -> DataFrame:
    return df if family_ids is None else df.join(family_ids.select("family_id"), "family_id", "left_semi")


def family_assignees(pubs: DataFrame, family_ids: DataFrame | None = None, gathered: bool | int = False) -> DataFrame:
    """Distinct (family_id, name, country_code) over applicants with a non-empty name.

    Names and codes are kept exactly as stored; blank and NULL country
    codes are values of their own.
    """
    rows = (
        gather(family_publications(pubs).select("family_id", "assignee_harmonized"), gathered)
        .select("family_id", F.explode("assignee_harmonized").alias("a"))
        .select("family_id", F.col("a.name").alias("name"), F.col("a.country_code").alias("country_code"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    return _scoped(rows, family_ids)


def family_inventor_countries(pubs: DataFrame, family_ids: DataFrame | None = None, gathered: bool | int = False) -> DataFrame:
    """Distinct (family_id, country_code) over inventors with a non-empty code."""
    rows = (
        gather(family_publications(pubs).select("family_id", F.array_distinct("inventor_harmonized.country_code").alias("countries")), gathered)
        .select("family_id", F.explode("countries").alias("country_code"))
        .where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .distinct()
    )
    return _scoped(rows, family_ids)


def family_classes(codes: DataFrame, family_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (family_id, scheme, four-character subclass) from family code texts.

    ``codes`` holds ``family_id, scheme, code`` (see ``family_codes``).  Subclasses
    are few, so a family's set of them stays small however large the family is.
    """
    known = codes.where(class_index_code(F.col("code")).isNotNull())
    return listed_classes(_scoped(known.groupBy("family_id").agg(class_set()), family_ids))


def class_set() -> Column:
    """The distinct (scheme, subclass) as an aggregate over a family's codes."""
    subclass = class_index_code(F.col("code"))
    return F.collect_set(F.when(subclass.isNotNull(), F.struct("scheme", subclass.alias("code")))).alias("classes")


def listed_classes(fams: DataFrame) -> DataFrame:
    """A row for each subclass of :func:`class_set`."""
    return fams.select("family_id", F.inline("classes"))


def family_country(assignees: DataFrame, families: DataFrame) -> DataFrame:
    """Bridge of family to each non-empty applicant country, with status and year.

    ``assignees`` is :func:`family_assignees`; ``families`` supplies
    ``family_id, granted, filing_year``.
    """
    pairs = (
        assignees.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .select("family_id", "country_code")
        .distinct()
    )
    return pairs.join(families.select("family_id", "granted", "filing_year"), "family_id").select(
        "country_code", "granted", "filing_year", "family_id"
    )
