"""Faceted search over the enriched family tables.

A search filter has eight parts; 0 or '' leaves a part unset.  Every set
part is a predicate on ``patent_family`` or a semi-join against one child
table (class index, country bridge, applicants), so a family is returned at
most once however many of its codes or applicants match.  Prefix and
equality predicates on child tables are pushed into their Parquet scans.

Unfiltered requests read the summary tables instead of scanning families.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.functions.text import like_pattern


class FamilyTables(Protocol):
    def read(self, name: str) -> DataFrame: ...


STATUS_GRANTED = "granted"
STATUS_APPLICATION = "application"


@dataclass(frozen=True)
class SearchFilter:
    """The eight-part search filter; 0 or '' means "no condition"."""

    field: int = 0
    country: str = ""
    q: str = ""
    y0: int = 0
    y1: int = 0
    status: str = ""
    ipc: str = ""
    cpc: str = ""

    @property
    def ipc_prefix(self) -> str:
        return prefix_key(self.ipc)

    @property
    def cpc_prefix(self) -> str:
        return prefix_key(self.cpc)

    @property
    def granted_value(self) -> int | None:
        return {STATUS_GRANTED: 1, STATUS_APPLICATION: 0}.get(self.status)

    def is_empty(self) -> bool:
        return not (
            self.field or self.country or self.q or self.y0 or self.y1
            or self.granted_value is not None or self.ipc_prefix or self.cpc_prefix
        )


def prefix_key(prefix: str) -> str:
    """A typed class prefix, upper-cased with spaces removed."""
    return (prefix or "").upper().replace(" ", "")


def attribute_condition(flt: SearchFilter, granted: str = "granted", year: str = "filing_year") -> Column:
    cond = F.lit(True)
    if flt.granted_value is not None:
        cond = cond & (F.col(granted) == flt.granted_value)
    if flt.y0:
        cond = cond & (F.col(year) >= flt.y0)
    if flt.y1:
        cond = cond & (F.col(year) <= flt.y1)
    return cond


def filter_attributes(fam: DataFrame, flt: SearchFilter) -> DataFrame:
    """Primary field, grant status and inclusive filing-year bounds."""
    cond = attribute_condition(flt)
    if flt.field:
        cond = cond & (F.col("primary_field_number") == flt.field)
    return fam.where(cond)


def class_matches(classes: DataFrame, scheme: str, prefix: str) -> DataFrame:
    """Family ids with a subclass of ``scheme`` starting with ``prefix``.

    Tables partitioned by ``code_group``, the first three characters, are read only where it fits.
    """
    cond = (F.col("scheme") == scheme) & F.col("code").startswith(prefix)
    if "code_group" in classes.columns:
        cond = cond & F.col("code_group").startswith(prefix[:3])
    return classes.where(cond).select("family_id")


def country_matches(bridge: DataFrame, country: str, flt: SearchFilter | None = None) -> DataFrame:
    """Family ids with a bridge row of exactly this country.

    The bridge repeats each family's status and year, so those parts of the
    filter are applied to it too; they then prune bridge rows early.
    """
    cond = F.col("country_code") == country
    if flt is not None:
        cond = cond & attribute_condition(flt)
    return bridge.where(cond).select("family_id")


def company_matches(assignees: DataFrame, q: str) -> DataFrame:
    """Family ids with an applicant name matching ``%UPPER(q)%`` (SQL wildcards kept)."""
    return assignees.where(F.col("name").like(like_pattern(q))).select("family_id")


def _semi(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, "family_id", "left_semi")


def filter_families(ds: FamilyTables, flt: SearchFilter) -> DataFrame:
    """patent_family rows matching every set part of the filter, each once."""
    fam = filter_attributes(ds.read("patent_family"), flt)
    if flt.ipc_prefix:
        fam = _semi(fam, class_matches(ds.read("family_class"), "ipc", flt.ipc_prefix))
    if flt.cpc_prefix:
        fam = _semi(fam, class_matches(ds.read("family_class"), "cpc", flt.cpc_prefix))
    if flt.country:
        fam = _semi(fam, country_matches(ds.read("family_country"), flt.country, flt))
    if flt.q:
        fam = _semi(fam, company_matches(ds.read("family_assignee"), flt.q))
    return fam


def candidate_families(ds: FamilyTables, flt: SearchFilter) -> DataFrame:
    """Intersection of the class, country and company matches.

    Status and years apply only through the country bridge; the field part
    never applies.  With none of ipc, cpc, country and q set, every family
    is a candidate.
    """
    sets = []
    if flt.ipc_prefix:
        sets.append(class_matches(ds.read("family_class"), "ipc", flt.ipc_prefix))
    if flt.cpc_prefix:
        sets.append(class_matches(ds.read("family_class"), "cpc", flt.cpc_prefix))
    if flt.country:
        sets.append(country_matches(ds.read("family_country"), flt.country, flt))
    if flt.q:
        sets.append(company_matches(ds.read("family_assignee"), flt.q))
    if not sets:
        return ds.read("patent_family").select("family_id")
    out = sets[0].distinct()
    for other in sets[1:]:
        out = out.intersect(other)
    return out


def count_matches(ds: FamilyTables, flt: SearchFilter) -> DataFrame:
    if flt.is_empty():
        return ds.read("meta_stats").select(F.col("total_families").alias("total"))
    return filter_families(ds, flt).agg(F.count("*").alias("total"))


def trend_year(ds: FamilyTables, flt: SearchFilter) -> DataFrame:
    """Granted and pending matching families per filing year, ascending."""
    if flt.is_empty():
        src = ds.read("year_stats").select(F.col("filing_year").alias("label"), "granted", "pending")
    else:
        src = filter_families(ds, flt).groupBy(F.col("filing_year").alias("label")).agg(
            F.sum("granted").cast("long").alias("granted"),
            F.sum(1 - F.col("granted")).cast("long").alias("pending"),
        )
    return src.select(F.col("label").cast("int"), "granted", "pending").orderBy("label")


def trend_field(ds: FamilyTables, flt: SearchFilter, k: int = 15) -> DataFrame:
    """The k primary fields with the most matching families."""
    if flt.is_empty():
        src = ds.read("field_stats").select(F.col("field_name").alias("label"), "n")
    else:
        fields = F.broadcast(ds.read("field").select(
            F.col("field_number").alias("primary_field_number"), F.col("field_name").alias("label")
        ))
        src = (
            filter_families(ds, flt)
            .where(F.col("primary_field_number").isNotNull())
            .join(fields, "primary_field_number")
            .groupBy("label")
            .agg(F.count("*").alias("n"))
        )
    return src.orderBy(F.desc("n"), F.asc("label")).limit(k)


def trend_country(ds: FamilyTables, flt: SearchFilter, k: int = 15) -> DataFrame:
    """The k applicant countries with the most matching families.

    Every applicant country of a matching family counts, whichever
    applicant met the filter.
    """
    if flt.is_empty():
        src = ds.read("country_stats").select(F.col("country_code").alias("label"), F.col("n_families").alias("n"))
    else:
        ids = filter_families(ds, flt).select("family_id")
        src = (
            _semi(ds.read("family_country"), ids)
            .groupBy(F.col("country_code").alias("label"))
            .agg(F.count("*").alias("n"))
        )
    return src.orderBy(F.desc("n"), F.asc("label")).limit(k)


def top_companies(ds: FamilyTables, flt: SearchFilter, limit: int = 25) -> DataFrame:
    """The applicant (name, country) pairs with the most matching families."""
    if flt.is_empty():
        src = ds.read("company_stats").select("name", "country_code", F.col("n_families").alias("families"))
    else:
        ids = filter_families(ds, flt).select("family_id")
        src = _semi(ds.read("family_assignee"), ids).groupBy("name", "country_code").agg(
            F.count("*").alias("families")
        )
    return src.orderBy(F.desc("families"), F.asc("name"), F.asc_nulls_first("country_code")).limit(limit)


def applicant_structs(assignees: DataFrame) -> DataFrame:
    """Per family: applicants as (name, country_code) structs sorted by name, then code."""
    return assignees.groupBy("family_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "country_code"))).alias("applicants")
    )


def applicants_text(applicants: Column) -> Column:
    """Print sorted applicant structs as ``NAME (CC); NAME (CC)``; a missing code prints ``NAME ()``."""
    return F.array_join(
        F.transform(
            applicants,
            lambda a: F.concat(a["name"], F.lit(" ("), F.coalesce(a["country_code"], F.lit("")), F.lit(")")),
        ),
        "; ",
    )


def attach_applicants(rows: DataFrame, assignees: DataFrame, as_text: bool = True) -> DataFrame:
    """Add each row's applicants (``applicants`` column), as text or structs.

    Only applicants of the given rows are aggregated (semi-join first), so a
    page or an export batch pulls just its own applicants.
    """
    mine = _semi(assignees, rows.select("family_id"))
    per_family = applicant_structs(mine)
    empty = F.array().cast("array<struct<name:string,country_code:string>>")
    joined = rows.join(per_family, "family_id", "left").withColumn(
        "applicants", F.coalesce(F.col("applicants"), empty)
    )
    if as_text:
        joined = joined.withColumn("applicants", applicants_text(F.col("applicants")))
    return joined


LIST_COLUMNS = [
    "family_id", "rep_publication", "filing_year", "primary_field_name", "granted",
    "n_bwd_citations", "n_publications", "ipc_main", "cpc_codes",
]


def list_families(ds: FamilyTables, flt: SearchFilter, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of matching families, newest filing year first, then family_id.

    The page is cut first (a top-k sort), and applicants are fetched for the
    page's families only.
    """
    order = [F.desc("filing_year"), F.asc("family_id")]
    page = filter_families(ds, flt).select(*LIST_COLUMNS).orderBy(*order).offset(offset).limit(limit)
    return attach_applicants(page, ds.read("family_assignee"), as_text=False).orderBy(*order)


def family_detail(ds: FamilyTables, ids: DataFrame) -> DataFrame:
    """Everything held on a set of families; unknown ids give no row."""
    fam = _semi(ds.read("patent_family"), ids)
    keys = fam.select("family_id")
    assignees = applicant_structs(_semi(ds.read("family_assignee"), keys)).withColumnRenamed(
        "applicants", "assignees"
    )
    fields = (
        _semi(ds.read("family_field"), keys)
        .join(F.broadcast(ds.read("field")), "field_number")
        .groupBy("family_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("field_number").cast("int").alias("field_number"), "field_name", "sector_name"
        ))).alias("fields"))
    )
    inventors = (
        _semi(ds.read("family_inventor_country"), keys)
        .groupBy("family_id")
        .agg(F.array_sort(F.collect_list("country_code")).alias("inventor_countries"))
    )
    out = fam.join(assignees, "family_id", "left").join(fields, "family_id", "left").join(
        inventors, "family_id", "left"
    )
    return out.select(
        "family_id", "rep_publication", "filing_year", "granted", "n_publications", "n_bwd_citations",
        "primary_field_number", "primary_field_name", "ipc_codes", "cpc_codes", "member_publications",
        F.coalesce("assignees", F.array().cast("array<struct<name:string,country_code:string>>")).alias("assignees"),
        F.coalesce("fields", F.array().cast(
            "array<struct<field_number:int,field_name:string,sector_name:string>>"
        )).alias("fields"),
        F.coalesce("inventor_countries", F.array().cast("array<string>")).alias("inventor_countries"),
    )
