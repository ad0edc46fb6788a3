"""How complete the publication source is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.operators.classify import with_field
from patfold.sources.publications import has_family
from patfold.sources.rules import Concordance

OFFICE_YEAR = ("country_code", "publication_year")


def _filled(value: Column) -> Column:
    return value.isNotNull() & (value != "")


def _any(entries: str, condition) -> Column:
    return F.coalesce(F.exists(entries, condition), F.lit(False))


def source_coverage(pubs: DataFrame, conc: Concordance) -> DataFrame:
    """Publications per office and year, and how many have a family, field, applicant, countries and known citations.

    Copies of a publication count once.  Citations are counted per cited document
    before these are looked up, so documents cited very often are a few rows.
    """
    year = F.floor(F.nullif("publication_date", F.lit(0)) / 10000).cast("int").alias("publication_year")
    flags = {
        "with_family": has_family(),
        "with_applicant": _any("assignee_harmonized", lambda a: _filled(a["name"])),
        "with_applicant_country": _any("assignee_harmonized", lambda a: _filled(a["name"]) & _filled(a["country_code"])),
        "with_inventor_country": _any("inventor_harmonized", lambda i: _filled(i["country_code"])),
    }
    codes = pubs.select("publication_number", "country_code", year, *(c.alias(n) for n, c in flags.items()), F.explode_outer("ipc.code").alias("code"))
    has = with_field(codes, conc).withColumn("with_field", F.col("field_number").isNotNull())
    names = ["with_family", "with_field", "with_applicant", "with_applicant_country", "with_inventor_country"]
    each = has.groupBy("publication_number", *OFFICE_YEAR).agg(*(F.bool_or(n).alias(n) for n in names))
    counted = each.groupBy(*OFFICE_YEAR).agg(F.count("*").alias("publications"), *(F.count_if(n).alias(n) for n in names))

    cited = pubs.select("publication_number", "country_code", year, F.explode("citation.publication_number").alias("cited")).where(_filled(F.col("cited")))
    cited = cited.distinct().groupBy(*OFFICE_YEAR, "cited").agg(F.count("*").alias("n"))
    known = pubs.select(F.col("publication_number").alias("cited"), F.lit(True).alias("known")).distinct()
    citations = cited.join(known, "cited", "left").groupBy(*OFFICE_YEAR).agg(
        F.sum("n").alias("citations"), F.sum(F.when(F.col("known"), F.col("n"))).alias("citations_found")
    )
    totals = ["publications", *names, "citations", "citations_found"]
    return counted.unionByName(citations, allowMissingColumns=True).groupBy(*OFFICE_YEAR).agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in totals)
    )
