"""Match companies by name, and link vendor-listed patents and companies to public patent families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.operators import citations, families

OWNER = "current_direct_owner_s_name"


def company_key(name: Column) -> Column:
    """A company name as it is compared: upper case (ß as SS), runs of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(name), r"(?U)\s+", " "))


def resolve_numbers(patents: DataFrame, pubs: DataFrame) -> DataFrame:
    """Add ``publication_number`` and ``family_id`` to ``patents(vendor_number, ...)``.

    Vendors write publication numbers without hyphens.  Of several publication
    numbers that read the same then, the lowest counts.
    """
    plain = pubs.select("publication_number", "family_id", F.replace("publication_number", F.lit("-"), F.lit("")).alias("vendor_number"))
    hits = plain.join(patents.select("vendor_number"), "vendor_number", "left_semi").groupBy("vendor_number").agg(
        F.min(F.struct("publication_number", "family_id")).alias("hit")
    )
    family_id = F.when(F.col("hit.family_id") != "-1", F.col("hit.family_id"))
    return patents.join(hits, "vendor_number", "left").select("*", "hit.publication_number", family_id.alias("family_id")).drop("hit")


def attach_families(linked: DataFrame, pubs: DataFrame, forward: DataFrame) -> DataFrame:
    """Add year, status and forward citations of each row's family, which is rolled up from all its members."""
    ids = linked.select("family_id").where("family_id is not null").distinct()
    scalars = families.family_scalars(pubs.join(ids, "family_id", "left_semi"))
    year = families.filing_year(F.col("priority_date"), F.col("filing_date"))
    values = scalars.select("family_id", year.alias("filing_year"), F.col("granted").cast("int").alias("granted"))
    values = citations.attach_forward_citations(values, forward)
    return linked.join(values, "family_id", "left").select(
        "vendor_number", "publication_number", "family_id", "filing_year", "granted", "n_forward_citations", "owner"
    )


def firm_patent_panel(owners: DataFrame, assignees: DataFrame, fams: DataFrame, forward: DataFrame) -> DataFrame:
    """Yearly families, grants and forward citations of each company in ``owners(owner)``.

    A company without any family has one row, with a NULL year and zeros.
    """
    companies = owners.select(company_key(F.col("owner")).alias("company")).where("company <> ''").distinct()
    named = assignees.select("family_id", company_key(F.col("name")).alias("company")).join(companies, "company", "left_semi").distinct()
    values = citations.attach_forward_citations(fams.select("family_id", "filing_year", "granted"), forward)
    yearly = named.join(values, "family_id").groupBy("company", "filing_year").agg(
        F.count("*").alias("families"), F.sum("granted").alias("granted"), F.sum("n_forward_citations").alias("forward_citations")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return companies.join(yearly, "company", "left").select("company", "filing_year", *map(count, ("families", "granted", "forward_citations")))


def complete_countries(assignees: DataFrame) -> DataFrame:
    """One row for each family, company and country; missing countries are filled from the company's other families.

    A family's own codes are ``given``.  Without any, the code that most families
    give for the company is ``filled`` in, the lowest of equally frequent ones; a company that
    no family gives a code for stays ``unknown``.
    """
    code = F.nullif(F.upper(F.trim("country_code")), F.lit(""))
    listed = assignees.select("family_id", company_key(F.col("name")).alias("company"), code.alias("code")).where("company <> ''").distinct()
    counted = listed.where("code is not null").groupBy("company", "code").agg(F.count("*").alias("n"))
    usual = counted.groupBy("company").agg(F.min(F.struct((-F.col("n")).alias("n"), "code"))["code"].alias("usual"))
    given = listed.where("code is not null").select("family_id", "company", F.col("code").alias("country_code"), F.lit("given").alias("origin"))
    blank = listed.groupBy("family_id", "company").agg(F.count("code").alias("n")).where("n = 0").join(usual, "company", "left")
    origin = F.when(F.col("usual").isNull(), "unknown").otherwise("filled")
    return given.union(blank.select("family_id", "company", F.coalesce("usual", F.lit("")), origin))
