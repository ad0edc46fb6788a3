"""The lean analysis model: fractional counting of families.

A family counts once in total.  It is split evenly over its distinct
technology fields and, independently, over its distinct applicant (or
inventor) countries; the year-field-country cube multiplies the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.operators.classify import with_field
from patfold.sources.rules import Concordance


def country_weights(lean: DataFrame, countries: str) -> DataFrame:
    """One row per (family, distinct country) with weight 1 / number of countries."""
    return lean.select(
        "family_id",
        F.explode(countries).alias("country_code"),
        (F.lit(1.0) / F.size(countries)).alias("weight"),
    )


def applicant_country_weights(lean: DataFrame) -> DataFrame:
    return country_weights(lean, "applicant_countries")


def inventor_country_weights(lean: DataFrame) -> DataFrame:
    return country_weights(lean, "inventor_countries")


def lean_field_weights(lean: DataFrame, conc: Concordance) -> DataFrame:
    """Distinct mapped fields of each lean family's IPC code texts, weighted 1/N."""
    codes = lean.select("family_id", F.explode("ipc_codes").alias("code"))
    fields = with_field(codes, conc).where(F.col("field_number").isNotNull()).select(
        "family_id", F.col("field_number").cast("int")
    ).distinct()
    n = fields.groupBy("family_id").agg(F.count("*").alias("_n"))
    return fields.join(n, "family_id").select("family_id", "field_number", (F.lit(1.0) / F.col("_n")).alias("weight"))


def lean_family_table(lean: DataFrame, field_weights: DataFrame) -> DataFrame:
    """The stored family rows: year, earliest date, member count and field count."""
    n_fields = field_weights.groupBy("family_id").agg(F.count("*").cast("int").alias("n_fields"))
    return lean.join(n_fields, "family_id", "left").select(
        "family_id", "earliest_filing_year", "earliest_filing_date", "n_publications",
        F.coalesce(F.col("n_fields"), F.lit(0)).cast("int").alias("n_fields"),
    )


def fractional_cube(family: DataFrame, field_weights: DataFrame, applicant_weights: DataFrame) -> DataFrame:
    """Families per (year, field, applicant country), fractionally and whole.

    Only families with at least one field and one applicant country
    contribute.  Each (family, field, country) combination occurs once, so
    the whole count of a cell is its number of rows.
    """
    years = family.select("family_id", "earliest_filing_year")
    fw = field_weights.select("family_id", "field_number", F.col("weight").alias("fw"))
    cw = applicant_weights.select("family_id", F.col("country_code").alias("applicant_country"), F.col("weight").alias("cw"))
    cells = fw.join(cw, "family_id").join(years, "family_id")
    return cells.groupBy("earliest_filing_year", "field_number", "applicant_country").agg(
        F.sum(F.col("fw") * F.col("cw")).alias("families_fractional"),
        F.count("*").alias("families_whole"),
    )


def top_fields_fractional(field_weights: DataFrame, fields: DataFrame, k: int = 8) -> DataFrame:
    """Fields ranked by summed weight, rounded half away from zero before ranking.

    Sums of fractions differ in their last digits with the order of addition;
    rounding to nine places first makes exact halves go one way.
    """
    sums = field_weights.groupBy("field_number").agg(F.round(F.round(F.sum("weight"), 9), 0).alias("n"))
    return (
        sums.join(F.broadcast(fields.select("field_number", "field_name")), "field_number", "left")
        .select(F.col("field_number").cast("int"), "field_name", F.col("n").cast("double"))
        .orderBy(F.desc("n"), F.asc("field_name"), F.asc("field_number"))
        .limit(k)
    )


def field_trend_fractional(family: DataFrame, field_weights: DataFrame) -> DataFrame:
    """Fractional families per earliest filing year and field.

    Each family with a field contributes 1 in total, with or without an
    applicant country.
    """
    years = family.select("family_id", "earliest_filing_year")
    return years.join(field_weights, "family_id").groupBy("earliest_filing_year", "field_number").agg(
        F.sum("weight").alias("families_fractional")
    )


def country_field_specialisation(cube: DataFrame) -> DataFrame:
    """Revealed technological advantage per applicant country and field.

    ``rta = (country's share of its families in the field) / (the field's
    share of all families)``, from fractional counts summed over the years
    of the cube; above 1 means the country specialises in the field.
    Country and field totals are small aggregates of the cube.
    """
    cells = cube.groupBy("applicant_country", "field_number").agg(
        F.sum("families_fractional").alias("families_fractional")
    )
    by_country = cells.groupBy("applicant_country").agg(F.sum("families_fractional").alias("_country"))
    by_field = cells.groupBy("field_number").agg(F.sum("families_fractional").alias("_field"))
    total = cells.select(F.sum("families_fractional")).scalar()
    return (
        cells.join(by_country, "applicant_country")
        .join(by_field, "field_number")
        .select(
            "applicant_country",
            "field_number",
            "families_fractional",
            ((F.col("families_fractional") / F.col("_country")) / (F.col("_field") / total)).alias("rta"),
        )
    )


def selection_counts(pubs: DataFrame, y0: int, y1: int) -> DataFrame:
    """One row: distinct publications and families, and how many each selection step drops.

    Publications are grouped once and then by family, so the source is read a single time.
    """
    family = F.when(F.col("family_id") != "-1", F.col("family_id"))
    filed = F.when(F.col("filing_date") > 0, F.col("filing_date"))
    each = pubs.groupBy("publication_number", family.alias("family")).agg(F.min(filed).alias("filed"))
    grouped = each.groupBy("family").agg(F.count("*").alias("n"), F.min("filed").alias("filed"))
    own = F.col("family").isNotNull()
    year = F.floor(F.col("filed") / 10000)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return grouped.agg(
        total("n").alias("publications"), total(F.when(~own, F.col("n"))).alias("without_family"), F.count_if(own).alias("families"),
        F.count_if(own & F.col("filed").isNull()).alias("undated"), F.count_if(own & ~year.between(y0, y1)).alias("out_of_range"),
    )
