"""Summary tables of the enriched family model, facets and load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def company_stats(assignees: DataFrame) -> DataFrame:
    """Families per exact (name, country_code) over the family_assignee table.

    The table holds distinct (family, name, country) rows, so a plain count
    per pair is the number of distinct families.
    """
    return assignees.groupBy("name", "country_code").agg(F.count("*").alias("n_families"))


def country_stats(assignees: DataFrame) -> DataFrame:
    """Families per non-empty applicant country (case kept)."""
    return (
        assignees.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .select("family_id", "country_code")
        .distinct()
        .groupBy("country_code")
        .agg(F.count("*").alias("n_families"))
    )


def year_stats(families: DataFrame) -> DataFrame:
    """Granted and pending families per filing year."""
    return families.groupBy("filing_year").agg(
        F.sum(F.col("granted")).cast("long").alias("granted"),
        F.sum(1 - F.col("granted")).cast("long").alias("pending"),
    )


def field_stats(families: DataFrame, fields: DataFrame) -> DataFrame:
    """Families per primary field; unmapped families drop out."""
    counts = (
        families.where(F.col("primary_field_number").isNotNull())
        .groupBy(F.col("primary_field_number").alias("field_number"))
        .agg(F.count("*").alias("n"))
    )
    return counts.join(F.broadcast(fields.select("field_number", "field_name")), "field_number").select(
        F.col("field_number").cast("int"), "field_name", "n"
    )


def meta_stats(families: DataFrame, assignees: DataFrame) -> DataFrame:
    """One row: total families, distinct applicant names, filing-year range."""
    fam = families.agg(
        F.count("*").alias("total_families"),
        F.min("filing_year").cast("int").alias("year_min"),
        F.max("filing_year").cast("int").alias("year_max"),
    )
    names = assignees.select(F.count_distinct("name")).scalar()
    return fam.select(
        "total_families", names.cast("long").alias("total_companies"), "year_min", "year_max"
    )


def class_index(classes: DataFrame) -> DataFrame:
    """Distinct (scheme, code) among the family class rows."""
    return classes.select("scheme", "code").distinct()


def facets(fields: DataFrame, countries: DataFrame, classes: DataFrame, meta: DataFrame) -> DataFrame:
    """Filter choices as (facet, value, label, position); positions start at 1 per facet.

    All inputs are summary tables (one row per field, country or subclass),
    so the window sorts stay small.
    """
    field_rows = fields.select(
        F.lit("field").alias("facet"),
        F.col("field_number").cast("string").alias("value"),
        F.col("field_name").alias("label"),
        F.row_number().over(Window.orderBy("field_number")).alias("position"),
    )
    country_rows = countries.select(
        F.lit("country").alias("facet"),
        F.col("country_code").alias("value"),
        F.lit(None).cast("string").alias("label"),
        F.row_number().over(Window.orderBy(F.desc("n_families"), F.asc("country_code"))).alias("position"),
    )
    class_rows = classes.select(
        F.col("scheme").alias("facet"),
        F.col("code").alias("value"),
        F.lit(None).cast("string").alias("label"),
        F.row_number().over(Window.partitionBy("scheme").orderBy("code")).alias("position"),
    )
    meta_rows = meta.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("meta").alias("facet"),
                        F.col(name).cast("string").alias("value"),
                        F.lit(name).alias("label"),
                        F.lit(i).alias("position"),
                    )
                    for i, name in enumerate(["total_families", "total_companies", "year_min", "year_max"], 1)
                ]
            )
        )
    )
    return (
        field_rows.unionByName(country_rows)
        .unionByName(class_rows)
        .unionByName(meta_rows)
        .select("facet", "value", "label", F.col("position").cast("int"))
    )


AUDIT_METRICS = (
    "families", "granted", "applications", "with_cpc", "unmapped",
    "applicant_rows", "class_rows", "country_rows", "ipc_subclasses", "companies",
)


def load_audit(families: DataFrame, assignees: DataFrame, classes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Post-load counts of the enriched dataset as (metric, value) rows."""
    fam = families.agg(
        F.count("*").alias("families"),
        F.count_if(F.col("granted") == 1).alias("granted"),
        F.count_if(F.col("granted") == 0).alias("applications"),
        F.count_if(F.col("cpc_codes") != "").alias("with_cpc"),
        F.count_if(F.col("primary_field_number").isNull()).alias("unmapped"),
    )
    app = assignees.agg(
        F.count("*").alias("applicant_rows"), F.count_distinct("name").alias("companies")
    )
    cls = classes.agg(
        F.count("*").alias("class_rows"),
        F.count_distinct(F.when(F.col("scheme") == "ipc", F.col("code"))).alias("ipc_subclasses"),
    )
    bri = bridge.agg(F.count("*").alias("country_rows"))

    def rows(agg: DataFrame) -> DataFrame:
        return agg.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in agg.columns]
                )
            )
        )

    return rows(fam).unionByName(rows(app)).unionByName(rows(cls)).unionByName(rows(bri))
