"""Approximate summaries from HyperLogLog sketches.

Exact distinct counts shuffle every distinct key; a sketch is merged
map-side and shuffles a few kilobytes per group at most.  A small group's
sketch lists its keys, so it stays small and its count is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size; 14 gives a relative standard error of 0.8%.
SKETCH_BITS = 14


def distinct(column: str, bits: int) -> Column:
    """Estimated number of distinct values."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, bits)), F.lit(0)).cast("long")


def approx_company_stats(assignees: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated families per exact (name, country_code); the set of pairs is exact."""
    return assignees.groupBy("name", "country_code").agg(
        distinct("family_id", bits).alias("n_families_est")
    )


def approx_country_stats(assignees: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated families per non-empty applicant country."""
    return (
        assignees.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .groupBy("country_code")
        .agg(distinct("family_id", bits).alias("n_families_est"))
    )


def approx_meta_stats(families: DataFrame, assignees: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated family and company totals with the exact filing-year range."""
    companies = assignees.select(distinct("name", bits)).scalar()
    return families.agg(
        distinct("family_id", bits).alias("total_families"),
        F.min("filing_year").cast("int").alias("year_min"),
        F.max("filing_year").cast("int").alias("year_max"),
    ).select("total_families", companies.alias("total_companies"), "year_min", "year_max")


def approx_trend_country(matching_bridge: DataFrame, k: int = 15, bits: int = SKETCH_BITS) -> DataFrame:
    """Leading applicant countries by estimated distinct matching families."""
    return (
        matching_bridge.groupBy(F.col("country_code").alias("label"))
        .agg(distinct("family_id", bits).alias("n"))
        .orderBy(F.desc("n"), F.asc("label"))
        .limit(k)
    )
