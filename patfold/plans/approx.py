"""Approximate summary jobs over the stored family dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patfold.operators import approx, search
from patfold.operators.search import SearchFilter
from patfold.plans import dataset
from patfold.plans.dataset import WORLDWIDE


def approx_company_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_company_stats(dataset.open_dataset(spark, source_dir, WORLDWIDE).read("family_assignee"))


def approx_country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_country_stats(dataset.open_dataset(spark, source_dir, WORLDWIDE).read("family_assignee"))


def approx_meta_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    ds = dataset.open_dataset(spark, source_dir, WORLDWIDE)
    return approx.approx_meta_stats(ds.read("patent_family"), ds.read("family_assignee"))


def approx_trend_country(spark: SparkSession, source_dir: str, flt: SearchFilter = SearchFilter()) -> DataFrame:
    """Leading applicant countries of the matching families, by estimated family counts."""
    ds = dataset.open_dataset(spark, source_dir, WORLDWIDE)
    bridge = ds.read("family_country")
    if not flt.is_empty():
        bridge = bridge.join(search.filter_families(ds, flt).select("family_id"), "family_id", "left_semi")
    return approx.approx_trend_country(bridge)
