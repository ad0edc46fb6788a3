"""Jobs over the logged search and export requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import export, requests
from patfold.plans import dataset
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.sources.tables import read_search_requests


#: Stored tables that requests are matched against, in the order the operators take them.
SEARCHED = ("patent_family", "family_class", "family_country", "family_assignee")


def validate_export_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated and cleaned export requests (those naming a column list)."""
    raw = read_search_requests(spark, source_dir).where(F.col("columns").isNotNull())
    return export.validate_requests(raw)


def answer_search_requests(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Matching, granted and pending family counts for every logged request at once."""
    ds = dataset.open_dataset(spark, source_dir, scope)
    filters = requests.clean_filters(export.validate_requests(read_search_requests(spark, source_dir))).cache()
    return requests.answer_requests(filters, *map(ds.read, SEARCHED))
