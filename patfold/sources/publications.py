"""The nested publication source: one row per published patent document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold import schemas
from patfold.sources.tables import read_table

ARRAY_COLUMNS = ("ipc", "cpc", "assignee_harmonized", "inventor_harmonized", "citation")


def read_publications(spark: SparkSession, source_dir: str) -> DataFrame:
    """All publication rows, read with the explicit nested schema."""
    return read_table(spark, source_dir, "publications", schemas.PUBLICATIONS)


def has_family() -> Column:
    """A publication belongs to a family unless its family_id is NULL or '-1'."""
    return F.col("family_id").isNotNull() & (F.col("family_id") != "-1")


def family_publications(pubs: DataFrame) -> DataFrame:
    """Rows that belong to a family; the predicate reaches the Parquet scan."""
    return pubs.where(has_family())


def empty_arrays(df: DataFrame) -> DataFrame:
    """Replace NULL code, applicant, inventor and citation lists by empty lists."""
    out = df
    for name in ARRAY_COLUMNS:
        if name in df.columns:
            dtype = df.schema[name].dataType
            out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(dtype)))
    return out


def scan_publications(pubs: DataFrame) -> DataFrame:
    """Distinct publications that belong to a family, NULL lists made empty.

    Rows equal in publication_number are copies of one document, so one of
    each is kept; the shuffle is keyed on the publication number and spreads
    evenly however large a family is.
    """
    return empty_arrays(family_publications(pubs).dropDuplicates(["publication_number"]))


def inspect_publications(pubs: DataFrame, n: int = 20) -> DataFrame:
    """A small sample of family publications that carry IPC codes.

    Projects publication_number, family_id, filing_date, the IPC code texts
    in list order (NULL codes dropped), applicants and inventors.  Only a
    bounded number of candidate rows is read; copies among them collapse.
    """
    candidates = family_publications(pubs).where(F.size(F.coalesce("ipc", F.array())) > 0)
    sample = candidates.select(
        "publication_number",
        "family_id",
        "filing_date",
        F.filter(F.transform("ipc", lambda c: c["code"]), lambda c: c.isNotNull()).alias("ipc_codes"),
        F.col("assignee_harmonized").alias("assignees"),
        F.col("inventor_harmonized").alias("inventors"),
    )
    # Read a bounded head; copies in it collapse.  Only if copies left it
    # short while more rows qualify is the whole candidate set deduplicated.
    k = 4 * n + 16
    head = sample.limit(k).dropDuplicates(["publication_number"])
    if head.count() >= n or sample.limit(k + 1).count() <= k:
        return head.limit(n)
    return sample.dropDuplicates(["publication_number"]).limit(n)
