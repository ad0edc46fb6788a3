"""A copy of the family tables laid out for search.

Each table is partitioned by what searches ask it for, so a search by filing
year, applicant country, class code or family opens only the files that can hold
matches.  Rows inside a file are sorted, so Parquet statistics skip most of what is
left.  A store has the same ``read`` as the dataset and serves the same search
operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.plans import dataset, storage
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.session import work_dir

#: Partition columns of each table, and the order of rows inside a file.
_BY_FAMILY = (["filing_year", "family_part"], ["family_id"])
LAYOUT = {
    "patent_family": _BY_FAMILY,
    "family_assignee": _BY_FAMILY,
    "family_field": _BY_FAMILY,
    "family_inventor_country": _BY_FAMILY,
    "family_class": (["scheme", "code_group"], ["code", "filing_year", "family_id"]),
    "family_country": (["country_code"], ["filing_year", "family_id"]),
}

#: Families of one year and part; more parts make lookups of single families cheaper, but files smaller.
PART_FAMILIES = 250_000
LEAST_PARTS, MOST_PARTS = 4, 1024


@dataclass(frozen=True)
class SearchStore:
    """One complete version of the store."""

    tables: storage.TableSet

    def read(self, name: str) -> DataFrame:
        # With a schema, country and class codes stay text even where they look like numbers.
        ddl = self.tables.manifest()["schemas"][name]
        return self.tables.spark.read.schema(ddl).parquet(self.tables.table_path(name))

    def of_families(self, name: str, family_ids: list[str]) -> DataFrame:
        """Rows of a few families; for tables partitioned by family, from their parts only."""
        rows = self.read(name).where(F.col("family_id").isin(family_ids))
        if "family_part" in rows.columns:
            rows = rows.where(F.col("family_part").isin([_part(F.lit(i), self.tables.manifest()["parts"]) for i in family_ids]))
        return rows

    def inventory(self) -> DataFrame:
        """Stored rows and distinct families of each table and filing year."""
        counted = None
        for name in LAYOUT:
            rows = self.read(name).groupBy("filing_year", "family_id").agg(F.count("*").alias("n")).groupBy("filing_year").agg(
                F.sum("n").alias("n_rows"), F.count("*").alias("n_families")
            ).select(F.lit(name).alias("table_name"), "filing_year", "n_rows", "n_families")
            counted = rows if counted is None else counted.union(rows)
        return counted


def _part(family_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(family_id), F.lit(parts)).cast("int")


def store_root(spark: SparkSession, source_dir: str, scope: Scope) -> str:
    return work_dir(spark, "stores", dataset.dataset_root(spark, source_dir, scope).rstrip("/").rpartition("/datasets/")[2])


def write_store(spark: SparkSession, source: storage.TableSet, root: str) -> SearchStore:
    """Store the six tables of a dataset as a new version; readers keep the old one until it is complete.

    Rows are dealt to files by their partition, and a partition too large for
    one task is split.
    """
    years = source.read("patent_family").select("family_id", "filing_year")
    size = years.agg(F.count("*"), F.count_distinct("filing_year")).first()
    wanted = size[0] // (PART_FAMILIES * max(size[1], 1))
    parts = min(max(LEAST_PARTS, 1 << wanted.bit_length()), MOST_PARTS)
    ts = storage.new_version(spark, root)
    tables = {}
    for name, (partitions, order) in LAYOUT.items():
        rows = source.read(name)
        if "filing_year" not in rows.columns:
            rows = rows.join(years, "family_id")
        helpers = {"family_part": _part(F.col("family_id"), parts), "code_group": F.substring("code", 1, 3)}
        rows = rows.withColumns({c: helpers[c] for c in partitions if c in helpers})
        tables[name] = rows.hint("rebalance", *partitions).sortWithinPartitions(*partitions, *order)
    ts.write_all(tables, partition_by={name: partitions for name, (partitions, _) in LAYOUT.items()})
    schemas = {name: ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) for name, rows in tables.items()}
    ts.publish({"source_version": source.version, "parts": parts, "schemas": schemas})
    return SearchStore(ts)


def open_search_store(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> SearchStore:
    """The newest complete store of these inputs, written now if there is none."""
    root = store_root(spark, source_dir, scope)
    ts = storage.latest_complete(spark, root)
    return SearchStore(ts) if ts else write_store(spark, dataset.open_dataset(spark, source_dir, scope), root)


def build_search_store(spark: SparkSession, source_dir: str, scope: Scope = WORLDWIDE) -> DataFrame:
    """Store the family tables for search and return the inventory; a later call refreshes the store."""
    source = dataset.open_dataset(spark, source_dir, scope)
    return write_store(spark, source, store_root(spark, source_dir, scope)).inventory()
