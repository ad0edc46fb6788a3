"""The swappable code-to-field rule table and the technology field dimension.

Rules map IPC codes to technology fields, most specific first: a main group
of a subclass, then a whole subclass, then a three-character prefix.  The
table is read in rule order; when several rules share a key the last one
counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold import schemas
from patfold.sources.tables import read_table

EXPECTED_FIELDS = 35
# A rule table larger than this is joined by shuffle instead of broadcast.
BROADCAST_RULES_MAX = 200_000


class ConcordanceError(ValueError):
    """The rule table does not name the expected number of fields."""


@dataclass(frozen=True)
class Concordance:
    """Deduplicated rules plus the field dimension derived from them."""

    rules: DataFrame  # match_type, match_value, maingroup, field_number
    fields: DataFrame  # field_number, field_name, sector_number, sector_name
    n_rules: int
    n_fields: int

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a rule-sized table when the rule count is within bounds."""
        return F.broadcast(df) if self.n_rules <= BROADCAST_RULES_MAX else df

    def maingroup_rules(self) -> DataFrame:
        return self.small(
            self.rules.where(F.col("match_type") == "maingroup").select(
                F.col("match_value").alias("_sub"),
                F.col("maingroup").alias("_mg"),
                F.col("field_number").alias("_f_mg"),
            )
        )

    def subclass_rules(self) -> DataFrame:
        return self.small(
            self.rules.where(F.col("match_type") == "subclass").select(
                F.col("match_value").alias("_sub"), F.col("field_number").alias("_f_sub")
            )
        )

    def prefix_rules(self) -> DataFrame:
        return self.small(
            self.rules.where(F.col("match_type") == "prefix3").select(
                F.col("match_value").alias("_p3"), F.col("field_number").alias("_f_p3")
            )
        )

    def field_names(self) -> DataFrame:
        return self.small(self.fields)


def read_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tech_rules", schemas.TECH_RULES)


def latest_rules(rules: DataFrame) -> DataFrame:
    """Keep the highest rule_no per key (match_type, match_value, and maingroup for main-group rules)."""
    key_group = F.when(F.col("match_type") == "maingroup", F.col("maingroup"))
    return (
        rules.withColumn("_mg_key", key_group)
        .groupBy("match_type", "match_value", "_mg_key")
        .agg(F.max_by(F.struct("field_number", "maingroup"), F.col("rule_no")).alias("_r"))
        .select(
            "match_type",
            "match_value",
            F.col("_r.maingroup").alias("maingroup"),
            F.col("_r.field_number").alias("field_number"),
        )
    )


def field_dimension(rules: DataFrame) -> DataFrame:
    """One row per field number named by any rule, described by its highest-numbered rule."""
    return rules.groupBy("field_number").agg(
        F.max_by(F.struct("field_name", "sector_number", "sector_name"), F.col("rule_no")).alias("_f")
    ).select("field_number", "_f.field_name", "_f.sector_number", "_f.sector_name")


def load_concordance(rules: DataFrame, expected_fields: int = EXPECTED_FIELDS) -> Concordance:
    """Deduplicate the rules and derive the field dimension.

    Raises :class:`ConcordanceError` unless the rules name exactly
    ``expected_fields`` distinct field numbers.  The rule table is small and
    of fixed size; it is materialised once so that every later job joins a
    cached, broadcastable copy.
    """
    rules = rules.select(
        "rule_no", "field_number", "field_name", "sector_number", "sector_name",
        "match_type", "match_value", "maingroup",
    ).cache()
    counts = rules.agg(F.count("*").alias("n"), F.count_distinct("field_number").alias("f")).first()
    n_rules, n_fields = int(counts["n"]), int(counts["f"])
    if n_fields != expected_fields:
        rules.unpersist()
        raise ConcordanceError(f"rule table names {n_fields} fields, expected {expected_fields}")
    latest = latest_rules(rules).cache()
    fields = field_dimension(rules).cache()
    return Concordance(rules=latest, fields=fields, n_rules=n_rules, n_fields=n_fields)
