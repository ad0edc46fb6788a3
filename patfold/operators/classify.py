"""Classification of IPC codes into technology fields.

Rules are joined by broadcast (the rule table is of fixed, checked size):
a main-group rule of the code's subclass wins, then a subclass rule, then a
rule on the subclass's first three characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.functions.codes import ipc_maingroup, ipc_subclass
from patfold.sources.rules import Concordance


def distinct_ipc_texts(pubs: DataFrame) -> DataFrame:
    """Distinct non-NULL code texts in the IPC lists of all publication rows."""
    return (
        pubs.select(F.explode("ipc").alias("c"))
        .select(F.col("c.code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def normalize_codes(codes: DataFrame, col: str = "code") -> DataFrame:
    """Add ``subclass`` and ``maingroup`` parsed from a code text column."""
    return codes.withColumn("subclass", ipc_subclass(F.col(col))).withColumn(
        "maingroup", F.when(F.col("subclass").isNotNull(), ipc_maingroup(F.col(col)))
    )


def with_field(df: DataFrame, conc: Concordance, col: str = "code", out: str = "field_number") -> DataFrame:
    """Add the technology field of each code text, most specific rule first; NULL if none."""
    parsed = (
        df.withColumn("_sub", ipc_subclass(F.col(col)))
        .withColumn("_mg", F.when(F.col("_sub").isNotNull(), ipc_maingroup(F.col(col))))
        .withColumn("_p3", F.substring("_sub", 1, 3))
    )
    joined = (
        parsed.join(conc.maingroup_rules(), ["_sub", "_mg"], "left")
        .join(conc.subclass_rules(), ["_sub"], "left")
        .join(conc.prefix_rules(), ["_p3"], "left")
    )
    field = F.when(F.col("_sub").isNotNull(), F.coalesce("_f_mg", "_f_sub", "_f_p3"))
    return joined.withColumn(out, field).drop("_sub", "_mg", "_p3", "_f_mg", "_f_sub", "_f_p3")


def classify_codes(pubs: DataFrame, conc: Concordance) -> DataFrame:
    """One row per distinct IPC code text with its technology field (or NULL)."""
    return with_field(distinct_ipc_texts(pubs), conc).select("code", F.col("field_number").cast("int"))


def code_fields(ipc_codes: DataFrame, conc: Concordance) -> DataFrame:
    """Classify per-family IPC code rows (``family_id, code, ...``) in place."""
    return with_field(ipc_codes, conc)


def family_fields(classified: DataFrame) -> DataFrame:
    """Distinct mapped fields per family, each weighted 1 / (number of fields).

    ``classified`` holds ``family_id, field_number`` per family code.
    Families without a mapped code have no rows; weights sum to 1 per family.
    """
    return weighted_fields(classified.where(F.col("field_number").isNotNull()).groupBy("family_id").agg(field_set()))


def field_set() -> Column:
    """The distinct mapped fields as an aggregate over a family's codes."""
    return F.collect_set(F.col("field_number").cast("int")).alias("fields")


def weighted_fields(fams: DataFrame) -> DataFrame:
    """A row for each field of :func:`field_set`, weighted 1 / (number of fields)."""
    return fams.select("family_id", F.explode("fields").alias("field_number"), (F.lit(1.0) / F.size("fields")).alias("weight"))


def primary_measures(first: Column) -> list[Column]:
    """Primary field and field count as aggregates over a family's codes, the lowest ``first`` being its first."""
    return [
        F.coalesce(
            F.min_by("field_number", first),
            F.min("field_number"),
        ).cast("int").alias("primary_field_number"),
        F.size(F.collect_set("field_number")).alias("n_fields"),
    ]


def primary_field(classified: DataFrame) -> DataFrame:
    """Primary field and field count per family.

    ``classified``: one row per distinct IPC code of a family with
    ``family_id, first_pub, first_pos, field_number`` (see
    :func:`patfold.operators.families.family_codes`).  The first code in
    family order is ``ipc_main``; its field is primary when it maps, else
    the lowest mapped field.  ``n_fields`` counts distinct mapped fields.
    Families without IPC codes get no row here; callers default them.
    """
    return classified.groupBy("family_id").agg(*primary_measures(F.struct("first_pub", "first_pos")))
