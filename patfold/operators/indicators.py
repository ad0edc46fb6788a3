"""Indicators of how technology spreads: between companies, fields and countries.

None of them lists pairs of companies, or all country pairs of an edge: sums over
one side are taken first, and what is left has the size of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patfold.operators import citations


def technology_spillover(assignees: DataFrame, families: DataFrame) -> DataFrame:
    """How much patenting of all other companies lies technologically close to each company's own.

    A company's profile counts its families per primary field; the closeness of
    two companies is the cosine of their profiles.  The sum of closeness times
    family count over all companies is one product with the sum of everyone's
    scaled profile, which has as many numbers as there are fields.
    """
    fields = families.where(F.col("primary_field_number").isNotNull()).select("family_id", F.col("primary_field_number").alias("field"))
    held = assignees.select(F.col("name").alias("company"), "family_id").distinct().join(fields, "family_id")
    company = Window.partitionBy("company")
    profile = held.groupBy("company", "field").agg(F.count("*").alias("n")).select(
        "company", "field", (F.col("n") / F.sqrt(F.sum(F.col("n").cast("double") * F.col("n")).over(company))).alias("share"),
        F.sum("n").over(company).alias("n_families"),
    )
    everyone = profile.groupBy("field").agg(F.sum(F.col("share") * F.col("n_families")).alias("all"))
    others = F.col("all") - F.col("share") * F.col("n_families")
    spillover = F.round(F.greatest(F.sum(F.col("share") * others), F.lit(0.0)), 6)
    return profile.join(F.broadcast(everyone), "field").groupBy("company").agg(
        F.first("n_families").alias("n_families"), spillover.alias("spillover")
    )


def edges_between(pubs: DataFrame, families: DataFrame, *values: str) -> DataFrame:
    """Distinct citation edges whose two families are both among ``families``.

    ``values`` are columns of ``families``, then one row per family, that each edge
    carries for both its ends, as ``citing_...`` and ``cited_...``.
    """
    how = "inner" if values else "left_semi"
    end = lambda side: [F.col(v).alias(f"{side}_{v}") for v in values]
    targets = citations.publication_families(pubs).join(families.select("family_id", *end("cited")), "family_id", how)
    edges = citations.resolve_edges(citations.citation_rows(pubs), targets, *(f"cited_{v}" for v in values))
    return edges.join(families.select(F.col("family_id").alias("citing_family"), *end("citing")), "citing_family", how)


def citation_breadth(edges: DataFrame, families: DataFrame) -> DataFrame:
    """Generality and originality: how evenly a family's citing and cited families spread over primary fields.

    Each measure is one minus the sum of squared field shares, NULL without
    neighbours.  Neighbours are first counted per field, so a very often cited
    family is a few rows.  Fields that ``edges`` carry (see :func:`edges_between`)
    aren't looked up again.
    """
    for side in ("citing", "cited"):
        if (field := f"{side}_primary_field_number") not in edges.columns:
            known = families.select(F.col("family_id").alias(f"{side}_family"), F.col("primary_field_number").alias(field))
            edges = edges.join(known, f"{side}_family", "left")
    seen = lambda family, other: F.struct(
        F.col(f"{family}_family").alias("family_id"), F.col(f"{other}_primary_field_number").alias("field"), F.lit(other == "citing").alias("citing")
    )
    counted = (
        edges.select(F.inline(F.array(seen("cited", "citing"), seen("citing", "cited")))).where("field is not null")
        .groupBy("family_id", "field").agg(F.count_if("citing").alias("citing"), F.count_if(~F.col("citing")).alias("cited"))
    )
    square = lambda n: F.sum(F.col(n).cast("double") * F.col(n))
    spread = lambda n: 1 - square(n) / (F.sum(n).cast("double") * F.nullif(F.sum(n), F.lit(0)))
    return counted.groupBy("family_id").agg(
        F.sum("citing").alias("n_citing"), spread("citing").alias("generality"), F.sum("cited").alias("n_cited"), spread("cited").alias("originality"),
    )


def knowledge_flows(edges: DataFrame, countries: DataFrame) -> DataFrame:
    """Family citations per year from applicant country to applicant country, each split over its country pairs.

    ``countries`` is the bridge of families to countries.  Edges between the same
    two sets of countries are added up before the sets are taken apart, one side
    after the other.
    """
    sets = countries.groupBy("family_id", "filing_year").agg(F.array_sort(F.collect_set("country_code")).alias("countries"))
    citing = sets.select(F.col("family_id").alias("citing_family"), "filing_year", F.col("countries").alias("citing"))
    cited = sets.select(F.col("family_id").alias("cited_family"), F.col("countries").alias("cited"))
    flows = edges.join(citing, "citing_family").join(cited, "cited_family").groupBy("filing_year", "citing", "cited").agg(F.count("*").alias("edges"))
    flows = flows.withColumn("citations", F.col("edges").cast("double"))
    for side in ("citing", "cited"):
        each = flows.withColumn("citations", F.col("citations") / F.size(side)).withColumn(f"{side}_country", F.explode(side)).drop(side)
        keys = [c for c in each.columns if c not in ("citations", "edges")]
        flows = each.groupBy(*keys).agg(F.sum("citations").alias("citations"), F.sum("edges").alias("edges"))
    return flows.select("filing_year", "citing_country", "cited_country", "citations", "edges")


def citation_impact(families: DataFrame, forward: DataFrame) -> DataFrame:
    """Forward citations of granted families against those of the same year and primary field.

    Ranks and means come from counts per distinct number of citations, so a
    cohort of any size is never sorted as a whole.
    """
    cohort = ["filing_year", "primary_field_number"]
    rated = citations.attach_forward_citations(
        families.where((F.col("granted") == 1) & F.col("primary_field_number").isNotNull()).select("family_id", *cohort), forward
    )
    n = F.col("n_forward_citations")
    counts = rated.groupBy(*cohort, "n_forward_citations").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*cohort)
    size, total = F.sum("n").over(whole), F.sum(F.col("n") * n).over(whole)
    rank = F.sum("n").over(whole.orderBy(n.desc())) - F.col("n") + 1
    relative = n * size / F.nullif(total.cast("double"), F.lit(0.0))
    return rated.join(counts.select(*cohort, n, size.alias("cohort_families"), relative.alias("relative_citations"), rank.alias("cohort_rank")),
                      [*cohort, "n_forward_citations"]).select("family_id", *cohort, n, "cohort_families", "relative_citations", "cohort_rank")


def grant_timing(families: DataFrame, pubs: DataFrame) -> DataFrame:
    """Share of families granted within so many months of filing, per primary field.

    Families still pending when the data ends count as long as they have been
    watched (the product-limit estimate).
    """
    months = lambda date: F.floor(date / 10000) * 12 + F.floor(date / 100) % 100
    last = pubs.agg(F.max(F.greatest("publication_date", "grant_date"))).scalar()
    watched = families.where(F.col("primary_field_number").isNotNull() & F.col("filing_date").isNotNull()).select(
        "primary_field_number", (F.col("granted") == 1).alias("done"), (months(F.coalesce("grant_date", last)) - months(F.col("filing_date"))).cast("int").alias("months")
    )
    ended = watched.where("months >= 0").groupBy("primary_field_number", "months").agg(F.count("*").alias("n"), F.count_if("done").alias("granted"))
    field = Window.partitionBy("primary_field_number")
    at_risk = ended.withColumn("at_risk", F.sum("n").over(field.orderBy(F.desc("months")))).where("granted > 0")
    left = F.product(1 - F.col("granted") / F.col("at_risk")).over(field.orderBy("months"))
    return at_risk.select("primary_field_number", "months", "at_risk", "granted", (1 - left).alias("share_granted"))
