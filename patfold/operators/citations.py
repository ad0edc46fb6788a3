"""Family-level citation graph and forward citation counts.

At full scale the citation list explodes into billions of edges and a few
documents are cited extremely often.  The plan therefore:

* sends each citation over the network once, to the join with the cited
  publication; repeated pairs of families collapse right after it, with
  map-side partial aggregation;
* cuts the cited side to in-scope families first (a semi-join), so the
  large edge join only meets publications that can count;
* joins edges to the publication map by sort-merge on the publication
  number (the map grows with the data and is never broadcast); adaptive
  execution splits the partitions of heavily cited documents;
* counts distinct citing families per cited family in two steps (distinct
  pairs, then a partial-aggregated count), so a hot cited family is never
  collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.sources.publications import family_publications


def publication_families(pubs: DataFrame) -> DataFrame:
    """Distinct (publication_number, family_id) of publications that belong to a family."""
    return family_publications(pubs).select("publication_number", "family_id").distinct()


def citation_rows(pubs: DataFrame) -> DataFrame:
    """(citing_family, cited_publication) for the non-blank citations of each publication; pairs may repeat."""
    return (
        family_publications(pubs)
        .select(F.col("family_id").alias("citing_family"), F.explode(F.array_distinct("citation.publication_number")).alias("cited_publication"))
        .where(F.col("cited_publication").isNotNull() & (F.col("cited_publication") != ""))
    )


def cited_documents(pubs: DataFrame) -> DataFrame:
    """Distinct (citing_family, cited_publication) over non-blank citation entries."""
    return citation_rows(pubs).distinct()


def resolve_edges(cited: DataFrame, targets: DataFrame, *values: str) -> DataFrame:
    """Distinct edges from cited documents, repeated or not, to their families, without citations within a family.

    ``values`` names columns of ``targets`` to keep, each with one value per family.
    """
    t = targets.select(F.col("publication_number").alias("cited_publication"), F.col("family_id").alias("cited_family"), *values)
    return (
        cited.join(t, "cited_publication")
        .where(F.col("citing_family") != F.col("cited_family"))
        .select("citing_family", "cited_family", *values)
        .distinct()
    )


def citation_edges(pubs: DataFrame) -> DataFrame:
    """Distinct family-to-family citation edges of the whole source, in any scope."""
    return resolve_edges(citation_rows(pubs), publication_families(pubs))


def count_citing(cited: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct citing families per family among ``targets``, the members of families that count."""
    return resolve_edges(cited, targets).groupBy(F.col("cited_family").alias("family_id")).agg(
        F.count("*").alias("n_forward_citations")
    )


def forward_citations(pubs: DataFrame, cited_scope: DataFrame) -> DataFrame:
    """Distinct citing families per cited family, for cited families in ``cited_scope``.

    Citing families count whatever their own scope, date or status; no
    dates are compared.  Families outside the scope, or never cited by
    another family, get no row.
    """
    targets = publication_families(pubs).join(cited_scope.select("family_id"), "family_id", "left_semi")
    return count_citing(citation_rows(pubs), targets)


def attach_forward_citations(rows: DataFrame, fwd: DataFrame) -> DataFrame:
    """Add ``n_forward_citations``; 0 when the family has no count."""
    return rows.join(fwd, "family_id", "left").withColumn(
        "n_forward_citations", F.coalesce(F.col("n_forward_citations"), F.lit(0)).cast("long")
    )


def top_cited_families(families: DataFrame, fwd: DataFrame, k: int = 25) -> DataFrame:
    """The k families with the most distinct citing families, ties by family_id.

    ``families`` supplies family_id, rep_publication, filing_year and
    primary_field_name; the top-k sort runs before anything is attached.
    """
    ranked = fwd.orderBy(F.desc("n_forward_citations"), F.asc("family_id")).limit(k)
    return ranked.join(
        families.select("family_id", "rep_publication", "filing_year", "primary_field_name"), "family_id"
    ).select(
        "family_id", "rep_publication", "filing_year", "primary_field_name", "n_forward_citations"
    ).orderBy(F.desc("n_forward_citations"), F.asc("family_id"))
