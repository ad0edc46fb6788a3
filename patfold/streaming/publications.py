"""Stream jobs over arriving publication rows: roll-up, year counts, forward
citations and insert-only mirroring.

Late rows may belong to families already written, repeats may arrive in
different batches, and citations may arrive before the documents they
point to.  The first aggregation of each job, which absorbs repeats, is a
streaming one whose state Spark keeps; the result is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold import schemas
from patfold.operators import citations, families
from patfold.operators import mirror as mirrors
from patfold.plans import dataset, mirror, storage
from patfold.plans.citations import CITED_SCOPE
from patfold.plans.dataset import WORLDWIDE, Scope
from patfold.session import fresh_dir, materialize
from patfold.sources.publications import family_publications, read_publications
from patfold.sources.tables import table_path
from patfold.streaming.tables import arriving, keep_aggregate, keep_rows, run


def publication_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Publication rows as their files arrive."""
    return arriving(spark, table_path(source_dir, "publications"), schemas.PUBLICATIONS, files_per_batch)


def stream_family_rollup(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the family roll-up while publications stream in; returns the current table.

    ``root`` holds state and results; running again with the same root takes
    in only what has arrived since.
    """
    root = root or fresh_dir(spark, "streams", "family_rollup")
    pubs = publication_stream(spark, source_dir, files_per_batch)
    members = keep_aggregate(families.per_publication(pubs), f"{root}/publication")
    codes = keep_aggregate(families.family_codes(pubs), f"{root}/code")
    ts = storage.new_version(spark, f"{root}/families")
    rollup = ts.write("family", families.rollup_from_parts(families.scalars_from_publications(members), codes))
    ts.publish({"unit": "family"})
    return rollup


def stream_year_counts(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None,
    y0: int = 2000, y1: int = 2026,
) -> DataFrame:
    """Keep family counts per earliest filing year current; returns the counts with a total row.

    The state is one date per family, which a late row can only lower.
    """
    root = root or fresh_dir(spark, "streams", "year_counts")
    filed = keep_aggregate(families.first_filings(publication_stream(spark, source_dir, files_per_batch)), f"{root}/filed")
    return families.count_years(filed, y0, y1)


def stream_forward_citations(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None,
    scope: Scope = CITED_SCOPE,
) -> DataFrame:
    """Keep forward citation counts of granted US/European families current.

    Distinct citations are stored as they arrive, whether or not the cited
    document is known yet; they are resolved against all members seen so far.
    """
    root = root or fresh_dir(spark, "streams", "forward_citations")
    pubs = publication_stream(spark, source_dir, files_per_batch)
    flags = families.origin_flags(scope.origins, scope.require_assignee)
    members = keep_aggregate(families.per_publication(pubs, flags), f"{root}/publication")
    cited = keep_rows(citations.cited_documents(pubs), f"{root}/citation")
    fams = families.scalars_from_publications(members).withColumn(
        "filing_year", families.filing_year(F.col("priority_date"), F.col("filing_date"))
    )
    scoped = dataset.in_scope(fams, scope).where(F.col("granted") == 1)
    return citations.count_citing(cited, members.join(scoped.select("family_id"), "family_id", "left_semi"))


def stream_mirror_sync(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None,
    scope: Scope = WORLDWIDE,
) -> DataFrame:
    """Insert each newly appearing dataset family into the mirror once; returns mirrored ids.

    The mirror lies in the folder ``mirror`` below ``root`` and starts from the
    downstream tables.  A batch names the families that have new rows; those the
    mirror lacks are built from all their publications and inserted with their
    child rows.  Repeating a batch finds them mirrored and inserts nothing.
    """
    root = root or fresh_dir(spark, "streams", "mirror_sync")
    target = f"{root}/mirror"
    if storage.latest_complete(spark, target) is None:
        mirror.seed_mirror(spark, source_dir, target)

    def insert(batch: DataFrame, batch_id: int) -> None:
        current = storage.latest_complete(spark, target)
        named = family_publications(batch).select("family_id").distinct()
        unseen = materialize(mirrors.new_families(named, current.read("patent_family")))
        if unseen.isEmpty():
            return
        members = read_publications(spark, source_dir).join(unseen, "family_id", "left_semi")
        built = dataset.build(
            spark, source_dir, scope, root=fresh_dir(spark, "datasets", "arrived"), audit=False, pubs=members, summarised=False
        )
        mirror.incremental_sync(spark, built, current)

    run(spark, publication_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(insert), f"{root}/checkpoint")
    return storage.latest_complete(spark, target).read("patent_family").select("family_id").distinct()
