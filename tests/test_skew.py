"""A made-up source where one family holds a third of all rows and one
publication is copied many times: results stay exact and the family-level
aggregation is partial before its shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.operators import children, citations, classify, families, indicators
from patfold.plans import dataset
from patfold.session import materialize
from patfold.sources.publications import read_publications
from tests.compare import diff, duck, spark_rows, sql_rows
from tests.fixtures import write_source
from patfold.plans.families_sql import ROLLUP_FAMILIES_SQL


def _rows():
    rows = []
    for i in range(900):
        fam = "HOT" if i % 3 == 0 else f"F{i % 150}"
        codes = [(f"H04N{i % 7}/00", True, False), (None, False, False), ("G06F17/30", False, False)]
        rows.append((f"P{i:05d}", f"A{i:05d}", "EP", "A1", fam, 20100101 + i % 28, 0, 0, 20150101 if i % 5 == 0 else 0,
                     codes, [], [("ACME", "US")], [], [(f"P{(i * 7) % 900:05d}", "X")]))
    copy = rows[1]
    rows += [copy] * 300  # one publication repeated many times
    return rows


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("skew")), publications=_rows())


def test_rollup_exact_under_skew(spark, source):
    got = spark_rows(families.rollup_families(read_publications(spark, source)))
    want = sql_rows(duck(source), ROLLUP_FAMILIES_SQL)
    assert got == want, diff(got, want)


def test_family_aggregate_is_partial_before_shuffle(spark, source):
    df = families.family_scalars(read_publications(spark, source))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(1)" in plan and "partial_collect_list" in plan
    assert plan.count("Exchange hashpartitioning") >= 2  # per-publication step, then per-family step


def test_members_move_once_unless_their_family_is_large(spark, source):
    pubs = read_publications(spark, source)
    large = families.large_families(pubs, 200)
    assert {r.family_id for r in large.collect()} == {"HOT", "F1"}
    got = families.by_size(pubs, large, families.family_codes)
    assert sorted(got.collect()) == sorted(families.family_codes(pubs).collect())
    plan = families.rollup_families(pubs, gathered=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # codes, and dates with numbers


def test_tasks_that_gather_families_grow_with_the_source(spark, source):
    pubs = read_publications(spark, source)
    assert families.gathering_tasks(pubs, rows=10) == 120
    codes = families.by_size(pubs, families.large_families(pubs, 200), families.family_codes, 120)
    assert "hashpartitioning(family_id" in (plan := codes._jdf.queryExecution().executedPlan().toString()) and ", 120), REPARTITION_BY_NUM" in plan
    assert sorted(codes.collect()) == sorted(families.family_codes(pubs).collect())


def test_codes_classes_and_fields_are_cut_from_the_rollup(spark, source):
    """Codes move once; the tables made of them need no shuffle, so their tasks hold no grouped or sorted codes."""
    pubs, conc = read_publications(spark, source), dataset.concordance(spark, source, 19)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(family_id")
    rolled = dataset.rolled_families(pubs, conc, dataset.WORLDWIDE, True)
    assert shuffles(rolled) == 2  # codes, and dates with numbers
    stored, codes = materialize(rolled), families.family_codes(pubs)
    ipc = classify.with_field(codes.where("scheme = 'ipc'"), conc)
    for cut, derived in (
        (stored.select("family_id", F.inline("codes")), codes),
        (children.listed_classes(stored), children.family_classes(codes)),
        (classify.weighted_fields(stored), classify.family_fields(ipc)),
    ):
        assert shuffles(cut) == 0 and cut.count() > 150
        assert sorted(cut.collect()) == sorted(derived.select(cut.columns).collect())


def test_citations_move_once_before_they_are_resolved(spark, source):
    pubs = read_publications(spark, source)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    apart = citations.resolve_edges(citations.cited_documents(pubs), citations.publication_families(pubs))
    assert shuffles(citations.citation_edges(pubs)) == shuffles(apart) - 1
    assert sorted(citations.citation_edges(pubs).collect()) == sorted(apart.collect())


def test_fields_travel_with_citations(spark, source):
    """Breadth needs no further join with families if the edges carry both fields."""
    pubs = read_publications(spark, source)
    fams = pubs.select("family_id").distinct().where("family_id <> 'F4'")
    fams = fams.withColumn("primary_field_number", F.when(F.col("family_id") != "F5", F.crc32("family_id") % 5).cast("int"))
    carried = indicators.citation_breadth(indicators.edges_between(pubs, fams, "primary_field_number"), fams)
    looked_up = indicators.citation_breadth(indicators.edges_between(pubs, fams), fams)
    joins = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Join")
    assert joins(carried) == joins(indicators.edges_between(pubs, fams))
    assert carried.count() > 50 and sorted(carried.collect(), key=str) == sorted(looked_up.collect(), key=str)
