"""Physical plan checks: broadcast rule joins, pushed-down filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import pytest

from patfold.operators import classify, families, search
from patfold.operators.search import SearchFilter
from patfold.plans import dataset
from patfold.sources.publications import read_publications
from tests.conftest import data

SOURCE = data("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pubs(spark):
    return read_publications(spark, SOURCE)


def test_rule_joins_are_broadcast(spark, pubs):
    p = plan(classify.classify_codes(pubs, dataset.concordance(spark, SOURCE)))
    assert p.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in p


def test_validity_filter_reaches_scan(pubs):
    p = plan(families.rollup_families(pubs))
    assert "PushedFilters: [IsNotNull(family_id), Not(EqualTo(family_id,-1))]" in p


def test_count_by_year_reads_few_columns(pubs):
    p = plan(families.count_families_by_year(pubs))
    assert "ReadSchema: struct<family_id:string,filing_date:int>" in p


def test_prefix_filter_is_pushed_down(spark):
    ds = dataset.open_dataset(spark, SOURCE)
    p = plan(search.filter_families(ds, SearchFilter(ipc="g06")))
    assert "StringStartsWith(code,G06)" in p


def test_no_python_in_family_jobs(spark, pubs):
    for df in (families.rollup_families(pubs), families.rollup_families_lean(pubs)):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES)
