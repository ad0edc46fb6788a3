"""The search store opens only files that can hold matches, and gives the same answers as the dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.operators import search
from patfold.operators.search import SearchFilter
from patfold.plans import dataset, store
from tests.compare import spark_rows
from tests.conftest import data

SOURCE = data("sf0.01")


@pytest.fixture(scope="module", params=["first", "refreshed"])
def opened(spark, request):
    if request.param == "refreshed":
        store.build_search_store(spark, SOURCE)
    return store.open_search_store(spark, SOURCE)


def _files_read(rows) -> int:
    """Run a plain scan and return how many files it opened."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(int(leaves.apply(k).metrics().get("numFiles").get().value()) for k in range(leaves.size()))


def test_searches_open_few_files(opened):
    fams, bridge, classes = (opened.read(n) for n in ("patent_family", "family_country", "family_class"))
    one = fams.first().family_id
    searches = {
        "year": ("patent_family", search.filter_attributes(fams, SearchFilter(y0=2010, y1=2011))),
        "country": ("family_country", search.country_matches(bridge, "DE")),
        "class": ("family_class", search.class_matches(classes, "ipc", "G06")),
        "class letter": ("family_class", search.class_matches(classes, "cpc", "H")),
        "family": ("patent_family", opened.of_families("patent_family", [one])),
        "applicants of a family": ("family_assignee", opened.of_families("family_assignee", [one])),
    }
    for name, (table, found) in searches.items():
        assert found.count() > 0, name
        assert 0 < _files_read(found) <= _files_read(opened.read(table)) / 2, name


def test_same_answers_as_the_dataset(spark, opened):
    ds = dataset.open_dataset(spark, SOURCE)
    for flt in (SearchFilter(ipc="G06", country="US"), SearchFilter(cpc="h", y0=2005, y1=2015, status="granted"), SearchFilter(q="a", field=6)):
        ids = [search.filter_families(tables, flt).select("family_id") for tables in (ds, opened)]
        assert spark_rows(ids[0]) == spark_rows(ids[1])
    for name in store.LAYOUT:
        columns = ds.read(name).columns
        assert ds.read(name).dtypes == opened.read(name).select(columns).dtypes
        assert opened.read(name).select(columns).exceptAll(ds.read(name)).isEmpty()


def test_codes_like_numbers_stay_text(spark, tmp_path):
    source = dataset.open_dataset(spark, SOURCE)

    class Changed:
        version = "changed"

        def read(self, name):
            rows = source.read(name)
            return rows.withColumn("country_code", F.lit("007")) if name == "family_country" else rows

    made = store.write_store(spark, Changed(), str(tmp_path / "store"))
    assert {r[0] for r in made.read("family_country").select("country_code").distinct().collect()} == {"007"}
