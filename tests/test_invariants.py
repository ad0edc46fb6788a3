"""Laws the jobs must keep, checked on the odd tables (nulls, repeats, skewed keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.operators import families, search
from patfold.operators import lean as lean_ops
from patfold.operators.search import SearchFilter
from patfold.plans import dataset, lean
from patfold.sources.publications import read_publications
from tests.compare import spark_rows
from tests.conftest import data

SOURCE = data("odd")


@pytest.fixture(scope="module")
def ds(spark):
    return dataset.open_dataset(spark, SOURCE)


def test_field_weights_sum_to_one(ds):
    sums = ds.read("family_field").groupBy("family_id").agg(F.sum("weight").alias("w"))
    assert sums.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0


def test_country_weights_sum_to_one(spark):
    w = lean.applicant_country_weights(spark, SOURCE).groupBy("family_id").agg(F.sum("weight").alias("w"))
    assert w.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0


def test_cube_total_is_contributing_families(spark):
    cube = lean.fractional_cube(spark, SOURCE)
    total = cube.agg(F.sum("families_fractional")).first()[0]
    fams = families.rollup_families_lean(read_publications(spark, SOURCE))
    contributing = fams.where((F.size("applicant_countries") > 0)).join(
        lean_ops.lean_field_weights(fams, dataset.concordance(spark, SOURCE)).select("family_id").distinct(),
        "family_id",
    ).count()
    assert abs(total - contributing) < 1e-6


def test_keys_unique(ds):
    for name, key in [("patent_family", ["family_id"]), ("family_field", ["family_id", "field_number"]),
                      ("family_class", ["family_id", "scheme", "code"]),
                      ("family_country", ["family_id", "country_code"])]:
        df = ds.read(name)
        assert df.count() == df.select(*key).distinct().count(), name


def test_summary_and_live_paths_agree(ds):
    always = SearchFilter(y0=1)  # a set condition that every family meets
    assert spark_rows(search.trend_year(ds, SearchFilter())) == spark_rows(search.trend_year(ds, always))
    assert spark_rows(search.trend_field(ds, SearchFilter())) == spark_rows(search.trend_field(ds, always))
    assert spark_rows(search.trend_country(ds, SearchFilter())) == spark_rows(search.trend_country(ds, always))
    assert spark_rows(search.top_companies(ds, SearchFilter())) == spark_rows(search.top_companies(ds, always))
    assert spark_rows(search.count_matches(ds, SearchFilter())) == spark_rows(search.count_matches(ds, always))


@pytest.mark.parametrize("flt", [SearchFilter(country="US"), SearchFilter(ipc="D1", status="granted", y0=2005),
                                 SearchFilter(q="co", cpc="Y02"), SearchFilter(field=27, y1=2015)])
def test_granted_plus_pending_is_total(ds, flt):
    total = search.count_matches(ds, flt).first().total
    years = search.trend_year(ds, flt).agg(F.sum("granted"), F.sum("pending")).first()
    assert (years[0] or 0) + (years[1] or 0) == total


def test_candidates_equal_filter_when_country_set(ds):
    flt = SearchFilter(country="DE", status="granted", y0=2003, q="a")
    assert spark_rows(search.candidate_families(ds, flt)) == spark_rows(
        search.filter_families(ds, flt).select("family_id"))


def test_pages_do_not_overlap(ds):
    flt = SearchFilter(status="granted")
    p1 = [r.family_id for r in search.list_families(ds, flt, 50, 0).collect()]
    p2 = [r.family_id for r in search.list_families(ds, flt, 50, 50).collect()]
    assert not set(p1) & set(p2)
    ordered = search.filter_families(ds, flt).orderBy(F.desc("filing_year"), "family_id").limit(100)
    assert p1 + p2 == [r.family_id for r in ordered.collect()]


def test_repartitioning_changes_nothing(spark):
    pubs = read_publications(spark, SOURCE)
    a = families.rollup_families(pubs)
    b = families.rollup_families(pubs.repartition(13, "publication_number"))
    assert spark_rows(a) == spark_rows(b)
