"""Estimates stay within their stated error; samples and views keep their promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.plans import approx, build, families, search
from tests.conftest import data

SOURCE = data("sf0.01")


def test_company_estimates(spark):
    exact = {(r.name, r.country_code): r.n_families for r in search.company_stats(spark, SOURCE).collect()}
    est = {(r.name, r.country_code): r.n_families_est for r in approx.approx_company_stats(spark, SOURCE).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] >= 1
        if n <= 100:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_country_estimates(spark):
    exact = {r.country_code: r.n_families for r in search.country_stats(spark, SOURCE).collect()}
    est = {r.country_code: r.n_families_est for r in approx.approx_country_stats(spark, SOURCE).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= 0.06 * n for k, n in exact.items())


def test_meta_estimates(spark):
    exact = search.meta_stats(spark, SOURCE).first()
    est = approx.approx_meta_stats(spark, SOURCE).first()
    assert (est.year_min, est.year_max) == (exact.year_min, exact.year_max)
    assert abs(est.total_families - exact.total_families) <= 0.06 * exact.total_families
    assert abs(est.total_companies - exact.total_companies) <= 0.06 * exact.total_companies


def test_inspect_sample_rows_qualify(spark):
    sample = families.inspect_publications(spark, SOURCE, n=20).collect()
    assert len(sample) == 20 and len({r.publication_number for r in sample}) == 20
    pubs = spark.read.parquet(f"{SOURCE}/publications.parquet")
    source = {r.publication_number: r for r in pubs.where(F.col("publication_number").isin(
        [r.publication_number for r in sample])).collect()}
    for r in sample:
        src = source[r.publication_number]
        assert src.family_id not in (None, "-1") and len(src.ipc or []) > 0
        assert r.ipc_codes == [c.code for c in src.ipc if c.code is not None]
        assert r.filing_date == src.filing_date and r.family_id == src.family_id


def test_views_answer_sql(spark):
    counts = {r.view_name: r.n_rows for r in build.register_views(spark, SOURCE).collect()}
    assert counts["patent_family"] == spark.sql("SELECT count(*) FROM patent_family").first()[0]
    joined = spark.sql(
        "SELECT count(*) FROM patent_family p JOIN family_country c USING (family_id) WHERE c.country_code = 'DE'"
    ).first()[0]
    assert joined == search.filter_country(spark, SOURCE, "DE").count()


@pytest.mark.parametrize("ids", [["nope"], []])
def test_detail_of_unknown_ids_is_empty(spark, ids):
    assert search.family_detail(spark, SOURCE, ids).count() == 0
