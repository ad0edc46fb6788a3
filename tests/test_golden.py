"""Hand-worked cases: seven made-up publications and twenty rules."""

from __future__ import annotations

import pytest

from patfold.operators import search
from patfold.operators.families import US_EU
from patfold.operators.search import SearchFilter
from patfold.plans import dataset, lean, mirror
from patfold.plans.dataset import Scope
from tests.fixtures import write_source

ALL_NAMED_OR_NOT = Scope(require_assignee=False)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def ds(spark, source):
    return dataset.build(spark, source, ALL_NAMED_OR_NOT, expected_fields=19, audit=False)


def _by_id(df, key="family_id"):
    return {r[key]: r for r in df.collect()}


def test_families(ds):
    fam = _by_id(ds.read("patent_family"))
    assert sorted(fam) == ["F1", "F2", "F3", "F5"]
    expect = {
        "F1": (2009, 1, 2, 3, 2, 3),
        "F2": (2015, 0, 1, 2, 1, 2),
        "F3": (2006, 1, 1, 3, None, 0),
        "F5": (2012, 1, 1, 0, 8, 1),
    }
    for fid, (year, granted, n_pub, n_bwd, primary, n_fields) in expect.items():
        r = fam[fid]
        assert (r.filing_year, r.granted, r.n_publications, r.n_bwd_citations, r.primary_field_number,
                r.n_fields) == (year, granted, n_pub, n_bwd, primary, n_fields), fid
    assert fam["F1"].ipc_codes == "H04N 5/00; G06F17/30; G06Q10/00"
    assert fam["F1"].ipc_main == "H04N 5/00"
    assert fam["F1"].rep_publication == "PUB1" and fam["F1"].rep_application == "APP1"
    assert fam["F1"].member_publications == "PUB1; PUB2"
    assert fam["F3"].ipc_codes == "" and fam["F3"].ipc_main is None


def test_scopes(spark, source):
    named = dataset.build(spark, source, Scope(), expected_fields=19, audit=False)
    assert sorted(_by_id(named.read("patent_family"))) == ["F1", "F2", "F5"]
    us_eu = dataset.build(spark, source, Scope(origins=US_EU), expected_fields=19, audit=False)
    assert sorted(_by_id(us_eu.read("patent_family"))) == ["F1", "F2", "F3"]


def test_lean_years_and_cube(spark, source):
    ts = lean.build(spark, source, 2000, 2026, root=f"{source}/_lean", expected_fields=19)
    years = {r.family_id: r.earliest_filing_year for r in ts.read("family").collect()}
    assert years == {"F1": 2010, "F2": 2015, "F3": 2005, "F5": 2012}
    cube = {(r[0], r[1], r[2]): (round(r[3], 6), r[4]) for r in ts.read("agg_year_field_applicant").collect()}
    want = {(2010, f, c): (round(1 / 6, 6), 1) for f in (2, 6, 7) for c in ("US", "DE")}
    want.update({(2015, f, "DE"): (0.5, 1) for f in (1, 16)})
    want[(2012, 8, "JP")] = (1.0, 1)
    assert cube == want


def test_companies(ds):
    stats = {(r.name, r.country_code): r.n_families for r in ds.read("company_stats").collect()}
    assert stats == {("ACME", "US"): 1, ("BETA", "DE"): 2, ("BETA", ""): 1, ("GAMMA", "JP"): 1}
    assert ds.read("meta_stats").first().total_companies == 3


@pytest.mark.parametrize(
    "flt,expected",
    [
        (SearchFilter(country="US"), ["F1"]),
        (SearchFilter(country="US", q="beta"), ["F1"]),
        (SearchFilter(q="b_ta"), ["F1", "F2"]),
        (SearchFilter(ipc="g06"), ["F1"]),
        (SearchFilter(cpc="G06"), ["F2"]),
        (SearchFilter(ipc="G06F17"), []),
        (SearchFilter(field=6), []),
        (SearchFilter(status="other"), ["F1", "F2", "F3", "F5"]),
        (SearchFilter(q="b\\ta"), []),
    ],
)
def test_filters(ds, flt, expected):
    got = sorted(r.family_id for r in search.filter_families(ds, flt).collect())
    assert got == expected


def test_mirror_incremental_repairs_leftovers(spark, tmp_path):
    from datetime import datetime

    folder = str(tmp_path / "src")
    write_source(
        spark, folder,
        mirror_families=[("F1", "STALE", 1999, 0, 9, datetime(2026, 1, 1))],
        mirror_assignees=[("F1", "OLD NAME", "US"), ("F2", "LEFTOVER", "XX")],
    )
    src = dataset.build(spark, folder, Scope(), audit=False, expected_fields=19)
    seeded = mirror.seed_mirror(spark, folder, root=str(tmp_path / "mirror"))
    first = mirror.incremental_sync(spark, src, seeded)
    fam = _by_id(first.read("patent_family"))
    assert sorted(fam) == ["F1", "F2", "F5"]
    assert fam["F1"].rep_publication == "STALE"
    assignees = sorted((r.family_id, r.name) for r in first.read("family_assignee").collect())
    assert ("F2", "LEFTOVER") not in assignees and ("F2", "BETA") in assignees and ("F1", "OLD NAME") in assignees
    log = sorted(first.read("sync_log").collect(), key=lambda r: r.sync_id)
    assert log[-1].sync_id == 2 and log[-1].mode == "incremental" and log[-1].families == 3
    second = mirror.incremental_sync(spark, src, first)
    for name in ("patent_family", "family_assignee", "family_class", "family_field"):
        assert sorted(map(tuple, second.read(name).drop("synced_at").collect())) == sorted(
            map(tuple, first.read(name).drop("synced_at").collect())
        )
    log2 = sorted(second.read("sync_log").collect(), key=lambda r: r.sync_id)
    assert log2[-1].sync_id == 3 and log2[-1].rows_pushed == 0


def test_concordance_guard(spark, source):
    from patfold.sources.rules import ConcordanceError

    with pytest.raises(ConcordanceError):
        dataset.concordance(spark, source)  # 19 fields named, 35 expected
