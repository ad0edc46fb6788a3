"""Vendor-listed patents and companies linked to families, against SQL over the loaded patents."""

from __future__ import annotations

import pytest

from patfold.operators import vendor
from patfold.plans import workbooks
from patfold.plans.indicators_sql import FIRM_PATENT_PANEL_SQL, LINK_VENDOR_PATENTS_SQL
from tests.compare import diff, duck, spark_rows, sql_rows
from tests.conftest import data


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(workbooks.link_vendor_patents, LINK_VENDOR_PATENTS_SQL), (workbooks.firm_patent_panel, FIRM_PATENT_PANEL_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    con = duck(data(folder))
    patent = workbooks.listed_patents(spark, data(folder)).withColumnRenamed("vendor_number", "publication_number").toArrow()
    con.register("patent", patent)
    got, want = spark_rows(job(spark, data(folder))), sql_rows(con, sql)
    assert got == want, diff(got, want)


def test_company_names_as_compared(spark):
    names = ["Straße  &\tSöhne ", "STRASSE & SÖHNE", "a b", "a b", " \n", "A-B"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(vendor.company_key("name")).collect()
    assert [r[0] for r in rows] == ["STRASSE & SÖHNE", "STRASSE & SÖHNE", "A B", "A B", "", "A-B"]


def test_lowest_of_several_numbers_counts(spark):
    patents = spark.createDataFrame([("EP12B1", "x"), ("EP9A1", "y"), ("US1A", None)], "vendor_number string, owner string")
    pubs = spark.createDataFrame([("EP-12-B1", "f2"), ("EP-1-2B1", "-1"), ("EP-9-A1", "f9"), ("EP-9-A1", "f9")], "publication_number string, family_id string")
    found = {r.vendor_number: (r.publication_number, r.family_id) for r in vendor.resolve_numbers(patents, pubs).collect()}
    assert found == {"EP12B1": ("EP-1-2B1", None), "EP9A1": ("EP-9-A1", "f9"), "US1A": (None, None)}
