"""The files of a batch of export requests, read back by Python's own CSV reader."""

from __future__ import annotations

import csv
import os
import re

from pyspark.sql import functions as F

from patfold.operators import requests
from tests.conftest import data


def _read(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_limits_hold_over_all_parts(spark):
    matches = spark.range(3000).select((F.col("id") % 3).alias("request_id"), F.col("id").cast("string").alias("family_id"))
    limits = spark.createDataFrame([(0, 1), (1, 577), (2, 5000)], "request_id long, row_limit int")
    picked = requests.pick_up_to(matches, limits)
    assert {r[0]: r[1] for r in picked.groupBy("request_id").count().collect()} == {0: 1, 1: 577, 2: 1000}
    assert picked.distinct().count() == 1578


def test_patterns_meet_names_by_fragments(spark):
    names = ["ACME CORP", "ACME_X", "A\\B", "XY", "Z", "ÄRZTE%"]
    patterns = ["%ACME%", "%A_ME%", "%C%RP%", "%\\\\%", "%_%", "%%", "%XY%", "%Y%", "%NOPE%", "%RZTE%"]
    table = spark.createDataFrame([(n, n) for n in names], "name string, family_id string")
    asked = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    found = {tuple(r) for r in requests.name_matches(table, asked).collect()}
    expected = table.crossJoin(asked).where(F.like(F.col("name"), F.col("pattern"))).select("pattern", "family_id")
    assert found == {tuple(r) for r in expected.collect()}


def test_requests_are_matched_within_each_family(spark):
    rows = lambda values, columns: spark.createDataFrame(values, columns)
    fams = rows([("a", 1, 1, 2001), ("b", 1, 0, 2002)], "family_id string, primary_field_number int, granted int, filing_year int")
    classes = rows([("a", "ipc", "H04N"), ("a", "cpc", "G06F"), ("b", "ipc", "H04L")], "family_id string, scheme string, code string")
    bridge = rows([("a", "US"), ("b", "DE")], "family_id string, country_code string")
    names = rows([("a", "ACME"), ("b", "ACME")], "family_id string, name string")
    asked = rows(
        [(1, 0, "", None, None, 0, 0, "H04", ""), (2, 0, "US", "%ACME%", None, 0, 0, "H04", "G06F"), (3, 0, "", "%AC%", 0, 0, 0, "", ""), (4, 0, "DE", None, None, 0, 0, "", "G")],
        "request_id int, field int, country string, pattern string, want_granted int, y0 int, y1 int, ipc string, cpc string",
    )
    found = requests.driven_matches(asked, fams, classes, bridge, names)
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (1, "b", 0), (2, "a", 1), (3, "b", 0)]
    assert not re.search(r"hashpartitioning\(family_id#\d+, (cpc|country|scheme)#", found._jdf.queryExecution().executedPlan().toString())
