"""Column functions on small made-up inputs, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.functions.codes import class_index_code, ipc_maingroup, ipc_subclass
from patfold.functions.dates import iso_text, serial_to_iso
from patfold.functions.text import clean_int, like_pattern
from patfold.operators.classify import with_field
from patfold.sources.rules import load_concordance
from tests.fixtures import rule_rows, write_source


@pytest.fixture(scope="module")
def conc(spark, tmp_path_factory):
    folder = write_source(spark, str(tmp_path_factory.mktemp("rules")))
    from patfold.sources.rules import read_rules

    return load_concordance(read_rules(spark, folder), expected_fields=19)


CODE_CASES = [
    ("H04N  5/00", "H04N", 5, 2, "H04N"),
    ("h04n0005/00", "H04N", 5, 2, "H04N"),
    ("H04N21/00", "H04N", 21, None, "H04N"),
    ("H04N", "H04N", None, None, "H04N"),
    ("G01N33/50", "G01N", 33, 11, "G01N"),
    ("G01N21/00", "G01N", 21, 10, "G01N"),
    ("G06Q10/00", "G06Q", 10, 7, "G06Q"),
    ("G06F17/30", "G06F", 17, 6, "G06F"),
    ("H04N0000/00", "H04N", 0, None, "H04N"),
    ("Y02E10/50", None, None, None, "Y02E"),
    ("JUNK", None, None, None, None),
    ("F21", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]


def test_code_parsing_and_fields(spark, conc):
    # Made-up code texts in the spellings the source uses.
    df = spark.createDataFrame([(c[0],) for c in CODE_CASES], "code string")
    out = with_field(df, conc).select(
        "code", ipc_subclass(F.col("code")).alias("s"), ipc_maingroup(F.col("code")).alias("m"),
        "field_number", class_index_code(F.col("code")).alias("k"),
    )
    got = {r.code: (r.s, r.m, r.field_number, r.k) for r in out.collect()}
    for code, sub, mg, field, idx in CODE_CASES:
        assert got[code] == (sub, mg, field, idx), code


def test_last_rule_wins(spark):
    # A made-up later rule for the same main group.
    rows = rule_rows()[:1] + [(99, 7, "IT methods for management", 1, "Electrical engineering", "maingroup", "H04N",
                               5, None, "H04N")]
    rules = spark.createDataFrame(rows, "rule_no long, field_number int, field_name string, sector_number int, "
                                        "sector_name string, match_type string, match_value string, maingroup int, "
                                        "note string, source_token string")
    conc = load_concordance(rules, expected_fields=2)
    df = with_field(spark.createDataFrame([("H04N5/00",)], "code string"), conc)
    assert df.first().field_number == 7


def test_iso_text(spark):
    df = spark.createDataFrame([(20150700,), (0,), (None,), (20230315,), (10101,)], "d int")
    assert [r[0] for r in df.select(iso_text(F.col("d"))).collect()] == [
        "2015-07-00", "", "", "2023-03-15", "0001-01-01"]


def test_serial_dates(spark):
    raw = ["45000.75", "45001", " 45001 ", "n.a.", "", None, "-1.5", "1e400", "99999999"]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [r[0] for r in df.select(serial_to_iso(F.col("r"))).collect()]
    assert got == ["2023-03-15", "2023-03-16", "2023-03-16", "n.a.", "", None, "1899-12-29", "1e400", "99999999"]


def test_clean_int(spark):
    raw = [" 5 ", "7.0", "+3", "-4", "abc", "", None, "99999999999999999999999", "\t12\n"]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    assert [r[0] for r in df.select(clean_int(F.col("t"), 0, 99)).collect()] == [5, 0, 3, 0, 0, 0, 0, 99, 12]


def test_like_pattern(spark):
    # Made-up applicant names.
    names = spark.createDataFrame([("ACME CORP",), ("Acme Corp",), ("A\\B",), ("50% OFF",), ("BETA",)], "name string")

    def match(q):
        return sorted(r.name for r in names.where(F.col("name").like(like_pattern(q))).collect())

    assert match("acme") == ["ACME CORP"]
    assert match("a\\b") == ["A\\B"]
    assert match("%") == sorted(["ACME CORP", "Acme Corp", "A\\B", "50% OFF", "BETA"])
    assert match("b_ta") == ["BETA"]
