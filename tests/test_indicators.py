"""Indicators of small made-up families with values worked out by hand."""

from __future__ import annotations

from patfold.operators import indicators, lean


def _families(spark, fields):
    return spark.createDataFrame(list(fields.items()), "family_id string, primary_field_number int")


def test_spillover_by_hand(spark):
    """A has fields 1, 1, 2 and B field 1: closeness is 2 / sqrt(5).  C shares none, and D has no field."""
    fams = _families(spark, {"a1": 1, "a2": 1, "a3": 2, "b": 1, "c": 3, "d": None})
    names = [("A", "a1", "DE"), ("A", "a1", "US"), ("A", "a2", None), ("A", "a3", ""), ("B", "b", ""), ("C", "c", ""), ("D", "d", "")]
    found = indicators.technology_spillover(spark.createDataFrame(names, "name string, family_id string, country_code string"), fams)
    assert {tuple(r) for r in found.collect()} == {("A", 3, 0.894427), ("B", 1, 2.683282), ("C", 1, 0.0)}


def test_breadth_by_hand(spark):
    """x is cited from fields 1, 1, 2 and by a family without a field; all others have neighbours in one field."""
    fams = _families(spark, {"x": 5, "a": 1, "b": 1, "c": 2, "n": None})
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x"), ("n", "x"), ("c", "n")], "citing_family string, cited_family string")
    found = {r.family_id: tuple(r)[1:] for r in indicators.citation_breadth(edges, fams).collect()}
    assert found.pop("x") == (3, 1 - 5 / 9, 0, None)
    assert found == {"a": (0, None, 1, 0.0), "b": (0, None, 1, 0.0), "c": (0, None, 1, 0.0), "n": (1, 0.0, 1, 0.0)}


def test_flows_by_hand(spark):
    """An edge from two countries to two countries gives each pair a quarter."""
    bridge = [("a", 2001, "DE"), ("a", 2001, "FR"), ("b", 1999, "FR"), ("b", 1999, "de"), ("c", 2001, "DE")]
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "a"), ("z", "a")], "citing_family string, cited_family string")
    found = indicators.knowledge_flows(edges, spark.createDataFrame(bridge, "family_id string, filing_year int, country_code string"))
    assert {tuple(r) for r in found.collect()} == {
        (2001, "DE", "FR", 1.25, 3), (2001, "DE", "de", 0.75, 2), (2001, "FR", "FR", 0.25, 1), (2001, "FR", "de", 0.25, 1), (2001, "DE", "DE", 0.5, 1),
    }


def test_selection_counts_by_hand(spark):
    pubs = [("p1", "f1", 20010203), ("p1", "f1", 20010203), ("p2", "f1", 19990101), ("p3", "f2", 20050000), ("p4", "f3", 0), ("p5", None, 20010101), ("p6", "-1", 0)]
    found = lean.selection_counts(spark.createDataFrame(pubs, "publication_number string, family_id string, filing_date int"), 2000, 2026)
    assert found.first().asDict() == {"publications": 6, "without_family": 2, "families": 3, "undated": 1, "out_of_range": 1}
