"""Lines that simple hashes confuse, and updates of the line index."""

from __future__ import annotations

from patfold.llm import lines


def _regular(n, first):
    """A made-up line of a and b: each half repeats the one before with both letters exchanged."""
    while len(first) < n:
        first += first.translate(str.maketrans("ab", "ba"))
    return first


def test_different_lines_never_count_as_one(spark):
    one, two = _regular(1024, "a"), _regular(1024, "b")
    docs = spark.createDataFrame([(k, one if k < 3 else two) for k in range(6)], "doc_id long, text string")
    index = lines.build_index(docs, min_docs=3)
    assert {r.n_docs for r in index.repeated.collect()} == {3} and index.repeated.count() == 2
    left = {r[0]: r[1] for r in lines.drop_repeated_lines(docs, index).select("row.doc_id", "lines.text").collect()}
    assert left == {0: "", 1: "", 2: one, 3: "", 4: "", 5: two}


def test_removing_the_last_document_leaves_its_line_to_another(spark):
    line = "A line that is long enough to be found in many documents."
    docs = spark.createDataFrame([(k, line) for k in range(6)], "doc_id long, text string")
    index = lines.remove_documents(lines.build_index(docs), docs.where("doc_id = 5"))
    assert [(r.n_docs, r.last_doc) for r in index.repeated.collect()] == [(5, 4)]
    index = lines.remove_documents(index, docs.where("doc_id = 0"))
    assert index.repeated.count() == 0
    index = lines.add_documents(index, docs.where("doc_id = 0"))
    assert [(r.n_docs, r.last_doc) for r in index.repeated.collect()] == [(5, 4)]
