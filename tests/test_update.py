"""A new delivery applied to a stored dataset gives the dataset of all publications."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patfold.plans import build, dataset
from patfold.schemas import PATENT_FAMILY_COLUMNS
from patfold.session import fresh_dir
from patfold.sources.publications import family_publications, read_publications
from tests.compare import spark_rows
from tests.conftest import data


@pytest.mark.parametrize("folder", ["odd"])
def test_update_equals_a_new_build(spark, folder):
    source = data(folder)
    pubs = read_publications(spark, source)
    late = F.coalesce(F.col("publication_date"), F.lit(0)) >= 20180101
    first = dataset.build(spark, source, root=fresh_dir(spark, "datasets", "first"), audit=False, pubs=pubs.where(~late))
    second = dataset.update(spark, source, first, pubs.where(late), pubs)
    whole = dataset.open_dataset(spark, source)
    for name in whole.names():
        columns = whole.read(name).columns
        assert spark_rows(second.read(name).select(columns)) == spark_rows(whole.read(name)), name

    before, after = ({r.family_id: r for r in ts.read("patent_family").collect()} for ts in (first, second))
    found = {r.family_id: (r.change, r.changed_columns) for r in build.changes(first.read("patent_family"), second.read("patent_family")).collect()}
    assert set(found) == set(before) | set(after)
    delivered = {r.family_id for r in family_publications(pubs.where(late)).select("family_id").distinct().collect()}
    for k, (change, columns) in found.items():
        if k in before and k in after:
            assert columns == [c for c in PATENT_FAMILY_COLUMNS if before[k][c] != after[k][c]]
            assert change == ("changed" if k in delivered else "same")
        else:
            assert (change, columns) == ("added" if k in after else "removed", [])
    assert {change for change, _ in found.values()} >= {"added", "changed", "same"}
