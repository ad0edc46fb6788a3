"""One mirror kept over several runs."""

from __future__ import annotations

import pytest

from patfold.operators import mirror as ops
from patfold.plans import dataset, mirror, storage
from tests.conftest import data

SOURCE = data("sf0.001")


def _same(left, right):
    right = right.select(left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_runs_go_on_after_a_stop_and_end_with_the_whole_dataset(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "mirror")
    log_entry = ops.log_entry

    def fail(log, mode, *rest):
        if mode == "incremental":
            raise RuntimeError("stopped while the second run was being logged")
        return log_entry(log, mode, *rest)

    monkeypatch.setattr(ops, "log_entry", fail)
    with pytest.raises(RuntimeError):
        mirror.maintain_mirror(spark, SOURCE, root=root)
    half = storage.latest_complete(spark, root)
    assert mirror.runs_done(half) == 1 and half.read("patent_family").where("filing_year > 2012").isEmpty()
    monkeypatch.setattr(ops, "log_entry", log_entry)
    families = mirror.maintain_mirror(spark, SOURCE, root=root)
    assert {r[0] for r in families.select("added_by_run").distinct().collect()} == {1, 2}

    done, source = storage.latest_complete(spark, root), dataset.open_dataset(spark, SOURCE)
    for name in (*ops.MIRRORED_TABLES, *dataset.SUMMARY_TABLES):
        assert _same(source.read(name), done.read(name)), name
    assert ops.new_families(source.read("patent_family"), done.read("patent_family")).isEmpty()
    drift = ops.compare(source.read("patent_family"), source.read("family_assignee"), done.read("patent_family"), done.read("family_assignee"))
    assert drift.where("state <> 'current' or missing_applicants + extra_applicants > 0").isEmpty()

    before = mirror.read_sync_log(spark, SOURCE).orderBy("sync_id").collect()
    log = done.read("sync_log").orderBy("sync_id").collect()
    assert log[:-3] == before and [r.mode for r in log[-3:]] == ["full", "incremental", "incremental"]
    assert log[-1].rows_pushed == 0 < log[-2].rows_pushed
    version = done.version
    mirror.maintain_mirror(spark, SOURCE, root=root)
    assert storage.latest_complete(spark, root).version == version
