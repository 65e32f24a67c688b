"""The whole flow finishes after a stop with the same outputs as an uninterrupted run."""

import os
import tempfile

import pytest

from jobmart.plans import flow
from jobmart.sources import bi


def exported(published):
    """Row counts of the published datasets and the lines of the jobs files."""
    rows = {r["dataset"]: r for r in published.collect()}
    jobs = published.sparkSession.read.text(rows["jobs"]["path"])
    return {name: r["row_count"] for name, r in rows.items()}, sorted(r[0] for r in jobs.collect())


def test_rerun_after_stop_matches_uninterrupted(spark, small, monkeypatch):
    whole, stopped = tempfile.mkdtemp(prefix="flow-whole-"), tempfile.mkdtemp(prefix="flow-stopped-")
    want = exported(flow.publish_datasets(spark, small, whole))

    with monkeypatch.context() as patch:
        patch.setattr(bi, "export_bi_bundle", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            flow.run_all(spark, small, stopped)
    # Stages already committed are taken as they are.
    with monkeypatch.context() as patch:
        patch.setattr(flow.dedupe, "clean_postings", lambda *args: 1 / 0)
        assert exported(flow.publish_datasets(spark, small, stopped)) == want
    assert len(want[0]) == 9 and want[0]["skills"] > 0


def test_other_settings_do_not_meet_old_results(spark, small):
    out = tempfile.mkdtemp(prefix="flow-settings-")
    settings = {"skip_ingest": True, "skip_load": True}
    first, later = (exported(flow.publish_datasets(spark, small, out, as_of=day, **settings)) for day in ("2026-01-15", "2026-02-15"))
    assert first[0]["jobs"] == later[0]["jobs"] > 0
    assert first[1] != later[1]  # relative posting dates moved
    for run in os.listdir(out):
        assert {"cleaned", "skills"} <= set(os.listdir(os.path.join(out, run)))
        assert not {"raw_postings", "warehouse"} & set(os.listdir(os.path.join(out, run)))
