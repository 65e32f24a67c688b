"""Exported files hold the expected rows and read back unchanged."""

from decimal import Decimal

import pytest

from jobmart.operators import skills as skill_ops
from jobmart.operators import summaries
from jobmart.schemas import JOBS
from jobmart.sources import bi
from jobmart.sources.csv import read_csv, write_csv
from jobmart.sources.tables import Tables


@pytest.fixture(scope="module")
def star(spark):
    """Two jobs and two skills; the bridge has a repeated pair, an unknown job and an unknown skill."""
    jobs = [
        dict.fromkeys(JOBS.names) | {"job_id": "J1", "job_title": 'Cook, "head"', "location": "Kampot", "salary_avg": Decimal("500.50")},
        dict.fromkeys(JOBS.names) | {"job_id": "J2", "job_title": "Clerk"},
    ]
    bridge = [("J1", 10), ("J1", 10), ("J1", 20), ("J2", 20), ("J9", 10), ("J2", 99)]
    return (
        spark.createDataFrame([tuple(j[c] for c in JOBS.names) for j in jobs], JOBS),
        spark.createDataFrame(bridge, "job_id string, skill_id long"),
        spark.createDataFrame([(10, "SQL"), (20, "Excel")], "skill_id long, skill_name string"),
    )


def test_skill_bridge_is_numbered_by_name(star):
    found = skill_ops.export_skill_bridge(skill_ops.named_bridge(*star)).collect()
    assert [tuple(r) for r in found] == [("J1", 1, "Excel"), ("J2", 1, "Excel"), ("J1", 2, "SQL")]


def test_exported_datasets_read_back(spark, star, tmp_path):
    counts = bi.export_bi_bundle(spark, bi.bi_datasets(*star), str(tmp_path / "bundle"))
    back = bi.reload_bi_bundle(spark, str(tmp_path / "bundle"))
    assert {r["dataset"]: r["row_count"] for r in counts.collect()} == {name: df.count() for name, df in back.items()}
    jobs = {r["job_id"]: (r["job_title"], r["location"], r["salary_avg"], r["skills"]) for r in back["jobs"].collect()}
    assert jobs == {"J1": ('Cook, "head"', "Kampot", 500.5, "SQL; Excel"), "J2": ("Clerk", None, None, "Excel")}
    assert [tuple(r) for r in back["skill_demand_summary"].collect()] == [(1, "Excel", 2), (2, "SQL", 1)]


def test_exported_summaries_equal_the_reports(spark, medium):
    t = Tables(spark, medium)
    found = bi.bi_datasets(t.jobs, t.job_skills, t.skills)
    for name in ("location_summary", "source_summary", "category_summary", "company_hiring_summary"):
        want = getattr(summaries, name)(t.jobs)
        assert found[name].columns == want.columns
        assert found[name].collect() == want.collect()


def test_second_export_replaces_the_first(spark, star, tmp_path):
    folder = str(tmp_path / "bundle")
    old = bi.export_bi_bundle(spark, bi.bi_datasets(*star), folder)
    jobs, bridge, skills = star
    bi.export_bi_bundle(spark, bi.bi_datasets(jobs.where("job_id = 'J1'"), bridge, skills), folder)
    back = bi.reload_bi_bundle(spark, folder)
    assert (back["jobs"].count(), back["skill_demand_summary"].count()) == (1, 2)
    # Files that a reader opened before stay as they were.
    assert spark.read.option("header", True).csv(old.where("dataset = 'jobs'").first()["path"]).count() == 2


def test_csv_keeps_text_and_existing_files(spark, tmp_path):
    # Made-up texts that CSV files often damage.
    rows = [(1, 'a "quoted", word'), (2, "two\nlines"), (3, "  spaces  "), (4, "back\\slash"), (5, None), (6, "ភ្នំពេញ")]
    df, path = spark.createDataFrame(rows, "id long, text string"), str(tmp_path / "texts")
    write_csv(df, path)
    with pytest.raises(Exception, match="already exists"):
        write_csv(df.limit(1), path)
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows
