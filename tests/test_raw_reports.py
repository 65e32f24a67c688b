"""Reports and jobs over raw postings and skill tags, on small made-up rows with results worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest

from jobmart.operators import clean, skills, warehouse
from jobmart.plans import jobs
from jobmart.schemas import JOB_SKILLS, JOB_UPDATES, RAW_JOBS, SKILL_TAGS, SKILLS
from jobmart.sources.storage import Snapshot


def table(spark, schema, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(schema.names) | r)[c] for c in schema.names) for r in rows], schema)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    officer = {"job_title": "Sales Officer", "company_name": "Acme", "location": "Phnom Penh"}
    rows = [
        officer | {"job_id": "A", "source_name": "alpha", "salary": "$500", "date_posted": "2026-01-01", "scraped_at": "2026-01-05 10:00:00"},
        officer | {"job_id": "A", "source_name": "alpha"},  # the id again
        officer | {"job_id": "B", "source_name": "alpha"},  # all attributes again
        officer | {"job_id": "C", "source_name": "beta"},  # the same posting on another board
        {"source_name": "beta", "job_title": "Driver", "date_posted": "2026-01-01", "scraped_at": "2026-01-11 10:00:00"},
        {"source_name": "beta", "job_title": "Cook"},  # no id again
        {"job_id": "D", "source_name": "beta", "job_title": "Teacher", "date_posted": "2026-01-04", "scraped_at": "2026-01-05 23:59:59"},
    ]
    arrival = {"_ingested_at": dt.datetime(2026, 1, 15)}
    return table(spark, RAW_JOBS, [r | arrival | {"_seq": i} for i, r in enumerate(rows, 1)])


def test_given_labels_hold_and_missing_ones_follow_keywords(spark):
    rows = [
        {"job_title": "Credit Officer"},  # "it " inside "credit " counts
        {"job_title": "Zookeeper", "job_description": "A freelance post"},
        {"job_title": "Senior Zookeeper", "job_category": " Animal  care ", "employment_type": "Not specified"},
        {"job_title": "Zookeeper", "job_category": "not specified", "experience_level": "Expert", "employment_type": "Shift"},
    ]
    postings = table(spark, RAW_JOBS, [r | {"_seq": i, "_ingested_at": dt.datetime(2026, 1, 15)} for i, r in enumerate(rows)])
    assert found(clean.classification_report(postings)) == [
        (0, "Information Technology", "Mid level", "Full-time"),
        (1, "Other", "Mid level", "Freelance"),
        (2, "Animal care", "Senior level", "Full-time"),
        (3, "not specified", "Expert", "Shift"),
    ]


def test_skills_are_whole_words_in_dictionary_order(spark):
    rows = [
        ("J1", "PHOTOSHOP artist", None, "python, sql"),
        ("J2", "MySQLite pythonic", "Other", "digital"),  # words that only contain a skill
        ("J3", None, None, None),
    ]
    postings = spark.createDataFrame(rows, "job_id string, job_title string, job_category string, job_description string")
    assert found(skills.job_skill_pairs(postings)) == [("J1", s) for s in ("Adobe Photoshop", "Graphic Design", "Python", "SQL")]
    texts = {r["job_id"]: r["skills"] for r in skills.skills_write_back(postings).collect()}
    assert texts == {"J1": "Graphic Design; Adobe Photoshop; Python; SQL", "J2": "", "J3": ""}


@pytest.fixture(scope="module")
def tags(spark):
    rows = [("J1", "excel"), ("J1", "Excel"), ("J1", "Excel"), ("J2", "Weaving"), ("J9", "Apiculture")]
    return spark.createDataFrame(rows, SKILL_TAGS)


def test_new_skills_follow_the_largest_id(spark, tags):
    known = spark.createDataFrame([(4, "Excel"), (7, "SQL")], SKILLS)
    merged = warehouse.merge_skills(known, tags)
    assert sorted(map(tuple, merged.collect())) == [(4, "Excel"), (7, "SQL"), (8, "Apiculture"), (9, "Weaving"), (10, "excel")]
    assert found(warehouse.merge_skills(merged, tags)) == found(merged)
    seeded = found(warehouse.merge_skills(known.limit(0), tags))
    assert len(seeded) == 38 and (1, "Communication") in seeded and (36, "Apiculture") in seeded


def test_new_links_join_the_old_ones(spark, tags):
    known = spark.createDataFrame([(4, "Excel"), (7, "SQL")], SKILLS)
    bridge = spark.createDataFrame([("J5", 99), ("J1", 7)], JOB_SKILLS)
    merged = warehouse.merge_job_skills(bridge, tags, known)
    assert found(merged) == [("J1", 4), ("J1", 7), ("J5", 99)]
    assert found(warehouse.merge_job_skills(merged, tags, known)) == found(merged)


def test_loaded_star_is_one_snapshot(spark, tags):
    updates = [
        {"job_id": "J1", "job_title": "Old title", "_seq": 1},
        {"job_id": "J1", "job_title": "New title", "salary_min": 0.125, "salary_avg": float("nan"), "_seq": 2},
        {"job_id": "J2", "job_title": "Weaver", "salary_max": 9_999_999_999.997, "_seq": 3},  # rounds to the limit
        {"job_id": "J3", "_seq": 4},
        {"job_title": "Cook", "_seq": 5},
    ]
    root = os.path.join(tempfile.mkdtemp(prefix="star-test-"), "warehouse")
    known = spark.createDataFrame([(4, "Excel")], SKILLS)
    _, loaded = jobs.load_star(spark, table(spark, JOB_UPDATES, updates), tags, known, root)
    assert [(r["job_id"], r["job_title"], str(r["salary_min"]), r["salary_avg"]) for r in loaded.collect()] == [("J1", "New title", "0.13", None)]
    store = Snapshot(spark, root)
    names = {r["skill_id"]: r["skill_name"] for r in store.read("skills").collect()}
    assert sorted(names[r["skill_id"]] for r in store.read("job_skills").collect()) == ["Excel", "excel"]
    assert {r["_seq"]: r["reason"] for r in store.read("quarantine").collect()} == {
        3: "salary_out_of_range",
        4: "job_title_null",
        5: "job_id_null",
    }
