"""Deduplication and upserts against brute-force versions over whole small tables."""

import math
import os

import pytest

from jobmart.operators import warehouse
from jobmart.operators.clean import clean_rows, with_duplicate_key
from jobmart.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


def _reason(r):
    if r["job_id"] is None or r["job_title"] is None:
        return True
    for c in ("salary_min", "salary_max", "salary_avg"):
        v = r[c]
        if v is not None and not math.isnan(float(v)) and not math.isinf(float(v)) and abs(float(v)) >= 1e10:
            return True
    return False


def test_upsert_matches_brute_force(tables):
    target = {r["job_id"]: r.asDict() for r in warehouse.conform_jobs(tables.jobs).collect()}
    updates = sorted(tables.job_updates.collect(), key=lambda r: r["_seq"])
    winners = {}
    for r in updates:
        if not _reason(r):
            winners[r["job_id"]] = r
    merged, rejected = warehouse.upsert_jobs(tables.jobs, tables.job_updates)
    got = {r["job_id"]: r.asDict() for r in merged.collect()}
    assert merged.count() == len(got)
    assert set(got) == set(target) | set(winners)
    for job_id, r in winners.items():
        assert got[job_id]["job_title"] == r["job_title"]
        assert got[job_id]["location"] == r["location"]
        v = r["salary_avg"]
        if v is None or math.isnan(float(v)):
            assert got[job_id]["salary_avg"] is None
        else:
            assert abs(float(got[job_id]["salary_avg"]) - float(v)) <= 0.005 + 1e-9
    for job_id in set(target) - set(winners):
        assert got[job_id] == target[job_id]
    assert rejected.count() == sum(1 for r in updates if _reason(r))


def test_upsert_twice_is_the_same(tables):
    once, _ = warehouse.upsert_jobs(tables.jobs, tables.job_updates)
    twice, _ = warehouse.upsert_jobs(once, tables.job_updates)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
