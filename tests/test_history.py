"""Postings over time against plain counts on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from jobmart.operators import consolidate, history
from jobmart.operators.clean import clean_rows
from jobmart.schemas import RAW_JOBS

DAY = dt.date(2026, 1, 1)


def raw_table(spark, rows):
    start = dt.datetime(2026, 1, 1)
    full = [dict.fromkeys(RAW_JOBS.names) | {"_seq": i, "_ingested_at": start + dt.timedelta(hours=i)} | row for i, row in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(row[c] for c in RAW_JOBS.names) for row in full], RAW_JOBS).repartition(3)


@pytest.fixture(scope="module")
def seen(spark):
    """One posting makes up most rows and changes back and forth; NULL and '' mean the same."""
    rng = random.Random(4)
    rows = [{"job_id": rng.choice(["hot"] * 8 + ["a", "b", None]), "job_title": "Cook", "salary": rng.choice([None, "", "$500", "$500", "$900"]), "company_name": rng.choice(["Acme", "Acme", None])} for _ in range(400)]
    return history.sightings(raw_table(spark, rows)).cache()


def plain_versions(rows, last=10**9):
    found = {}
    for job, group in groupby(sorted((r for r in rows if r["_seq"] <= last), key=lambda r: (r["job_id"], r["_seq"])), lambda r: r["job_id"]):
        runs = [list(g) for _, g in groupby(group, lambda r: tuple(r[c] for c in history.VERSIONED))]
        for number, run in enumerate(runs, 1):
            until = runs[number][0]["_ingested_at"] if number < len(runs) else None
            found[job, number] = (*[run[0][c] for c in history.VERSIONED], run[0]["_ingested_at"], run[-1]["_ingested_at"], until, len(run))
    return found


@pytest.mark.parametrize("span", [7, 10_000])
def test_versions_equal_plain_runs_for_any_span(seen, span):
    got = {(r["job_id"], r["version"]): tuple(r)[2:] for r in history.posting_versions(seen, span).collect()}
    assert got == plain_versions(seen.collect())
    assert sum(row[-1] for row in got.values()) == seen.count()


def test_later_arrivals_leave_closed_versions_alone(seen):
    def closed(rows):
        return {tuple(r) for r in rows.collect() if r["valid_to"] is not None}

    assert closed(history.posting_versions(seen.where("_seq <= 250"), 20)) <= closed(history.posting_versions(seen, 20))


def test_null_and_shifted_values_are_changes(spark):
    rows = [{"job_id": "a", "job_title": "Cook", "location": "Kampot", "salary": s, "company_name": c} for s, c in ((None, "$5"), ("$5", "x"), ("$5", "x"))]
    assert history.posting_versions(history.sightings(raw_table(spark, rows))).count() == 2


def lifetimes_table(spark, rows):
    return spark.createDataFrame([(str(i), c, b, DAY + dt.timedelta(a), DAY + dt.timedelta(z), p) for i, (c, b, a, z, p) in enumerate(rows)], "job_id string, job_category string, source_name string, first_day date, last_day date, posted boolean")


def made_up_lifetimes():
    rng = random.Random(9)
    rows = [(rng.choice(["IT", "Sales"]), rng.choice("xy"), a := rng.randrange(60), a + rng.choice([0, 1, 5, 30]), rng.random() < 0.8) for _ in range(80)]
    return [*rows, ("IT", "x", 500, 900, True), ("Law", "x", 3, 3, True)]


def test_open_postings_equal_a_daily_count(spark):
    rows = made_up_lifetimes()
    want = {}
    for category in {r[0] for r in rows}:
        for day in range(1000):
            spans = [(a, z) for c, _, a, z, _ in rows if c == category and a <= day <= z]
            if spans:
                want[category, DAY + dt.timedelta(day)] = (len(spans), sum(a == day for a, _ in spans), sum(z == day for _, z in spans))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.open_postings_by_day(lifetimes_table(spark, rows)).collect()}
    assert got == want


def test_survival_equals_the_product_over_days(spark):
    rows = made_up_lifetimes()
    last = {"x": 70, "y": 40}
    scrapes = spark.createDataFrame([(b, DAY + dt.timedelta(d)) for b, d in last.items()], "source_name string, last_scrape date")
    lasted = defaultdict(list)
    for category, board, a, z, posted in rows:
        if posted:
            lasted[category].append((z - a, last[board] - z > 14))
    want = {}
    for category, ages in lasted.items():
        share = 1.0
        for days, closed in sorted(Counter(d for d, gone in ages if gone).items()):
            risk = sum(d >= days for d, _ in ages)
            share *= 1 - closed / risk
            want[category, days] = (risk, closed, pytest.approx(share, abs=1e-12))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.posting_survival(lifetimes_table(spark, rows), scrapes).collect()}
    assert got == want


def test_lifetimes_from_raw_rows(spark):
    rows = [
        {"job_id": "a", "job_category": "IT", "source_name": "x", "date_posted": "2026-01-03", "scraped_at": "2026-01-05T23:00:00-05:00"},
        {"job_id": "a", "job_category": "Law", "source_name": "y", "scraped_at": "2026-01-09T10:00:00Z"},
        {"job_id": "b", "date_posted": "2026-01-03"},
        {"job_id": "c", "job_category": "IT", "source_name": "x", "date_posted": "2026-02-01", "scraped_at": "2026-01-09T10:00:00Z"},
        {"scraped_at": "2026-01-09T10:00:00Z"},
    ]
    got = {tuple(r) for r in history.lifetimes(clean_rows(raw_table(spark, rows))).collect()}
    assert got == {("a", "Law", "y", dt.date(2026, 1, 3), dt.date(2026, 1, 9), True), ("c", "IT", "x", dt.date(2026, 1, 9), dt.date(2026, 1, 9), False)}


def test_consolidated_postings_take_the_first_informative_value(spark):
    officer = {"job_title": "Sales Officer", "company_name": "Acme", "location": "Phnom Penh"}
    rows = [
        officer | {"job_id": "A", "source_name": "beta", "salary": "negotiable", "date_posted": "soon", "job_category": " Not \n specified", "job_description": "  "},
        officer | {"job_id": "B", "source_name": "alpha", "salary": "$500", "date_posted": "2026-01-02", "skills": "Excel", "employment_type": "Contract"},
        officer | {"job_id": "C", "source_name": "beta", "company_name": "ACME", "salary": "$700", "job_category": "Procurement", "job_description": "Buys things", "scraped_at": "2026-01-05T10:00:00Z"},
        {"job_id": "D", "job_title": "Driver", "salary": "negotiable"},
    ]
    got = {r["job_id"]: r for r in consolidate.consolidate_postings(raw_table(spark, rows)).collect()}
    assert set(got) == {"A", "D"}
    a = got["A"]
    assert (a["dup_key"], a["source_name"], a["salary"], a["salary_avg"], a["date_posted"]) == ("sales officer|acme|phnom penh", "beta", "$500", 500.0, dt.date(2026, 1, 2))
    assert (a["job_category"], a["employment_type"], a["job_description"], a["skills"]) == ("Procurement", "Contract", "Buys things", "Excel")
    assert (a["scraped_at"], a["sources"], a["copies"]) == (dt.datetime(2026, 1, 5, 10), ["alpha", "beta"], 3)
    assert (got["D"]["salary"], got["D"]["salary_avg"], got["D"]["copies"]) == ("negotiable", None, 1)
