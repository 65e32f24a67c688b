"""Comparing and updating the warehouse, and what its descriptions and companies show, against plain counts."""

import datetime as dt
import logging
import os
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from jobmart.operators import changes, listings, market, sequences, summaries, terms, warehouse
from jobmart.plans import jobs as plans
from jobmart.schemas import JOBS
from jobmart.sources.storage import Snapshot
from jobmart.sources.tables import Tables


def jobs_table(spark, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(JOBS.names) | r)[c] for c in JOBS.names) for r in rows], JOBS)


def test_changes_by_column(spark):
    old = [{"job_id": i, "job_title": "Cook", "location": None, "job_description": "x"} for i in "abcd"]
    new = [old[0], old[1] | {"job_title": "cook", "location": "Kampot", "job_description": None}, old[2] | {"location": ""}, {"job_id": "e", "job_title": "Cook"}]
    got = {r["job_id"]: (r["change"], r["changed_columns"]) for r in changes.table_changes(jobs_table(spark, old), jobs_table(spark, new)).collect()}
    assert got == {"b": ("changed", ["job_title", "location", "job_description"]), "c": ("changed", ["location"]), "d": ("removed", None), "e": ("added", None)}


def test_loading_the_batch_leaves_nothing_to_change(spark, medium):
    t = Tables(spark, medium)
    new = warehouse.prepare_batch(t.job_updates)[0]
    diff = {r["change"]: r["count"] for r in changes.table_changes(t.jobs, new).groupBy("change").count().collect()}
    assert t.jobs.count() + diff["added"] - diff["removed"] == new.count()
    assert changes.table_changes(new, new).count() == 0


def as_rows(df):
    return {(r["summary_type"], r["value"]): (*tuple(r)[2:6], r["average_salary_usd"] and pytest.approx(r["average_salary_usd"], rel=1e-12)) for r in df.collect()}


def recount(jobs, job_skills, skills):
    """All market summaries from the whole star."""
    found = {}
    for column in market.CELL:
        counts = [F.count(F.lit(1)), *[F.count_distinct(c) for c in ("company_name", "location", "job_category")], F.avg(F.col("salary_avg").cast("double"))]
        found |= {(column, r[0]): tuple(r)[1:] for r in jobs.groupBy(column).agg(*counts).collect()}
    return found | {("skill", r["skill_name"]): (r["job_count"], None, None, None, None) for r in summaries.skill_demand_summary(job_skills, skills).collect()}


def test_summaries_kept_by_batches_equal_a_recount(spark, medium, tmp_path):
    t, folder = Tables(spark, medium), str(tmp_path / "star")
    first = as_rows(plans.incremental_load(spark, medium, folder))
    store = Snapshot(spark, folder)
    want = recount(*[store.read(name) for name in ("jobs", "job_skills", "skills")])
    assert first == want
    assert store.read("jobs").count() == warehouse.upsert_jobs(t.jobs, t.job_updates)[0].count()
    assert as_rows(plans.incremental_load(spark, medium, folder)) == want
    assert store.read("quarantine").where("reason is null").count() == 0


def plain_terms(rows, k):
    sizes, held = Counter(c for c, _ in rows), defaultdict(Counter)
    for category, text in rows:
        words = "".join(ch if unicodedata.category(ch)[0] in "LM" or unicodedata.category(ch) == "Nd" else " " for ch in (text or "").lower()).split()
        for term in {*words, *map(" ".join, zip(words, words[1:]))}:
            held[term][category] += 1
    found = set()
    for category, size in sizes.items():
        scores = []
        for term, counts in held.items():
            elsewhere = sum(counts.values()) - counts[category]
            others = len(rows) - size
            score = round(counts[category] / size - (elsewhere / others if others else 0), 12)
            if counts[category] and score > 0 and "excel" not in term.split():
                scores.append((-score, term, counts[category], elsewhere))
        found |= {(category, rank, term, a, b, -score) for rank, (score, term, a, b) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_terms_equal_plain_scores(spark):
    rng = random.Random(2)
    words = ["Solder", "weld", "welds", "EXCEL", "café", "pipe", "pipe,", "ខ្មែរ", "7"]
    rows = [(rng.choice(["Trades", "Office", None]), rng.choice([None, "", " ".join(rng.choices(words, k=6))])) for _ in range(60)]
    table = jobs_table(spark, [{"job_id": str(i), "job_category": c, "job_description": d} for i, (c, d) in enumerate(rows)])
    assert {tuple(r) for r in terms.discover_skill_terms(table, 5).collect()} == plain_terms(rows, 5)
    assert terms.discover_skill_terms(table.where("job_category = 'Office'"), 3).count() == 3


def plain_sequences(rows, least):
    entered = defaultdict(dict)
    for company, category, day in rows:
        if None not in (company, category, day) and company != "Not specified":
            entered[company][category] = min(day, entered[company].get(category, day))
    entered = {c: e for c, e in entered.items() if len(e) > 1}
    follows = Counter(p for e in entered.values() for n in range(1, len(e) + 1) for p in permutations(e, n) if all(e[a] < e[b] for a, b in zip(p, p[1:])))
    return {(p, n, n / len(entered), n / follows[p[:-1]]) for p, n in follows.items() if len(p) > 1 and n > 1 and n / len(entered) >= least}


def test_sequences_equal_plain_enumeration(spark):
    rng = random.Random(6)
    rows = [(rng.choice([*"abcdefgh", "Not specified", None]), rng.choice(["IT", "Law", "Sales", "Legal", None]), rng.choice([None, *range(9)])) for _ in range(140)]
    days = [{"job_id": str(i), "company_name": c, "job_category": k, "date_posted": None if d is None else dt.date(2026, 1, 1 + d)} for i, (c, k, d) in enumerate(rows)]
    got = {(tuple(r["pattern"]), *tuple(r)[1:]) for r in sequences.hiring_sequences(jobs_table(spark, days), 0.2).collect()}
    assert got == plain_sequences(rows, 0.2)
    assert max(len(p) for p, *_ in got) > 2
    assert sequences.hiring_sequences(jobs_table(spark, [])).count() == 0


def test_every_page_gives_postings_or_a_reason(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    failed = listings.failed_pages(t.listing_pages, t.boards).select("page_id").collect()
    given = listings.ingest(t.listing_pages, t.boards).select("page_id").distinct().collect()
    assert failed and sorted(r[0] for r in failed + given) == sorted(r[0] for r in t.listing_pages.select("page_id").collect())


def test_unreadable_pages_are_logged_with_their_error(spark, small, monkeypatch, caplog):
    """Made-up failure: every page of known boards raises an error when it is read."""
    broken = F.struct(F.lit(None).cast(listings.RAW_CARDS).alias("cards"), F.lit("ValueError: made-up failure").alias("error"))
    monkeypatch.setattr(listings, "parse_cards", lambda *columns: broken)
    with caplog.at_level(logging.WARNING, "jobmart"):
        reasons = {r["reason"] for r in plans.failed_pages(spark, small).collect()}
    assert "error" in reasons <= {"error", "no_html", "unknown_board"}
    assert "could not be read: ValueError: made-up failure" in caplog.text
