"""Near duplicates and entities against brute force; models against their quality bars."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from jobmart.operators import entities, similarity
from jobmart.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if len(words) < 3:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


def test_near_duplicates_match_brute_force(tables):
    sets = {r["job_id"]: shingle_set(r["job_description"]) for r in tables.jobs.collect()}
    ids = sorted(sets)
    exact = {}
    for a in ids:
        exact[a] = next((b for b in ids if b <= a and (b == a or jaccard(sets[a], sets[b]) >= 0.9)), a)
    got = {r["job_id"]: r["dup_of"] for r in similarity.near_duplicates(tables.jobs).collect()}
    assert set(got) == set(ids)
    for k, v in got.items():
        assert v <= k and (v == k or jaccard(sets[k], sets[v]) >= 0.85)
    assert sum(got[k] == exact[k] for k in ids) >= 0.95 * len(ids)


def test_near_duplicates_small_made_up_rows(spark):
    base = "prepare monthly reports and reconcile the bank accounts every week for the finance team"
    rows = [
        ("J3", base),
        ("J1", base + " today"),
        ("J2", "drive the delivery truck"),
        ("J0", None),
        ("J4", "drive"),
        ("J5", "drive"),
    ]
    df = spark.createDataFrame(rows, "job_id string, job_description string")
    got = {r["job_id"]: r["dup_of"] for r in similarity.near_duplicates(df).collect()}
    assert got == {"J0": "J0", "J1": "J1", "J2": "J2", "J3": "J1", "J4": "J4", "J5": "J4"}


def test_reposts_found_among_shared_boilerplate(spark):
    # Made-up texts: 300 words that all share, 60 of their own; each is reposted with one word changed.
    rng = random.Random(7)
    shared = [f"common{i}" for i in range(300)]
    rows = []
    for i in range(150):
        own = [f"own{rng.randrange(10**6)}" for _ in range(60)]
        rows.append((f"A{i:03}", " ".join(shared + own)))
        rows.append((f"B{i:03}", " ".join(shared + own[:-1] + ["changed"])))
    got = {r["job_id"]: r["dup_of"] for r in similarity.near_duplicates(spark.createDataFrame(rows, "job_id string, job_description string")).collect()}
    assert all(got[f"A{i:03}"] == f"A{i:03}" for i in range(150))
    assert sum(got[f"B{i:03}"] == f"A{i:03}" for i in range(150)) >= 0.95 * 150


def test_reposts_found_in_a_family_of_one_template(spark, monkeypatch):
    # Made-up texts: 300 words of one template and 20 of their own (6% of the shingles), so any two are 0.88 alike; each is reposted with its last word changed.
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 100)
    template, rows = " ".join(f"common{i}" for i in range(300)), []
    for i in range(200):
        own = " ".join(f"own{i}x{k}" for k in range(19))
        rows += [(f"A{i:03}", f"{template} {own} last"), (f"B{i:03}", f"{template} {own} changed")]
    got = {r["job_id"]: r["dup_of"] for r in similarity.near_duplicates(spark.createDataFrame(rows, "job_id string, job_description string")).collect()}
    assert got == {job: f"A{job[1:]}" for job, _ in rows}


def test_texts_of_common_sentences_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: each has 6 of 30 sentences; every tenth is reposted with one more word.
    compared, pair_blocks = [], similarity.pair_blocks
    monkeypatch.setattr(similarity, "pair_blocks", lambda df, *args: compared.append(df.count()) or pair_blocks(df, *args))
    rng = random.Random(3)
    sentences = [" ".join(f"s{i}w{k}" for k in range(10)) for i in range(30)]
    rows = [(f"A{i:03}", " ".join(rng.sample(sentences, 6))) for i in range(300)]
    rows += [(f"B{job[1:]}", text + " today") for job, text in rows[::10]]
    got = {r["job_id"]: r["dup_of"] for r in similarity.near_duplicates(spark.createDataFrame(rows, "job_id string, job_description string")).collect()}
    assert got == {job: f"A{job[1:]}" for job, _ in rows}
    assert compared[0] < 150


def test_similar_sets_agree_in_a_part():
    rng = np.random.default_rng(4)
    for size in [*range(1, 60), 200, 1000]:
        for threshold in (0.6, 0.9):
            # The most shingles that two sets may differ by: taken from one, or replaced in it.
            own = rng.integers(-(2**63), 2**63 - 1, size)
            fewer = own[: math.ceil(size * threshold - 1e-9)]
            replaced = own.copy()
            swaps = math.floor(size * (1 - threshold) / (1 + threshold) + 1e-9)
            replaced[:swaps] = rng.integers(-(2**63), 2**63 - 1, swaps)
            sets = pa.RecordBatch.from_pydict({"rep": ["own", "fewer", "replaced"], "h": [own, fewer, replaced]})
            keys = {"own": set(), "fewer": set(), "replaced": set()}
            for part in similarity._part_keys(sets, threshold):
                for row in part.to_pylist():
                    keys[row["rep"]].add(row["key"])
            assert keys["own"] & keys["fewer"] and keys["own"] & keys["replaced"]


def test_entities_match_union_find(tables):
    rows = entities.named_rows(tables.raw_jobs).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for key in [("form", r["form"])] + [("job", r["job_id"])] * (r["job_id"] is not None):
            parent[find(("name", r["name"]))] = find(key)
    comps = {}
    for r in rows:
        comps.setdefault(find(("name", r["name"])), set()).add(r["name"])
    want = {n: (min(m, key=lambda s: s.encode()), len(m)) for m in comps.values() for n in m}
    got = {r["company_name"]: (r["entity_id"], r["entity_size"]) for r in entities.resolve_companies(tables.raw_jobs).collect()}
    assert got == want


def test_long_chain_of_names_is_one_entity(spark):
    rows = [(f"Firm {i + k}", f"J{i}") for i in range(400) for k in (0, 1)] + [("Other", "K1"), ("OTHER.", None), ("Alone", None), (None, "J1")]
    got = {r["company_name"]: (r["entity_id"], r["entity_size"]) for r in entities.resolve_companies(spark.createDataFrame(rows, "company_name string, job_id string")).collect()}
    assert got == {f"Firm {i}": ("Firm 0", 401) for i in range(401)} | {"Other": ("OTHER.", 2), "OTHER.": ("OTHER.", 2), "Alone": ("Alone", 1)}


def test_skill_pairs_match_brute_force(tables):
    from itertools import combinations

    from jobmart.operators import dashboard

    names = {r["skill_id"]: r["skill_name"] for r in tables.skills.collect()}
    per_job = {}
    for r in tables.job_skills.collect():
        if r["skill_id"] in names:
            per_job.setdefault(r["job_id"], set()).add(names[r["skill_id"]])
    both, single = {}, {}
    for s in per_job.values():
        for x in s:
            single[x] = single.get(x, 0) + 1
        for a, b in combinations(sorted(s), 2):
            both[(a, b)] = both.get((a, b), 0) + 1
    got = {(r["skill_a"], r["skill_b"]): r for r in dashboard.skill_pair_lift(tables.job_skills, tables.skills).collect()}
    assert set(got) == set(both)
    n = len(per_job)
    for (a, b), k in both.items():
        r = got[(a, b)]
        assert r["jobs_both"] == k and r["jobs_a"] == single[a] and r["jobs_b"] == single[b]
        assert abs(r["lift"] - k * n / (single[a] * single[b])) < 1e-9
