"""Ranked search against a plain scoring of every document."""

import math
import random
import re
import string
from collections import Counter

from jobmart.llm import signature_search
from jobmart.llm.signature_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, k):
    counted = [(i, Counter(found), len(found)) for i, text in docs if (found := terms(text))]
    total, held = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    pooled = {}
    for item, text in items:
        pooled.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, asked in pooled.items():
        found = []
        for i, counts, n in counted:
            norm = 50 + 50 * n * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in asked if counts[t])
            found += [(-score, i)] if score else []
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)}
    return rows


def tables(spark, docs, items):
    return spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(items, "item_id string, text string")


def made_up_texts():
    rng = random.Random(3)
    words = ["alpha", "Beta", "ÉCOLE", "école", "x1", "9", "日本", *(f"w{i}" for i in range(60))]
    return [(i, " ".join(rng.choices(words, [1 / (1 + j) for j in range(len(words))], k=rng.choice([1, 5, 30, 400])))) for i in range(400)]


def test_equal_to_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(signature_search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(signature_search, "QUERY_BYTES", 60)
    docs = made_up_texts() + [(900, None), (901, ""), (902, " ,;- "), (903, "alpha " * 20_000)]
    items = [("a", "alpha beta w3"), ("a", "w7"), ("b", "École 日本, x1!"), ("c", None), (None, "w50 w51 w52"), ("d", "nowhere"), ("e", "w1 " * 50)]
    got = {tuple(row) for row in search_documents(*tables(spark, docs, items), 7).collect()}
    assert got == plain_search(docs, items, 7)


def test_repeated_rows_are_documents_of_their_own(spark):
    found = search_documents(*tables(spark, [(1, "one two"), (1, "one two"), (2, "three")], [("a", "two")])).collect()
    assert [(row["rank"], row["doc_id"]) for row in found] == [(1, 1), (2, 1)]


def test_empty_tables(spark):
    assert search_documents(*tables(spark, [], [("a", "b")])).count() == 0
    assert search_documents(*tables(spark, [(1, "b")], [])).count() == 0
