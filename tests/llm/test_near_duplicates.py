"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from jobmart.llm.near_duplicates import near_duplicates


def shingles(text, k):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def reference(docs, k, similarity):
    sets = {i: shingles(t, k) for i, t in docs}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) - 1e-9:
                a, b = sorted((group[i], group[j]))
                group = {n: a if g == b else g for n, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def made_up_docs():
    """Invented word sequences: copies with a few words changed, chained edits, short and odd texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(60))
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 8, 30, 120, 400]))]
        docs.append(" ".join(base))
        for _ in range(rng.randrange(7)):
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                base[rng.randrange(len(base))] = word()
            docs.append("  ".join(base).upper() if rng.random() < 0.3 else "\n".join(base))
    docs += [None, "", " \t\n", "one", "ONE", "one two", "Ärger x b", "ärger x b", "x" * 5000, None, ""]
    rng.shuffle(docs)
    return list(enumerate(docs, 100))


@pytest.mark.parametrize("words, similarity", [(3, 0.85), (5, 0.8)])
def test_equals_all_pairs(spark, words, similarity):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(df, words=words, similarity=similarity).collect()}
    assert got == reference(docs, words, similarity)


def test_large_family_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr("jobmart.llm.near_duplicates.BLOCK_ROWS", 7)
    rng = random.Random(1)
    base = [f"w{n}" for n in range(60)]
    docs = []
    for i in range(60):
        own = list(base)
        for _ in range(2):
            own[rng.randrange(60)] = f"v{rng.randrange(1000)}"
        docs.append((i, " ".join(own)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=3, similarity=0.85).collect()}
    assert got == reference(docs, 3, 0.85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
