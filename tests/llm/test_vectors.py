"""Vector groups and neighbours against all pairs, with unusable vectors among them."""

import math

import numpy as np

from jobmart.llm import multi_index, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(2)
    rows = []
    for i in range(60):
        base = rng.normal(size=8)
        rows += [(base + rng.normal(size=8) * 0.12).tolist() for _ in range(int(rng.integers(1, 6)))] + [base.tolist()] * (i % 3)
    rows = [(i, v, [0, 1, None][i // 50 % 3]) for i, v in enumerate(rows)]
    return rows + [(900, None, 0), (901, [0.0] * 8, 0), (902, [math.nan] * 8, 0), (903, [1.0] * 7 + [None], 0), (904, [1.0] * 3, 0), (905, [math.inf] + [1.0] * 7, 0)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 9)
    rows = vectors()
    good = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows if i < 900 and k is not None]
    links = {i: set() for i, _, _ in rows}
    for i, v, k in good:
        for j, w, m in good:
            if i != j and k == m and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates.vector_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert any(len(x) > 2 for x in links.values())


def test_neighbours_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CELL_ROWS", 10)
    monkeypatch.setattr(multi_index, "FIRST_ENTRIES", 15)
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 11)
    rows = vectors()
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i < 900]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in multi_index.nearest_neighbours(df, df.vec_id % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    want = {i: [(j, round(d, 9)) for d, j in sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in good if j != i)[:5]] for i, v in good if i % 10 == 0}
    assert got == want


def test_repeated_rows_and_other_widths(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0, 0.0], 0), (4, [2.0, 0.1, 0.0], 0), (5, [0.0, 1.0, 0.0], 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates.vector_near_duplicates(df).collect())
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
    near = multi_index.nearest_neighbours(df, df.vec_id.isin(2, 5), 2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in near] == [(2, 1), (2, 1), (5, 3), (5, 4)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_duplicates.vector_near_duplicates(empty).count() == 0
    assert multi_index.nearest_neighbours(empty, empty.vec_id == 0).count() == 0
