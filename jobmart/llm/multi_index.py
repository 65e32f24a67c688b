"""Nearest neighbours through an inverted multi-index."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.texts import ready_workers
from jobmart.llm.vectors import learn_centres, matrix, sample_matrix, usable_vectors, vector_widths
from jobmart.operators.pairs import pair_blocks
from jobmart.session import checkpoint_dir

CELL_ROWS = 2_000
MAX_CENTRES = 64
BLOCK_ROWS = 4_000
# Entries in the cells that a query looks at first.
FIRST_ENTRIES = 1_000


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1))


def nearest_cells(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: int) -> list[int]:
    """Cells by growing sum of a query's distances to both centres, until they hold enough entries.

    `first` and `second` are the distances to each half's centres; a heap holds the
    pairs next in turn, each the neighbour of one already taken.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if entries[cell]:
            cells.append(cell)
            held += int(entries[cell])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (first[a[step[0]]] + second[b[step[1]]], *step))
    return cells


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest other rows by Euclidean distance of each row for which `queries` holds.

    Returns `query_id`, `rank` (from 1), the id and `score` (the distance), ties by
    smaller id.  Vectors that are null, zero or hold null or non-finite components
    take no part; others are compared with those of their own width.  Rows with the
    query's own id are never its neighbours.

    Both halves of the vectors are quantised separately by centres learned from a
    bounded sample; a pair of centres is a cell.  A query first looks through the
    cells whose centres are nearest.  The distance of its k-th find then rules out
    cells that lie wholly beyond it, and all others are searched, so the result is
    that of a full comparison.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    found = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    for width in vector_widths(rows, "vector"):
        found = found.union(_nearest_of_width(rows.where(F.size("vector") == width), width, k))
    return found


def _nearest_of_width(rows: DataFrame, width: int, k: int) -> DataFrame:
    """`nearest_neighbours` among vectors with `width` components."""
    sample, half = sample_matrix(rows, "id", "vector", width), width // 2
    count = min(MAX_CENTRES, max(1, round(math.sqrt(rows.count() / CELL_ROWS))))
    halves = [learn_centres(part, count) for part in (sample[:, :half], sample[:, half:])]
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    across = len(halves[1])

    @F.arrow_udf("cell int, off_first double, off_second double")
    def encode(column: pa.Array) -> pa.Array:
        found = matrix(column, width)[0]
        near = [_squares(part, centres) for part, centres in zip((found[:, :half], found[:, half:]), halves)]
        first, second = (n.argmin(axis=1) for n in near)
        cells = (first * across + second).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(cells), *(pa.array(np.sqrt(n.min(axis=1))) for n in near)], names=["cell", "off_first", "off_second"])

    index = rows.where(usable_vectors(F.col("vector"), width)).withColumn("c", encode.asNondeterministic()("vector")).select("id", "vector", "asks", "c.*").checkpoint()
    # One row per cell: how many entries it has and how far they lie from its centres.
    cells = index.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("off_first"), F.max("off_second")).toArrow().to_pydict()
    entries, spread = np.zeros(len(halves[0]) * across, np.int64), np.zeros((2, len(halves[0]) * across))
    at = np.array(cells["cell"], dtype=np.int64)
    entries[at], spread[0, at], spread[1, at] = cells["n"], cells["max(off_first)"], cells["max(off_second)"]

    def distances(column: pa.Array) -> list[np.ndarray]:
        found = matrix(column, width)[0]
        return [_squares(part, centres) for part, centres in zip((found[:, :half], found[:, half:]), halves)]

    @F.arrow_udf("array<int>")
    def first_cells(column: pa.Array) -> pa.Array:
        return pa.array([nearest_cells(a, b, entries, FIRST_ENTRIES) for a, b in zip(*distances(column))], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def other_cells(column: pa.Array, limits: pa.Array, visited: pa.Array) -> pa.Array:
        result = []
        for a, b, limit, cells in zip(*distances(column), limits.to_numpy(zero_copy_only=False), visited):
            least = np.maximum(0, np.repeat(np.sqrt(a), across) - spread[0]) ** 2 + np.maximum(0, np.tile(np.sqrt(b), len(a)) - spread[1]) ** 2
            open_cells = (entries > 0) & (least <= limit**2 * (1 + 1e-9) + 1e-9)
            open_cells[cells.values.to_numpy()] = False
            result.append(np.flatnonzero(open_cells))
        return pa.array(result, pa.list_(pa.int32()))

    def compare(table: pa.Table) -> pa.Table:
        ids, left = table["id"].to_numpy(), table["_left"].to_numpy()
        found = matrix(table["vector"], width)[0]
        have, points = ids[left], found[left]
        best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, point in zip(ids[~left], found[~left]):
            rough = ((points - point) ** 2).sum(axis=1)
            rough[have == query] = np.inf
            near = np.flatnonzero(rough <= np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1])
            near = near[np.isfinite(rough[near])]
            near = near[np.lexsort((have[near], rough[near]))][:k]
            best.append((np.full(len(near), query), have[near], np.sqrt(rough[near])))
        queries, others, scores = (np.concatenate(x) for x in zip(*best)) if best else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": queries, "id": others, "score": scores})

    def search(asked: DataFrame) -> DataFrame:
        """`asked`: id, vector, cells."""
        guests = asked.select("id", "vector", F.explode("cells").alias("cell"), F.lit(True).alias("guest"))
        both = index.select("id", "vector", "cell", F.lit(False).alias("guest")).unionByName(guests)
        tasks = pair_blocks(both, ["cell"], "id", BLOCK_ROWS, F.col("guest"), among_hosts=False)
        return tasks.groupBy("cell", "_task").applyInArrow(compare, "query_id long, id long, score double")

    asking = index.where("asks").select("id", "vector", first_cells("vector").alias("cells")).checkpoint()
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    near = search(asking).withColumn("rank", order).where(F.col("rank") <= k).checkpoint()
    limits = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("limit"))
    rest = asking.join(limits, "id", "left").withColumn("cells", other_cells("vector", F.coalesce("limit", F.lit(math.inf)), "cells"))
    found = near.drop("rank").unionByName(search(rest.select("id", "vector", "cells"))).withColumn("rank", order).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "id", "score")
