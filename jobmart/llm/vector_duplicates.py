"""Near-duplicate vectors: spherical k-means cells, compared block by block."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import ready_workers
from jobmart.llm.vectors import learn_centres, matrix, sample_matrix, vector_widths
from jobmart.operators.components import connected_components
from jobmart.operators.pairs import pair_blocks
from jobmart.session import checkpoint_dir

CELL_ROWS = 8_000
MAX_CELLS = 1_024
BLOCK_ROWS = 1_000


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def vector_near_duplicates(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors with equal labels whose cosine is at least `similarity`.

    Returns one row per row: the id, `n_links` (other vectors linked directly),
    `component_id` (smallest id reachable, itself included) and `kept`.  Vectors that
    are null, zero or hold null or non-finite components, and those without a label,
    link with nothing; others link with vectors of their own width only.  Rows that
    repeat an id are vectors of their own.

    Equal vectors of a label form a class that is compared once.  Each class lies in
    the cell of its nearest centre, and is a guest in every cell of a higher number
    that could hold a vector similar to it: the angle to the border between the
    cells decides, so no link is lost.  A task compares two blocks of a cell by
    matrix product and returns counts and one edge per vector, never pairs.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    found = rows.where(F.coalesce(F.size("vector"), F.lit(0)) <= 0).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for width in vector_widths(rows, "vector"):
        found = found.unionByName(_groups_of_width(rows.where(F.size("vector") == width), width, similarity))
    return found.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _groups_of_width(rows: DataFrame, width: int, similarity: float) -> DataFrame:
    """id, n_links and component_id of vectors with `width` components."""
    centres = learn_centres(sample_matrix(rows, "id", "vector", width), min(MAX_CELLS, math.ceil(max(1, rows.count()) / CELL_ROWS)), spherical=True)
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    reach = math.sqrt(max(0.0, 1 - similarity**2))

    @F.arrow_udf("digest binary, cell int, guest_in array<int>")
    def place(column: pa.Array) -> pa.Array:
        found, usable = matrix(column, width)
        nearness = (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-300)) @ centres.T if len(centres) else np.zeros((len(found), 1))
        cells = nearness.argmax(axis=1)
        lead = nearness[np.arange(len(found)), cells][:, None] - nearness
        near = (lead <= reach * gaps[cells] + 1e-9) & (np.arange(nearness.shape[1]) > cells[:, None]) if len(centres) else lead > 0
        return pa.array(
            [{"digest": hashlib.blake2b(v, digest_size=16).digest(), "cell": c, "guest_in": np.flatnonzero(n)} if ok else None for v, ok, c, n in zip(found, usable, cells.tolist(), near)],
            pa.struct([("digest", pa.binary()), ("cell", pa.int32()), ("guest_in", pa.list_(pa.int32()))]),
        )

    placed = rows.withColumn("p", place.asNondeterministic()("vector")).select("id", "label", "vector", "p.*").checkpoint()
    usable = placed.where("digest is not null and label is not null")
    alike = [F.any_value(c).alias(c) for c in ("vector", "cell", "guest_in")]
    firsts = usable.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), *alike).checkpoint()
    classes = firsts.select("label", "digest", F.col("id").alias("first"), "copies")
    cells = F.concat(F.array(F.struct("cell", F.lit(False).alias("guest"))), F.transform("guest_in", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("guest"))))
    members = firsts.select("id", "label", "vector", "copies", F.inline(cells))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, left = (table[c].to_numpy() for c in ("id", "copies", "_left"))
        found = matrix(table["vector"], width)[0]
        found /= np.linalg.norm(found, axis=1, keepdims=True)
        linked = found @ found.T >= similarity
        np.fill_diagonal(linked, False)
        if not table["_within"][0].as_py():
            linked &= left[:, None] != left
        some = np.flatnonzero(linked.any(axis=1))
        some = some[np.argsort(ids[some])]
        linked = linked[np.ix_(some, some)]
        return pa.table({"id": ids[some], "links": (linked * copies[some]).sum(axis=1, dtype=np.int64), "root": ids[some][_local_roots(linked)]})

    pairs = pair_blocks(members, ["label", "cell"], "id", BLOCK_ROWS, F.col("guest"))
    links = pairs.groupBy("label", "cell", "_task").applyInArrow(compare, "id long, links long, root long").checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "root")).select(F.col("node").alias("id"), "component")
    groups = classes.withColumnRenamed("first", "id").join(counts, "id", "left").join(components, "id", "left")
    groups = groups.select("label", "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    found = placed.select("id", "label", "digest").join(groups, ["label", "digest"], "left")
    component = F.coalesce("component", "id")
    return found.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
