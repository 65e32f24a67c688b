"""Exact k-means on whole-number vectors; distance bounds decide which vectors need a search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import ready_workers
from jobmart.session import new_run_dir
from jobmart.sources.fs import delete_own
from jobmart.sources.storage import write_parquet

# Scaled components up to this size keep squared distances of any usual width inside 64 bits.
LARGEST = 2**26
# Bounds are kept in floating point, so they only decide where they do so clearly.
MARGIN = 1e-9
STATE = "id {id}, point array<int>, cluster int, second int, upper double, lower double"


def whole_number_points(column: Column, width: int, scale: int) -> tuple[Column, Column]:
    """The vector's components as floor(scale * x), and whether it has `width` usable ones."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit(f"a scaled component is beyond {LARGEST}")).cast("array<bigint>"))
    return checked.cast("array<int>"), F.coalesce((F.size(column) == width) & sound, F.lit(False))


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to one centre, or to a centre each."""
    apart = points - centres
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Nearest centres for vectors that carry bounds from the round before."""

    def __init__(self, centres: np.ndarray, before: np.ndarray | None = None):
        self.centres = centres
        self.apart = np.sqrt([squared(centres, c).astype(float) for c in centres])
        self.order = self.apart.argsort(axis=1, kind="stable")
        others = np.where(np.eye(len(centres), dtype=bool), np.inf, self.apart)
        self.half_gap = others.min(axis=1) / 2
        self.moved = np.zeros(len(centres)) if before is None else np.sqrt(squared(centres, before).astype(float))
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(centres))])

    def assign(self, points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring all four arrays up to date in place: own centre, next nearest one and bounds on both distances.

        A vector whose own centre is surely nearer than any other is left alone.
        """
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        safe = np.maximum(lower, self.half_gap[cluster]) * (1 - MARGIN)
        open_rows = np.flatnonzero(upper * (1 + MARGIN) >= safe)
        own = squared(points[open_rows], self.centres[cluster[open_rows]])
        upper[open_rows] = np.sqrt(own)
        still = upper[open_rows] * (1 + MARGIN) >= safe[open_rows]
        open_rows, own = open_rows[still], own[still]
        other = squared(points[open_rows], self.centres[second[open_rows]])
        closer = (other < own) | ((other == own) & (second[open_rows] < cluster[open_rows]))
        best, next_best = np.where(closer, second[open_rows], cluster[open_rows]), np.where(closer, cluster[open_rows], second[open_rows])
        near, far = np.where(closer, other, own), np.where(closer, own, other)
        for start in np.unique(best):
            rows = np.flatnonzero(best == start)
            found = self._scan(points[open_rows[rows]], start, next_best[rows], near[rows], far[rows])
            cluster[open_rows[rows]], second[open_rows[rows]], upper[open_rows[rows]], lower[open_rows[rows]] = found

    def _scan(self, points: np.ndarray, start: int, second: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple:
        """Search around centre `start`, the nearer of the two known ones, outwards.

        A centre further from `start` than the distance to `start` and to the second
        best together can't be among the two nearest.  That ball shrinks with each find.
        """
        if len(self.centres) == 1:
            return np.full(len(points), start), second, np.sqrt(near), np.full(len(points), np.inf)
        best, known, reach = np.full(len(points), start), second.copy(), np.sqrt(near)
        second, near, far = second.copy(), near.copy(), far.copy()
        rows = np.arange(len(points))
        for centre in self.order[start]:
            rows = rows[self.apart[start, centre] * (1 - MARGIN) <= reach[rows] + np.sqrt(far[rows])]
            if not len(rows):
                break
            fresh = rows[known[rows] != centre] if centre != start else rows[:0]
            distance = squared(points[fresh], self.centres[centre])
            wins = (distance < near[fresh]) | ((distance == near[fresh]) & (centre < best[fresh]))
            places = ~wins & (distance < far[fresh])
            won, placed = fresh[wins], fresh[places]
            second[won], far[won] = best[won], near[won]
            best[won], near[won] = centre, distance[wins]
            second[placed], far[placed] = centre, distance[places]
        return best, second, np.sqrt(near), np.sqrt(far)


def _moved_on(state: DataFrame, search: Search, kind: str) -> DataFrame:
    """`state` after one more assignment."""
    shared = state.sparkSession.sparkContext.broadcast(search)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            state = [batch[name].to_numpy().copy() for name in ("cluster", "second", "upper", "lower")]
            if batch.num_rows:
                shared.value.assign(points, *state)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["point"], *map(pa.array, state)], names=batch.schema.names)

    return state.mapInArrow(assign, STATE.format(id=kind))


def _next_centres(state: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centre's mean over its vectors, rounded down; a centre without any stays."""
    sums = [F.sum(F.col("point")[i].cast("long")) for i in range(centres.shape[1])]
    found = centres.copy()
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        found[cluster] = [total // count for total in totals]
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: str = "3:", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """K-means clusters of all vectors, the same on every run and any cluster of machines.

    Vectors take part with exactly `width` components, none null or non-finite, each
    turned into floor(scale * x); others give no row.  The first centres are the
    vectors with the smallest SHA-256 of `seed` and the id (rows without an id come
    last), fewer if there are fewer vectors.  Every round assigns all vectors to the
    nearest centre (ties: the smaller number) and moves the centres to the floored means.

    Returns `id_col`, `cluster`, `distance` (squared), `cluster_inertia` and `inertia`
    (distances summed over the cluster and over all) and `centroid_sha256` (of the
    comma-joined centre).  Repeated rows count as often as they occur.  Scaled
    components beyond 2**26 raise an error, as distances might not fit into 64 bits.

    Vectors carry their nearest two centres and bounds on the distances to them from
    round to round, in a table written anew each time, so a lost executor costs one
    round at most.  The driver holds the centres and nothing that grows with the rows.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    kind, folder = dict(vectors.dtypes)[id_col], new_run_dir(spark, "clusters")
    point, sound = whole_number_points(F.col(vector_col), width, scale)
    kept = vectors.where(sound).select(F.col(id_col).alias("id"), point.alias("point"))
    path = f"{folder}/0"
    state = write_parquet(kept.select("*", F.lit(0).alias("cluster"), F.lit(0).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")), path)
    drawn = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = state.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centres = np.array([row["point"] for row in first], np.int64).reshape(len(first), width)
    if len(first) > 1:
        state = state.withColumn("second", F.lit(1))
    before = None
    for number in range(1, rounds + 2 if first else 1):
        done, path = path, f"{folder}/{number}"
        state = write_parquet(_moved_on(state, Search(centres, before), kind), path)
        delete_own(spark, done)
        if number <= rounds:
            before, centres = centres, _next_centres(state, centres)
    place = F.array(*[F.array(*map(F.lit, centre.tolist())) for centre in centres])[F.col("cluster")] if first else F.col("point")
    apart = F.zip_with("point", place, lambda x, c: (x - c) * (x - c))
    found = state.select("id", "cluster", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"))
    totals = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = [(c, totals[c], sum(totals.values()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()) for c in totals]
    named = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
