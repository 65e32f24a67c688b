"""Near-duplicate descriptions: shingles, agreeing parts of their sets and verified Jaccard.

Reposts under new ids usually carry the same or almost the same
description.  For every job we look for the smallest job_id whose
description has a Jaccard similarity of at least `threshold` on word
3-shingles.

1. Jobs with identical shingle sets are grouped first, by a digest of the set (a
   grouped `min`, so a description repeated by a third of all jobs costs one
   group, not pairs).
2. Each distinct set is cut into parts by a hash of its shingles.  There is one part
   more than shingles by which two similar sets of that size can differ, so such sets
   agree in a whole part.
3. Sets that agree in a part are compared on their whole hashed shingles, block by
   block.  Large groups that agree, as texts of one template do, are joined where they
   overlap, so that a set is not compared anew for each of its parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators.components import connected_components
from jobmart.operators.pairs import pair_blocks
from jobmart.session import bound_batches, new_run_dir, ship_library

WORD = r"[\p{L}\p{N}]+"
BLOCK_ROWS = 500
BATCH_BYTES = 4_000_000


def words(text: Column) -> Column:
    """Maximal runs of letters and digits of the lowercased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)


def shingles(word_list: Column) -> Column:
    """Distinct 3-word shingles of a word array (the whole list when shorter; none when empty).

    Built from the array and two shifted copies of it with `zip_with`, so each
    word list is read a fixed number of times rather than once per shingle.
    """
    n = F.size(word_list)
    pairs = F.zip_with(word_list, F.slice(word_list, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    triples = F.zip_with(pairs, F.slice(word_list, 3, n), lambda p, c: F.concat(p, F.lit(" "), c))
    return (
        F.when(n == 0, F.array().cast("array<string>"))
        .when(n < 3, F.array(F.array_join(word_list, " ")))
        .otherwise(F.array_distinct(F.filter(triples, lambda t: t.isNotNull())))
    )


def _stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a fresh work folder and read back, so later branches reuse it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _part_keys(sets: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """(rep, key) for each part of each set; two sets as similar as `threshold` have a key in common.

    Sizes fall into classes.  A pair is found in the class of its smaller set, so a set
    is cut for each class that holds a size it may be the larger partner of.  If the
    smaller one has n shingles, the two differ by at most n * (1 - threshold) / threshold.
    """
    threshold = min(threshold, 0.999)
    hashes = sets["h"].flatten().to_numpy().view(np.uint64)
    sizes = sets["h"].value_lengths().to_numpy().astype(np.int64)
    width = -math.log(threshold)
    lowest, highest = (np.floor(np.log(n) / width).astype(np.int64) for n in (np.maximum(1, np.ceil(threshold * sizes - 1e-9)), sizes))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place, value = _mixed(hashes, 1), _mixed(hashes, 2)
    for step in range(int((highest - lowest).max(initial=-1)) + 1):
        size_class = lowest + step
        largest = np.exp((size_class + 1) * width)
        parts = np.where(size_class <= highest, np.floor(largest * (1 - threshold) / threshold + 1e-6).astype(np.int64) + 1, 0)
        starts = np.cumsum(parts) - parts
        used = parts[row] > 0
        at = starts[row[used]] + (place[used] % parts[row[used]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(parts.sum(), np.uint64)
        np.add.at(sums, at, value[used])
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = (size_class[owner] << 32) + np.arange(len(owner)) - starts[owner]
        keys = _mixed(sums + _mixed(number.astype(np.uint64), 3), 4).view(np.int64)
        yield pa.RecordBatch.from_pydict({"rep": sets["rep"].take(pa.array(owner)), "key": keys})


def _groups(sets: DataFrame, threshold: float) -> DataFrame:
    """(rep, group): groups of sets in which any two as similar as `threshold` meet."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _part_keys(batch, threshold)

    keys = sets.select("rep", "h").mapInArrow(cut, "rep string, key long").repartition("key")
    shared = keys.groupBy("key").agg(F.min("rep").alias("first"), F.max("rep").alias("last"), F.count("rep").alias("n")).where("first < last")
    members = _stored(keys.join(shared, "key"), "near_duplicates_members")
    # Two sets that agree in several parts need only one group.
    small = members.where(F.col("n") <= BLOCK_ROWS).select("rep", F.when(F.col("n") == 2, F.xxhash64("first", "last")).otherwise(F.col("key")).alias("group"))
    large = connected_components(members.where(F.col("n") > BLOCK_ROWS).select("rep", "first"))
    return small.unionByName(large.select(F.col("node").alias("rep"), F.xxhash64("component").alias("group"))).distinct()


def _first_alike(table: pa.Table, threshold: float) -> pa.Table:
    """(rep, found) for each set of a block pair that is similar to one with a smaller id: the smallest such id."""
    table = table.sort_by("rep")
    hashes = table["h"].combine_chunks()
    sizes = hashes.value_lengths().to_numpy()
    places = np.unique(hashes.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    left, within = table["_left"].to_numpy(), table["_within"][0].as_py()
    first, marked = np.full(len(sizes), -1), np.zeros(places.max() + 1, bool)
    for i in range(len(sizes) - 1):
        # Sets that have their first match need no other.
        if (first[i + 1 :] >= 0).all():
            break
        own, begin = places[starts[i] : starts[i + 1]], starts[i + 1]
        marked[own] = True
        shared = np.add.reduceat(marked[places[begin:]], starts[i + 1 : -1] - begin, dtype=np.int64)
        marked[own] = False
        alike = shared / (sizes[i + 1 :] + sizes[i] - shared) >= threshold
        if not within:
            alike &= left[i + 1 :] != left[i]
        first[i + 1 :][alike & (first[i + 1 :] < 0)] = i
    matched = np.flatnonzero(first >= 0)
    return pa.table({"rep": table["rep"].take(pa.array(matched)), "found": table["rep"].take(pa.array(first[matched]))})


def near_duplicates(jobs: DataFrame, threshold: float = 0.9, text_col: str = "job_description") -> DataFrame:
    """(job_id, dup_of): the smallest job_id with a similar description, itself included."""
    ship_library(jobs.sparkSession)
    bound_batches(jobs.sparkSession, BATCH_BYTES)
    # The word list is its own column, computed once per row.
    split = jobs.select("job_id", words(F.col(text_col)).alias("_words"))
    hashed = split.select(
        "job_id",
        F.array_sort(F.array_distinct(F.transform(shingles(F.col("_words")), lambda s: F.xxhash64(s)))).alias("h"),
    )
    # 128 bits: the same hash of the set from two starting values.
    digest = F.when(F.size("h") > 0, F.struct(F.xxhash64("h").alias("a"), F.xxhash64(F.lit(1), "h").alias("b")))
    hashed = _stored(hashed.withColumn("digest", digest), "near_duplicates_shingles")
    # 1. One row per distinct shingle set, led by its smallest job_id.
    sets = hashed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("job_id").alias("rep"), F.any_value("h").alias("h"))
    sets = _stored(sets, "near_duplicates_sets")
    # 2. and 3. Sets that agree in a part meet in a group, all pairs of which are verified exactly.
    blocks = pair_blocks(sets.select("rep", "h").join(_groups(sets, threshold), "rep"), ["group"], "rep", BLOCK_ROWS)
    found = blocks.groupBy("group", "_task").applyInArrow(lambda table: _first_alike(table, threshold), "rep string, found string")
    verified = found.groupBy("rep").agg(F.min("found").alias("found"))
    answer = sets.select("digest", "rep").join(verified, "rep", "left").select("digest", F.coalesce("found", "rep").alias("dup_of"))
    return hashed.select("job_id", "digest").join(answer, "digest", "left").select("job_id", F.coalesce("dup_of", "job_id").alias("dup_of"))
