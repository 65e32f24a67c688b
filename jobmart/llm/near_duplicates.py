"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import chunks, ready_workers, utf8_bytes
from jobmart.operators.components import connected_components
from jobmart.operators.pairs import pair_blocks
from jobmart.session import checkpoint_dir

BAND_ROWS = 8
# Share of linked pairs that may fall into no common bucket.
MISSED_PAIRS = 1e-4
BLOCK_ROWS = 500

_random = np.random.default_rng(20)
_LETTER = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE, _STEP, _MIX = (int(x) | 1 for x in _random.integers(2**61, 2**63, 3))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and where each text's words start (with the end).

    `between` tells for each byte value whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _powers(1 << max(19, int(len(data) - 1).bit_length()))
    letter = ~between[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins[edges] |= letter[edges]
    ends[edges - 1] |= letter[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[last + 1] - sums[first]) * down[first]), np.searchsorted(first, starts)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `words` words as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle, one without
    words an empty set.
    """
    data, starts = utf8_bytes(column)
    sets = []
    for a, b in chunks(starts):
        hashes, at = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined = joined * np.uint64(_STEP) + hashes[k : k + len(joined)]
        joined = _mixed(joined)
        for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
            if 0 < j - i < words:
                short = functools.reduce(lambda x, y: (x * _STEP + int(y)) % 2**64, hashes[i:j], j - i)
                sets.append(_mixed(np.array([short], np.uint64)))
            else:
                sets.append(np.unique(joined[i : max(i, j - words + 1)]))
    return sets


def _band_count(similarity: float) -> int:
    return math.ceil(math.log(MISSED_PAIRS) / math.log1p(-(min(similarity, 0.999) ** BAND_ROWS)))


@functools.lru_cache(maxsize=2)
def _donors(bins: int) -> np.ndarray:
    """For each attempt, the bin from which an empty bin borrows its value."""
    return np.random.default_rng(bins).integers(0, bins, (8 * bins, bins), np.int32)


def _bands(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Bucket keys of each set: minima of equal hash ranges, empty ranges borrowing from filled ones."""
    bins = bands * BAND_ROWS
    minima = np.zeros((len(sets), bins), np.uint64)
    for row, values in zip(minima, sets):
        place = ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        lowest = np.flatnonzero(np.diff(place, prepend=-1))
        row[place[lowest]] = values[lowest]
    rows, empty = np.nonzero(minima == 0)
    filled, donors = minima.copy(), _donors(bins)
    for attempt in donors:
        if not len(rows):
            break
        found = minima[rows, attempt[empty]]
        filled[rows, empty] = found
        rows, empty = rows[found == 0], empty[found == 0]
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands))
    for k in range(BAND_ROWS):
        keys = keys * np.uint64(_STEP) + filled[:, k::BAND_ROWS]
    return _mixed(keys).view(np.int64)


def _signatures(words: int, similarity: float):
    """A column function: set size, digest of the set, and bucket keys.

    Sets too small to be similar to any other without being equal get no keys.
    """
    bands, least = _band_count(similarity), similarity / (1 - similarity) if similarity < 1 else math.inf
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    @F.arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        sizes = np.array([len(s) for s in sets], np.int64)
        digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
        wide = np.flatnonzero(sizes >= least - 1e-9)
        keys = _bands([sets[i] for i in wide], bands) if len(wide) else np.zeros((0, bands), np.int64)
        lengths = np.zeros(len(sets) + 1, np.int32)
        lengths[wide + 1] = bands
        buckets = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(keys.ravel()))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(digests, pa.binary()), buckets], fields=list(kind))

    return sign.asNondeterministic()


def _linked(sets: list[np.ndarray], left: np.ndarray, within: bool, similarity: float) -> np.ndarray:
    """Component label of each set, links being pairs of sides (or any pair `within` a block) as similar as asked.

    Sets outside the largest component are compared with all others; pairs inside
    it need no look, as they are linked already.
    """
    sizes = np.array([len(s) for s in sets])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    labels, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    marked = np.zeros(len(places) and places.max() + 1, bool)
    while waiting.any():
        open_rows = np.flatnonzero(waiting & (labels != np.bincount(labels).argmax()))
        if not len(open_rows):
            break
        i = open_rows[0]
        waiting[i] = False
        own = places[starts[i] : starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[places], starts[:-1], dtype=np.int64)
        marked[own] = False
        alike = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
        if not within:
            alike &= left != left[i]
        joined = np.unique(labels[alike | (np.arange(len(sets)) == i)])
        labels[np.isin(labels, joined)] = joined[0]
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by shingle sets of at least the given Jaccard similarity.

    Returns one row per row of `docs`: the id, `n_shingles`, `component_id` (smallest
    id reachable by links, itself included) and `kept` (the document is that one).
    Words are runs of non-white-space, A-Z lower-cased.  Texts that are null or hold
    no word link with nothing; repeated rows link as any equal texts do; other
    columns are ignored.

    1. Documents with equal sets form one class; only its smallest id goes on.
    2. One-permutation MinHash with optimal densification gives each class its
       buckets.  Members of a bucket get one edge to its smallest member, so edges
       grow with the members, not with their pairs.
    3. Classes connected by such edges form a family.  Inside it, blocks of whole
       shingle sets are compared, so a pair is linked if and only if it is similar.
       All pairs of a bucket are in one family, whichever member was its smallest.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = texts.select("id", _signatures(words, similarity)("text").alias("s")).select("id", "s.*").checkpoint()
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.any_value("buckets").alias("buckets"))
    members = classes.select("first", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("first").alias("centre"), F.max("first").alias("last")).where("centre < last").drop("last")
    stars = members.join(centres, "bucket").where("first <> centre").select("first", "centre")
    families = connected_components(stars).select(F.col("node").alias("id"), F.col("component").alias("family"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        labels = _linked(shingle_sets(table["text"], words), table["_left"].to_numpy(), table["_within"][0].as_py(), similarity)
        order = np.argsort(ids, kind="stable")
        roots, at = np.unique(labels[order], return_index=True)
        return pa.table({"id": ids, "root": ids[order][at][np.searchsorted(roots, labels)]})

    whole = texts.join(families, "id")
    links = pair_blocks(whole, ["family"], "id", BLOCK_ROWS).groupBy("family", "_task").applyInArrow(compare, "id long, root long")
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    firsts = classes.select("digest", "first").join(components, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    found = signed.select("id", "n_shingles", "digest").join(firsts, "digest", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
