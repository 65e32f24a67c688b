"""Ranked search for terms over documents signed by bit-sliced Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.near_duplicates import word_hashes
from jobmart.llm.texts import chunks, ready_workers, utf8_bytes
from jobmart.session import new_run_dir

# A document's signature holds each of its terms once for every level that the term's count reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])
PROBES = 4
# About 8 bits for each entry, so that some 2% of absent terms seem present.
BITS_PER_ENTRY = 8
BLOCK_DOCS, BLOCK_TERMS = 1024, 500_000
# Texts of queries searched at once, in bytes: their terms are sent to every worker.
QUERY_BYTES = 1_000_000
INDEX = "width int, ids array<{id}>, lengths binary, slices binary, starts binary, terms binary, counts binary"

_BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_random = np.random.default_rng(13)
_PROBE, _LEVEL = (_random.integers(1, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (PROBES, len(LEVELS)))


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct terms as sorted hashes, their counts, and the number of all its terms."""
    data, starts = utf8_bytes(column)
    for a, b in chunks(starts):
        hashes, at = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], _BETWEEN)
        for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
            yield *np.unique(hashes[i:j], return_counts=True), j - i


def places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices that tell of each term at a level, one row for each probe."""
    mixed = (terms * _LEVEL[level]) ^ (terms >> np.uint64(31))
    return ((mixed * _PROBE[:, None]) >> np.uint64(64 - (width - 1).bit_length())).astype(np.int64)


def _signed_block(width: int, docs: list[tuple]) -> dict:
    """Documents of about equal size as one row: slice i holds bit i of every document's filter."""
    bits = np.zeros((width, len(docs)), bool)
    for column, (_, terms, counts, _) in enumerate(docs):
        for level, least in enumerate(LEVELS):
            reached = terms[counts >= least]
            if not len(reached):
                break
            bits[places(reached, level, width).ravel(), column] = True
    ids, terms, counts, lengths = zip(*docs)
    return {
        "width": width,
        "ids": list(ids),
        "lengths": np.array(lengths, np.int64).tobytes(),
        "slices": np.packbits(bits, axis=1).tobytes(),
        "starts": np.cumsum([0, *map(len, terms)]).tobytes(),
        "terms": np.concatenate(terms).tobytes(),
        "counts": np.concatenate(counts).astype(np.uint32).tobytes(),
    }


def index_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the index of all whole texts to `path`, which must not exist yet.

    Documents without a term are left out.  Each row holds a block of documents of
    about equal size: their filters cut into slices, so that one term is looked up in
    all of them at once, and behind them the exact terms and counts.
    """
    ready_workers(docs.sparkSession)
    schema = INDEX.format(id=dict(docs.dtypes)[id_col])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        held: dict[int, int] = {}
        for batch in batches:
            for doc_id, (terms, counts, length) in zip(batch["id"].to_pylist(), term_counts(batch["text"])):
                if not length:
                    continue
                entries = int(np.searchsorted(LEVELS, counts, "right").sum())
                width = 1 << max(6, (entries * BITS_PER_ENTRY - 1).bit_length())
                waiting.setdefault(width, []).append((doc_id, terms, counts, length))
                held[width] = held.get(width, 0) + len(terms)
                if len(waiting[width]) == BLOCK_DOCS or held[width] >= BLOCK_TERMS:
                    held.pop(width)
                    yield as_batch(_signed_block(width, waiting.pop(width)))
        yield from (as_batch(_signed_block(*block)) for block in waiting.items())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = pa.schema([("width", pa.int32()), ("ids", pa.list_(_arrow_kind(rows))), *((name, pa.binary()) for name in ("lengths", "slices", "starts", "terms", "counts"))])

    def as_batch(block: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([block], schema=kinds)

    rows.mapInArrow(sign, schema).write.parquet(path)


def _arrow_kind(rows: DataFrame) -> pa.DataType:
    return rows.select("id").limit(0).toArrow().schema.field("id").type


class _Block:
    """One row of the index, and the scores of its documents."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids, self.width = row["ids"], row["width"]
        self.lengths, self.starts = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["starts"], np.int64)
        self.slices = np.frombuffer(row["slices"], np.uint8).reshape(self.width, -1)
        self.terms, self.counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32)
        self.norms = 50 + 50 * self.lengths * documents // terms

    def present(self, terms: np.ndarray, level: int) -> np.ndarray:
        """For each term and document, whether the term may reach the level; never wrongly no."""
        found = np.bitwise_and.reduce(self.slices[places(terms, level, self.width)], axis=0)
        return np.unpackbits(found, axis=1, count=len(self.ids)).astype(bool)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What each term adds to each document's score at most."""
        levels, rows = np.zeros((len(terms), len(self.ids)), np.int8), np.arange(len(terms))
        for level in range(len(LEVELS)):
            reached = self.present(terms[rows], level) & (levels[rows] == level)
            levels[rows] += reached
            rows = rows[reached.any(axis=1)]
            if not len(rows):
                break
        most = [np.zeros_like(self.norms), *(part_score(LEVELS[i] - 1, self.norms) for i in range(1, len(LEVELS))), np.full_like(self.norms, 1_000_000)]
        return weights[:, None] * np.array(most)[levels, np.arange(len(self.ids))]

    def score(self, column: int, terms: np.ndarray, weights: np.ndarray) -> int:
        own = slice(self.starts[column], self.starts[column + 1])
        at = np.minimum(np.searchsorted(self.terms[own], terms), own.stop - own.start - 1)
        counts = np.where(self.terms[own][at] == terms, self.counts[own][at], 0).astype(np.int64)
        return int((weights * part_score(counts, self.norms[column])).sum())


def part_score(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The share of a term's weight (in millionths) that its count in a document earns."""
    return 1_000_000_000 * count // (1000 * count + 20 * norm)


class _Ranking:
    """The `k` best documents of one item so far: highest score, then smallest id (null first)."""

    def __init__(self, k: int):
        self.k, self.best = k, []

    def least(self) -> int:
        """The score that a further document must reach."""
        return 1 if len(self.best) < self.k else -self.best[-1][0]

    def add(self, found: list[tuple[int, object]]) -> None:
        ranked = [(-score, doc_id is not None, doc_id) for score, doc_id in found if score > 0]
        self.best = sorted([*self.best, *ranked], key=lambda x: x if x[1] else x[:2])[: self.k]


def _search_block(block: _Block, terms: np.ndarray, weights: np.ndarray, items: list[np.ndarray], rankings: list[_Ranking]) -> None:
    """Score, for each item, the documents that can still enter its ranking, the most promising first."""
    most = block.bounds(terms, weights)
    for places, ranking in zip(items, rankings):
        bounds = most[places].sum(axis=0)
        likely = np.flatnonzero(bounds >= ranking.least())
        likely = likely[np.argsort(-bounds[likely], kind="stable")]
        while len(likely):
            now, likely = likely[: ranking.k], likely[ranking.k :]
            ranking.add([(block.score(column, terms[places], weights[places]), block.ids[column]) for column in now.tolist()])
            likely = likely[bounds[likely] >= ranking.least()]


def _search(index: DataFrame, items: DataFrame, totals: tuple[int, int], k: int, kinds: tuple[str, str]) -> DataFrame:
    """The best documents of a set of items whose texts fit into a worker."""
    spark, (documents, all_terms) = index.sparkSession, totals
    table = items.toArrow()
    pooled: dict = {}
    for item, (terms, _, _) in zip(table["item"].to_pylist(), term_counts(table["text"])):
        pooled[item] = np.union1d(pooled.get(item, terms), terms)
    names = list(pooled)
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *pooled.values()]))
    asked = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked.value) + 1, np.int64)
        for batch in batches:
            for row in batch["terms"]:
                held = np.frombuffer(row.as_py(), np.uint64)
                at = np.searchsorted(asked.value, held)
                found += np.bincount(at[asked.value[np.minimum(at, len(asked.value) - 1)] == held], minlength=len(found))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["term", "documents"])

    holding = np.zeros(len(terms), np.int64)
    if len(terms):
        for row in index.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
            holding[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((terms, weights, [np.searchsorted(terms, pooled[name]) for name in names]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, places = shared.value
        rankings = [_Ranking(k) for _ in places]
        for batch in batches:
            for row in batch.to_pylist():
                _search_block(_Block(row, documents, all_terms), terms, weights, places, rankings)
        rows = [(number, doc_id, -score) for number, ranking in enumerate(rankings) for score, _, doc_id in ranking.best]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), id_kind, pa.int64()))], names=["number", "id", "score"])

    id_kind = _arrow_kind(index.select(F.explode("ids").alias("id")))
    found = index.mapInArrow(search, f"number int, id {kinds[1]}, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    numbers = spark.createDataFrame(list(enumerate(names)), f"number int, item {kinds[0]}")
    return ranked.join(F.broadcast(numbers), "number").select("item", "rank", "id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """For each item, the `k` documents that hold its terms best: item, `rank`, document, `score`.

    Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased, taken
    from whole texts and told apart by 64-bit hashes.  A term weighs more the fewer
    documents hold it; it earns the more of its weight the oftener it occurs and the
    shorter the document is.  All arithmetic after the weights is in whole numbers, so
    results are the same everywhere.  Equal scores go by document id, a null id first.
    Documents that share no term with an item are not listed.  Rows of `items` with
    the same id are one item with the terms of all; null texts have none.  Repeated
    rows of `docs` are documents of their own.

    Every worker adds up weighted filter slices into upper bounds and scores exactly
    only documents whose bound reaches its best `k` so far; the best of all workers are
    then ranked.  Large sets of items are searched in blocks of `QUERY_BYTES`.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "signatures")
    index_documents(docs, path, id_col, text_col)
    index = spark.read.parquet(path)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(row, np.int64) for row in batch["lengths"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(len, lengths))], "terms": [int(sum(x.sum() for x in lengths))]})

    totals = tuple(index.select("lengths").mapInArrow(sums, "documents long, terms long").agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())
    asked = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES) or 1
    kinds = dict(asked.dtypes)["item"], dict(docs.dtypes)[id_col]
    found = None
    for block in range(blocks):
        part = _search(index, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), totals, k, kinds)
        found = part if found is None else found.union(part)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
