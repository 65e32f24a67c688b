"""Byte-level byte-pair encoding by merge ranks, and decoding."""

from __future__ import annotations

import base64
import functools
import heapq
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import WordIds, ready_workers

# How a text splits into pieces that are encoded by themselves.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
KEPT_WORDS = 100_000
LONG_PIECE = 256
# A space with white space on both sides belongs to a longer run, where words can't be cut apart.
_space_run = re.compile(r"\s \s")


def load_ranks(lines: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank; the rank is the token's id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours of the lowest rank join, leftmost first, as long as any can."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    never = len(ranks) + 1_000_000
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < never:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], never)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As `merge`, with a heap of pairs, so that time stays near the piece's length."""
    ends, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(len(piece) - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue  # one of the two has joined another since
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            before[end] = start
        for first, last in ((before[start], end), (start, ends[end] if end < len(piece) else 0)):
            if first >= 0 and last and (rank := ranks.get(piece[first:last])) is not None:
                heapq.heappush(heap, (rank, first, last))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class _Encoded(WordIds):
    """`lead` stands before each word."""

    def __init__(self, ranks: dict[bytes, int], lead: str = "", plain: _Encoded | None = None):
        super().__init__(KEPT_WORDS)
        self.ranks, self.lead, self.plain, self.pieces = ranks, lead, self if plain is None else plain, regex.compile(SPLIT)

    def encode_word(self, word: str) -> bytes:
        """Words that differ only in marks or a line end share the ids of what they have in common."""
        if word.isalpha():
            return np.array(merge((self.lead + word).encode(), self.ranks), "<u4").tobytes()
        bare = word.rstrip(".,;:!?")
        if bare != word and bare and bare[-1].isalnum():
            return self[bare] + self.plain[word[len(bare) :]]
        line, end, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return self[line] + self.plain[end] + self.plain[rest]
        return np.array([i for piece in self.pieces.findall(self.lead + word) for i in merge(piece.encode(), self.ranks)], "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _encoders(lines: str) -> tuple[_Encoded, _Encoded]:
    ranks = load_ranks(lines)
    plain = _Encoded(ranks)
    return plain, _Encoded(ranks, " ", plain)


@functools.lru_cache(maxsize=1)
def _tokens(lines: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(lines).items()}


def _encode(text: str, plain: _Encoded, spaced: _Encoded) -> bytes:
    if _space_run.search(text):
        return b"".join(map(plain.__getitem__, plain.pieces.findall(text)))
    first, *words = text.split(" ")
    return plain[first] + b"".join(map(spaced.__getitem__, words))


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with each whole text's ids as little-endian unsigned 32-bit integers (binary).

    `ranks` is the text of a rank file.  Each match of the split pattern is encoded
    by itself and there are no special tokens; a null text counts as empty.  Distinct
    words are merged once per worker, and a text's ids are theirs in order.
    """
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoders = _encoders(shared.value)
        return pa.array([_encode(text.as_py() or "", *encoders) for text in texts], pa.binary())

    return docs.withColumn(ids_col, encode.asNondeterministic()(text_col))


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """`docs` with the bytes that each row's ids stand for, their tokens joined; null for null."""
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = _tokens(shared.value)
        return pa.array([None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in rows.to_pylist()], pa.binary())

    return docs.withColumn(bytes_col, decode.asNondeterministic()(ids_col))
