"""Byte-pair encoding of whole texts by SentencePiece models, from a table of prefixes."""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.texts import WordIds, ready_workers

SPACE = "▁"
KEPT_WORDS = 200_000
KEPT_PAIRS = 300_000
_spaced = re.compile(f"{SPACE}+[^{SPACE}]*")


class Vocabulary:
    """The pieces of a model, found in a text by an automaton, and which of them can stand side by side."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(" Ａ  ﬁ ") != f"{SPACE * 2}Ａ{SPACE * 2}ﬁ{SPACE}":
            raise ValueError("only models that leave texts as they are and put a space first are supported")
        special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], "<u4")
        self.ids = {processor.id_to_piece(i): i for i in range(processor.get_piece_size()) if not any(is_such(i) for is_such in special)}
        if not self.ids.keys() >= set("".join(self.ids)):
            raise ValueError("every character of a piece must be a piece as well")
        ranked = sorted(self.ids, key=lambda piece: -processor.get_score(self.ids[piece]))
        self.ranks = {piece: rank for rank, piece in enumerate(ranked)}
        #: Neighbouring characters inside pieces: a text can be cut between any others.
        self.inside = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece), piece))
        self.matches.make_automaton()
        self.stand_together = functools.lru_cache(KEPT_PAIRS)(self._stand_together)

    def _stand_together(self, left: str, right: str) -> bool:
        """Whether merging the joined text ends in just these two pieces (`left` may be empty)."""
        if left and left + right in self.ranks:
            return False
        return self._merged(left + right) == [piece for piece in (left, right) if piece]

    def _merged(self, text: str) -> list[str]:
        """Characters joined by rule: always the neighbours that form the best piece, the leftmost of equals."""
        parts, never = list(text), len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == never:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode_run(self, run: str) -> list[int]:
        """Ids of a text whose characters are all pieces.

        The encoding of each prefix ends in exactly one piece: the one that matches
        there and can stand after the last piece of what comes before it.
        """
        last, fits = [""] * (len(run) + 1), self.stand_together
        for end, (size, piece) in self.matches.iter(run):
            if not last[end + 1] and fits(last[end + 1 - size], piece):
                last[end + 1] = piece
        ids, at = [], len(run)
        while at:
            piece = last[at]
            ids.append(self.ids[piece])
            at -= len(piece)
        return ids[::-1]


class _Runs(WordIds):
    """Ids of texts that no piece's edge cuts further."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(KEPT_WORDS)
        self.vocabulary = vocabulary

    def encode_word(self, run: str) -> bytes:
        if run[0] not in self.vocabulary.ids:
            return self.vocabulary.byte_ids[np.frombuffer(run.encode(), np.uint8)].tobytes()
        return np.array(self.vocabulary.encode_run(run), "<u4").tobytes()


class _Words(WordIds):
    """Ids of words, a space before each."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(KEPT_WORDS)
        self.inside, self.runs = vocabulary.inside, _Runs(vocabulary)

    def encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.runs.encode_word(SPACE + word)
        word, inside = SPACE + word, self.inside
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in inside]
        return b"".join([self.runs[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)])])


@functools.lru_cache(maxsize=1)
def _words(model: bytes) -> _Words:
    return _Words(Vocabulary(model))


@functools.lru_cache(maxsize=1)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encode(text: str, words: _Words) -> bytes:
    if not text:
        return b""
    text = SPACE + text.replace(" ", SPACE)
    parts = [run[1:] for run in _spaced.findall(text)] if SPACE * 2 in text else text[1:].split(SPACE)
    return b"".join(map(words.__getitem__, parts))


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with each whole text's ids, begin and end marks included, as little-endian unsigned 32-bit integers.

    `model` is the content of a SentencePiece BPE model file with byte fallback.  A
    null or empty text has the two marks only.  The ids are the library's own, but
    a text of any length takes time in proportion to it.
    """
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        words = _words(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (words.runs.vocabulary.begin, words.runs.vocabulary.end))
        return pa.array([begin + _encode(text.as_py(), words) + end for text in texts], pa.binary())

    return docs.withColumn(ids_col, encode.asNondeterministic()(text_col))


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """`docs` with the text that the library decodes from each row's ids; null for null."""
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        decoder = _decoder(shared.value)
        return pa.array([None if ids is None else decoder.decode(np.frombuffer(ids, "<u4").tolist()) for ids in rows.to_pylist()], pa.string())

    return docs.withColumn(text_col, decode.asNondeterministic()(ids_col))
