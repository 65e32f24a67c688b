"""Token ids of documents in packed files."""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm.packing import pack, unpack
from jobmart.llm.texts import WordIds, chunks, ready_workers, utf8_bytes

END_ID = 1
SEGMENT_IDS = 1 << 20
KEPT_WORDS = 250_000
CHUNK_BYTES = 4_000_000
# Letters whose lower case is one character below 256, then marks: two pieces to the tokenizer.
_letters = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_lower_letters = frozenset(c for c in _letters if c == c.lower())
_marks = string.punctuation

SEGMENTS = "segment long, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, block_starts array<long>, blocks binary"


class _Words(WordIds):
    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__(KEPT_WORDS)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # Words are kept here; to look them up in the library's own cache as well takes longer than it saves.
        self.model._resize_cache(0)
        letters = filter(str.isalpha, map(chr, range(256)))
        self.byte_letters = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters if c == c.lower()})

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """As `encode`, past the costly normalising and splitting where a word plainly needs none."""
        if not _lower_letters.issuperset(word):
            return self.encode(word)
        return np.array([token.id for token in self.model.tokenize(word.translate(self.byte_letters))], "<u4").tobytes()

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text.  Every word is looked up once, in lower case and without the marks after it."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = split.flatten().dictionary_encode()
        words = found.dictionary
        letters, marks = pc.utf8_rtrim(words, _marks), pc.utf8_ltrim(words, _letters)
        # The two overlap if anything else stands between them.
        plain = pc.equal(pc.add(pc.binary_length(letters), pc.binary_length(marks)), pc.binary_length(words))
        pieces = pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(letters), words), pc.if_else(plain, marks, "")]).dictionary_encode()
        ids = pa.array([self[piece] for piece in pieces.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary()).take(pieces.indices)
        whole = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary())).take(found.indices)
        _, starts, data = whole.buffers()
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in pairwise(ends)]


@functools.lru_cache(maxsize=1)
def _words(definition: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to a new folder, documents in ascending order of id.

    `tokenizer` is the definition (the JSON text) of a tokenizer that lower-cases, drops
    white space between words and never joins across it, nor letters with the marks
    after them; so words are encoded by themselves, frequent ones once per worker.
    Every document ends with id 1; a null text counts as empty.  Files are Parquet with
    one row per segment of about a million ids: its number, the ids before it in its
    file, the documents with their lengths, and the ids packed as `packing` describes,
    with an index of the blocks.  Spark commits files as tasks end, so a lost executor
    leaves none half-written.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number, before = _words(shared.value), TaskContext.get().partitionId() << 32, 0
        ids: list[bytes] = []
        held: list[int] = []
        size = 0

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            blocks, starts = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = {"segment": number, "first_id": before, "n_ids": sum(lengths), "doc_ids": held, "doc_lengths": lengths, "block_starts": starts, "blocks": blocks}
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            texts = batch.column(1)
            encoded = (found for a, b in chunks(utf8_bytes(texts)[1], CHUNK_BYTES) for found in words.encode_texts(texts[a:b]))
            for doc, found in zip(batch.column(0).to_pylist(), encoded):
                ids.append(found + end)
                held.append(doc)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, before, ids, held, size = number + 1, before + size, [], [], 0
        if ids:
            yield segment()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a folder of token files: `doc_id`, `start` and `ids`.

    `start` counts the ids of all documents before it; `ids` are its own as
    little-endian unsigned 32-bit integers.
    """
    ready_workers(spark)
    segments = spark.read.schema(SEGMENTS).parquet(path)
    part = F.shiftright("segment", 32)
    # One row per file.
    files = segments.groupBy(part.alias("part")).agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row["blocks"], np.array(row["block_starts"], np.int64), row["n_ids"]).astype("<u4")
                own = [ids[a:b].tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [pa.array([row["segment"] >> 32] * len(own), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["first_id"] + ends - lengths), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start", "ids"])

    docs = segments.mapInArrow(read, "part long, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(files.select("part", before.alias("before"))), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
