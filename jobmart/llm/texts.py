"""Text columns as NumPy byte arrays inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from jobmart.session import ship_library

CHUNK_BYTES = 500_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_BATCH_ROWS = 1_000


def ready_workers(spark: SparkSession) -> None:
    """Send the library to the executors, and have texts reach their Python workers in small batches.

    Spark's usual 10,000 rows of long texts, with the arrays made from them, would
    take several hundred megabytes in each worker.
    """
    ship_library(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= MOST_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, str(MOST_BATCH_ROWS))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in a row, and where each text starts (with the end); a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def chunks(starts: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about `size` bytes each, so that working arrays stay small."""
    first, count = 0, len(starts) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, min(last, count)
        first = min(last, count)


class WordIds(dict):
    """Token ids of words as little-endian bytes, encoded when first met.

    Words come back all the time, but their number has no bound: the last `kept`
    words and those used again among the `kept` before stay.  Long words don't.
    """

    longest = 64

    def __init__(self, kept: int):
        self.kept, self.older = kept, {}

    def encode_word(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.encode_word(word)
        if len(word) <= self.longest:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids
