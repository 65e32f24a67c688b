"""Per-micro-batch tables with atomic, repeatable commits, merged as they grow old.

A streaming job that writes from `foreachBatch` opens a `BatchLog` for each
attempt at a batch.  The attempt's tables go to
`<root>/<table>/batch_id=<n>/attempt=<id>/` and, once all are written, a marker
goes to `<root>/_committed/batch_id=<n>/attempt=<id>/`.  Readers only see rows of
marked attempts, so a batch is visible whole or not at all.

Spark re-runs a batch with the same id and the same input after a failure.  The
re-run is a new attempt beside the old one, and readers take one attempt of each
batch, so nothing is overwritten and nothing is applied twice.

Every tenth batch is followed by a merge of the last ten, every hundredth by one of
the last hundred, and so on.  A merge keeps only rows that can still matter.  Readers
open the largest merges that fit, so they read a few dozen folders after any number
of batches, and a row is written again only once for each tenfold of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.fs import folder_names
from jobmart.sources.storage import write_parquet

BATCH_COL = "batch_id"
MERGED_AT_ONCE = 10


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The letter in front keeps an id of digits from being read as a number.
        self.attempt = f"a{uuid.uuid4().hex}"

    def _folder(self, table: str, part: str, attempt: str | None = None) -> str:
        return f"{self.root}/{table}/{part}/attempt={attempt or self.attempt}"

    def save(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one table of this attempt at a batch and return it read back."""
        return write_parquet(df, self._folder(table, f"{BATCH_COL}={batch_id}"))

    def commit(self, batch_id: int) -> None:
        """Show readers all tables saved for the batch."""
        self.save("_committed", batch_id, self.spark.range(1))

    def merge(self, batch_id: int, tables: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Merge the batches up to a committed one if its turn has come; each function drops rows that can't matter any more."""
        if (batch_id + 1) % MERGED_AT_ONCE:
            return
        size = MERGED_AT_ONCE
        while (batch_id + 1) % (size * MERGED_AT_ONCE) == 0:
            size *= MERGED_AT_ONCE
        part = f"merged={batch_id + 1 - size}-{batch_id}"
        for table, reduce in tables.items():
            write_parquet(reduce(self.read(table, batch_id + 1 - size, batch_id)), self._folder(table, part))
        write_parquet(self.spark.range(1), self._folder("_committed", part))

    def parts(self, first: int = 0, last: int | None = None) -> list[str]:
        """The fewest committed parts that hold the batches from `first` to `last`."""
        batches, merges = set(), {}
        for name in folder_names(self.spark, f"{self.root}/_committed"):
            kind, _, numbers = name.partition("=")
            if kind == BATCH_COL:
                batches.add(int(numbers))
            elif kind == "merged":
                start, end = map(int, numbers.split("-"))
                merges.setdefault(start, []).append(end)
        last = max(batches, default=-1) if last is None else last
        found, at = [], first
        while at <= last:
            ends = [end for end in merges.get(at, []) if end <= last]
            if ends:
                found.append(f"merged={at}-{max(ends)}")
            elif at in batches:
                found.append(f"{BATCH_COL}={at}")
            at = max(ends, default=at) + 1
        return found

    def read(self, table: str, first: int = 0, last: int | None = None) -> DataFrame:
        """Rows of `table` from the committed batches, all unless limited."""
        parts = self.parts(first, last)
        if not parts:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        return self.spark.read.parquet(*[self._folder(table, part, self._attempt_of(part)) for part in parts])

    def newest(self, table: str, before: int | None = None) -> DataFrame | None:
        """The table of the latest committed batch alone (before a given one), for tables that each batch writes whole."""
        done = [int(name.partition("=")[2]) for name in folder_names(self.spark, f"{self.root}/_committed") if name.startswith(BATCH_COL)]
        done = [number for number in done if before is None or number < before]
        if not done:
            return None
        part = f"{BATCH_COL}={max(done)}"
        return self.spark.read.parquet(self._folder(table, part, self._attempt_of(part)))

    def _attempt_of(self, part: str) -> str:
        return max(folder_names(self.spark, f"{self.root}/_committed/{part}")).partition("=")[2]
