"""Writing tables as snapshots that readers switch to only once complete."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.sources.fs import exists


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not exist yet, and return the table read back.

    Reading back cuts the lineage, so later steps start from stored files and
    a lost executor only recomputes from here.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Snapshot:
    """A set of tables written together under `<root>/snapshots/<id>/`.

    A snapshot becomes live when a one-row record naming it is appended to
    `<root>/pointer`, after every table of the snapshot is fully written.
    Readers take the newest record, so they see the old set or the new set,
    never a mix.  Only Spark writes are used, so any shared file system works.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer_path(self) -> str:
        return self.root + "/pointer"

    def current_id(self) -> str | None:
        if not exists(self.spark, self._pointer_path()):
            return None
        rows = self.spark.read.schema("committed_at bigint, snapshot string").json(self._pointer_path())
        latest = rows.orderBy(F.desc("committed_at"), F.desc("snapshot")).first()
        return None if latest is None else latest["snapshot"]

    def table_path(self, name: str, snapshot_id: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{name}"

    def read(self, name: str, snapshot_id: str | None = None) -> DataFrame:
        sid = snapshot_id or self.current_id()
        if sid is None:
            raise FileNotFoundError(f"no snapshot under {self.root}")
        return self.spark.read.parquet(self.table_path(name, sid))

    def commit(self, tables: dict[str, DataFrame]) -> str:
        """Write every table, then publish the snapshot; raises if any write fails."""
        sid = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.parquet(self.table_path(name, sid))
        self.publish(sid)
        return sid

    def publish(self, sid: str) -> None:
        """Switch readers to a snapshot whose tables are all written."""
        record = self.spark.createDataFrame([(time.time_ns(), sid)], "committed_at bigint, snapshot string")
        record.coalesce(1).write.mode("append").json(self._pointer_path())
