"""Numbering rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000


def number_rows(df: DataFrame, groups: list[str], key: str, total: int, first: Column | None = None, name: str = "position") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order that reruns repeat.

    Rows come by `first` (few distinct values), then by a hash of `key`.  Each group
    is cut into hash buckets; only their counts are summed across a group, and rows
    are ranked inside one bucket, so a group may hold any share of the table.
    """
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    place = [*groups, "_first", "_bucket"]
    rows = df.withColumns({"_first": F.lit(0) if first is None else first, "_hash": F.xxhash64(key)}).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_first", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*place).count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("_hash", key))
    return rows.join(starts, place).withColumn(name, F.col("_start") + inside - 1).drop("_first", "_hash", "_bucket", "_start")


def order_rows(df: DataFrame, groups: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 0 by `order`, null first; no two rows may be equal in both.

    Rows are dealt out in ranges of the whole order, which cut a large group into
    many.  Rows are ranked inside a range, and only counts meet across a group.
    """
    ranged = df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*groups, "_range").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    keys = [F.col(c).alias(f"_{c}") for c in groups]
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order)) - 1)
    joined = ranked.join(starts.select(*keys, F.col("_range").alias("__range"), "_start"), [*same, F.col("_range") == F.col("__range")])
    return joined.select(*df.columns, (F.col("_start") + F.col("_rank")).alias(name))
