"""Partitioning helpers for CPU-heavy row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over the cluster's cores when its scan yields fewer splits.

    Cleaning and tagging run dozens of regular expressions per row, so a
    table stored as one or two large row groups would keep all cores but one
    idle.  When the input already has at least `min_partitions` splits (the
    normal case for large tables) the frame is returned unchanged and no
    shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
