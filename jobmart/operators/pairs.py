"""Pairing rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(df: DataFrame, group: list[str], key: str, block_rows: int, guest: Column | None = None, among_hosts: bool = True) -> DataFrame:
    """Copy rows into tasks so that each pair of a group's rows meets in exactly one.

    Hosts meet each other (if `among_hosts`) and every guest; guests don't meet each
    other.  A group is cut into blocks of about `block_rows`, so a task never holds
    more than two blocks.  The result is dealt out by `group` and `_task` together, as
    grouping alone would leave all tasks of a group where the group was joined.  Adds `_task` (with `group`, the key to group by), `_left`
    (the side of a row) and `_within` (one block, each pair of whose rows counts).
    """
    rows = df.withColumn("_guest", F.lit(False) if guest is None else guest)
    blocks = rows.groupBy(*group).agg(
        F.ceil(F.count_if(~F.col("_guest")) / block_rows).cast("int").alias("_hosts"),
        F.ceil(F.count_if("_guest") / block_rows).cast("int").alias("_guests"),
    )
    own = F.pmod(F.xxhash64(F.lit(7), key), F.greatest(F.lit(1), F.when(F.col("_guest"), F.col("_guests")).otherwise(F.col("_hosts")))).cast("int")

    def upto(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def task(kind: int, a: Column, b: Column, left: Column) -> Column:
        return F.struct(F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b")).alias("_task"), left.alias("_left"), ((a == b) & F.lit(kind == 0)).alias("_within"))

    mine, hosts, guests = F.col("_own"), F.col("_hosts"), F.col("_guests")
    with_guests = F.transform(upto(guests), lambda g: task(1, mine, g, F.lit(True)))
    with_hosts = F.transform(upto(hosts), lambda h: task(0, F.least(mine, h), F.greatest(mine, h), mine <= h))
    as_guest = F.transform(upto(hosts), lambda h: task(1, h, mine, F.lit(False)))
    as_host = F.concat(with_hosts, with_guests) if among_hosts else with_guests
    placed = rows.join(blocks, group).withColumn("_own", own)
    placed = placed.withColumn("_tasks", F.when(F.col("_guest"), as_guest).otherwise(as_host))
    return placed.select("*", F.explode("_tasks").alias("_t")).select(*df.columns, "_t.*").repartition(*group, "_task")
