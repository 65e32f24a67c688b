"""Shards of equal size that keep documents with equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.rows import number_rows
from jobmart.session import checkpoint_dir

# A text with more copies than this part of a shard's room is placed by hand,
# so there are at most so many of them per shard.
LARGE_PART = 100
# The line of documents whose text no other has.
SINGLE = -1


def _place_whole(groups: list[tuple[bytes, int]], free: list[int]) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
    """Place groups (digest, copies), largest first, where least room is left over.

    Returns the shard of each placed group, and the groups that fit nowhere.
    Takes the room from `free`.
    """
    placed, left = [], []
    for digest, copies in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [k for k, room in enumerate(free) if room >= copies]
        if fitting:
            shard = min(fitting, key=lambda k: free[k])
            free[shard] -= copies
            placed.append((digest, shard))
        else:
            left.append((digest, copies))
    return placed, left


def _cut(line: int, count: int, free: list[int]) -> list[tuple[int, int, int, int]]:
    """Ranges (line, start, stop, shard) for `count` documents, the emptiest shards first."""
    ranges, start = [], 0
    while start < count:
        shard = free.index(max(free))
        stop = min(count, start + free[shard])
        free[shard] -= stop - start
        ranges.append((line, start, stop, shard))
        start = stop
    return ranges


def _line_up(small: DataFrame, free: list[int]) -> DataFrame:
    """Add `shard` to small groups (digest, copies): laid end to end along the shards, fullest first.

    Groups that would lie across two shards get none; there is at most one per shard.
    """
    sizes = small.groupBy("copies").count()
    before = Window.orderBy(F.desc("copies")).rowsBetween(Window.unboundedPreceding, -1)
    # Few rows: sizes that differ, not groups.
    starts = sizes.select("copies", F.coalesce(F.sum(F.col("copies") * F.col("count")).over(before), F.lit(0)).alias("start"))
    first = F.col("start") + F.col("position") * F.col("copies")
    shard, begin = F.lit(None).cast("int"), 0
    for k in sorted(range(len(free)), key=lambda k: free[k]):
        shard = F.when((first >= begin) & (first + F.col("copies") <= begin + free[k]), k).otherwise(shard)
        begin += free[k]
    return number_rows(small, ["copies"], "digest", small.count()).join(starts, "copies").select("digest", "copies", shard.alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard, documents with equal texts together where they fit.

    Returns the id, `size` (UTF-8 bytes plus 1), `text_crc32`, `shard` and `slot`,
    which numbers a shard's documents from 0.  Shards' counts are at most one apart.
    A null text counts as empty.  Rows with a null or repeated id are documents too.

    Texts that fit in a shard are placed whole first.  One with more copies than a
    shard has room for then fills the emptiest and goes on in others, and documents
    with a text of their own take what is left.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")).checkpoint()
    total = facts.count()
    free = [total // shards + (k < total % shards) for k in range(shards)]
    groups = facts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    is_large = F.col("copies") > total / shards / LARGE_PART
    placed, left = _place_whole([(bytes(r["digest"]), r["copies"]) for r in groups.where(is_large).collect()], free)
    small = _line_up(groups.where(~is_large), free).checkpoint()
    for row in small.where("shard is not null").groupBy("shard").agg(F.sum("copies").alias("copies")).collect():
        free[row["shard"]] -= row["copies"]
    across, still_left = _place_whole([(bytes(r["digest"]), r["copies"]) for r in small.where("shard is null").collect()], free)
    cut = left + still_left
    ranges = [part for line, (_, copies) in enumerate(cut) for part in _cut(line, copies, free)]
    ranges += _cut(SINGLE, sum(free), free)
    by_hand = [(digest, shard, None) for digest, shard in placed + across] + [(digest, None, line) for line, (digest, _) in enumerate(cut)]
    homes = small.where("shard is not null").select("digest", "shard", F.lit(None).cast("int").alias("line"))
    homes = homes.unionByName(spark.createDataFrame(by_hand, "digest binary, shard int, line int"))
    known = facts.join(homes, "digest", "left").drop("digest").checkpoint()
    loose = number_rows(known.where("shard is null").drop("shard").withColumn("line", F.coalesce("line", F.lit(SINGLE))), ["line"], "id", total)
    parts = F.broadcast(spark.createDataFrame(ranges, "line int, start long, stop long, shard int"))
    seated = loose.join(parts, "line").where("position >= start and position < stop")
    columns = ["id", "size", "text_crc32", "shard"]
    everyone = known.where("shard is not null").select(columns).unionByName(seated.select(columns)).checkpoint()
    return number_rows(everyone, ["shard"], "id", total, name="slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
