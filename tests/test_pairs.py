"""Blocks of a large group are compared in many tasks."""

from pyspark.sql import functions as F

from jobmart.operators.pairs import pair_blocks


def test_one_large_group_is_spread_and_no_pair_is_lost(spark):
    rows = spark.range(600).select("id", F.lit(7).alias("family"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        # Without these, Spark would send so few rows everywhere or gather them in one task.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        grouped = pair_blocks(rows, ["family"], "id", 50).groupBy("family", "_task")
        found = grouped.agg(F.count_if("_left").alias("left"), F.count_if(~F.col("_left")).alias("right"), F.first("_within").alias("within")).withColumn("task", F.spark_partition_id())
        tasks = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r["task"] for r in tasks}) > 4
    assert sum(r["left"] * (r["left"] - 1) // 2 if r["within"] else r["left"] * r["right"] for r in tasks) == 600 * 599 // 2
