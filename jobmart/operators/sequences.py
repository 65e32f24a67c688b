"""Common orders in which companies begin to hire for job categories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import new_run_dir
from jobmart.sources.storage import write_parquet


def category_entries(jobs: DataFrame) -> DataFrame:
    """The day on which each company first hired for each category, of companies with two or more."""
    known = jobs.where("company_name <> 'Not specified' and job_category is not null and date_posted is not null")
    entries = known.groupBy("company_name", "job_category").agg(F.min("date_posted").alias("day"))
    return entries.join(entries.groupBy("company_name").count().where("count > 1"), "company_name", "left_semi")


def hiring_sequences(jobs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every list of categories that at least two companies, and `min_share` of them, entered in that order.

    A company enters a category once, so it follows a pattern in one way at most.
    Patterns grow by one category a round: the companies following a frequent pattern
    are joined with the categories they entered later.  Only steps that are frequent
    by themselves are tried, as a pattern can't be more common than any part of it.
    """
    spark = jobs.sparkSession
    out = new_run_dir(spark, "hiring_sequences")
    entries = write_parquet(category_entries(jobs), os.path.join(out, "entries"))
    companies = entries.select("company_name").distinct().count()
    later = entries.select("company_name", F.col("job_category").alias("next"), F.col("day").alias("next_day"))
    following = entries.select("company_name", F.array("job_category").alias("pattern"), "day")
    known = following.groupBy("pattern").agg(F.count(F.lit(1)).alias("companies"))
    steps, length = None, 1
    while True:
        length += 1
        grown = following.join(later, "company_name").where("next_day > day")
        if steps is not None:
            grown = grown.where(F.element_at("pattern", -1) != F.col("next")).withColumn("step", F.array(F.element_at("pattern", -1), F.col("next"))).join(steps, "step", "left_semi")
        grown = grown.select("company_name", F.array_append("pattern", F.col("next")).alias("pattern"), F.col("next_day").alias("day"))
        grown = write_parquet(grown, os.path.join(out, f"following-{length}"))
        counts = grown.groupBy("pattern").agg(F.count(F.lit(1)).alias("companies")).withColumn("share", F.col("companies") / F.lit(max(companies, 1)))
        frequent = counts.where((F.col("companies") > 1) & (F.col("share") >= min_share))
        parts = known.select(F.col("pattern").alias("_part"), F.col("companies").alias("_all"))
        found = frequent.join(parts, F.slice("pattern", 1, length - 1) == F.col("_part")).select("pattern", "companies", "share", (F.col("companies") / F.col("_all")).alias("confidence"))
        known = write_parquet(found, os.path.join(out, f"patterns-{length}"))
        if known.isEmpty():
            break
        steps = known.select(F.col("pattern").alias("step")) if steps is None else steps
        following = grown.join(known.select("pattern"), "pattern", "left_semi")
    return spark.read.parquet(*[os.path.join(out, f"patterns-{n}") for n in range(2, length + 1)])
