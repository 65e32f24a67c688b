"""Words and phrases that set the descriptions of one job category apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.skills import tag_skills
from jobmart.operators.partitioning import spread

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def terms(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a word array."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def discover_skill_terms(jobs: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the `k` terms whose share of descriptions most exceeds that in other categories.

    Terms in which the skill dictionary finds something are left out; jobs without a
    description count in all shares.  Terms are counted before they are shuffled, and
    each task passes on only its own `k` best of a category.
    """
    total = jobs.count()
    sizes = jobs.groupBy(F.col("job_category").alias("_category")).agg(F.count(F.lit(1)).alias("here")).withColumn("elsewhere", F.lit(total) - F.col("here"))
    words = spread(jobs.select("job_category", "job_description")).select("job_category", F.regexp_extract_all(F.lower("job_description"), F.lit(WORD), 0).alias("words"))
    found = words.select("job_category", F.explode(terms(F.col("words"))).alias("term")).groupBy("job_category", "term").agg(F.count(F.lit(1)).alias("jobs_with"))
    everywhere = F.sum("jobs_with").over(Window.partitionBy("term"))
    counted = found.withColumn("jobs_elsewhere", everywhere - F.col("jobs_with"))
    share = F.col("jobs_with") / F.col("here") - F.coalesce(F.try_divide("jobs_elsewhere", "elsewhere"), F.lit(0.0))
    scored = counted.join(sizes, F.col("job_category").eqNullSafe(F.col("_category"))).select("job_category", "term", "jobs_with", "jobs_elsewhere", F.round(share, 12).alias("score"))
    new = scored.where("score > 0").where(F.size(tag_skills(F.col("term"), lowered=True)) == 0)
    best = F.row_number().over(Window.partitionBy("job_category").orderBy(F.desc("score"), "term"))
    return new.withColumn("rank", best).where(F.col("rank") <= k).select("job_category", "rank", "term", "jobs_with", "jobs_elsewhere", "score")
