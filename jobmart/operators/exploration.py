"""Quick looks at the jobs table: preview, profile, overview and top-k lists.

Rankings run over aggregated rows only (one per category, location, board or
skill), and top-k lists sort-and-limit before numbering, so no window ever
sees raw job rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.aggregates import exact_mean
from jobmart.operators.summaries import company_hiring_summary


def sorted_preview(jobs: DataFrame, n: int = 5) -> DataFrame:
    order = [F.asc_nulls_last(c) for c in ["source_name", "job_category", "location", "job_title"]] + [F.asc("job_id")]
    return jobs.select("job_id", "source_name", "job_category", "location", "job_title").orderBy(*order).limit(n)


def column_profile(jobs: DataFrame) -> DataFrame:
    """Type and non-NULL count of every column, from one aggregate pass."""
    counts = jobs.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(jobs.columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("column_pos"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("non_null_count"),
            )
            for i, f in enumerate(jobs.schema.fields)
        ]
    )
    return counts.select(F.inline(rows))


def market_overview(jobs: DataFrame) -> DataFrame:
    return jobs.agg(
        F.count_distinct("job_id").alias("total_jobs"),
        F.count_distinct("source_name").alias("total_sources"),
        F.count_distinct("company_name").alias("total_companies"),
        F.count_distinct("location").alias("total_locations"),
        F.count_distinct("job_category").alias("total_categories"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )


def jobs_by_source(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("source_name").agg(F.count(F.lit(1)).alias("job_count"))
    return agg.orderBy(F.desc("job_count"), F.asc_nulls_last("source_name"))


def top_k(counts: DataFrame, key: str, k: int, value: str = "job_count") -> DataFrame:
    """The k rows with the largest `value`, ties by `key`, numbered 1..k."""
    order = [F.desc(value), F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *counts.columns)


def top_categories(jobs: DataFrame, k: int = 12) -> DataFrame:
    counts = jobs.where(F.col("job_category").isNotNull()).groupBy("job_category").agg(F.count(F.lit(1)).alias("job_count"))
    return top_k(counts, "job_category", k)


def top_locations(jobs: DataFrame, k: int = 10) -> DataFrame:
    counts = jobs.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("job_count"))
    return top_k(counts, "location", k)


def top_skills(job_skills: DataFrame, skills: DataFrame, k: int = 15) -> DataFrame:
    named = job_skills.select("job_id", "skill_id").join(skills.select("skill_id", "skill_name"), "skill_id")
    counts = named.groupBy("skill_name").agg(F.count_distinct("job_id").alias("job_count"))
    return top_k(counts, "skill_name", k)


def top_hiring_companies(jobs: DataFrame, k: int = 10) -> DataFrame:
    summary = company_hiring_summary(jobs).where(F.col("company_name").isNotNull())
    return top_k(summary, "company_name", k)


def rank_rows(df: DataFrame, order: list, first_cols: list[str]) -> DataFrame:
    """Number aggregated rows from 1 in `order` (a small, global window)."""
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    rest = [c for c in df.columns if c not in first_cols]
    return ranked.select(*first_cols, "rank", *rest)


def category_salary_ranking(jobs: DataFrame) -> DataFrame:
    agg = jobs.where(F.col("job_category").isNotNull()).groupBy("job_category").agg(
        exact_mean("salary_avg").alias("average_salary_usd")
    )
    ranked = agg.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("average_salary_usd"), F.asc("job_category"))).cast("int")
    )
    return ranked.select("rank", "job_category", "average_salary_usd")
