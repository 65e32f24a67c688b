"""The BI summaries over the jobs fact and its skill bridge.

Every summary is one grouped aggregate: Spark pre-aggregates on the map side,
so a hot group (one company holding a tenth of the jobs, the Phnom Penh
location) costs no more than any other.  NULL keys form their own group and
distinct counts skip NULL, as the dashboards expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.aggregates import exact_mean

def salary_means() -> list:
    return [
        exact_mean("salary_min").alias("salary_min_avg"),
        exact_mean("salary_max").alias("salary_max_avg"),
        exact_mean("salary_avg").alias("salary_avg"),
    ]


def _by_count(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc("job_count"), F.asc_nulls_last(key))


def location_summary(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("location").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company_name").alias("company_count"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )
    return _by_count(agg, "location")


def source_summary(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company_name").alias("company_count"),
        F.count_distinct("job_category").alias("category_count"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )
    return _by_count(agg, "source_name")


def category_summary(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company_name").alias("company_count"),
        F.count_distinct("location").alias("location_count"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )
    return _by_count(agg, "job_category")


def company_hiring_summary(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("location").alias("unique_locations"),
        F.count_distinct("job_category").alias("unique_categories"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )
    return _by_count(agg, "company_name")


def named_pairs(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct (job_id, skill_id, skill_name) bridge rows whose skill exists.

    The skill dimension is small; Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    pairs = job_skills.select("job_id", "skill_id").distinct()
    return pairs.join(skills.select("skill_id", "skill_name"), "skill_id", "inner")


def job_skill_rows(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, cols: list[str]) -> DataFrame:
    """Matched (job, skill) rows: jobs joined to the named bridge, `cols` of jobs carried."""
    j = jobs.select("job_id", *[c for c in cols if c != "job_id"])
    return j.join(named_pairs(job_skills, skills), "job_id", "inner")


def salary_by(jobs: DataFrame, key: str) -> DataFrame:
    return jobs.groupBy(key).agg(F.count(F.lit(1)).alias("job_count"), *salary_means())


def salary_by_title(jobs: DataFrame) -> DataFrame:
    return salary_by(jobs, "job_title")


def salary_by_category(jobs: DataFrame) -> DataFrame:
    return salary_by(jobs, "job_category")


def salary_by_location(jobs: DataFrame) -> DataFrame:
    return salary_by(jobs, "location")


def salary_by_skill(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    rows = job_skill_rows(jobs, job_skills, skills, ["salary_min", "salary_max", "salary_avg"])
    return rows.groupBy("skill_name").agg(F.count_distinct("job_id").alias("job_count"), *salary_means())


def salary_summary(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """The four salary summaries stacked under one `(summary_type, category)` key.

    Titles, categories and locations come from one pass over the jobs.
    """
    keys = ["job_title", "job_category", "location"]
    measures = ["job_count", "salary_min_avg", "salary_max_avg", "salary_avg"]
    grouped = jobs.groupingSets([[k] for k in keys], *keys).agg(
        F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]).alias("summary_type"),
        F.count(F.lit(1)).alias("job_count"),
        *salary_means(),
    )
    # Each row has one key; those it was not grouped by are NULL.
    by_job = grouped.select("summary_type", F.coalesce(*keys).alias("category"), *measures)
    by_skill = salary_by_skill(jobs, job_skills, skills).select(F.lit("skill").alias("summary_type"), F.col("skill_name").alias("category"), *measures)
    return by_job.unionByName(by_skill).orderBy("summary_type", F.desc_nulls_last("salary_avg"), F.asc_nulls_last("category"))


def skill_demand_summary(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct jobs per skill through the bridge; unused skills are absent."""
    named = job_skills.select("job_id", "skill_id").join(skills.select("skill_id", "skill_name"), "skill_id")
    agg = named.groupBy("skill_id", "skill_name").agg(F.count_distinct("job_id").alias("job_count"))
    return agg.orderBy(F.desc("job_count"), F.asc("skill_name"))


def export_skill_dimension(pairs: DataFrame) -> DataFrame:
    """Distinct skill names of the pairs numbered from 1 in code-point order.

    The window runs over the distinct names only: one row per skill, bounded by
    the dictionary, never by the number of jobs.
    """
    from pyspark.sql import Window

    names = pairs.select(F.col("skill").alias("skill_name")).where(F.col("skill_name").isNotNull()).distinct()
    return names.select(F.row_number().over(Window.orderBy("skill_name")).cast("bigint").alias("skill_id"), "skill_name")
