"""Market summaries kept up to date from changed jobs alone.

Stored beside the star are two small tables of counts.  `cells` has a row for every
combination of location, board, category and company that some job has.  All
summaries, distinct counts included, come from the cells, so a batch only adds and
subtracts the cells of the jobs it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["location", "source_name", "job_category", "company_name"]
SALARY_SUM = "decimal(38,3)"


def market_cells(jobs: DataFrame, sign: int = 1) -> DataFrame:
    """Jobs, salaries and their exact sum per cell; `sign` -1 gives what to take away."""
    return jobs.groupBy(*CELL).agg(
        (F.count(F.lit(1)) * sign).alias("jobs"),
        (F.count("salary_avg") * sign).alias("salaries"),
        (F.coalesce(F.sum(F.col("salary_avg").cast("decimal(20,3)")), F.lit(0)) * sign).cast(SALARY_SUM).alias("salary_sum"),
    )


def cell_summary(cells: DataFrame, key: str, distinct: dict[str, str]) -> DataFrame:
    """Jobs, distinct values and mean salary per value of one cell column, most jobs first.

    `distinct` names the cell column that each further count is taken of.
    """
    found = cells.groupBy(key).agg(
        F.sum("jobs").alias("job_count"),
        *[F.count_distinct(column).alias(name) for name, column in distinct.items()],
        mean_salary().alias("average_salary_usd"),
    )
    return found.orderBy(F.desc("job_count"), F.asc_nulls_last(key))


def mean_salary() -> Column:
    return F.try_divide(F.sum("salary_sum").cast("double"), F.sum("salaries").cast("double"))


def updated_cells(cells: DataFrame, *changes: DataFrame) -> DataFrame:
    """The cells after adding `changes`; those without any job left are dropped."""
    rows = reduce(DataFrame.unionByName, changes, cells)
    summed = rows.groupBy(*CELL).agg(F.sum("jobs").alias("jobs"), F.sum("salaries").alias("salaries"), F.sum("salary_sum").cast(SALARY_SUM).alias("salary_sum"))
    return summed.where("jobs > 0")


def skill_counts(job_skills: DataFrame) -> DataFrame:
    """Bridge rows per skill; the bridge holds a pair once, so these are distinct jobs."""
    return job_skills.distinct().groupBy("skill_id").agg(F.count(F.lit(1)).alias("jobs"))


def updated_skill_counts(counts: DataFrame, new_pairs: DataFrame) -> DataFrame:
    return counts.unionByName(skill_counts(new_pairs)).groupBy("skill_id").agg(F.sum("jobs").alias("jobs"))


def market_summaries(cells: DataFrame, counts: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per value of each cell column and per skill: jobs, distinct values beside it, mean salary."""
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("summary_type"), F.col(c).alias("value")) for c in CELL]))
    rows = cells.select("*", kinds.alias("_kind")).select("*", "_kind.*")
    found = rows.groupBy("summary_type", "value").agg(
        F.sum("jobs").alias("job_count"),
        F.count_distinct("company_name").alias("company_count"),
        F.count_distinct("location").alias("location_count"),
        F.count_distinct("job_category").alias("category_count"),
        mean_salary().alias("average_salary_usd"),
    )
    named = counts.join(skills.select("skill_id", "skill_name"), "skill_id")
    none = F.lit(None).cast("long")
    by_skill = named.select(
        F.lit("skill").alias("summary_type"), F.col("skill_name").alias("value"), F.col("jobs").alias("job_count"), none.alias("company_count"), none.alias("location_count"), none.alias("category_count"), none.cast("double").alias("average_salary_usd")
    )
    return found.unionByName(by_skill)
