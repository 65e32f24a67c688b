"""The dashboard's headline measures, as aggregate columns usable under any grouping.

Filters flow from jobs to the bridge and from skills to the bridge only: a
skill filter changes the two bridge measures and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.aggregates import distinct_with_null, ratio

ENTRY_LEVEL = "Entry level"
SENIOR_LEVEL = "Senior level"
DISTINCT = ["company_name", "location", "source_name"]

JOB_MEASURES = [
    "total_jobs",
    "total_companies",
    "total_locations",
    "total_sources",
    "average_salary_usd",
    "jobs_with_salary",
    "salary_coverage",
    "total_job_skill_links",
    "jobs_per_company",
    "entry_level_jobs",
    "senior_level_jobs",
    "top_skill_job_count",
]


def _job_measures(jobs: DataFrame, keys: list[str], level_filtered: bool = True) -> DataFrame:
    """The measures that read jobs alone, per value of `keys`; a job_id has one row in `jobs`.

    Jobs are first counted per company, location and board.  Distinct values are then
    counted over those few groups, as Spark copies each row once per distinct count.
    """
    salaried = F.col("salary_avg").isNotNull()
    groups = jobs.groupBy(*dict.fromkeys([*keys, *DISTINCT])).agg(
        F.count("job_id").alias("jobs"),
        F.count_if(salaried).alias("salaries"),
        F.sum(F.col("salary_avg").cast("decimal(38,3)")).alias("salary_sum"),
        F.count_if(F.col("experience_level") == ENTRY_LEVEL).alias("entry"),
        F.count_if(F.col("experience_level") == SENIOR_LEVEL).alias("senior"),
    )
    levels = [F.sum("entry").alias("entry_level_jobs"), F.sum("senior").alias("senior_level_jobs")] if level_filtered else []
    return groups.groupBy(*keys).agg(
        F.coalesce(F.sum("jobs"), F.lit(0)).alias("total_jobs"),
        distinct_with_null("company_name").alias("total_companies"),
        distinct_with_null("location").alias("total_locations"),
        distinct_with_null("source_name").alias("total_sources"),
        F.try_divide(F.sum("salary_sum").cast("double"), F.sum("salaries").cast("double")).alias("average_salary_usd"),
        F.coalesce(F.sum("salaries"), F.lit(0)).alias("jobs_with_salary"),
        *levels,
    )


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return df.select(
        *keys,
        F.col("total_jobs").cast("bigint"),
        F.col("total_companies").cast("bigint"),
        F.col("total_locations").cast("bigint"),
        F.col("total_sources").cast("bigint"),
        F.col("average_salary_usd"),
        F.col("jobs_with_salary").cast("bigint"),
        ratio(F.col("jobs_with_salary"), F.col("total_jobs")).alias("salary_coverage"),
        F.coalesce(F.col("total_job_skill_links"), zero).alias("total_job_skill_links"),
        ratio(F.col("total_jobs"), F.col("total_companies")).alias("jobs_per_company"),
        F.coalesce(F.col("entry_level_jobs"), zero).cast("bigint").alias("entry_level_jobs"),
        F.coalesce(F.col("senior_level_jobs"), zero).cast("bigint").alias("senior_level_jobs"),
        F.coalesce(F.col("top_skill_job_count"), zero).cast("bigint").alias("top_skill_job_count"),
    )


def market_measures(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """The twelve measures over the whole star, in one row."""
    job_part = _job_measures(jobs, [])
    bridge_part = job_skills.agg(
        F.count(F.lit(1)).alias("total_job_skill_links"),
        F.count_distinct("job_id").alias("top_skill_job_count"),
    )
    # Both sides are single-row aggregates; stacking them and taking the one
    # non-NULL value per column gives one row without any join.
    cols = job_part.columns + bridge_part.columns
    stacked = job_part.unionByName(bridge_part, allowMissingColumns=True)
    one_row = stacked.agg(*[F.max(c).alias(c) for c in cols])
    return _finish(one_row, [])


def _apply_filter(df: DataFrame, conditions: dict[str, object], skip: str | None = None) -> DataFrame:
    for col, value in conditions.items():
        if col == skip:
            continue
        if callable(value):
            df = df.where(value(F.col(col)))
        elif isinstance(value, (list, tuple, set, frozenset)):
            df = df.where(F.col(col).isin(list(value)))
        elif value is None:
            df = df.where(F.col(col).isNull())
        else:
            df = df.where(F.col(col) == value)
    return df


def sliced_measures(
    jobs: DataFrame,
    job_skills: DataFrame,
    skills: DataFrame,
    group_col: str = "location",
    job_filter: dict[str, object] | None = None,
    skill_filter: list[str] | None = None,
) -> DataFrame:
    """The measures per value of `group_col` under optional job and skill filters.

    `job_filter` maps jobs columns to a value, a list of allowed values or a
    function from the column to a condition, such as a range or an exclusion;
    all must hold, as slicers combine.  The entry- and senior-level measures
    replace any condition on `experience_level` with their own.  Each grain is
    aggregated on its own and the results joined on the group value, NULL
    matching NULL, so the bridge never fans out the job measures.
    """
    conditions = dict(job_filter or {})
    g = group_col
    scoped = _apply_filter(jobs, conditions)
    base = _job_measures(scoped, [g], level_filtered=False)

    level_scope = _apply_filter(jobs, conditions, skip="experience_level")
    levels = level_scope.groupBy(g).agg(
        F.count_if(F.col("experience_level") == ENTRY_LEVEL).alias("entry_level_jobs"),
        F.count_if(F.col("experience_level") == SENIOR_LEVEL).alias("senior_level_jobs"),
    )

    bridge = job_skills.select("job_id", "skill_id")
    if skill_filter is not None:
        wanted = skills.where(F.col("skill_name").isin(list(skill_filter))).select("skill_id")
        bridge = bridge.join(wanted, "skill_id", "left_semi")
    links = (
        bridge.join(scoped.select("job_id", g), "job_id", "inner")
        .groupBy(g)
        .agg(F.count(F.lit(1)).alias("total_job_skill_links"), F.count_distinct("job_id").alias("top_skill_job_count"))
    )
    out = _null_safe_left(base, levels, g)
    out = _null_safe_left(out, links, g)
    return _finish(out, [g])


def _null_safe_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")
