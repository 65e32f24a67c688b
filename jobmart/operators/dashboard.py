"""Dashboard visuals and deeper market analyses over the jobs star.

Job-level measures are computed before any join to the bridge, so a job with
many skills never inflates a count or a mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.aggregates import distinct_with_null, exact_mean, explode_pairs, ratio
from jobmart.operators.exploration import rank_rows
from jobmart.operators.summaries import job_skill_rows, location_summary, named_pairs, salary_by_skill

ENTRY_LEVEL = "Entry level"


def categories_by_source(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("source_name", "job_category").agg(F.count(F.lit(1)).alias("job_count"))


def category_location_matrix(jobs: DataFrame) -> DataFrame:
    """Every (category, location) cell, zero cells included, in long form.

    The cell grid is the product of the distinct category labels and the
    distinct locations, both small label sets; the counts are one grouped
    aggregate joined onto it, NULL matching NULL.
    """
    counts = jobs.groupBy("job_category", "location").agg(F.count(F.lit(1)).alias("job_count"))
    categories = jobs.select("job_category").distinct()
    locations = jobs.select("location").distinct()
    grid = categories.crossJoin(locations)
    c = counts.withColumnRenamed("job_category", "_c").withColumnRenamed("location", "_l")
    joined = grid.join(
        c, grid["job_category"].eqNullSafe(c["_c"]) & grid["location"].eqNullSafe(c["_l"]), "left"
    )
    return joined.select("job_category", "location", F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"))


def skills_by(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, key: str) -> DataFrame:
    rows = job_skill_rows(jobs, job_skills, skills, [key])
    return rows.groupBy(key, "skill_name").agg(F.count_distinct("job_id").alias("job_count"))


def skills_by_category(jobs, job_skills, skills) -> DataFrame:
    return skills_by(jobs, job_skills, skills, "job_category")


def skills_by_experience(jobs, job_skills, skills) -> DataFrame:
    return skills_by(jobs, job_skills, skills, "experience_level")


def company_category_mix(jobs: DataFrame) -> DataFrame:
    """Jobs per (company, category) and the category's share of the company.

    The share's window runs over aggregated pairs: a company has at most one
    row per category, however many jobs it posts.
    """
    pairs = jobs.groupBy("company_name", "job_category").agg(F.count(F.lit(1)).alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy("company_name"))
    return pairs.withColumn("share", F.col("job_count") / total)


def valuable_skills(jobs, job_skills, skills, min_jobs: int = 30) -> DataFrame:
    s = salary_by_skill(jobs, job_skills, skills)
    kept = s.where((F.col("job_count") >= min_jobs) & F.col("salary_avg").isNotNull()).select(
        "skill_name", "job_count", "salary_avg"
    )
    return rank_rows(kept, [F.desc("salary_avg"), F.asc("skill_name")], ["skill_name"])


def entry_level_categories(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("job_category").agg(
        F.count_distinct(F.when(F.col("experience_level") == ENTRY_LEVEL, F.col("job_id"))).alias("entry_jobs"),
        F.count_distinct("job_id").alias("total_jobs"),
    )
    kept = agg.where(F.col("entry_jobs") > 0).withColumn("entry_share", ratio(F.col("entry_jobs"), F.col("total_jobs")))
    return rank_rows(kept, [F.desc("entry_jobs"), F.asc_nulls_last("job_category")], ["job_category"])


def best_locations(jobs: DataFrame) -> DataFrame:
    s = location_summary(jobs)
    order = [F.desc("job_count"), F.desc_nulls_last("average_salary_usd"), F.asc_nulls_last("location")]
    return rank_rows(s, order, ["location"])


def useful_sources(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("source_name").agg(
        F.count_distinct("job_id").alias("total_jobs"),
        F.count_distinct(F.when(F.col("salary_avg").isNotNull(), F.col("job_id"))).alias("jobs_with_salary"),
    )
    agg = agg.withColumn("salary_coverage", ratio(F.col("jobs_with_salary"), F.col("total_jobs")))
    order = [F.desc("jobs_with_salary"), F.desc_nulls_last("salary_coverage"), F.asc_nulls_last("source_name")]
    return rank_rows(agg, order, ["source_name"])


def common_requirements(jobs, job_skills, skills, entry_only: bool = False) -> DataFrame:
    scope = jobs.where(F.col("experience_level") == ENTRY_LEVEL) if entry_only else jobs
    rows = job_skill_rows(scope, job_skills, skills, ["job_category"])
    per_skill = rows.groupBy("skill_name").agg(
        distinct_with_null("job_category").alias("categories_reached"),
        F.count_distinct("job_id").alias("job_count"),
    )
    # The number of jobs in scope is one number, read once and used as a literal.
    total = scope.agg(F.count_distinct("job_id").alias("_scope_jobs")).first()["_scope_jobs"]
    with_total = per_skill.withColumn("_scope_jobs", F.lit(total))
    shaped = with_total.select(
        "skill_name",
        F.col("categories_reached").cast("bigint"),
        "job_count",
        ratio(F.col("job_count"), F.col("_scope_jobs")).alias("job_share"),
    )
    order = [F.desc("categories_reached"), F.desc("job_share"), F.asc("skill_name")]
    return rank_rows(shaped, order, ["skill_name"])


def salary_premium_by_skill(jobs, job_skills, skills) -> DataFrame:
    """Mean salary of a category's jobs with a skill versus without it.

    "Without" is derived from category totals minus the "with" sums, so no
    job is ever paired with the skills it lacks.
    """
    money = F.col("salary_avg").cast("decimal(38,3)")
    cat = jobs.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("_cat_jobs"),
        F.sum(money).alias("_cat_sum"),
        F.count("salary_avg").alias("_cat_n"),
    )
    rows = job_skill_rows(jobs, job_skills, skills, ["job_category", "salary_avg"])
    per_job = rows.select("job_category", "skill_name", "job_id", "salary_avg").distinct()
    with_skill = per_job.groupBy("job_category", "skill_name").agg(
        F.count(F.lit(1)).alias("jobs_with"),
        F.sum(F.col("salary_avg").cast("decimal(38,3)")).alias("_with_sum"),
        F.count("salary_avg").alias("_with_n"),
    )
    c = cat.withColumnRenamed("job_category", "_k")
    joined = with_skill.join(c, with_skill["job_category"].eqNullSafe(c["_k"]), "inner")
    mean_with = F.when(F.col("_with_n") > 0, F.col("_with_sum").cast("double") / F.col("_with_n"))
    n_without = F.col("_cat_n") - F.col("_with_n")
    mean_without = F.when(n_without > 0, (F.col("_cat_sum") - F.col("_with_sum")).cast("double") / n_without)
    return joined.select(
        "job_category",
        "skill_name",
        F.col("jobs_with").cast("bigint"),
        (F.col("_cat_jobs") - F.col("jobs_with")).cast("bigint").alias("jobs_without"),
        mean_with.alias("mean_with"),
        mean_without.alias("mean_without"),
        (mean_with - mean_without).alias("premium"),
    )


def salary_rollup(jobs: DataFrame) -> DataFrame:
    """Counts and mean salary over a rollup of location > category > experience."""
    agg = jobs.rollup("location", "job_category", "experience_level").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("job_count"),
        exact_mean("salary_avg").alias("average_salary_usd"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("grouping_level"), "location", "job_category", "experience_level", "job_count", "average_salary_usd"
    )


def skill_cooccurrence(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Job counts for every pair of skills sharing a job, with their Jaccard index.

    Each job's skills (a set the skill dimension bounds) are gathered into one
    sorted array and paired inside the row, so no self-join shuffles pairs;
    pair counts are then one partially aggregated grouping.
    """
    named = job_skills.select("job_id", "skill_id").join(skills.select("skill_id", "skill_name"), "skill_id")
    per_job = named.select("job_id", F.col("skill_name").alias("skill")).distinct()
    sets = per_job.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("s"))
    pairs = explode_pairs(sets, "s", "skill_a", "skill_b")
    both = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("jobs_both"))
    singles = per_job.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    sa = singles.select(F.col("skill").alias("skill_a"), F.col("n").alias("jobs_a"))
    sb = singles.select(F.col("skill").alias("skill_b"), F.col("n").alias("jobs_b"))
    out = both.join(sa, "skill_a").join(sb, "skill_b")
    return out.select(
        "skill_a",
        "skill_b",
        "jobs_both",
        "jobs_a",
        "jobs_b",
        (F.col("jobs_both") / (F.col("jobs_a") + F.col("jobs_b") - F.col("jobs_both"))).alias("jaccard"),
    )


def experience_salary_ladder(jobs: DataFrame) -> DataFrame:
    agg = jobs.groupBy("job_category", "experience_level").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count("salary_avg").alias("salary_jobs"),
        exact_mean("salary_avg").alias("mean_salary"),
        F.percentile(F.col("salary_avg").cast("double"), 0.5).alias("median_salary"),
    )
    return agg


def salary_outliers(jobs: DataFrame, factor: float = 3.0) -> DataFrame:
    medians = jobs.groupBy("job_category").agg(
        F.percentile(F.col("salary_avg").cast("double"), 0.5).alias("category_median")
    )
    m = medians.withColumnRenamed("job_category", "_k")
    priced = jobs.where(F.col("salary_avg").isNotNull()).select("job_id", "job_category", F.col("salary_avg").cast("double").alias("salary_avg"))
    joined = priced.join(m, priced["job_category"].eqNullSafe(m["_k"]), "inner")
    flagged = joined.where((F.col("category_median") > 0) & (F.col("salary_avg") > F.lit(factor) * F.col("category_median")))
    return flagged.select("job_id", "job_category", "salary_avg", "category_median", (F.col("salary_avg") / F.col("category_median")).alias("ratio"))


def week_start(date_col) -> F.Column:
    return F.to_date(F.date_trunc("week", date_col))


def weekly_posting_trend(jobs: DataFrame) -> DataFrame:
    """Weekly counts per category with a four-calendar-week moving average.

    The moving window is a range of 21 days over week starts, so weeks without
    jobs count as zero; it runs over aggregated (category, week) rows.
    """
    weekly = (
        jobs.where(F.col("date_posted").isNotNull())
        .groupBy("job_category", week_start(F.col("date_posted")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    w = Window.partitionBy("job_category").orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    return weekly.withColumn("moving_avg_4w", F.sum("job_count").over(w) / F.lit(4.0))


def skill_weekly_trend(jobs, job_skills, skills) -> DataFrame:
    dated = jobs.where(F.col("date_posted").isNotNull()).select("job_id", week_start(F.col("date_posted")).alias("week_start"))
    week_totals = dated.groupBy("week_start").agg(F.count_distinct("job_id").alias("_week_jobs"))
    rows = dated.join(named_pairs(job_skills, skills), "job_id", "inner")
    per = rows.groupBy("skill_name", "week_start").agg(F.count_distinct("job_id").alias("job_count"))
    return per.join(week_totals, "week_start").select(
        "skill_name", "week_start", "job_count", (F.col("job_count") / F.col("_week_jobs")).alias("week_share")
    )


def approx_company_count_by_location(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per location (rsd 1%)."""
    return jobs.groupBy("location").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.approx_count_distinct("company_name", rsd).alias("approx_company_count"),
    )


def approx_salary_percentiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """25th, 50th and 90th percentile salary per category, rank error 1/accuracy."""
    agg = jobs.groupBy("job_category").agg(
        F.count("salary_avg").alias("salary_jobs"),
        F.percentile_approx(F.col("salary_avg").cast("double"), [0.25, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "job_category",
        "salary_jobs",
        F.col("_p")[0].alias("p25"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
    )


def skill_pair_lift(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill pairs ranked by lift: how much more often they share a job than if independent.

    lift = jobs_both * jobs / (jobs_a * jobs_b), with `jobs` the distinct tagged
    jobs; 1 means independent, above 1 asked for together.
    """
    pairs = skill_cooccurrence(job_skills, skills)
    named = job_skills.select("job_id", "skill_id").join(skills.select("skill_id"), "skill_id")
    total = named.agg(F.count_distinct("job_id").alias("n")).first()["n"]
    lift = F.col("jobs_both") * F.lit(total) / (F.col("jobs_a") * F.col("jobs_b"))
    return pairs.select("skill_a", "skill_b", "jobs_both", "jobs_a", "jobs_b", lift.alias("lift")).orderBy(
        F.desc("lift"), F.desc("jobs_both"), "skill_a", "skill_b"
    )
