"""Skill tagging, the job-skill bridge and the exported skill dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.skills import searched_text, tag_skills
from jobmart.operators.partitioning import spread
from jobmart.operators.summaries import export_skill_dimension


def with_skill_tags(jobs: DataFrame, include_given_skills: bool = False) -> DataFrame:
    """Adds `_skills`, the array of dictionary skills found in the job's text.

    The searched text is title, category and description (and the given
    `skills` text when asked), joined by spaces.
    """
    parts = [F.col("job_title"), F.col("job_category"), F.col("job_description")]
    if include_given_skills:
        parts.append(F.col("skills"))
    # The lowercased text is its own column so the 35 tests share one copy.
    staged = spread(jobs).withColumn("_text", F.lower(searched_text(*parts)))
    return staged.withColumn("_skills", tag_skills(F.col("_text"), lowered=True)).drop("_text")


def pairs_from_tags(tagged: DataFrame) -> DataFrame:
    """Distinct (job_id, skill) rows of frames carrying `_skills`."""
    # explode_outer then a NULL filter: a plain explode makes the optimizer
    # infer a non-empty-array filter and push it below the staged text,
    # where it would run every skill test a second time.
    pairs = tagged.select("job_id", F.explode_outer("_skills").alias("skill")).where(F.col("skill").isNotNull())
    return pairs.distinct()


def write_back_from_tags(tagged: DataFrame) -> DataFrame:
    """`_skills` written as the '; '-joined `skills` text ('' when none)."""
    return tagged.withColumn("skills", F.array_join("_skills", "; ")).drop("_skills")


def job_skill_pairs(jobs: DataFrame, include_given_skills: bool = False) -> DataFrame:
    """One row per distinct (job_id, skill) match; jobs without a match give none."""
    return pairs_from_tags(with_skill_tags(jobs.select("job_id", *_text_cols(jobs, include_given_skills)), include_given_skills))


def skills_write_back(jobs: DataFrame, include_given_skills: bool = False) -> DataFrame:
    """Each job's matches '; '-joined in dictionary order ('' when none)."""
    return write_back_from_tags(with_skill_tags(jobs, include_given_skills))


def _text_cols(jobs: DataFrame, include_given_skills: bool) -> list[str]:
    cols = ["job_title", "job_category", "job_description"]
    return cols + (["skills"] if include_given_skills else [])


def named_bridge(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Bridge rows whose job is in `jobs` and whose skill is in `skills`, named."""
    pairs = job_skills.select("job_id", "skill_id").join(jobs.select("job_id"), "job_id", "left_semi")
    return pairs.join(skills.select("skill_id", F.col("skill_name").alias("skill")), "skill_id").select("job_id", "skill")


def export_skill_bridge(pairs: DataFrame) -> DataFrame:
    """(job_id, skill) pairs numbered by the export's own dimension, sorted by skill then job."""
    dims = export_skill_dimension(pairs.select("skill").distinct())
    numbered = pairs.distinct().join(dims.withColumnRenamed("skill_name", "skill"), "skill", "inner")
    return numbered.select("job_id", "skill_id", "skill").orderBy("skill", "job_id")
