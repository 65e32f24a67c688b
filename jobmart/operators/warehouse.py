"""Warehouse maintenance: each operator takes the current table(s) and a batch
and returns the next table state, so a run writes a new snapshot instead of
editing files in place.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import rules
from jobmart.schemas import JOB_COLUMNS, JOBS, SALARY_COLUMNS

SALARY_LIMIT = 1e10


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def quarantine_reason(batch: DataFrame) -> F.Column:
    """Why a batch row is rejected, or NULL when it may be applied."""
    too_big = F.lit(False)
    for c in SALARY_COLUMNS:
        v = F.col(c).cast("double")
        too_big = too_big | F.coalesce(_finite(v) & (F.abs(F.round(v, 2)) >= SALARY_LIMIT), F.lit(False))
    return (
        F.when(F.col("job_id").isNull(), F.lit("job_id_null"))
        .when(F.col("job_title").isNull(), F.lit("job_title_null"))
        .when(too_big, F.lit("salary_out_of_range"))
    )


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a `reason` column)."""
    tagged = batch.withColumn("reason", quarantine_reason(batch))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def to_money(c: F.Column) -> F.Column:
    """NaN to NULL; round half away from zero to cents as DECIMAL(12,2)."""
    v = c.cast("double")
    return F.when(_finite(v), F.round(v, 2).cast("decimal(12,2)"))


def latest_per_job(accepted: DataFrame) -> DataFrame:
    """The largest-`_seq` row per job_id with its `_seq`, as a grouped max (partial-aggregated)."""
    others = ["_seq", *[c for c in JOB_COLUMNS if c != "job_id"]]
    return accepted.groupBy("job_id").agg(F.max(F.struct(*others)).alias("_w")).select("job_id", "_w.*")


def conform_jobs(df: DataFrame) -> DataFrame:
    """The 17 warehouse columns with warehouse types (salaries in cents)."""
    types = {f.name: f.dataType for f in JOBS.fields}
    cols = []
    for c in JOB_COLUMNS:
        if c in SALARY_COLUMNS:
            cols.append(to_money(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast(types[c]).alias(c))
    return df.select(*cols)


def prepare_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one conformed row per job_id, quarantined rows)."""
    accepted, rejected = split_batch(batch)
    return conform_jobs(latest_per_job(accepted)), rejected


def upsert_jobs(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new job_ids and overwrite existing ones with the batch's latest row.

    A winning row replaces all 16 other columns, NULLs included.  Returns the
    new table and the quarantined batch rows.
    """
    updates, rejected = prepare_batch(batch)
    kept = target.join(updates.select("job_id"), "job_id", "left_anti")
    return conform_jobs(kept).unionByName(updates), rejected


def seed_skills(spark) -> DataFrame:
    rows = [(i + 1, name) for i, name in enumerate(rules.SEED_SKILLS)]
    return spark.createDataFrame(rows, "skill_id bigint, skill_name string")


def merge_skills(skills: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Keep every existing id; append unseen names in code-point order after the max id.

    An empty dimension is seeded with the dictionary's skills first.  The
    numbering window runs over the new names only, a set the tagging
    dictionary bounds.
    """
    from pyspark.sql import Window

    current = _seed_if_empty(skills)
    new_names = (
        tag_names.select(F.col("skill").alias("skill_name"))
        .where(F.col("skill_name").isNotNull())
        .distinct()
        .join(current.select("skill_name"), "skill_name", "left_anti")
    )
    # The largest id is one number, read once and used as a literal.
    max_id = current.agg(F.coalesce(F.max("skill_id"), F.lit(0)).alias("_max")).first()["_max"]
    numbered = new_names.select(
        (F.lit(max_id) + F.row_number().over(Window.orderBy("skill_name"))).cast("bigint").alias("skill_id"), "skill_name"
    )
    return current.select("skill_id", "skill_name").unionByName(numbered)


def _seed_if_empty(skills: DataFrame) -> DataFrame:
    """The dimension itself, or the 35 seed skills when it has no rows."""
    current = skills.select("skill_id", "skill_name")
    if skills.limit(1).count() > 0:
        return current
    return current.unionByName(seed_skills(skills.sparkSession))


def new_job_skills(job_skills: DataFrame, tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Each tagged (job_id, skill_id) pair that the bridge doesn't hold yet; unknown skills are dropped."""
    resolved = tags.join(skills.select(F.col("skill_name").alias("skill"), "skill_id"), "skill", "inner").select(
        "job_id", "skill_id"
    )
    return resolved.distinct().join(job_skills, ["job_id", "skill_id"], "left_anti")


def merge_job_skills(job_skills: DataFrame, tags: DataFrame, skills: DataFrame) -> DataFrame:
    """The old bridge plus each new resolved (job_id, skill_id) pair not yet present."""
    old = job_skills.select("job_id", "skill_id")
    return old.distinct().unionByName(new_job_skills(old, tags, skills))


def evolve_schema(older: DataFrame) -> DataFrame:
    """Add any missing warehouse column as a typed NULL and order columns as in jobs."""
    types = {f.name: f.dataType for f in JOBS.fields}
    cols = [F.col(c) if c in older.columns else F.lit(None).cast(types[c]).alias(c) for c in JOB_COLUMNS]
    return older.select(*cols)


def _violations(table: str, df: DataFrame, **rules: F.Column) -> DataFrame:
    """(table_name, rule, violations): each rule's column summed over `df`, in one pass."""
    sums = df.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(rule) for rule, n in rules.items()])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules]
    return sums.select(F.inline(F.array(*rows)))


def check_constraints(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, job_updates: DataFrame) -> DataFrame:
    """One violation count per (table, rule), zero counts included.

    Tables are first counted per key, so that one pass serves the key's rules and
    those of the other columns.
    """
    n, count = F.col("n"), F.count(F.lit(1)).alias("n")
    out_of_range = F.lit(False)
    for c in SALARY_COLUMNS:
        v = F.col(c).cast("double")
        out_of_range = out_of_range | F.coalesce(_finite(v) & (F.abs(v) >= SALARY_LIMIT), F.lit(False))

    def per_job(df: DataFrame) -> DataFrame:
        return df.groupBy("job_id").agg(count, F.count_if(F.col("job_title").isNull()).alias("untitled"), F.count_if(out_of_range).alias("salaries"))

    def repeated(key: str) -> F.Column:
        return F.when(F.col(key).isNotNull() & (n > 1), n)

    job_rules = {"job_id_not_null": F.when(F.col("job_id").isNull(), n), "job_title_not_null": F.col("untitled"), "salary_range": F.col("salaries")}
    known_jobs = jobs.select("job_id").distinct().withColumn("job_known", F.lit(True))
    known_skills = skills.select("skill_id").distinct().withColumn("skill_known", F.lit(True))
    pairs = job_skills.groupBy("job_id", "skill_id").agg(count).join(known_jobs, "job_id", "left").join(known_skills, "skill_id", "left")
    parts = [
        _violations("jobs", per_job(jobs), pk_unique=repeated("job_id"), **job_rules),
        _violations("job_updates", per_job(job_updates), **job_rules),
        _violations("skills", skills.groupBy("skill_id").agg(count), pk_unique=repeated("skill_id")),
        _violations(
            "skills",
            skills.groupBy("skill_name").agg(count),
            skill_name_not_null=F.when(F.col("skill_name").isNull(), n),
            skill_name_unique=repeated("skill_name"),
        ),
        _violations(
            "job_skills",
            pairs,
            pk_unique=F.when(n > 1, n),
            not_null=F.when(F.col("job_id").isNull() | F.col("skill_id").isNull(), n),
            fk_job=F.when(F.col("job_known").isNull(), n),
            fk_skill=F.when(F.col("skill_known").isNull(), n),
        ),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def cascade_delete(
    jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, cutoff: str = "2025-09-01", deleted_skill_ids=(36, 37)
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(remaining jobs, remaining skills, remaining bridge)."""
    ids = [int(i) for i in deleted_skill_ids]
    old = F.col("date_posted") < F.to_date(F.lit(cutoff))
    remaining_jobs = jobs.where(~F.coalesce(old, F.lit(False)))
    deleted_jobs = jobs.where(F.coalesce(old, F.lit(False))).select("job_id")
    remaining_skills = skills.where(~F.col("skill_id").isin(ids)) if ids else skills
    bridge = job_skills.select("job_id", "skill_id")
    if ids:
        bridge = bridge.where(~F.col("skill_id").isin(ids))
    remaining_bridge = bridge.join(deleted_jobs, "job_id", "left_anti")
    return remaining_jobs, remaining_skills, remaining_bridge


def serving_views(jobs: DataFrame, skills: DataFrame, job_skills: DataFrame) -> dict[str, DataFrame]:
    """The three BI views; the bridge view carries each skill's name."""
    powerbi_jobs = jobs.select(*JOB_COLUMNS)
    powerbi_skills = skills.select("skill_id", "skill_name")
    powerbi_job_skills = job_skills.select("job_id", "skill_id").join(
        skills.select("skill_id", F.col("skill_name").alias("skill")), "skill_id", "inner"
    ).select("job_id", "skill_id", "skill")
    return {"powerbi_jobs": powerbi_jobs, "powerbi_skills": powerbi_skills, "powerbi_job_skills": powerbi_job_skills}


def table_row_counts(jobs: DataFrame, skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    parts = [("jobs", jobs), ("skills", skills), ("job_skills", job_skills)]
    out = None
    for name, df in parts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
