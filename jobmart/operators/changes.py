"""What a new version of the jobs table adds, drops and changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators.warehouse import conform_jobs
from jobmart.schemas import JOB_COLUMNS

COMPARED = [c for c in JOB_COLUMNS if c != "job_id"]


def _side(jobs: DataFrame, name: str) -> DataFrame:
    """Ids and values to compare; descriptions as digests, so that long texts aren't shuffled."""

    def value(column: str) -> Column:
        return F.sha2(column, 256) if column == "job_description" else F.col(column)

    return conform_jobs(jobs).select("job_id", F.struct(*[value(c).alias(c) for c in COMPARED]).alias(name))


def table_changes(current: DataFrame, new: DataFrame) -> DataFrame:
    """One row per job that `new` adds, removes or changes, with the changed columns in table order.

    Both tables hold one row per job_id.  NULL equals NULL; texts are compared exactly
    and salaries in cents.
    """
    both = _side(current, "old").join(_side(new, "new"), "job_id", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in COMPARED]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    found = both.select("job_id", "old", "new", F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differing).alias("changed_columns"))
    return found.select("job_id", change.alias("change"), "changed_columns").where(F.col("change").isNotNull())
