"""Aggregate expressions with results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import col_or_name


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as DOUBLE, NULL when there are none.

    Salaries carry at most three decimals (cents, halved), so summing them as
    decimals is exact and the mean is the same whatever order partitions are
    combined in; a double sum would differ in the last bits between runs.
    """
    c = col_or_name(c)
    return F.sum(c.cast("decimal(38,3)")).cast("double") / F.count(c)


def distinct_with_null(c: Column | str) -> Column:
    """Distinct values, counting NULL as one more value when present; 0 for no rows."""
    c = col_or_name(c)
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL for a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sorted_pairs(values: Column, left: str, right: str) -> Column:
    """Every (a, b) with a before b in the sorted array `values`, as structs named `left`, `right`.

    Used on arrays a small dimension bounds (one job's skills, one key's
    boards), so pairs are formed inside the row instead of by a self-join.
    """
    return F.flatten(
        F.transform(
            values,
            lambda x, i: F.transform(F.slice(values, i + 2, F.size(values)), lambda y: F.struct(x.alias(left), y.alias(right))),
        )
    )


def explode_pairs(df: DataFrame, set_col: str, left: str, right: str) -> DataFrame:
    """One row per in-row pair of `set_col` (a sorted, distinct array column)."""
    pairs = df.select(F.explode_outer(sorted_pairs(F.col(set_col), left, right)).alias("_p"))
    return pairs.where(F.col("_p").isNotNull()).select("_p.*")
