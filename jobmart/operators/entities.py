"""Company entities: connected components of names linked by shared keys.

Names are linked when they share a normalized form or appear on rows with the
same job id.  Names of one form are one node from the start.  Only job ids seen
with several forms link anything: each such id gives one edge per form, to its
smallest form, so an id shared by many names costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.cleaning import clean_company
from jobmart.functions.text import dup_key_part
from jobmart.operators.components import connected_components
from jobmart.session import checkpoint_dir


def named_rows(raw: DataFrame) -> DataFrame:
    """(name, form, job_id) for raw rows with a usable cleaned company name."""
    names = raw.select(clean_company("company_name").alias("name"), "job_id").where(
        (F.col("name") != "") & (F.col("name") != "Not specified")
    )
    return names.select("name", dup_key_part(F.col("name")).alias("form"), "job_id")


def resolve_companies(raw: DataFrame) -> DataFrame:
    """One row per distinct cleaned name: its entity (smallest name of its component) and size."""
    checkpoint_dir(raw.sparkSession)
    rows = named_rows(raw).distinct().checkpoint()
    shared = rows.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min("form").alias("first"), F.max("form").alias("last"))
    links = rows.join(shared.where("first < last"), "job_id").where("form <> first").select("form", "first")
    joined = connected_components(links).withColumnRenamed("node", "form")
    names = rows.select("name", "form").distinct().join(joined, "form", "left").select("name", F.coalesce("component", "form").alias("component"))
    entities = names.groupBy("component").agg(F.min("name").alias("entity_id"), F.count(F.lit(1)).alias("entity_size"))
    return names.join(entities, "component").select(F.col("name").alias("company_name"), "entity_id", "entity_size")
