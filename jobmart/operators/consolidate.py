"""One complete posting from all its copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import cleaning as C
from jobmart.functions.text import clean_text, collapse_ws
from jobmart.operators.clean import DEFAULT_AS_OF, clean_rows, conform_raw, finish_cleaned
from jobmart.operators.partitioning import spread
from jobmart.schemas import CLEANED_COLUMNS, RAW_TEXT_COLUMNS


def says_something(column: str, as_of: dt.date | str) -> Column:
    """Whether a raw value carries information: not blank or 'Not specified', and readable where it is a number or date."""
    if column == "salary":
        return C.salary_struct(column)["salary_avg"].isNotNull()
    if column == "date_posted":
        return C.parse_date_posted(column, as_of).isNotNull()
    if column == "scraped_at":
        return C.parse_scraped_at(column).isNotNull()
    return ~F.coalesce(collapse_ws(column), F.lit("")).isin("", "Not specified")


def keyed_postings(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows with their duplicate key, cleaned board name and, for each text column, (silent, `_seq`, value)."""
    rows = spread(conform_raw(raw))
    key = C.duplicate_key(C.standardize_title("job_title"), C.clean_company("company_name"), C.normalize_location("location"))
    ranked = [F.struct((~says_something(c, as_of)).alias("silent"), "_seq", F.col(c).alias("value")).alias(c) for c in RAW_TEXT_COLUMNS]
    return rows.select(key.alias("dup_key"), clean_text("source_name", "Unknown").alias("_source"), "_seq", *ranked)


def consolidate_postings(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One cleaned row per duplicate key, made of the first informative value of each column.

    Where no copy says anything, the first copy's value stands.  Each column is a
    grouped minimum of its own, merged before the shuffle, so a posting copied a
    million times costs no task more than others.  The merged raw row is then cleaned
    like any other, so labels given by a later copy beat inferred ones.
    """
    merged = keyed_postings(raw, as_of).groupBy("dup_key").agg(
        *[F.min(c).alias(c) for c in RAW_TEXT_COLUMNS],
        F.min("_seq").alias("_seq"),
        F.array_sort(F.collect_set("_source")).alias("sources"),
        F.count(F.lit(1)).alias("copies"),
    )
    whole = merged.select("dup_key", "_seq", "sources", "copies", *[F.col(c)["value"].alias(c) for c in RAW_TEXT_COLUMNS])
    cleaned = clean_rows(whole, as_of, ["dup_key", "sources", "copies"])
    return finish_cleaned(cleaned, ["dup_key", "sources", "copies"]).select("dup_key", *CLEANED_COLUMNS, "sources", "copies")
