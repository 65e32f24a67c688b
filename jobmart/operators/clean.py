"""Cleaning raw postings into typed rows, and the per-field reports built on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import rules
from jobmart.functions import cleaning as C
from jobmart.functions.text import clean_text, empty_to_null
from jobmart.operators.partitioning import spread
from jobmart.schemas import CLEANED_COLUMNS, RAW_TEXT_COLUMNS

DEFAULT_AS_OF = dt.date(2026, 1, 15)


def conform_raw(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project to the 14 raw text columns (missing ones as NULL) plus `_seq` and the `keep` columns.

    A frame without `job_id` is rejected: keep-first deduplication by id would
    silently collapse it to one row.
    """
    if "job_id" not in raw.columns:
        raise ValueError("raw postings need a job_id column")
    if "_seq" not in raw.columns:
        raise ValueError("raw postings need an arrival-order column _seq")
    cols = [F.col(c).cast("string") if c in raw.columns else F.lit(None).cast("string").alias(c) for c in RAW_TEXT_COLUMNS]
    return raw.select(*cols, F.col("_seq"), *keep)


def with_labels(df: DataFrame, title: str, description: str, category: str, experience: str, employment: str) -> DataFrame:
    """Adds `job_category`, `experience_level` and `employment_type` from given values or rules.

    The lowercased texts and cleaned given values are staged as columns of
    their own first, so each is computed once per row rather than once per
    keyword test.
    """
    staged = df.select(
        "*",
        C.category_text(F.col(title), F.col(description)).alias("_cat_text"),
        C.experience_text(F.col(title), F.col(description)).alias("_exp_text"),
        C.employment_text(F.col(description)).alias("_emp_text"),
        clean_text(category).alias("_cat_given"),
        clean_text(experience).alias("_exp_given"),
        clean_text(employment).alias("_emp_given"),
    )
    labelled = staged.withColumns(
        {
            "job_category": C.keep_given(F.col("_cat_given"), C.category_rules(F.col("_cat_text"))),
            "experience_level": C.keep_given(F.col("_exp_given"), C.experience_rules(F.col("_exp_text"))),
            "employment_type": C.keep_given(F.col("_emp_given"), C.employment_rules(F.col("_emp_text"))),
        }
    )
    return labelled.drop("_cat_text", "_exp_text", "_emp_text", "_cat_given", "_exp_given", "_emp_given")


def clean_rows(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Clean every raw row, without deduplicating; the `keep` columns pass unchanged.

    Empty `company_name`, `salary`, `skills` and `source_url` stay '' here;
    deduplication compares them that way and `finish_cleaned` turns them NULL.
    """
    raw = spread(conform_raw(raw, keep))
    staged = raw.select(
        F.col("_seq"),
        *keep,
        F.col("job_id"),
        clean_text("source_name", "Unknown").alias("source_name"),
        C.standardize_title("job_title").alias("job_title"),
        C.clean_company("company_name").alias("company_name"),
        C.normalize_location("location").alias("location"),
        clean_text("salary", "").alias("salary"),
        clean_text("job_description", "No description available").alias("job_description"),
        F.col("employment_type").alias("_employment_given"),
        F.col("experience_level").alias("_experience_given"),
        F.col("job_category").alias("_category_given"),
        C.parse_date_posted("date_posted", as_of).alias("date_posted"),
        C.parse_scraped_at("scraped_at").alias("scraped_at"),
        clean_text("source_url", "").alias("source_url"),
        clean_text("skills", "").alias("skills"),
    )
    with_salary = staged.withColumn("_salary", C.salary_struct("salary"))
    labelled = with_labels(
        with_salary, "job_title", "job_description", "_category_given", "_experience_given", "_employment_given"
    )
    return labelled.select(
        "_seq",
        "job_id",
        "source_name",
        "job_title",
        "job_category",
        "company_name",
        "location",
        "salary",
        F.col("_salary.salary_min").alias("salary_min"),
        F.col("_salary.salary_max").alias("salary_max"),
        F.col("_salary.salary_avg").alias("salary_avg"),
        F.col("_salary.salary_currency").alias("salary_currency"),
        "employment_type",
        "experience_level",
        "job_description",
        "skills",
        "date_posted",
        "source_url",
        "scraped_at",
        *keep,
    )


def with_duplicate_key(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn(
        "_duplicate_key", C.duplicate_key(F.col("job_title"), F.col("company_name"), F.col("location"))
    )


def finish_cleaned(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Final column order, with empty optional text turned into NULL; the `keep` columns follow."""
    nulls = {"company_name", "salary", "skills", "source_url"}
    return cleaned.select(*[empty_to_null(c).alias(c) if c in nulls else F.col(c) for c in CLEANED_COLUMNS], *keep)


def salary_report(raw: DataFrame) -> DataFrame:
    parsed = raw.select("_seq", "salary", C.salary_struct("salary").alias("s"))
    return parsed.select("_seq", "salary", "s.salary_min", "s.salary_max", "s.salary_avg", "s.salary_currency")


def location_report(raw: DataFrame) -> DataFrame:
    return raw.select("_seq", "location", C.normalize_location("location").alias("location_clean"))


def date_posted_report(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return raw.select("_seq", "date_posted", C.parse_date_posted("date_posted", as_of).alias("date_posted_parsed"))


def title_report(raw: DataFrame) -> DataFrame:
    return raw.select("_seq", "job_title", C.standardize_title("job_title").alias("job_title_clean"))


def classification_report(raw: DataFrame) -> DataFrame:
    staged = raw.select(
        "_seq",
        C.standardize_title("job_title").alias("t"),
        clean_text("job_description", "No description available").alias("d"),
        F.col("job_category").alias("_c"),
        F.col("experience_level").alias("_x"),
        F.col("employment_type").alias("_e"),
    )
    labelled = with_labels(staged, "t", "d", "_c", "_x", "_e")
    return labelled.select("_seq", "job_category", "experience_level", "employment_type")


def keyword_category(title: F.Column, description: F.Column) -> F.Column:
    """The keyword-rule category alone, ignoring any given value."""
    return C.category_rules(C.category_text(title, description), rules.CATEGORY_KEYWORDS)
