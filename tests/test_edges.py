"""Edge cases that once lost rows: deep pages, split text, bad links, salary limits and empty tables."""

import os

import pytest
from pyspark.sql import functions as F
from jobmart.operators import clean, measures, warehouse
from jobmart.plans import jobs
from jobmart.schemas import JOB_SKILLS, JOB_UPDATES, JOBS

FIELDS = ("card", "title", "company", "location", "salary", "date", "description")


def test_salary_that_rounds_to_the_limit_is_quarantined(spark):
    rows = spark.range(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in JOB_UPDATES.fields], "id")
    rows = rows.withColumns({"_seq": F.col("id"), "job_id": F.col("id").cast("string"), "job_title": F.lit("Cook"), "salary_min": F.when(F.col("id") == 0, 9_999_999_999.997).otherwise(9_999_999_999.99)}).drop("id")
    accepted, rejected = warehouse.prepare_batch(rows)
    assert [r["job_id"] for r in accepted.collect()] == ["1"]
    assert [(r["job_id"], r["reason"]) for r in rejected.collect()] == [("0", "salary_out_of_range")]


def test_measures_of_an_empty_warehouse_are_zero(spark):
    row = measures.market_measures(*[spark.createDataFrame([], s) for s in (JOBS, JOB_SKILLS)]).first()
    assert [row[c] for c in ("total_jobs", "total_companies", "total_locations", "total_sources")] == [0, 0, 0, 0]


def test_quarantined_rows_carry_their_rules(spark, small, tmp_path):
    failures = jobs.validate_raw_postings(spark, small, str(tmp_path))
    quarantine = spark.read.parquet(os.path.join(str(tmp_path), "quarantine"))
    listed = {(r["_seq"], r["rule"]) for r in quarantine.select("_seq", F.explode("rules").alias("rule")).collect()}
    assert listed == {tuple(r) for r in failures.collect()} and listed


def test_raw_postings_without_an_id_column_are_rejected(spark):
    with pytest.raises(ValueError, match="job_id"):
        clean.conform_raw(spark.range(1).withColumn("_seq", F.col("id")))
