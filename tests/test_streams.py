"""Each stream job ends with its batch job's table, whatever order and grouping its files land in."""

import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobmart.operators import listings, warehouse
from jobmart.operators.skills import with_skill_tags
from jobmart.schemas import BOARDS, JOB_UPDATES, LISTING_PAGES
from jobmart.sources.tables import Tables
from jobmart.streaming import batchlog
from jobmart.streaming import jobs as S


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture
def folders():
    run = tempfile.mkdtemp(prefix="stream-test-")
    return [os.path.join(run, name) for name in ("landing", "out", "checkpoint")]


def run_twice(df, landing, start):
    """Land `df` in two halves of three files each, neither in row order, with a stop and a restart between."""
    half = F.xxhash64(*df.columns) % 2 == 0
    for part in (df.where(half), df.where(~half)):
        part.repartition(3).write.mode("append").parquet(landing)
        start().awaitTermination()


@pytest.fixture
def frequent_merges(monkeypatch):
    """Batches are merged by twos, so that a few files go through several merges."""
    monkeypatch.setattr(batchlog, "MERGED_AT_ONCE", 2)


def test_older_update_never_replaces_a_newer_one(spark, small, folders, frequent_merges):
    t = Tables(spark, small)
    landing, out, checkpoint = folders
    run_twice(t.job_updates, landing, lambda: S.start_upsert_stream(S.table_stream(spark, landing, JOB_UPDATES, 1), out, checkpoint))
    want, rejected = warehouse.upsert_jobs(t.jobs, t.job_updates)
    assert rows(S.upserted_jobs_table(t.jobs, out)) == rows(want)
    assert S.BatchLog(spark, out).read("quarantine").count() == rejected.count()


def test_ingested_listings(spark, small, folders):
    t = Tables(spark, small)
    landing, out, checkpoint = folders
    run_twice(t.listing_pages, landing, lambda: S.start_ingest_stream(S.table_stream(spark, landing, LISTING_PAGES, 1), t.boards, out, checkpoint))
    assert rows(spark.read.parquet(out)) == rows(listings.ingest(t.listing_pages, t.boards))


def test_reading_before_the_first_batch_says_so(spark, folders):
    with pytest.raises(FileNotFoundError):
        S.cleaned_table(spark, folders[1])


def test_readers_open_few_parts_after_many_batches(spark, folders):
    log = S.BatchLog(spark, folders[1])
    for name in [*(f"batch_id={n}" for n in range(1234)), "merged=0-9", "merged=0-999", "merged=1000-1099", "merged=1100-1199", "merged=1200-1209", "merged=1210-1219"]:
        os.makedirs(f"{folders[1]}/_committed/{name}/attempt=a")
    parts = log.parts()
    assert parts == ["merged=0-999", "merged=1000-1099", "merged=1100-1199", "merged=1200-1209", "merged=1210-1219", *(f"batch_id={n}" for n in range(1220, 1234))]
    assert log.parts(1200, 1211) == ["merged=1200-1209", "batch_id=1210", "batch_id=1211"]


def test_merges_keep_one_row_per_job(spark, folders):
    for batch in range(100):
        log = S.BatchLog(spark, folders[1])
        if batch in (0, 9, 99):
            log.save("cleaned", batch, spark.createDataFrame([("a", batch), (None, 200 - batch)], "job_id string, _seq long"))
            log.commit(batch)
            log.merge(batch, {"cleaned": S.first_per_job})
    assert log.parts() == ["merged=0-99"]
    assert rows(log.read("cleaned")) == [("a", 0), (None, 101)]


def test_stream_workers_hold_few_pages_at_once(spark, folders):
    landing, out, checkpoint = folders
    spark.range(0, 1_000, 1, 1).select(F.col("id").alias("page_id"), F.repeat(F.lit("x"), 10_000).alias("html")).write.parquet(landing)
    pages = S.table_stream(spark, landing, LISTING_PAGES)
    listings.pages_with_cards(pages, spark.createDataFrame([], BOARDS))
    rows_at_once = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "long").asNondeterministic()
    writer = pages.select(rows_at_once("html").alias("n")).writeStream.option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).format("parquet").start(out).awaitTermination()
    most = spark.read.parquet(out).agg(F.max("n")).first()[0]
    assert most * 10_000 <= 2 * listings.PAGE_BATCH_BYTES
