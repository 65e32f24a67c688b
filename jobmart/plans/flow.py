"""The whole flow, from listing pages to the BI datasets, restartable after a stop.

Every stage commits its output tables as a snapshot under the run's folder and
is skipped on a rerun once committed, so a run stopped at any point is finished
by running it again with the same arguments, giving the same outputs as an
uninterrupted run.  Readers find a stage's tables only once they are whole.
The folder's name holds the settings, so other settings never meet old results.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import dedupe, listings, skills as skill_ops, warehouse
from jobmart.plans.jobs import DEFAULT_AS_OF, load_star
from jobmart.plans.reports import _open
from jobmart.schemas import RAW_JOBS
from jobmart.session import new_run_dir
from jobmart.sources import bi
from jobmart.sources.storage import Snapshot

# Card positions are 32-bit ints, so pages shifted by this never interleave.
CARD_POSITION_BITS = 31


def run_folder(output_dir: str, tables_dir: str, **settings) -> str:
    """The folder under `output_dir` for runs over these tables with these settings."""
    key = json.dumps({"tables": tables_dir, **settings}, sort_keys=True, default=str)
    return os.path.join(output_dir, hashlib.sha256(key.encode()).hexdigest()[:16])


def _stage(spark: SparkSession, out: str, name: str, build) -> DataFrame:
    """The committed table of stage `name`, built and committed first unless it exists."""
    store = Snapshot(spark, os.path.join(out, name))
    if store.current_id() is None:
        store.commit({name: build()})
    return store.read(name)


def ingested_raw(postings: DataFrame) -> DataFrame:
    """Ingested postings in the raw postings layout, `_seq` ordered by page then card."""
    return postings.select(
        *[c for c in (f.name for f in RAW_JOBS.fields) if c not in ("_seq", "_ingested_at")],
        (F.shiftleft(F.col("page_id").cast("long"), CARD_POSITION_BITS) + F.col("card_pos")).alias("_seq"),
        F.to_timestamp("scraped_at").alias("_ingested_at"),
    )


def publish_datasets(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    skip_ingest: bool = False,
    skip_load: bool = False,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Run ingest (unless `skip_ingest`), cleaning, tagging, load (unless `skip_load`) and export.

    Returns (dataset, row_count, path) for the nine exported datasets.
    """
    settings = {"skip_ingest": skip_ingest, "skip_load": skip_load, "as_of": as_of}
    out = run_folder(output_dir or new_run_dir(spark, "run_all"), tables_dir, **settings)
    return _stage(spark, out, "published", lambda: _run_stages(spark, tables_dir, out, **settings))


def run_all(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **settings) -> DataFrame:
    """(dataset, row_count) of `publish_datasets` with the same arguments."""
    return publish_datasets(spark, tables_dir, output_dir, **settings).select("dataset", "row_count")


def _run_stages(spark: SparkSession, tables_dir: str, out: str, skip_ingest: bool, skip_load: bool, as_of) -> DataFrame:
    t = _open(spark, tables_dir)

    if skip_ingest:
        raw = t.raw_jobs
    else:
        raw = _stage(spark, out, "raw_postings", lambda: ingested_raw(listings.ingest(t.listing_pages, t.boards)))
    cleaned = _stage(spark, out, "cleaned", lambda: dedupe.clean_postings(raw, as_of))
    tagged = _stage(spark, out, "tagged", lambda: skill_ops.with_skill_tags(cleaned, include_given_skills=True))
    tags = _stage(spark, out, "skill_tags", lambda: skill_ops.pairs_from_tags(tagged))
    fact = skill_ops.write_back_from_tags(tagged)

    if skip_load:
        skills = _stage(spark, out, "skills", lambda: warehouse.merge_skills(t.skills, tags))
    else:
        store = Snapshot(spark, os.path.join(out, "warehouse"))
        if store.current_id() is None:
            # Cleaned rows already hold one row per job_id, so every row has the same rank.
            batch = cleaned.drop("skills").withColumn("_seq", F.lit(0).cast("long"))
            load_star(spark, batch, tags, t.skills, store.root)
        skills = store.read("skills")
    bridge = tags.join(skills.select(F.col("skill_name").alias("skill"), "skill_id"), "skill").select("job_id", "skill_id")

    datasets = bi.bi_datasets(cleaned, bridge, skills, fact=fact.select(*cleaned.columns))
    return bi.export_bi_bundle(spark, datasets, os.path.join(out, "bi"))
