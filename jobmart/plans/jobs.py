"""Runnable jobs that write tables: cleaning, tagging, warehouse loads and exports.

Each job writes into a fresh folder under the session's shared work folder
(`jobmart.session.work_dir`) unless given an `output_dir`, and returns its
main result read back from what it wrote.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators import changes, clean, consolidate, dedupe, history, listings, market, models, skills as skill_ops, synthetic, validation, warehouse
from jobmart.plans.reports import _open
from jobmart.session import new_run_dir
from jobmart.sources import bi
from jobmart.sources.csv import read_csv, replace_csv
from jobmart.sources.storage import Snapshot, write_parquet
from jobmart.schemas import RAW_JOBS, RAW_TEXT_COLUMNS

log = logging.getLogger("jobmart")
DEFAULT_AS_OF = "2026-01-15"
# The log holds so many lines of a report at most; the written table has all rows.
LOGGED_LINES = 1_000


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir or new_run_dir(spark, job)


def ingest_listings(
    spark: SparkSession, tables_dir: str, max_cards: int = listings.MAX_CARDS_PER_PAGE, output_dir: str | None = None
) -> DataFrame:
    """Extract raw postings from the stored listing pages and write them as a table.

    A page that cannot be parsed gives no rows; pages failing the quality
    gate are dropped whole.  The number of pages is logged, and a warning names
    the boards with pages that could not be parsed.
    """
    t = _open(spark, tables_dir)
    seen = Observation("listing_pages")
    postings = listings.ingest(t.listing_pages, t.boards, max_cards, seen)
    result = write_parquet(postings, _out(spark, "ingest_listings", output_dir))
    log.info("extracted raw postings from %d listing pages", seen.get["pages"])
    if seen.get["failed"]:
        log.warning("%d listing pages could not be parsed, from %s", seen.get["failed"], ", ".join(sorted(seen.get["failed_boards"])))
    return result


def failed_pages(spark: SparkSession, tables_dir: str, max_cards: int = listings.MAX_CARDS_PER_PAGE, output_dir: str | None = None) -> DataFrame:
    """List every listing page that gives no postings, with the reason.

    The written table also holds the error text of pages that could not be read.
    Warnings name the failures by board and reason, and each board's most frequent errors.
    """
    t = _open(spark, tables_dir)
    failed = write_parquet(listings.failed_pages(t.listing_pages, t.boards, max_cards), _out(spark, "failed_pages", output_dir))
    reasons = failed.groupBy("source_name", "reason").agg(F.count(F.lit(1)).alias("pages"))
    errors = failed.where(F.col("error").isNotNull()).groupBy("source_name", "error").agg(F.count(F.lit(1)).alias("pages"))
    for board, reason, pages in reasons.orderBy("source_name", "reason").limit(LOGGED_LINES).collect():
        log.warning("%s: %d listing pages without postings (%s)", board, pages, reason)
    for board, error, pages in errors.orderBy(F.desc("pages"), "source_name", "error").limit(LOGGED_LINES).collect():
        log.warning("%s: %d listing pages could not be read: %s", board, pages, error)
    return failed.drop("error")


def listing_changes(spark: SparkSession, tables_dir: str, max_cards: int = listings.MAX_CARDS_PER_PAGE, output_dir: str | None = None) -> DataFrame:
    """Write which postings appeared on or vanished from each listing page since its fetch before."""
    out = _out(spark, "listing_changes", output_dir)
    t = _open(spark, tables_dir)
    # Pages are parsed once: their postings are read for the fetches first, then for the comparison.
    postings = write_parquet(listings.ingest(listings.complete_pages(t.listing_pages), t.boards, max_cards), os.path.join(out, "postings"))
    return write_parquet(listings.listing_changes(t.listing_pages, postings), os.path.join(out, "changes"))


def clean_postings_table(spark: SparkSession, raw: DataFrame, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean and deduplicate `raw`, write it to `output_dir`, report rows removed."""
    rows_in = Observation("raw_rows")
    rows_out = Observation("cleaned_rows")
    observed = raw.observe(rows_in, F.count(F.lit(1)).alias("n"))
    # Cleaned rows are stored once, so the deduplication steps (which read them
    # twice: once for the winners, once for the rows) do not clean twice.
    keyed = write_parquet(clean.with_duplicate_key(clean.clean_rows(observed, as_of)), new_run_dir(spark, "clean_postings_rows"))
    cleaned = clean.finish_cleaned(dedupe.dedupe_keyed(keyed)).observe(rows_out, F.count(F.lit(1)).alias("n"))
    result = write_parquet(cleaned, output_dir)
    removed = rows_in.get["n"] - rows_out.get["n"]
    log.info("cleaned %d raw rows into %d postings (%d duplicates removed)", rows_in.get["n"], rows_out.get["n"], removed)
    return result


def clean_postings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    raw = _open(spark, tables_dir).raw_jobs
    return clean_postings_table(spark, raw, _out(spark, "clean_postings", output_dir), as_of)


def trace_postings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Write for every raw posting whether cleaning keeps it, else which rule removed it and what stands for it."""
    out = _out(spark, "trace_postings", output_dir)
    cleaned = clean.with_duplicate_key(clean.clean_rows(_open(spark, tables_dir).raw_jobs, as_of))
    keyed = write_parquet(cleaned.select("_seq", "job_id", "_duplicate_key"), os.path.join(out, "keys"))
    traced = write_parquet(dedupe.trace_postings(keyed), os.path.join(out, "trace"))
    for outcome, rows in traced.groupBy("outcome").count().orderBy("outcome").collect():
        log.info("%d raw postings: %s", rows, outcome)
    return traced


def consolidate_postings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Write one complete cleaned row per posting, merged from all its copies."""
    raw = _open(spark, tables_dir).raw_jobs
    return write_parquet(consolidate.consolidate_postings(raw, as_of), _out(spark, "consolidate_postings", output_dir))


def posting_history(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Write every version of each posting, with the time it was valid and how often it was seen."""
    out = _out(spark, "posting_history", output_dir)
    # Cleaned once: the rows are read for their digests first, then for their texts.
    seen = write_parquet(history.sightings(_open(spark, tables_dir).raw_jobs, as_of), os.path.join(out, "sightings"))
    return write_parquet(history.posting_versions(seen), os.path.join(out, "versions"))


def extract_job_skills(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the job-skill pairs and the jobs with their skills text; return the pairs."""
    out = _out(spark, "extract_job_skills", output_dir)
    jobs = _open(spark, tables_dir).jobs
    # Tag once; both outputs are derived from the stored tags.
    tagged = write_parquet(skill_ops.with_skill_tags(jobs), os.path.join(out, "_tagged"))
    write_parquet(skill_ops.write_back_from_tags(tagged), os.path.join(out, "jobs"))
    return write_parquet(skill_ops.pairs_from_tags(tagged), os.path.join(out, "job_skills"))


def infer_unstated_skills(spark: SparkSession, tables_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Write each job's `k` likeliest skills, judged by its wording alone; those not stated are suggestions.

    The log tells how many suggestions hold-out jobs state, beside the share that the commonest skills reach.
    """
    out = _out(spark, "infer_unstated_skills", output_dir)
    rows = write_parquet(models.skill_wording(_open(spark, tables_dir).jobs), os.path.join(out, "wording"))
    likely = write_parquet(models.likely_skills(rows, k), os.path.join(out, "likely_skills"))
    model, common = models.stated_shares(rows, likely, k)
    if model is not None:
        log.info("hold-out jobs state %.3f of the likeliest skills, %.3f of the commonest", model, common)
    return likely


def skills_write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs = _open(spark, tables_dir).jobs
    return skill_ops.skills_write_back(jobs.select("job_id", "job_title", "job_category", "job_description")).select(
        "job_id", "skills"
    )


def export_skill_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return skill_ops.export_skill_bridge(skill_ops.named_bridge(t.jobs, t.job_skills, t.skills))


def upsert_jobs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge job_updates into jobs; writes the new table and the quarantine beside it."""
    out = _out(spark, "upsert_jobs", output_dir)
    t = _open(spark, tables_dir)
    merged, rejected = warehouse.upsert_jobs(t.jobs, t.job_updates)
    write_parquet(rejected, os.path.join(out, "quarantine"))
    return write_parquet(merged, os.path.join(out, "jobs"))


def merge_skills(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = _open(spark, tables_dir)
    return write_parquet(warehouse.merge_skills(t.skills, t.skill_tags), os.path.join(_out(spark, "merge_skills", output_dir), "skills"))


def merge_job_skills(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = _open(spark, tables_dir)
    merged = warehouse.merge_job_skills(t.job_skills, t.skill_tags, t.skills)
    return write_parquet(merged, os.path.join(_out(spark, "merge_job_skills", output_dir), "job_skills"))


def cascade_delete(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "cascade_delete", output_dir)
    t = _open(spark, tables_dir)
    jobs, skills, bridge = warehouse.cascade_delete(t.jobs, t.job_skills, t.skills)
    write_parquet(jobs, os.path.join(out, "jobs"))
    write_parquet(skills, os.path.join(out, "skills"))
    return write_parquet(bridge, os.path.join(out, "job_skills"))


def load_star(
    spark: SparkSession, batch: DataFrame, tags: DataFrame, skills: DataFrame, warehouse_dir: str
) -> tuple[str, DataFrame]:
    """Full refresh of the star from a cleaned batch and its skill tags.

    Rows breaking the not-null or salary-range rules are quarantined with
    their reason; the latest row per job wins.  `skills` keeps every id and
    gains unseen tag names; the bridge holds the batch's resolved pairs.
    Jobs, skills, bridge and quarantine are committed as one snapshot.
    """
    new_jobs, rejected = warehouse.prepare_batch(batch)
    new_skills = warehouse.merge_skills(skills, tags)
    resolved = (
        tags.select("job_id", "skill")
        .join(new_jobs.select("job_id"), "job_id", "left_semi")
        .join(new_skills.select(F.col("skill_name").alias("skill"), "skill_id"), "skill", "inner")
        .select("job_id", "skill_id")
        .distinct()
    )
    store = Snapshot(spark, warehouse_dir)
    sid = store.commit({"jobs": new_jobs, "skills": new_skills, "job_skills": resolved, "quarantine": rejected})
    return sid, store.read("jobs", sid)


def load_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    t = _open(spark, tables_dir)
    _, jobs = load_star(spark, t.job_updates, t.skill_tags, t.skills, _out(spark, "warehouse", warehouse_dir))
    return jobs


def load_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs that a full refresh from job_updates would add, remove or change."""
    t = _open(spark, tables_dir)
    return changes.table_changes(t.jobs, warehouse.prepare_batch(t.job_updates)[0])


def start_star(spark: SparkSession, jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, warehouse_dir: str) -> str:
    """The first snapshot of a star whose summaries are kept: the only time that all jobs are counted."""
    cells, counts = market.market_cells(jobs), market.skill_counts(job_skills)
    return Snapshot(spark, warehouse_dir).commit({"jobs": jobs, "job_skills": job_skills, "skills": skills, "market_cells": cells, "skill_counts": counts})


def apply_batch(spark: SparkSession, batch: DataFrame, tags: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert a batch with its skill tags into the live star and bring its summaries up to date.

    The summaries change by what the batch's jobs were and now are; other jobs are not
    counted again.  Tables, summaries and rejected rows are committed as one snapshot.
    Applying a batch twice changes nothing.
    """
    store = Snapshot(spark, warehouse_dir)
    live = store.current_id()
    jobs, job_skills, skills = (store.read(name, live) for name in ("jobs", "job_skills", "skills"))
    work = new_run_dir(spark, "apply_batch")
    updates, rejected = warehouse.prepare_batch(batch)
    updates = write_parquet(updates, os.path.join(work, "updates"))
    before = jobs.join(updates.select("job_id"), "job_id", "left_semi")
    cells = market.updated_cells(store.read("market_cells", live), market.market_cells(before, -1), market.market_cells(updates))
    new_skills = write_parquet(warehouse.merge_skills(skills, tags), os.path.join(work, "skills"))
    new_jobs = warehouse.conform_jobs(jobs.join(updates.select("job_id"), "job_id", "left_anti")).unionByName(updates)
    known = tags.join(jobs.select("job_id").union(updates.select("job_id")), "job_id", "left_semi")
    pairs = write_parquet(warehouse.new_job_skills(job_skills, known, new_skills), os.path.join(work, "new_pairs"))
    cells = write_parquet(cells, os.path.join(work, "cells"))
    counts = write_parquet(market.updated_skill_counts(store.read("skill_counts", live), pairs), os.path.join(work, "skill_counts"))
    tables = {"jobs": new_jobs, "skills": new_skills, "job_skills": job_skills.distinct().unionByName(pairs), "market_cells": cells, "skill_counts": counts}
    summaries = market.market_summaries(cells, counts, new_skills)
    return store.read("summaries", store.commit(tables | {"summaries": summaries, "quarantine": rejected}))


def incremental_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply job_updates and skill_tags to the star; returns its market summaries.

    A warehouse folder without a star yet gets one from the stored tables first.
    """
    t = _open(spark, tables_dir)
    out = _out(spark, "warehouse", warehouse_dir)
    if Snapshot(spark, out).current_id() is None:
        start_star(spark, t.jobs, t.job_skills, t.skills, out)
    return apply_batch(spark, t.job_updates, t.skill_tags, out)


def export_bi_bundle(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = _open(spark, tables_dir)
    datasets = bi.bi_datasets(t.jobs, t.job_skills, t.skills)
    return bi.export_bi_bundle(spark, datasets, _out(spark, "bi_bundle", output_dir)).drop("path")


def bi_csv_reload(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, "bi_bundle", output_dir)
    t = _open(spark, tables_dir)
    bi.export_bi_bundle(spark, bi.bi_datasets(t.jobs, t.job_skills, t.skills), out)
    return bi.column_report(bi.reload_bi_bundle(spark, out))


def csv_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write raw postings as CSV and read them back with the declared raw schema."""
    out = _out(spark, "csv_round_trip", output_dir)
    raw = _open(spark, tables_dir).raw_jobs
    written = replace_csv({"raw_jobs": raw.select(*RAW_TEXT_COLUMNS, "_seq")}, out)
    schema = T.StructType([f for f in RAW_JOBS.fields if f.name != "_ingested_at"])
    back = read_csv(spark, written["raw_jobs"], schema)
    return back.select("_seq", *RAW_TEXT_COLUMNS)


def validate_raw_postings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """List each raw row's rule failures; write the failing rows with their rules, and the passing rows."""
    out = _out(spark, "validate_raw_postings", output_dir)
    raw = _open(spark, tables_dir).raw_jobs
    failures = write_parquet(validation.raw_rule_failures(raw), os.path.join(out, "failures"))
    failed = failures.groupBy("_seq").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    write_parquet(raw.join(failed, "_seq"), os.path.join(out, "quarantine"))
    write_parquet(raw.join(failed, "_seq", "left_anti"), os.path.join(out, "passing"))
    return failures


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _open(spark, tables_dir).raw_jobs
    return validation.source_overlap(clean.with_duplicate_key(clean.clean_rows(raw, DEFAULT_AS_OF)))


def currency_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.currency_mix(dedupe.clean_postings(_open(spark, tables_dir).raw_jobs, DEFAULT_AS_OF))


def board_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.board_freshness(dedupe.clean_postings(_open(spark, tables_dir).raw_jobs, DEFAULT_AS_OF))


def synthetic_postings(spark: SparkSession, tables_dir: str, per_board: int = 150, start_index: int = 1) -> DataFrame:
    """Generated stand-in raw postings, `per_board` for every board."""
    return synthetic.synthetic_postings(_open(spark, tables_dir).boards, per_board, start_index).drop("i")


def quota_top_up(
    spark: SparkSession, tables_dir: str, target_total: int = 12000, output_dir: str | None = None
) -> DataFrame:
    """Pad every board to ceil(target_total / boards) raw postings with generated rows.

    The generated rows are written in the layout of the raw postings, as further
    files of that table: reading both folders gives the padded table.  Returns the
    per-board plan: real rows, generated rows and the first generated index.
    """
    import datetime as dt

    t = _open(spark, tables_dir)
    out = _out(spark, "quota_top_up", output_dir)
    raw = t.raw_jobs
    plan = synthetic.quota_plan(raw, t.boards, target_total)
    plan = write_parquet(plan, os.path.join(out, "plan"))
    last_seq = raw.agg(F.coalesce(F.max("_seq"), F.lit(0)).alias("m")).first()["m"]
    as_raw = synthetic.as_raw_rows(synthetic.top_up_rows(plan), F.lit(last_seq), dt.datetime(2026, 1, 15))
    write_parquet(as_raw, os.path.join(out, "raw_jobs"))
    return plan.select("source_name", "real_rows", "generated_rows", "first_index")
