"""Structured Streaming versions of ingestion, cleaning, skill demand, window counts and upserts.

Sources are folders that files land in (`table_stream`).  Every job is
checkpointed and restartable:

* listing ingestion is stateless per page and appends to a Parquet sink,
  whose commit log makes the output exactly-once;
* cleaning, skill demand and upserts commit each micro-batch's prepared rows,
  with their `_seq`, to a table of batches (`BatchLog`).  Older batches are merged
  down to the rows that can still hold, so the table stays about as large as its
  result.  `_seq` settles which row of a key holds, so results don't depend on the
  order or grouping in which files were picked up;
* the count of postings per skill is a small table of its own that every
  micro-batch changes by what its postings bring and replace;
* hourly posting counts use Spark's own windowed aggregation with a
  watermark, so window state older than the lateness bound is released.

Each `start_*` function returns the running `StreamingQuery`; the matching
`*_table` function reads the current committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions import cleaning as C
from jobmart.operators import listings, warehouse
from jobmart.operators.clean import clean_rows, finish_cleaned, with_duplicate_key
from jobmart.operators.dedupe import dedupe_keyed, first_per_key, surviving_seqs
from jobmart.operators.skills import with_skill_tags
from jobmart.streaming.batchlog import BATCH_COL, BatchLog


def table_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in `landing_dir`, all new ones per micro-batch unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- listing pages -------------------------------------------------------


def start_ingest_stream(
    pages: DataFrame, boards: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append raw postings of each arriving listing page to a Parquet table.

    Each page is capped and gated on its own, so micro-batch boundaries do not
    change which rows are written.
    """
    postings = listings.ingest(pages, boards)
    return _start(postings.writeStream.format("parquet").outputMode("append").option("path", sink_dir), checkpoint, available_now)


# --- cleaning and skill demand --------------------------------------------


def start_clean_stream(
    raw: DataFrame,
    root: str,
    checkpoint: str,
    as_of="2026-01-15",
    count_skills: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving raw postings and append them, with their duplicate keys, under `root`.

    With `count_skills`, each posting is also tagged with its skills, and the counts
    of `skill_counts_table` are brought up to date.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(raw.sparkSession, root)
        rows = with_duplicate_key(clean_rows(batch, as_of))
        if count_skills:
            # Tagged from stored rows: in one plan, each skill's tests would clean the text again.
            rows = with_skill_tags(log.save("untagged", batch_id, rows), include_given_skills=True)
        rows = log.save("cleaned", batch_id, rows)
        if count_skills:
            before = log.read("cleaned", last=batch_id - 1) if log.parts(last=batch_id - 1) else rows.limit(0)
            changes = skill_count_changes(before, rows)
            counts = log.newest("skill_counts", before=batch_id)
            log.save("skill_counts", batch_id, changes if counts is None else _summed(counts.unionByName(changes)))
        log.commit(batch_id)
        log.merge(batch_id, {"cleaned": first_per_job})

    return _start(raw.writeStream.foreachBatch(process), checkpoint, available_now)


def cleaned_table(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated postings of all committed batches, as the batch job would clean them."""
    return finish_cleaned(dedupe_keyed(BatchLog(spark, root).read("cleaned")))


def first_per_job(rows: DataFrame) -> DataFrame:
    """Only the first row of each job id: the others can't be kept, whatever arrives later."""
    kept = rows.join(first_per_key(rows.select("job_id", "_seq"), ["job_id"]).select("_seq"), "_seq", "left_semi")
    return kept.select(rows.columns)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("skill").agg(F.sum("job_count").alias("job_count")).where("job_count <> 0")


def _among(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is one of `values`, NULL included."""
    known = values.select(F.col(column).alias("_known")).distinct()
    return rows.join(known, F.col(column).eqNullSafe(F.col("_known")), "left_semi")


def skill_count_changes(before: DataFrame, new: DataFrame) -> DataFrame:
    """What `new` rows change in the count of kept postings per skill, earlier rows being `before`.

    A new row can only change who is kept among the duplicate keys of its own job id.
    Deduplication runs again for these keys alone, without and with the new rows.
    """
    columns = ["job_id", "_seq", "_duplicate_key", "_skills"]
    rows = before.select(*columns, F.lit(False).alias("new")).unionByName(new.select(*columns, F.lit(True).alias("new")))
    keys = _among(rows, new, "job_id").select("_duplicate_key").distinct()
    touched = _among(rows, _among(rows, keys, "_duplicate_key"), "job_id")

    def counted(part: DataFrame, sign: int) -> DataFrame:
        kept = _among(part.join(surviving_seqs(part), "_seq", "left_semi"), keys, "_duplicate_key")
        return kept.select(F.explode("_skills").alias("skill"), F.lit(sign).cast("long").alias("job_count"))

    return _summed(counted(touched, 1).unionByName(counted(touched.where("not new"), -1)))


def skill_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Running count of kept postings per skill, as the latest committed batch left it."""
    counts = BatchLog(spark, root).newest("skill_counts")
    if counts is None:
        raise FileNotFoundError(f"no committed batch under {root}")
    return counts


# --- hourly posting counts -------------------------------------------------


def posting_counts(raw: DataFrame, lateness: str = "3 days", window: str = "1 hour") -> DataFrame:
    """Postings per board and event-time window, with a watermark `lateness` behind the newest."""
    events = raw.select("source_name", C.parse_scraped_at("scraped_at").alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    return (
        events.withWatermark("event_time", lateness)
        .groupBy("source_name", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .select(
            "source_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "posting_count",
        )
    )


def start_posting_counts(
    raw: DataFrame, root: str, checkpoint: str, lateness: str = "3 days", available_now: bool = True
) -> StreamingQuery:
    """Write each batch's updated window counts under `root` (update mode)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(raw.sparkSession, root)
        log.save("window_counts", batch_id, batch.withColumn(BATCH_COL, F.lit(batch_id)))
        log.commit(batch_id)
        log.merge(batch_id, {"window_counts": latest_counts})

    counts = posting_counts(raw, lateness)
    return _start(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def latest_counts(updates: DataFrame) -> DataFrame:
    """The newest count of every (board, window)."""
    latest = updates.groupBy("source_name", "window_start").agg(F.max(F.struct(BATCH_COL, "window_end", "posting_count")).alias("v"))
    return latest.select("source_name", "window_start", "v.window_end", "v.posting_count", f"v.{BATCH_COL}")


def posting_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of every (board, window) written so far."""
    return latest_counts(BatchLog(spark, root).read("window_counts")).drop(BATCH_COL)


# --- job upserts -------------------------------------------------------------


def start_upsert_stream(updates: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Commit each arriving batch's newest row per job, and its quarantined rows, under `root` as one."""
    def process(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(updates.sparkSession, root)
        accepted, rejected = warehouse.split_batch(batch)
        log.save("updates", batch_id, warehouse.latest_per_job(accepted))
        log.save("quarantine", batch_id, rejected)
        log.commit(batch_id)
        log.merge(batch_id, {"updates": warehouse.latest_per_job, "quarantine": lambda rows: rows})

    return _start(updates.writeStream.foreachBatch(process), checkpoint, available_now)


def upserted_jobs_table(jobs: DataFrame, root: str) -> DataFrame:
    """`jobs` with all committed updates merged in; of a job's updates, the largest `_seq` holds."""
    merged, _ = warehouse.upsert_jobs(jobs, BatchLog(jobs.sparkSession, root).read("updates"))
    return merged
