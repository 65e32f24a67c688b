"""Postings over time: their versions, how many are open each day, and how long they stay open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.text import empty_to_null
from jobmart.operators.clean import DEFAULT_AS_OF, clean_rows

# What makes a posting another version when it changes.
VERSIONED = ["source_name", "job_title", "company_name", "location", "salary", "employment_type", "experience_level", "job_category", "job_description"]
# A posting's sightings are compared in spans of so many arrivals, so one task never holds more of them.
SPAN_ARRIVALS = 100_000


def sightings(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every raw row with a job id, cleaned: its arrival and the versioned columns."""
    cleaned = clean_rows(raw.where(F.col("job_id").isNotNull()), as_of, ["_ingested_at"])
    columns = [empty_to_null(c).alias(c) if c in ("company_name", "salary") else F.col(c) for c in VERSIONED]
    return cleaned.select("_seq", "_ingested_at", "job_id", *columns)


def digest(columns: list[str]) -> Column:
    """128 bits that differ when any of the columns does; NULL equals only NULL."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def posting_versions(seen: DataFrame, span: int = SPAN_ARRIVALS) -> DataFrame:
    """One row per version of each posting, from `sightings`, which are best stored first.

    A version is a run of sightings (by `_seq`) without a change.  Runs are cut inside
    spans of arrivals; only each span's first and last digest meet across a posting,
    so a posting that is seen all the time is spread over many tasks.  Texts join in
    at the end, for the first sighting of each version alone.
    """
    marked = seen.select("job_id", "_seq", "_ingested_at", digest(VERSIONED).alias("now"), F.floor(F.col("_seq") / span).alias("span"))
    inside = Window.partitionBy("job_id", "span").orderBy("_seq")
    marked = marked.withColumn("changed", F.coalesce(F.lag("now").over(inside) != F.col("now"), F.lit(False)).cast("int"))
    marked = marked.withColumn("changes", F.sum("changed").over(inside))
    spans = marked.groupBy("job_id", "span").agg(
        F.min(F.struct("_seq", "now"))["now"].alias("first"), F.max(F.struct("_seq", "now"))["now"].alias("last"), F.sum("changed").alias("inner")
    )
    across = Window.partitionBy("job_id").orderBy("span")
    starts = F.coalesce(F.lag("last").over(across) != F.col("first"), F.lit(True)).cast("int")
    spans = spans.withColumn("starts", starts)
    earlier = F.coalesce(F.sum(F.col("starts") + F.col("inner")).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("job_id", "span", (earlier + F.col("starts")).alias("before"))
    numbered = marked.join(spans, ["job_id", "span"]).withColumn("version", (F.col("before") + F.col("changes")).cast("int"))
    arrival = F.struct("_seq", "_ingested_at")
    versions = numbered.groupBy("job_id", "version").agg(F.min(arrival).alias("from"), F.max(arrival).alias("to"), F.count(F.lit(1)).alias("sightings"))
    following = versions.select("job_id", (F.col("version") - 1).alias("version"), F.col("from._ingested_at").alias("valid_to"))
    dated = versions.join(following, ["job_id", "version"], "left").select(
        F.col("from._seq").alias("_seq"), "version", F.col("from._ingested_at").alias("valid_from"), F.col("to._ingested_at").alias("last_seen"), "valid_to", "sightings"
    )
    return seen.drop("_ingested_at").join(dated, "_seq").select("job_id", "version", *VERSIONED, "valid_from", "last_seen", "valid_to", "sightings")


def lifetimes(cleaned: DataFrame) -> DataFrame:
    """Each posting's first and last open day, from cleaned rows; postings never scraped are left out.

    `posted` tells whether the period starts on a posting date; category and board
    are those of the latest row.
    """
    scraped = F.to_date("scraped_at")
    found = cleaned.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("date_posted").alias("_posted"), F.min(scraped).alias("_scraped"), F.max(scraped).alias("last_day"), F.max(F.struct("_seq", "job_category", "source_name")).alias("_latest")
    )
    first = F.least("_posted", "_scraped")
    return found.where(F.col("last_day").isNotNull()).select(
        "job_id", "_latest.job_category", "_latest.source_name", first.alias("first_day"), "last_day", F.coalesce(F.col("_posted") == first, F.lit(False)).alias("posted")
    )


def open_postings_by_day(postings: DataFrame) -> DataFrame:
    """Open, opened and last-seen postings per category and day, from `lifetimes`.

    Only first and last days are counted, whatever lies between.  Running sums then
    go over a category's days, and days on which nothing changes are filled in.
    """
    ends = F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("last_seen")), F.struct(F.col("last_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("last_seen"))))
    turns = postings.select("job_category", ends.alias("e")).groupBy("job_category", "e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.last_seen").alias("last_seen"))
    days = Window.partitionBy("job_category").orderBy("day")
    summed = turns.select("*", (F.sum("opened").over(days) - F.sum("last_seen").over(days)).alias("left"), F.lead("day").over(days).alias("next"))
    quiet = F.when((F.col("left") > 0) & (F.date_add("day", 1) < F.col("next")), F.sequence(F.date_add("day", 1), F.date_sub("next", 1)))
    own = F.struct("day", (F.col("left") + F.col("last_seen")).alias("open_postings"), "opened", "last_seen")
    between = F.transform(quiet, lambda day: F.struct(day.alias("day"), F.col("left").alias("open_postings"), F.lit(0).cast("long").alias("opened"), F.lit(0).cast("long").alias("last_seen")))
    return summed.select("job_category", F.inline(F.concat(F.array(own), F.coalesce(between, F.array().cast("array<struct<day:date,open_postings:bigint,opened:bigint,last_seen:bigint>>")))))


def posting_survival(postings: DataFrame, last_scrapes: DataFrame, grace: int = 14) -> DataFrame:
    """Share of postings still open after so many days, per category (Kaplan-Meier).

    `postings` come from `lifetimes`; those whose start isn't a posting date are left
    out.  `last_scrapes` (source_name, last_scrape) tells when each board was last
    scraped: a posting not seen for more than `grace` days before that is closed, any
    other counts as open for as long as it was seen.
    """
    aged = postings.where("posted").join(last_scrapes, "source_name")
    days, gone = F.datediff("last_day", "first_day"), F.datediff("last_scrape", "last_day") > grace
    counts = aged.groupBy("job_category", days.alias("days")).agg(F.count(F.lit(1)).alias("postings"), F.count_if(gone).alias("closed"))
    longer = Window.partitionBy("job_category").orderBy(F.desc("days"))
    risk = counts.select("job_category", "days", F.sum("postings").over(longer).alias("at_risk"), "closed").where("closed > 0")
    shorter = Window.partitionBy("job_category").orderBy("days")
    return risk.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter))
