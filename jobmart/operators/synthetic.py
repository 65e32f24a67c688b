"""Deterministic stand-in raw postings, and padding boards to a quota with them.

Generated rows are built from `spark.range`, so any number of them is
produced in parallel without passing through the driver.  Each field of a row
is chosen by a hash of its board, its number and the field's name, so the same
arguments always give the same rows and fields vary independently.  Ids are
`SAMPLE-<BOARD-SLUG>-<i>` (at least five digits).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.schemas import RAW_JOBS, RAW_TEXT_COLUMNS

# Invented roles: title, category, usual monthly pay in USD, and two tasks.
ROLES = [
    ("Payroll Clerk", "Accounting / Finance", 480, "check time sheets", "pay out wages every fortnight"),
    ("Market Stall Promoter", "Sales / Marketing", 320, "hand out tasters", "note what shoppers ask for"),
    ("Web Developer", "Information Technology", 950, "build booking forms in JavaScript", "keep the SQL database tidy"),
    ("Recruiter", "Human Resources", 620, "screen applicants by phone", "arrange trial days"),
    ("Night Desk Operator", "Customer Service", 340, "answer calls after dark", "log every fault that callers report"),
    ("Forklift Driver", "Logistics / Supply Chain", 390, "unload lorries", "count pallets before each shift ends"),
    ("Maths Tutor", "Education / Training", 560, "teach small evening groups", "mark weekly exercises"),
    ("Breakfast Cook", "Hospitality / Tourism", 330, "prepare noodles from five o'clock", "order eggs and herbs"),
    ("Video Editor", "Creative / Design", 610, "cut short clips", "add subtitles in two languages"),
    ("Well Surveyor", "NGO / Development", 780, "test village pumps", "map dry wells"),
    ("Midwife", "Healthcare", 520, "visit mothers at home", "keep birth records"),
    ("Archive Keeper", "Administration", 310, "scan old contracts", "label shelves"),
]
# Level, words put before the title, and pay relative to the usual.
LEVELS = [("Entry level", "Trainee", 0.7), ("Mid level", "", 1.0), ("Senior level", "Lead", 1.6)]
HOURS = ["Full-time", "Full-time", "Part-time", "Contract"]
EMPLOYERS = ["Blue Heron Foods", "Palm Gate Clinic", "Red Kite Couriers", "Stone Bridge School", "Two Rivers Print", "White Egret Inn", "Yellow Lamp Studio"]
PLACES = ["Phnom Penh", "Phnom Penh", "Siem Reap", "Battambang", "Kampot", "Kratie", "Pursat", "Remote"]
OFFERS = ["Lunch is free.", "We repay bus fares.", "You get your own laptop.", "Every second Saturday is off.", "Training takes two weeks."]

# Generated rows that one step makes from one row of a plan.
BLOCK_ROWS = 10_000


def _choice(values: list, field: str) -> Column:
    """One of `values`, by a hash of the row and the field's name."""
    options = F.array(*[F.struct(*map(F.lit, v)) if isinstance(v, tuple) else F.lit(v) for v in values])
    return F.element_at(options, (F.pmod(F.xxhash64("source_name", "i", F.lit(field)), F.lit(len(values))) + 1).cast("int"))


def board_slug(name: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), "^-+|-+$", "")


def _rows(ids: DataFrame, as_of: dt.date) -> DataFrame:
    """Generated raw columns from (i, s, source_name) rows."""
    chosen = ids.withColumns({"role": _choice(ROLES, "role"), "level": _choice(LEVELS, "level"), "employer": _choice(EMPLOYERS, "employer"), "place": _choice(PLACES, "place")})
    slug, number = board_slug(F.col("source_name")), F.format_string("%05d", "i")
    title = F.trim(F.concat_ws(" ", "level.col2", "role.col1"))
    # Within a tenth of the usual pay, in steps of five dollars.
    pay = F.col("role.col3") * F.col("level.col3") * (0.9 + F.pmod(F.xxhash64("source_name", "i", F.lit("pay")), F.lit(21)) / 100)
    low = (F.round(pay / 5) * 5).cast("int")
    description = F.format_string("%s needs a %s in %s. You %s and %s. %s", "employer", F.lower(title), "place", "role.col4", "role.col5", _choice(OFFERS, "offer"))
    age = F.pmod(F.xxhash64("source_name", "i", F.lit("age")), F.lit(60)).cast("int")
    return chosen.select(
        F.concat(F.lit("SAMPLE-"), F.upper(slug), F.lit("-"), number).alias("job_id"),
        "source_name",
        title.alias("job_title"),
        F.col("employer").alias("company_name"),
        F.col("place").alias("location"),
        F.format_string("$%d - $%d per month", low, low + _choice([50, 100, 150, 250], "spread")).alias("salary"),
        _choice(HOURS, "hours").alias("employment_type"),
        F.col("level.col1").alias("experience_level"),
        F.col("role.col2").alias("job_category"),
        description.alias("job_description"),
        F.lit("").alias("skills"),
        F.date_format(F.date_sub(F.lit(as_of), age), "yyyy-MM-dd").alias("date_posted"),
        F.concat(F.lit("https://samples.invalid/"), slug, F.lit("/"), number).alias("source_url"),
        F.lit(f"{as_of.isoformat()}T00:00:00Z").alias("scraped_at"),
        "i",
    )


def synthetic_postings(
    boards: DataFrame, per_board: int = 150, start_index: int = 1, as_of: dt.date = dt.date(2026, 1, 15)
) -> DataFrame:
    """`per_board` generated raw postings for every board, boards in `source_pos` order.

    Row `i = start_index + s * per_board + local` belongs to the board at
    position `s`.  The output has the raw text columns plus the index `i`.
    """
    spark = boards.sparkSession
    from pyspark.sql import Window

    # One row per board profile; numbering a table of board profiles is tiny.
    positions = boards.select(
        "source_name", (F.row_number().over(Window.orderBy("source_pos", "source_name")) - 1).alias("s")
    )
    n_boards = positions.count()
    ids = spark.range(n_boards * per_board).select(
        (F.col("id") / per_board).cast("long").alias("s"), (F.col("id") % per_board).alias("local")
    )
    ids = ids.join(positions, "s").select("s", "source_name", (F.lit(start_index) + F.col("s") * per_board + F.col("local")).alias("i"))
    return _rows(ids, as_of)


def quota_plan(raw: DataFrame, boards: DataFrame, target_total: int = 12000) -> DataFrame:
    """Per board, in `source_pos` order: real rows, rows to generate and their first index."""
    from pyspark.sql import Window

    n_boards = boards.count()
    quota = math.ceil(target_total / n_boards) if n_boards else 0
    real = raw.groupBy("source_name").agg(F.count(F.lit(1)).alias("real_rows"))
    # The running window orders the board profiles (a handful of rows), never postings.
    order = Window.orderBy("source_pos", "source_name")
    plan = (
        boards.select("source_name", "source_pos")
        .join(real, "source_name", "left")
        .select("source_name", "source_pos", F.coalesce("real_rows", F.lit(0)).cast("long").alias("real_rows"))
        .withColumn("generated_rows", F.greatest(F.lit(quota) - F.col("real_rows"), F.lit(0)).cast("long"))
        .withColumn("_before", F.sum(F.col("real_rows") + F.col("generated_rows")).over(order) - F.col("real_rows") - F.col("generated_rows"))
        .withColumn("first_index", F.when(F.col("generated_rows") > 0, F.col("_before") + F.col("real_rows") + 1))
    )
    return plan.select("source_name", "source_pos", "real_rows", "generated_rows", "first_index")


def top_up_rows(plan: DataFrame, as_of: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """Generated rows for every board of a quota plan (board position 0 each).

    Each board's range of numbers is cut into blocks that are dealt out before they
    are filled, so one plan serves any number of boards and rows.
    """
    last = F.col("first_index") + F.col("generated_rows") - 1
    blocks = plan.where("generated_rows > 0").select("source_name", last.alias("last"), F.explode(F.sequence("first_index", last, F.lit(BLOCK_ROWS))).alias("from"))
    numbers = F.sequence("from", F.least(F.col("from") + BLOCK_ROWS - 1, "last"))
    return _rows(blocks.repartition("source_name", "from").select(F.explode(numbers).alias("i"), F.lit(0).cast("long").alias("s"), "source_name"), as_of)


def as_raw_rows(generated: DataFrame, first_seq: Column, ingested_at: dt.datetime) -> DataFrame:
    """Generated rows in the raw postings layout, `_seq` continuing after `first_seq`."""
    return generated.select(
        *RAW_TEXT_COLUMNS,
        (first_seq + F.col("i")).cast("long").alias("_seq"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
    ).select(*[f.name for f in RAW_JOBS.fields])
