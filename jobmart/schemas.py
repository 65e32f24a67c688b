"""Declared schemas of every table jobmart reads or writes; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
MONEY = T.DecimalType(12, 2)
ARR = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


RAW_TEXT_COLUMNS = [
    "job_id",
    "source_name",
    "job_title",
    "company_name",
    "location",
    "salary",
    "employment_type",
    "experience_level",
    "job_category",
    "job_description",
    "skills",
    "date_posted",
    "source_url",
    "scraped_at",
]

BOARDS = _struct(
    ("source_name", S, False),
    ("source_pos", L, False),
    ("url", S, False),
    ("base_url", S, False),
    ("strict_location", T.BooleanType(), False),
    ("card_selectors", ARR, False),
    ("title_selectors", ARR, False),
    ("company_selectors", ARR, False),
    ("location_selectors", ARR, False),
    ("salary_selectors", ARR, False),
    ("date_selectors", ARR, False),
    ("description_selectors", ARR, False),
)

LISTING_PAGES = _struct(
    ("page_id", L, False),
    ("source_name", S, False),
    ("url", S, False),
    ("html", S, True),
    ("fetched_at", T.TimestampType(), False),
)

RAW_JOBS = _struct(
    *[(c, S, True) for c in RAW_TEXT_COLUMNS],
    ("_seq", L, False),
    ("_ingested_at", T.TimestampType(), False),
)

JOB_COLUMNS = [
    "job_id",
    "source_name",
    "job_title",
    "job_category",
    "company_name",
    "location",
    "salary",
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_currency",
    "employment_type",
    "experience_level",
    "job_description",
    "date_posted",
    "source_url",
    "scraped_at",
]
SALARY_COLUMNS = ["salary_min", "salary_max", "salary_avg"]


def _job_fields(money: T.DataType) -> list[tuple[str, T.DataType, bool]]:
    types = {c: S for c in JOB_COLUMNS}
    types.update({c: money for c in SALARY_COLUMNS})
    types["date_posted"] = T.DateType()
    types["scraped_at"] = T.TimestampType()
    return [(c, types[c], True) for c in JOB_COLUMNS]


JOBS = _struct(*_job_fields(MONEY))
JOB_UPDATES = _struct(*_job_fields(D), ("_seq", L, False))
SKILLS = _struct(("skill_id", L, False), ("skill_name", S, False))
JOB_SKILLS = _struct(("job_id", S, False), ("skill_id", L, False))
SKILL_TAGS = _struct(("job_id", S, False), ("skill", S, False))

CLEANED_COLUMNS = [
    "job_id",
    "source_name",
    "job_title",
    "job_category",
    "company_name",
    "location",
    "salary",
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_currency",
    "employment_type",
    "experience_level",
    "job_description",
    "skills",
    "date_posted",
    "source_url",
    "scraped_at",
]

TABLES: dict[str, T.StructType] = {
    "boards": BOARDS,
    "listing_pages": LISTING_PAGES,
    "raw_jobs": RAW_JOBS,
    "jobs": JOBS,
    "job_updates": JOB_UPDATES,
    "skills": SKILLS,
    "job_skills": JOB_SKILLS,
    "skill_tags": SKILL_TAGS,
}
