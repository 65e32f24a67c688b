"""Reports against their plain-SQL statements, run in DuckDB over the same tables."""

import decimal
import os

import duckdb
import pytest

from jobmart.plans import reports
from jobmart.plans.reference_sql import statements

TABLES = ["jobs", "skills", "job_skills", "raw_jobs", "job_updates", "boards", "listing_pages", "skill_tags"]


def normalize(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    return value


def sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def as_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(statements()))
def test_report_matches_sql(spark, tables_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(statements()[name]).fetchall()
    got_df = getattr(reports, name)(spark, tables_dir)
    cols = [d[0] for d in con.execute(statements()[name]).description]
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert as_rows(got) == as_rows(want)
