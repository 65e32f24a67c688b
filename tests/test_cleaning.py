"""Cleaning expressions on hand-written values, one edge case per row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobmart.functions import cleaning as C


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


SALARIES = [
    ("$600 - $1,200 per month", 600.0, 1200.0, "USD"),
    ("1.5k - 2K usd", 1500.0, 2000.0, "USD"),
    ("USD 12,000 per annum", 1000.0, 1000.0, "USD"),
    ("KHR 820,000 - 1,230,000", 200.0, 300.0, "KHR"),
    ("1,000,000 riel", 243.9, 243.9, "KHR"),
    ("820,000 KHR", 200000.0, 200000.0, "KHR"),
    ("$600, 2 years experience", 50.0, 50.0, "USD"),
    ("500 - 650 Phnom Penh 98 days ago", 98.0, 650.0, "USD"),
    ("$៥០០", 500.0, 500.0, "USD"),
    ("$5 per hour", None, None, "USD"),
    ("Negotiable", None, None, "USD"),
    (None, None, None, "Unknown"),
]


def test_salary_parse(spark):
    df = one_column(spark, [s[0] for s in SALARIES]).select("v", C.salary_struct("v").alias("s"))
    got = {r["v"]: (r["s"]["salary_min"], r["s"]["salary_max"], r["s"]["salary_currency"]) for r in df.collect()}
    for text, lo, hi, cur in SALARIES:
        g_lo, g_hi, g_cur = got[text]
        assert g_cur == cur, text
        assert (g_lo is None) == (lo is None) and (lo is None or abs(g_lo - lo) < 0.01), text
        assert (g_hi is None) == (hi is None) and (hi is None or abs(g_hi - hi) < 0.01), text


TITLES = [
    ("- senior   hr officer -", "Senior HR Officer"),
    ("ui/ux designer", "UI/UX Designer"),
    ("women's 3d-artist (SME)", "Women'S 3D-Artist (Sme)"),
    ("item clerk", "Item Clerk"),
    ("-", "Not specified"),
    (None, "Not Specified"),
]


def test_title_standardize(spark):
    df = one_column(spark, [t[0] for t in TITLES]).select("v", C.standardize_title("v").alias("out"))
    got = {r["v"]: r["out"] for r in df.collect()}
    for text, want in TITLES:
        assert got[text] == want, text


LOCATIONS = [
    ("Phnom Penh (Remote)", "Remote, Cambodia"),
    ("Kampot and multiple provinces", "Multiple provinces, Cambodia"),
    ("Kandal near Phnom Penh", "Kandal"),
    ("Toul Kork", "Phnom Penh"),
    ("Poipet", "Banteay Meanchey"),
    ("Preah Sihanouk", "Sihanoukville"),
    ("Philippines", "Phnom Penh"),
    ("Banteay Mean Chey", "Phnom Penh"),
    ("Bangkok", "Cambodia"),
    (None, "Cambodia"),
]


def test_location_normalize(spark):
    df = one_column(spark, [t[0] for t in LOCATIONS]).select("v", C.normalize_location("v").alias("out"))
    got = {r["v"]: r["out"] for r in df.collect()}
    for text, want in LOCATIONS:
        assert got[text] == want, text


DATES = [
    ("2026-01-05", dt.date(2026, 1, 5)),
    ("2026-01-05T01:00:00+07:00", dt.date(2026, 1, 4)),
    ("05/01/2026", dt.date(2026, 5, 1)),
    ("13/01/2026", dt.date(2026, 1, 13)),
    ("Jan 5, 2026", dt.date(2026, 1, 5)),
    ("5 January 2026", dt.date(2026, 1, 5)),
    ("05-Jan-2026", dt.date(2026, 1, 5)),
    ("3 days ago", dt.date(2026, 1, 12)),
    ("2 months ago", dt.date(2025, 11, 16)),
    ("Just posted", dt.date(2026, 1, 15)),
    ("Yesterday", dt.date(2026, 1, 14)),
    ("2 weeks ago", None),
    ("30+ days ago", None),
    ("0000000003 days ago", dt.date(2026, 1, 12)),
    ("700000 days ago", dt.date(2026, 1, 15) - dt.timedelta(700000)),
    ("99999999999999999999 months ago", None),
]


def test_date_posted_parse(spark):
    df = one_column(spark, [d[0] for d in DATES]).select("v", C.parse_date_posted("v", "2026-01-15").alias("out"))
    got = {r["v"]: r["out"] for r in df.collect()}
    for text, want in DATES:
        assert got[text] == want, text


@pytest.mark.parametrize(
    "text,want",
    [("Employer : Acme Ltd -", "Acme Ltd"), ("Company:", "")],
)
def test_company_prefix(spark, text, want):
    got = one_column(spark, [text]).select(C.clean_company("v").alias("out")).first()["out"]
    assert got == want


def test_scraped_at_iso_only(spark):
    df = one_column(spark, ["2026-01-05T10:20:30.123+07:00", "2026-01-05 10:20:30", "05/01/2026", None])
    got = [r["out"] for r in df.select(C.parse_scraped_at("v").alias("out")).collect()]
    assert got[0] == dt.datetime(2026, 1, 5, 3, 20, 30)
    assert got[1] == dt.datetime(2026, 1, 5, 10, 20, 30)
    assert got[2] is None and got[3] is None


def test_stable_job_id_skips_empty_parts(spark):
    df = spark.createDataFrame([("Board", " Clerk ", "", "Phnom Penh")], "a string, b string, c string, d string")
    got = df.select(C.stable_job_id(*[F.col(c) for c in "abcd"]).alias("id")).first()["id"]
    import hashlib

    want = "JOB-" + hashlib.sha1("board|clerk|phnom penh".encode()).hexdigest()[:12]
    assert got == want


def test_skill_searches_begin_with_plain_text_and_find_whole_words(spark):
    from jobmart import rules
    from jobmart.functions.skills import search_regex, to_java_pattern

    patterns = [p for _, found in rules.SKILL_PATTERNS for p in found]
    assert all(search_regex(p)[0].isalnum() for p in patterns)
    texts = ["sql", "mysql", "sql_1", "x sql, power  bi", "powerbi", "empower bi", "supervisor", "unsupervised", "ខsql", "js js2", "ms office", "ms offices, word"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    differ = [F.col("t").rlike(search_regex(p)) != F.col("t").rlike(to_java_pattern(p)) for p in patterns]
    assert rows.where(F.array_contains(F.array(*differ), True)).isEmpty()
    assert [r[0] for r in rows.where(F.col("t").rlike(search_regex(r"\bsql\b"))).collect()] == ["sql", "x sql, power  bi"]
