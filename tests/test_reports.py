"""Every report on a small made-up market, with the rows it must return worked out by hand.

The market has missing labels in every grouped column, a job and a skill that
the bridge names but no table holds, ties, and a skill that no job asks for.
"""

import datetime as dt
from decimal import Decimal

import pytest

from jobmart.operators import dashboard, exploration, measures, summaries, warehouse
from jobmart.schemas import JOB_SKILLS, JOB_UPDATES, JOBS, SKILLS

PP, ENTRY, MID, SENIOR = "Phnom Penh", "Entry level", "Mid level", "Senior level"


def day(month, number):
    return dt.date(2026, month, number)


class Market:
    def __init__(self, spark, empty=False):
        # job_id, source, title, category, company, location, lowest, highest and middle salary, level, posted
        rows = [
            ("J1", "alpha", "Accountant", "Finance", "Acme", PP, 80, 120, 100, ENTRY, day(1, 5)),
            ("J2", "alpha", "Cashier", "Finance", "Acme", PP, None, None, 300, SENIOR, day(1, 7)),
            ("J3", "beta", "Driver", None, "Bolt", "Takeo", None, None, None, ENTRY, day(1, 12)),
            ("J4", "beta", "Coder", "IT", "Bolt", None, None, None, 900, MID, None),
            ("J5", "beta", "Coder", "IT", None, "Takeo", None, None, 100, ENTRY, day(2, 2)),
            ("J6", None, "Coder", "IT", "Bolt", "Takeo", None, None, None, None, day(1, 20)),
        ]
        names = ["job_id", "source_name", "job_title", "job_category", "company_name", "location"]
        names += ["salary_min", "salary_max", "salary_avg", "experience_level", "date_posted"]
        rows = [dict.fromkeys(JOBS.names) | dict(zip(names, r)) for r in rows]
        for r in rows:
            r |= {c: Decimal(r[c]) for c in ("salary_min", "salary_max", "salary_avg") if r[c] is not None}
        links = [("J1", 1), ("J2", 1), ("J2", 2), ("J4", 2), ("J5", 2), ("J9", 1), ("J1", 9)]
        self.jobs = spark.createDataFrame([] if empty else [tuple(r[c] for c in JOBS.names) for r in rows], JOBS)
        self.job_skills = spark.createDataFrame([] if empty else links, JOB_SKILLS)
        self.skills = spark.createDataFrame([] if empty else [(1, "Excel"), (2, "SQL"), (3, "Welding")], SKILLS)
        self.star = (self.jobs, self.job_skills, self.skills)


@pytest.fixture(scope="module")
def market(spark):
    return Market(spark)


ORDERED = {
    "sorted_preview": (
        lambda m: exploration.sorted_preview(m.jobs, 4),
        [
            ("J1", "alpha", "Finance", PP, "Accountant"),
            ("J2", "alpha", "Finance", PP, "Cashier"),
            ("J5", "beta", "IT", "Takeo", "Coder"),
            ("J4", "beta", "IT", None, "Coder"),
        ],
    ),
    "top_categories": (lambda m: exploration.top_categories(m.jobs, 1), [(1, "IT", 3)]),
    "top_locations": (lambda m: exploration.top_locations(m.jobs), [(1, "Takeo", 3), (2, PP, 2)]),
    "top_skills": (lambda m: exploration.top_skills(m.job_skills, m.skills), [(1, "Excel", 3), (2, "SQL", 3)]),
    "category_salary_ranking": (lambda m: exploration.category_salary_ranking(m.jobs), [(1, "IT", 500), (2, "Finance", 200)]),
    "top_hiring_companies": (
        lambda m: exploration.top_hiring_companies(m.jobs),
        [(1, "Bolt", 3, 1, 1, 900), (2, "Acme", 2, 1, 1, 200)],
    ),
    "valuable_skills": (lambda m: dashboard.valuable_skills(*m.star, 2), [("SQL", 1, 3, 1300 / 3), ("Excel", 2, 2, 200)]),
    "valuable_skills of three jobs": (lambda m: dashboard.valuable_skills(*m.star, 3), [("SQL", 1, 3, 1300 / 3)]),
    "entry_level_categories": (
        lambda m: dashboard.entry_level_categories(m.jobs),
        [("Finance", 1, 1, 2, 1 / 2), ("IT", 2, 1, 3, 1 / 3), (None, 3, 1, 1, 1)],
    ),
    "best_locations": (
        lambda m: dashboard.best_locations(m.jobs),
        [("Takeo", 1, 3, 1, 100), (PP, 2, 2, 1, 200), (None, 3, 1, 1, 900)],
    ),
    "useful_sources": (
        lambda m: dashboard.useful_sources(m.jobs),
        [("alpha", 1, 2, 2, 1), ("beta", 2, 3, 2, 2 / 3), (None, 3, 1, 0, 0)],
    ),
    "common_requirements": (
        lambda m: dashboard.common_requirements(*m.star),
        [("SQL", 1, 2, 3, 1 / 2), ("Excel", 2, 1, 2, 1 / 3)],
    ),
    "common_requirements for entry": (
        lambda m: dashboard.common_requirements(*m.star, entry_only=True),
        [("Excel", 1, 1, 1, 1 / 3), ("SQL", 2, 1, 1, 1 / 3)],
    ),
    "salary_summary": (
        lambda m: summaries.salary_summary(*m.star),
        [
            ("job_category", "IT", 3, None, None, 500),
            ("job_category", "Finance", 2, 80, 120, 200),
            ("job_category", None, 1, None, None, None),
            ("job_title", "Coder", 3, None, None, 500),
            ("job_title", "Cashier", 1, None, None, 300),
            ("job_title", "Accountant", 1, 80, 120, 100),
            ("job_title", "Driver", 1, None, None, None),
            ("location", None, 1, None, None, 900),
            ("location", PP, 2, 80, 120, 200),
            ("location", "Takeo", 3, None, None, 100),
            ("skill", "SQL", 3, None, None, 1300 / 3),
            ("skill", "Excel", 2, 80, 120, 200),
        ],
    ),
}

UNORDERED = {
    "category_location_matrix": (
        lambda m: dashboard.category_location_matrix(m.jobs),
        [("Finance", PP, 2), ("Finance", "Takeo", 0), ("Finance", None, 0), ("IT", PP, 0), ("IT", "Takeo", 2), ("IT", None, 1)]
        + [(None, PP, 0), (None, "Takeo", 1), (None, None, 0)],
    ),
    "skills_by_experience": (
        lambda m: dashboard.skills_by_experience(*m.star),
        [(ENTRY, "Excel", 1), (ENTRY, "SQL", 1), (MID, "SQL", 1), (SENIOR, "Excel", 1), (SENIOR, "SQL", 1)],
    ),
    "company_category_mix": (
        lambda m: dashboard.company_category_mix(m.jobs),
        [("Acme", "Finance", 2, 1), ("Bolt", None, 1, 1 / 3), ("Bolt", "IT", 2, 2 / 3), (None, "IT", 1, 1)],
    ),
    "salary_premium_by_skill": (
        lambda m: dashboard.salary_premium_by_skill(*m.star),
        [("Finance", "Excel", 2, 0, 200, None, None), ("Finance", "SQL", 1, 1, 300, 100, 200), ("IT", "SQL", 2, 1, 500, None, None)],
    ),
    "salary_rollup": (
        lambda m: dashboard.salary_rollup(m.jobs),
        [
            (0, None, None, None, 6, 350),
            (1, PP, None, None, 2, 200),
            (1, "Takeo", None, None, 3, 100),
            (1, None, None, None, 1, 900),
            (2, PP, "Finance", None, 2, 200),
            (2, "Takeo", None, None, 1, None),
            (2, "Takeo", "IT", None, 2, 100),
            (2, None, "IT", None, 1, 900),
            (3, PP, "Finance", ENTRY, 1, 100),
            (3, PP, "Finance", SENIOR, 1, 300),
            (3, "Takeo", None, ENTRY, 1, None),
            (3, "Takeo", "IT", ENTRY, 1, 100),
            (3, "Takeo", "IT", None, 1, None),
            (3, None, "IT", MID, 1, 900),
        ],
    ),
    "experience_salary_ladder": (
        lambda m: dashboard.experience_salary_ladder(m.jobs),
        [("Finance", ENTRY, 1, 1, 100, 100), ("Finance", SENIOR, 1, 1, 300, 300), (None, ENTRY, 1, 0, None, None)]
        + [("IT", MID, 1, 1, 900, 900), ("IT", ENTRY, 1, 1, 100, 100), ("IT", None, 1, 0, None, None)],
    ),
    # J2 earns exactly 1.5 times its category's median, which is not above it.
    "salary_outliers": (lambda m: dashboard.salary_outliers(m.jobs, 1.5), [("J4", "IT", 900, 500, 1.8)]),
    "weekly_posting_trend": (
        lambda m: dashboard.weekly_posting_trend(m.jobs),
        [("Finance", day(1, 5), 2, 0.5), (None, day(1, 12), 1, 0.25), ("IT", day(1, 19), 1, 0.25), ("IT", day(2, 2), 1, 0.5)],
    ),
    "skill_weekly_trend": (
        lambda m: dashboard.skill_weekly_trend(*m.star),
        [("Excel", day(1, 5), 2, 1), ("SQL", day(1, 5), 1, 0.5), ("SQL", day(2, 2), 1, 1)],
    ),
    "approx_company_count_by_location": (
        lambda m: dashboard.approx_company_count_by_location(m.jobs),
        [(PP, 2, 1), ("Takeo", 3, 1), (None, 1, 1)],
    ),
    "approx_salary_percentiles": (
        lambda m: dashboard.approx_salary_percentiles(m.jobs),
        [("Finance", 2, 100, 100, 300), ("IT", 2, 100, 100, 900), (None, 0, None, None, None)],
    ),
    "market_measures": (
        lambda m: measures.market_measures(m.jobs, m.job_skills),
        [(6, 3, 3, 3, 350, 4, 4 / 6, 7, 2, 3, 1, 5)],
    ),
    "sliced_measures": (
        lambda m: measures.sliced_measures(*m.star),
        [
            (PP, 2, 1, 1, 1, 200, 2, 1, 4, 2, 1, 1, 2),
            ("Takeo", 3, 2, 1, 2, 100, 1, 1 / 3, 1, 1.5, 2, 0, 1),
            (None, 1, 1, 1, 1, 900, 1, 1, 1, 1, 0, 0, 1),
        ],
    ),
    # The level measures look past the slicer on levels; the skill slicer touches link counts only.
    "sliced_measures with slicers": (
        lambda m: measures.sliced_measures(
            *m.star, job_filter={"salary_avg": lambda c: c < 500, "experience_level": SENIOR}, skill_filter=["SQL"]
        ),
        [(PP, 1, 1, 1, 1, 300, 1, 1, 1, 1, 1, 1, 1)],
    ),
    "job_skill_view": (
        lambda m: warehouse.serving_views(m.jobs, m.skills, m.job_skills)["powerbi_job_skills"],
        [("J1", 1, "Excel"), ("J2", 1, "Excel"), ("J2", 2, "SQL"), ("J4", 2, "SQL"), ("J5", 2, "SQL"), ("J9", 1, "Excel")],
    ),
    "remaining links": (
        lambda m: warehouse.cascade_delete(m.jobs, m.job_skills, m.skills, "2026-01-07", {2})[2],
        [("J2", 1), ("J9", 1)],
    ),
}


def rows(df):
    plain = [tuple(float(v) if isinstance(v, (int, float, Decimal)) else v for v in r) for r in df.collect()]
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in plain]


def expected(wanted):
    return [tuple(round(float(v), 9) if isinstance(v, (int, float)) else v for v in r) for r in wanted]


@pytest.mark.parametrize("name", ORDERED)
def test_ranked_report(market, name):
    report, wanted = ORDERED[name]
    assert rows(report(market)) == expected(wanted)


@pytest.mark.parametrize("name", UNORDERED)
def test_report(market, name):
    report, wanted = UNORDERED[name]
    assert sorted(rows(report(market)), key=repr) == sorted(expected(wanted), key=repr)


def test_measures_of_an_empty_market(spark):
    empty = Market(spark, empty=True)
    assert rows(measures.market_measures(empty.jobs, empty.job_skills)) == [(0, 0, 0, 0, None, 0, None, 0, None, 0, 0, 0)]
    assert rows(measures.sliced_measures(*empty.star)) == []


def test_column_profile(market):
    profile = {r["column_name"]: (r["column_pos"], r["data_type"], r["non_null_count"]) for r in exploration.column_profile(market.jobs).collect()}
    assert list(profile) == JOBS.names
    assert profile["job_id"] == (1, "string", 6)
    assert profile["salary_avg"] == (10, "decimal(12,2)", 4)
    assert profile["date_posted"] == (15, "date", 5)


def test_evolved_table_has_all_columns(market):
    older = market.jobs.drop("source_name", "job_category", "salary", "salary_avg", "salary_currency")
    evolved = warehouse.evolve_schema(older)
    assert evolved.dtypes == market.jobs.dtypes
    assert {(r["job_id"], r["job_title"], r["salary_avg"]) for r in evolved.collect()} == {(r["job_id"], r["job_title"], None) for r in older.collect()}
    assert rows(warehouse.evolve_schema(market.jobs)) == rows(market.jobs)


def test_constraint_violations(spark, market):
    update = dict.fromkeys(JOB_UPDATES.names)
    updates = [
        {"job_id": None, "job_title": "Cook", "_seq": 1},
        {"job_id": "J1", "job_title": None, "salary_min": float("nan"), "_seq": 2},
        {"job_id": "J1", "job_title": "Cook", "salary_max": -1e10, "_seq": 3},
        {"job_id": "J2", "job_title": "Cook", "salary_max": float("inf"), "_seq": 4},
    ]
    batch = spark.createDataFrame([tuple((update | u)[c] for c in JOB_UPDATES.names) for u in updates], JOB_UPDATES)
    skills = market.skills.unionByName(spark.createDataFrame([(3, "Excel")], SKILLS))
    twice = market.jobs.unionByName(market.jobs.where("job_id = 'J3'"))
    found = {(r["table_name"], r["rule"]): r["violations"] for r in warehouse.check_constraints(twice, market.job_skills, skills, batch).collect()}
    assert len(found) == 14
    assert {k: n for k, n in found.items() if n} == {
        ("jobs", "pk_unique"): 2,
        ("job_updates", "job_id_not_null"): 1,
        ("job_updates", "job_title_not_null"): 1,
        ("job_updates", "salary_range"): 1,
        ("skills", "pk_unique"): 2,
        ("skills", "skill_name_unique"): 2,
        ("job_skills", "fk_job"): 1,
        ("job_skills", "fk_skill"): 1,
    }
