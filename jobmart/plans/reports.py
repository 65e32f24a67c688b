"""Runnable reports: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads its tables with
declared schemas and returns the result DataFrame lazily, so the caller
decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import clean, dashboard, dedupe, entities, exploration, history, listings, measures, models, sequences, similarity, summaries, terms, warehouse
from jobmart.session import apply_defaults
from jobmart.sources.tables import Tables


def _open(spark: SparkSession, tables_dir: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, tables_dir)


# Per-field cleaning reports over raw postings.


def salary_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.salary_report(_open(spark, tables_dir).raw_jobs)


def location_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.location_report(_open(spark, tables_dir).raw_jobs)


def date_posted_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.date_posted_report(_open(spark, tables_dir).raw_jobs)


def title_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.title_report(_open(spark, tables_dir).raw_jobs)


def classify_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.classification_report(_open(spark, tables_dir).raw_jobs)


def dedupe_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_audit(_open(spark, tables_dir).raw_jobs)


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.duplicate_clusters(_open(spark, tables_dir).raw_jobs)


# Summaries over the warehouse star.


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.location_summary(_open(spark, tables_dir).jobs)


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.source_summary(_open(spark, tables_dir).jobs)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_summary(_open(spark, tables_dir).jobs)


def company_hiring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.company_hiring_summary(_open(spark, tables_dir).jobs)


def skill_demand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return summaries.skill_demand_summary(t.job_skills, t.skills)


def salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.salary_by_title(_open(spark, tables_dir).jobs)


def salary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.salary_by_category(_open(spark, tables_dir).jobs)


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.salary_by_location(_open(spark, tables_dir).jobs)


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return summaries.salary_by_skill(t.jobs, t.job_skills, t.skills)


def salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return summaries.salary_summary(t.jobs, t.job_skills, t.skills)


def market_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return measures.market_measures(t.jobs, t.job_skills)


def sliced_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return measures.sliced_measures(t.jobs, t.job_skills, t.skills)


# Exploration.


def sorted_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.sorted_preview(_open(spark, tables_dir).jobs)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.column_profile(_open(spark, tables_dir).jobs)


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.market_overview(_open(spark, tables_dir).jobs)


def jobs_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.jobs_by_source(_open(spark, tables_dir).jobs)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.top_categories(_open(spark, tables_dir).jobs)


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.top_locations(_open(spark, tables_dir).jobs)


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return exploration.top_skills(t.job_skills, t.skills)


def category_salary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.category_salary_ranking(_open(spark, tables_dir).jobs)


def top_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration.top_hiring_companies(_open(spark, tables_dir).jobs)


# Dashboard visuals and analyses.


def categories_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.categories_by_source(_open(spark, tables_dir).jobs)


def category_location_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.category_location_matrix(_open(spark, tables_dir).jobs)


def skills_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.skills_by_category(t.jobs, t.job_skills, t.skills)


def skills_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.skills_by_experience(t.jobs, t.job_skills, t.skills)


def company_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.company_category_mix(_open(spark, tables_dir).jobs)


def valuable_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.valuable_skills(t.jobs, t.job_skills, t.skills)


def entry_level_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.entry_level_categories(_open(spark, tables_dir).jobs)


def best_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.best_locations(_open(spark, tables_dir).jobs)


def useful_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.useful_sources(_open(spark, tables_dir).jobs)


def common_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.common_requirements(t.jobs, t.job_skills, t.skills)


def salary_premium_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.salary_premium_by_skill(t.jobs, t.job_skills, t.skills)


def salary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.salary_rollup(_open(spark, tables_dir).jobs)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.skill_cooccurrence(t.job_skills, t.skills)


def experience_salary_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.experience_salary_ladder(_open(spark, tables_dir).jobs)


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.salary_outliers(_open(spark, tables_dir).jobs)


def weekly_posting_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.weekly_posting_trend(_open(spark, tables_dir).jobs)


def skill_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return dashboard.skill_weekly_trend(t.jobs, t.job_skills, t.skills)


def approx_company_count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_company_count_by_location(_open(spark, tables_dir).jobs)


def approx_salary_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_salary_percentiles(_open(spark, tables_dir).jobs)


# Warehouse reads.


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evolves an older layout of jobs, derived by dropping the five later columns."""
    jobs = _open(spark, tables_dir).jobs
    older = jobs.drop("source_name", "job_category", "salary", "salary_avg", "salary_currency")
    return warehouse.evolve_schema(older)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return warehouse.check_constraints(t.jobs, t.job_skills, t.skills, t.job_updates)


def job_skill_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    views = warehouse.serving_views(t.jobs, t.skills, t.job_skills)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views["powerbi_job_skills"]


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return warehouse.table_row_counts(t.jobs, t.skills, t.job_skills)


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing page: accepted cards and the quality-gate measures."""
    t = _open(spark, tables_dir)
    return listings.quality_report(t.listing_pages, t.boards)


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each job, the smallest job_id with a nearly identical description."""
    return similarity.near_duplicates(_open(spark, tables_dir).jobs)


def company_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-name variants in raw postings grouped into entities."""
    return entities.resolve_companies(_open(spark, tables_dir).raw_jobs)


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories for unlabelled and hold-out postings."""
    return models.classify_categories(_open(spark, tables_dir).raw_jobs)


def salary_estimator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated salary midpoints for hold-out jobs and jobs without one."""
    return models.estimate_salaries(_open(spark, tables_dir).jobs)


def skill_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill pairs ranked by how much more often they share a job than chance."""
    t = _open(spark, tables_dir)
    return dashboard.skill_pair_lift(t.job_skills, t.skills)


def discover_skill_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Terms that set each category's descriptions apart and that the skill dictionary misses."""
    return terms.discover_skill_terms(_open(spark, tables_dir).jobs, k)


def hiring_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Common orders in which companies begin to hire for job categories."""
    return sequences.hiring_sequences(_open(spark, tables_dir).jobs, min_share)


def open_postings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies open on each day per category, with those opening and those last seen."""
    return history.open_postings_by_day(history.lifetimes(clean.clean_rows(_open(spark, tables_dir).raw_jobs)))


def posting_survival(spark: SparkSession, tables_dir: str, grace: int = 14) -> DataFrame:
    """How long vacancies stay open per category, as survival curves."""
    cleaned = clean.clean_rows(_open(spark, tables_dir).raw_jobs)
    last_scrapes = cleaned.groupBy("source_name").agg(F.to_date(F.max("scraped_at")).alias("last_scrape"))
    return history.posting_survival(history.lifetimes(cleaned), last_scrapes, grace)
