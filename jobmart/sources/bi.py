"""The nine BI datasets: built from the star, written as CSV, read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.operators import skills as skill_ops
from jobmart.operators import summaries
from jobmart.operators.market import cell_summary, market_cells
from jobmart.schemas import JOB_COLUMNS, JOBS
from jobmart.session import checkpoint_dir
from jobmart.sources.csv import current_csv, read_csv, replace_csv

DATASET_ORDER = [
    "jobs",
    "skills",
    "job_skills",
    "location_summary",
    "source_summary",
    "category_summary",
    "skill_demand_summary",
    "company_hiring_summary",
    "salary_summary",
]


def _jobs_with_skill_text(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Jobs plus `skills`: the job's bridge skill names '; '-joined in skill_id order."""
    pairs = job_skills.select("job_id", "skill_id").distinct().join(skills.select("skill_id", "skill_name"), "skill_id")
    per_job = pairs.groupBy("job_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("skill_id", "skill_name"))), lambda s: s["skill_name"]), "; ").alias("skills")
    )
    fact = jobs.join(per_job, "job_id", "left")
    cols = JOB_COLUMNS[:14] + ["skills"] + JOB_COLUMNS[14:]
    return fact.select(*cols)


def bi_datasets(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine datasets from the star; `fact` overrides the jobs dataset."""
    checkpoint_dir(jobs.sparkSession)
    # Three datasets read the named bridge; it is stored once for them.
    pairs = skill_ops.named_bridge(jobs, job_skills, skills).checkpoint()
    bridge = skill_ops.export_skill_bridge(pairs)
    dims = summaries.export_skill_dimension(pairs.select("skill").distinct())
    demand = (
        bridge.groupBy("skill_id", F.col("skill").alias("skill_name"))
        .agg(F.count_distinct("job_id").alias("job_count"))
        .orderBy(F.desc("job_count"), F.asc("skill_name"))
    )
    # One pass over the jobs for the four summaries that count jobs, companies and the like.
    cells = market_cells(jobs).checkpoint()
    return {
        "jobs": fact if fact is not None else _jobs_with_skill_text(jobs, job_skills, skills),
        "skills": dims,
        "job_skills": bridge,
        "location_summary": cell_summary(cells, "location", {"company_count": "company_name"}),
        "source_summary": cell_summary(cells, "source_name", {"company_count": "company_name", "category_count": "job_category"}),
        "category_summary": cell_summary(cells, "job_category", {"company_count": "company_name", "location_count": "location"}),
        "skill_demand_summary": demand,
        "company_hiring_summary": cell_summary(cells, "company_name", {"unique_locations": "location", "unique_categories": "job_category"}),
        "salary_summary": summaries.salary_summary(jobs, job_skills, skills),
    }


def export_bi_bundle(spark: SparkSession, datasets: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write all datasets as headed CSV under `output_dir`; returns (dataset, row_count, path).

    A further export into the same folder replaces all datasets at once for readers.
    Row counts are observed while writing, so no dataset is computed twice.
    A sorted dataset is range-partitioned by its sort, so its part files are
    in order too.
    """
    rows = {name: Observation(f"rows_{name}") for name in DATASET_ORDER}
    paths = replace_csv({name: datasets[name].observe(rows[name], F.count(F.lit(1)).alias("n")) for name in DATASET_ORDER}, output_dir)
    counts = [(name, int(rows[name].get["n"]), paths[name]) for name in DATASET_ORDER]
    return spark.createDataFrame(counts, "dataset string, row_count bigint, path string")


def dataset_schemas() -> dict[str, T.StructType]:
    """Declared column types of the nine datasets as a BI client loads them."""
    S, L, D = T.StringType(), T.LongType(), T.DoubleType()
    job_types = {f.name: f.dataType for f in JOBS.fields}
    jobs_fields = []
    for c in JOB_COLUMNS[:14] + ["skills"] + JOB_COLUMNS[14:]:
        t = job_types.get(c, S)
        if isinstance(t, T.DecimalType):
            t = D
        jobs_fields.append(T.StructField(c, t))
    means = [T.StructField("average_salary_usd", D)]
    return {
        "jobs": T.StructType(jobs_fields),
        "skills": T.StructType([T.StructField("skill_id", L), T.StructField("skill_name", S)]),
        "job_skills": T.StructType([T.StructField("job_id", S), T.StructField("skill_id", L), T.StructField("skill", S)]),
        "location_summary": T.StructType(
            [T.StructField("location", S), T.StructField("job_count", L), T.StructField("company_count", L), *means]
        ),
        "source_summary": T.StructType(
            [T.StructField("source_name", S), T.StructField("job_count", L), T.StructField("company_count", L), T.StructField("category_count", L), *means]
        ),
        "category_summary": T.StructType(
            [T.StructField("job_category", S), T.StructField("job_count", L), T.StructField("company_count", L), T.StructField("location_count", L), *means]
        ),
        "skill_demand_summary": T.StructType(
            [T.StructField("skill_id", L), T.StructField("skill_name", S), T.StructField("job_count", L)]
        ),
        "company_hiring_summary": T.StructType(
            [T.StructField("company_name", S), T.StructField("job_count", L), T.StructField("unique_locations", L), T.StructField("unique_categories", L), *means]
        ),
        "salary_summary": T.StructType(
            [
                T.StructField("summary_type", S),
                T.StructField("category", S),
                T.StructField("job_count", L),
                T.StructField("salary_min_avg", D),
                T.StructField("salary_max_avg", D),
                T.StructField("salary_avg", D),
            ]
        ),
    }


def reload_bi_bundle(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the nine CSV datasets back with declared types; empty fields are NULL."""
    return {name: read_csv(spark, current_csv(spark, output_dir, name), schema, na_tokens=[""]) for name, schema in dataset_schemas().items()}


def column_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """(dataset, column_name, data_type, non_null_count) for every dataset column."""
    out = None
    for name in DATASET_ORDER:
        df = datasets[name]
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").cast("bigint").alias("non_null_count"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        part = counts.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out
