"""Generated postings are deterministic and the quota plan pads every board."""

import math

from pyspark.sql import functions as F

from jobmart.operators import synthetic
from jobmart.plans import jobs
from jobmart.schemas import RAW_JOBS
from jobmart.sources.tables import Tables


def test_synthetic_rows_are_deterministic_and_unique(spark, small):
    boards = Tables(spark, small).boards
    a = synthetic.synthetic_postings(boards, 7, 1)
    b = synthetic.synthetic_postings(boards, 7, 1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n_boards = boards.count()
    assert a.count() == 7 * n_boards == a.select("job_id").distinct().count()
    first = a.where(F.col("i") == 1).first()
    assert first["job_id"].endswith("-00001") and first["salary"].endswith("per month")
    assert a.agg(F.min("i"), F.max("i")).first() == (1, 7 * n_boards)


def test_quota_plan_law(spark, small):
    t = Tables(spark, small)
    planned = synthetic.quota_plan(t.raw_jobs, t.boards, 500)
    plan = planned.orderBy("source_pos").collect()
    quota = math.ceil(500 / len(plan))
    before = 0
    for p in plan:
        assert p["real_rows"] + p["generated_rows"] >= quota
        if p["generated_rows"]:
            assert p["first_index"] == before + p["real_rows"] + 1
        else:
            assert p["first_index"] is None
        before += p["real_rows"] + p["generated_rows"]
    numbers = {(r["source_name"], r["i"]) for r in synthetic.top_up_rows(planned).collect()}
    assert numbers == {(p["source_name"], p["first_index"] + k) for p in plan for k in range(p["generated_rows"])}


def test_top_up_adds_rows_beside_the_raw_postings(spark, small, tmp_path):
    raw = Tables(spark, small).raw_jobs
    plan = jobs.quota_top_up(spark, small, 3000, str(tmp_path / "padded")).collect()
    added = spark.read.schema(RAW_JOBS).parquet(str(tmp_path / "padded" / "raw_jobs"))
    per_board = {r["source_name"]: r["count"] for r in added.groupBy("source_name").count().collect()}
    assert per_board == {p["source_name"]: p["generated_rows"] for p in plan if p["generated_rows"]}
    assert added.agg(F.min("_seq")).first()[0] > raw.agg(F.max("_seq")).first()[0]
