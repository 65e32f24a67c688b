"""The warehouse star in a relational database, through Spark's JDBC source and sink.

Writing goes parents first (jobs and skills, then the bridge) so foreign
keys hold at every point; each table is written by the executors in
parallel, `batch_size` rows per insert batch.  Reading splits a table on a
numeric column into `num_partitions` ranges read in parallel, or reads a
view or small table in one query.  The database URL, driver and credentials
are arguments: nothing here names a particular database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAR_ORDER = ["jobs", "skills", "job_skills"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating columns with NaN written as NULL (databases reject or mangle NaN)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_star(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    mode: str = "append",
    num_partitions: int | None = None,
) -> None:
    """Write jobs, skills and job_skills (in that order) to the database at `url`.

    `num_partitions` bounds the number of parallel connections per table.
    """
    props = dict(properties or {})
    for name in STAR_ORDER:
        df = nan_to_null(tables[name])
        if num_partitions:
            df = df.coalesce(num_partitions)
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("batchsize", batch_size)
            .options(**props)
            .mode(mode)
            .save()
        )


def read_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table or view by name; split on `partition_column` when given.

    The column's bounds are read from the database first, so the ranges cover
    every row whatever the key's spread.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**dict(properties or {}))
    if partition_column is None:
        return reader.option("dbtable", name).load()
    bounds = (
        reader.option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {name}")
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return reader.option("dbtable", name).load()
    return (
        reader.option("dbtable", name)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", num_partitions)
        .load()
    )
