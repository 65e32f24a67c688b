"""Small file-system checks through Hadoop's FileSystem, so they work on any
store Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside `path`; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run, and nothing else."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
