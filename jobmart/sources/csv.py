"""Headed UTF-8 CSV files: writing without loss and reading with declared types."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.sources.storage import Snapshot

# Whole values read as missing, as common CSV tooling treats them.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
TABLES_AT_ONCE = 4


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder to `path`, which must not exist yet; quotes are doubled, nothing trimmed."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def replace_csv(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Make `tables` the CSV tables of `root`; returns the folder of each one's files.

    They are written at the same time, beside those there already, and `current_csv` switches to them
    once all are whole, so no reader finds a mix of old and new.
    """
    store, version = Snapshot(next(iter(tables.values())).sparkSession, root), uuid.uuid4().hex
    paths = {name: store.table_path(name, version) for name in tables}
    # Small tables leave most cores idle, so several are written at once.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(lambda name: write_csv(tables[name], paths[name]), tables))
    store.publish(version)
    return paths


def current_csv(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds a table's newest files under `root`."""
    store = Snapshot(spark, root)
    version = store.current_id()
    if version is None:
        raise FileNotFoundError(f"no CSV tables under {root}")
    return store.table_path(name, version)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, na_tokens: list[str] | None = None) -> DataFrame:
    """Read a headed CSV folder into `schema`, matching columns by header name.

    The header line fixes the file's column order; each column is read with
    its declared type (STRING for columns the schema does not know), so no
    type is ever inferred.  Columns missing from the file come back as NULL,
    extra ones are dropped.  String values equal to a missing-value token
    become NULL.  A missing path raises.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    declared = {f.name: f.dataType for f in schema.fields}
    file_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.options(**READ_OPTIONS).schema(file_schema).csv(path)
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    cols = []
    for f in schema.fields:
        if f.name in header:
            c = F.col(f"`{f.name}`")
            c = F.when(~c.isin(tokens), c)
            cols.append(_typed(c, declared[f.name]).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _typed(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(c)
    return c.try_cast(dtype)
