"""Writing curated tables.

Tables live under the session's shared work folder (``spark.checkpoint.dir``)
in ``tradeflow/tables/<name>``.  Rules every writer follows:

* a rewrite produces a **new version folder**; the version a plan is reading
  is never overwritten;
* a period reload writes new files and then names them as the period's current
  ones in one step, so a failed reload leaves the old period readable, other
  periods are untouched and an empty batch still clears the period;
* a small run log records each run after its data is written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.session import new_run_id, work_root
from tradeflow.sources import journal
from tradeflow.sources.paths import list_dirs, qualified


def for_source(name: str, base: str) -> str:
    """Name of a table that carries state between runs over one landing folder.

    Tables such as extract targets, extract marks and order headers are read
    back by later runs; tagging them with the landing folder keeps runs over
    different data sets from sharing that state.
    """
    return f"{name}-{hashlib.sha1(qualified(base).encode()).hexdigest()[:10]}"


def table_dir(spark: SparkSession, name: str) -> str:
    """Root folder of a curated table."""
    return os.path.join(work_root(spark), "tradeflow", "tables", name)


def write_version(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None,
                  run_id: str | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new version of table ``name``; return its path and the rows read back."""
    path = os.path.join(table_dir(spark, name), f"version_{run_id or new_run_id()}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path, spark.read.parquet(path)


def latest_path(spark: SparkSession, name: str) -> str | None:
    """Folder of the newest version of table ``name``, or None."""
    root = table_dir(spark, name)
    versions = [d for d in list_dirs(spark, root) if d.startswith("version_")]
    return os.path.join(root, versions[-1]) if versions else None


def latest_version(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest version of table ``name`` written by ``write_version``, or None."""
    path = latest_path(spark, name)
    return spark.read.parquet(path) if path else None


def partition_path(root: str, values: dict) -> str:
    return os.path.join(root, *[f"{k}={v}" for k, v in values.items()])


#: Folder below a table's or version's own with the journal of its current files; Spark's readers skip it.
CURRENT = "_current"


def current_files(spark: SparkSession, root: str) -> dict[str, str]:
    """What each part of a table is read from now: part name to path."""
    text = journal.last_entry(spark, os.path.join(root, CURRENT))[1]
    return json.loads(text) if text else {}


def swap_files(spark: SparkSession, root: str, changes: dict[str, str | None]) -> None:
    """Give parts of a table new paths, or none, in one step; all others keep theirs.

    The list has an entry per part.  Files that are current no longer stay where they are.
    """
    def change(text: str | None) -> str:
        return json.dumps({k: v for k, v in ((json.loads(text) if text else {}) | changes).items() if v is not None})

    journal.add_entry(spark, os.path.join(root, CURRENT), change)


def replace_partition(df: DataFrame, spark: SparkSession, name: str, values: dict) -> DataFrame:
    """Load ``df`` as the whole content of one partition of table ``name``.

    ``df`` holds the partition's rows (with or without the partition
    columns).  They are written beside the old ones, which stay current until
    the write has succeeded.  Returns the partition read back.
    """
    root = table_dir(spark, name)
    part = partition_path("", values)
    path = os.path.join(root, part, f"run={new_run_id()}")
    df.drop(*values.keys()).write.parquet(path)
    swap_files(spark, root, {part: path})
    return spark.read.option("basePath", root).parquet(path).drop("run")


def read_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a table that ``replace_partition`` writes."""
    root = table_dir(spark, name)
    return spark.read.option("basePath", root).parquet(*current_files(spark, root).values()).drop("run")


def append(df: DataFrame, spark: SparkSession, name: str) -> str:
    """Append rows to table ``name`` (an audit or history table)."""
    path = table_dir(spark, name)
    df.write.mode("append").parquet(path)
    return path


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("detail", T.StringType()), T.StructField("finished_at", T.TimestampNTZType())])


def log_run(spark: SparkSession, job: str, run_id: str, detail: str = "") -> None:
    """Register a finished run in the run log."""
    row = [(job, run_id, detail, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    append(spark.createDataFrame(row, RUN_LOG_SCHEMA), spark, "run_log")


def read_runs(spark: SparkSession, job: str) -> DataFrame:
    """Run log entries of a job."""
    return spark.read.parquet(table_dir(spark, "run_log")).where(F.col("job") == job)


def create_table_as(df: DataFrame, spark: SparkSession, name: str, if_exists: str = "error",
                    schema_only: bool = False) -> DataFrame:
    """Create table ``name`` from a query, re-runnably.

    ``if_exists`` is ``error``, ``skip`` (keep the existing table) or
    ``replace`` (write a new current version).  ``schema_only`` creates an
    empty table with the query's columns.  Returns the table as stored.
    """
    current = latest_version(spark, name)
    if current is not None and if_exists == "error":
        raise FileExistsError(f"table {name} exists")
    if current is not None and if_exists == "skip":
        return current
    return write_version(df.limit(0) if schema_only else df, spark, name)[1]


def align_to(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Rows of ``df`` shaped as ``schema``: columns by name, missing ones from ``defaults`` or NULL."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    extra = set(df.columns) - {f.name for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the target: {sorted(extra)}")
    return df.select(*cols)


def insert_into(df: DataFrame, spark: SparkSession, name: str, defaults: dict | None = None) -> None:
    """Append rows to an existing table, matching columns by name; omitted columns take defaults or NULL."""
    path = latest_path(spark, name)
    if path is None:
        raise FileNotFoundError(f"table {name} does not exist")
    align_to(df, spark.read.parquet(path).schema, defaults).write.mode("append").parquet(path)
