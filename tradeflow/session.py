"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tradeflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time (all timestamps are zone-less), adaptive execution with
    partition coalescing and skew-join splitting, shuffle partitions sized by
    bytes (AQE merges small ones and splits skewed ones around the advisory
    size), scan splits of 256 MB, the RocksDB state store for streams whose
    state grows with the data, and no web UI.  Set ``shuffle_partitions``
    high enough for the largest stage (about input bytes / 200 MB); AQE
    coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.files.maxPartitionBytes", "256m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private folder, so tests and
    laptops run unchanged; on a cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tradeflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run's outputs: ``<work root>/<job>/<run id>``."""
    return os.path.join(work_root(spark), "tradeflow", job, run_id or new_run_id())
