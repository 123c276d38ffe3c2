"""Streaming jobs: equal to their batch twins, across micro-batches and restarts."""

import datetime as dt
import os
import tempfile

import pandas as pd

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans.stock import stock_request_fold
from tradeflow.sources.tables import SCHEMAS
from tradeflow.streaming import count_audit, stock_fold


def _split(src: str, out_dir: str, parts: int, sort_col: str, shuffle: bool = False) -> list[str]:
    """Write a table as ``parts`` files in ``sort_col`` order (or shuffled), types unchanged."""
    import numpy as np
    import pyarrow.parquet as pq
    t = pq.read_table(src)
    t = t.sort_by(sort_col)
    if shuffle:
        t = t.take(np.random.default_rng(7).permutation(t.num_rows))
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    n = t.num_rows
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def test_stream_fold_equals_batch_fold(spark):
    base = data_dir("sf0.01")
    batch = {tuple(r) for r in stock_request_fold(spark, base).collect()}
    work = tempfile.mkdtemp(prefix="fold-")
    land = os.path.join(work, "land")
    _split(os.path.join(base, "pending_lines.parquet"), os.path.join(land, "pending_lines"), 5, "created_at")
    counts = spark.read.parquet(os.path.join(base, "stock_counts.parquet"))
    folder = os.path.join(work, "stream")
    stock_fold.start_stock_fold(spark, land, counts, folder, max_files_per_trigger=2).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "decisions"))
           .select("line_id", "dist_code", "sku", "qty", "accepted", "stock_after").collect()]
    assert len(got) == len(set(got)) and set(got) == batch


def test_stream_fold_registered_job(spark, sf_dir):
    batch = {tuple(r) for r in stock_request_fold(spark, sf_dir).collect()}
    assert {tuple(r) for r in stock_fold.stream_stock_fold(spark, sf_dir).collect()} == batch


def test_count_audit_any_arrival_order(spark):
    base = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="audit-")
    land = os.path.join(work, "land")
    _split(os.path.join(base, "stock_counts.parquet"), os.path.join(land, "stock_counts"), 6, "counted_at",
           shuffle=True)
    folder = os.path.join(work, "stream")
    count_audit.start_count_audit(spark, land, folder, max_files_per_trigger=1).awaitTermination()
    assert_same(count_audit.audit_content(spark, folder), duck(base), count_audit.STREAM_COUNT_AUDIT_SQL)


def test_count_audit_registered_job(spark, sf_dir):
    assert_same(count_audit.stream_count_audit(spark, sf_dir), duck(sf_dir), count_audit.STREAM_COUNT_AUDIT_SQL)


def test_late_requests_are_decided_once(spark):
    # made-up requests of one pair: line 3 arrives a batch late, line 1 arrives again
    counts = spark.createDataFrame([("D1", "S1", dt.datetime(2000, 1, 1), "B1", 10)], SCHEMAS["stock_counts"])
    work = tempfile.mkdtemp(prefix="fold-")
    start = stock_fold.FOLD_START

    def land(*lines):
        rows = [{**dict.fromkeys(SCHEMAS["pending_lines"].names), "line_id": i, "dist_code": "D1", "sku": "S1", "qty": q,
                 "created_at": dt.datetime(2090, 1, day)} for i, q, day in lines]
        spark.createDataFrame(rows, SCHEMAS["pending_lines"]).coalesce(1).write.mode("append").parquet(
            os.path.join(work, "land", "pending_lines"))
        stock_fold.start_stock_fold(spark, os.path.join(work, "land"), counts, os.path.join(work, "s"), start).awaitTermination()
        got = spark.read.parquet(os.path.join(work, "s", "decisions")).collect()
        return sorted((r.line_id, r.accepted, r.stock_after) for r in got)

    assert land((1, 4, 5), (2, 3, 6)) == [(1, True, 6), (2, True, 3)]
    assert land((3, 2, 2), (1, 4, 5)) == [(1, True, 6), (2, True, 3), (3, True, 1)]
