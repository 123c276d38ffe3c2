"""Order-sensitive operators give the same answer whatever the partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeflow.operators.asof import asof_join
from tradeflow.operators.running import running_sums
from tradeflow.plans import key_accounts, publishing, stock, trends


def collect_under(spark, partitions, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(map(tuple, fn().collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_jobs_do_not_depend_on_partition_count(spark):
    base = data_dir("sf0.01")
    jobs = [lambda: stock.stock_request_fold(spark, base),
            lambda: publishing.fact_line_numbers(spark, base),
            lambda: trends.cumulative_rows_vs_range(spark, base),
            lambda: trends.retailer_value_quartile(spark, base),
            lambda: key_accounts.invoice_amount_first_line(spark, base),
            lambda: stock.pending_line_stock_asof(spark, base)]
    for job in jobs:
        assert collect_under(spark, 1, job) == collect_under(spark, 13, job)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.integers(-5, 5)), min_size=1,
                max_size=40),
       st.integers(1, 4))
def test_running_sums_property(spark, data, width):
    rows = [(k, dt.date(2024, 8, 1 + d), i, v) for i, (k, d, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "k string, day date, id long, v long")
    got = {r.id: (r.rows_total, r.range_total) for r in running_sums(df, ["k"], "day", "id", "v", width).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        part = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        run = 0
        for r in part:
            run += r[3]
            want[r[2]] = (run, sum(x[3] for x in part if x[1] <= r[1]))
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 50)), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 50)), max_size=15, unique=True))
def test_asof_property(spark, left, right):
    ldf = spark.createDataFrame(left, "k string, t int")
    rdf = spark.createDataFrame([(k, t, t + 1000) for k, t in right] or [("z", 0, 0)], "k string, ts int, v int")
    out = asof_join(ldf, rdf, ["k"], "t", "ts", ["v"], bucket=lambda c: F.floor(c / 7))
    got = sorted((r.k, r.t, r.v) for r in out.collect())
    rs = [(k, t, t + 1000) for k, t in right]
    want = sorted((k, t, max([x for x in rs if x[0] == k and x[1] <= t], key=lambda x: x[1], default=(0, 0, None))[2])
                  for k, t in left)
    assert [tuple(-1 if v is None else v for v in r) for r in got] == \
        [tuple(-1 if v is None else v for v in r) for r in want]
