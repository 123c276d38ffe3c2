"""Writing jobs: results read back equal their SQL statements, and rerun laws hold."""

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import publishing as P
from tradeflow.plans import quality, stock
from tradeflow.session import new_run_id
from tradeflow.sources import journal, sinks
from tradeflow.sources.tables import SCHEMAS

CASES = [
    (P.invoice_line_dedup, P.INVOICE_LINE_DEDUP_SQL),
    (P.fact_line_numbers, P.FACT_LINE_NUMBERS_SQL),
    (P.invoice_clustered_copy, P.INVOICE_CLUSTERED_COPY_SQL),
    (P.invoice_incremental_extract, P.INVOICE_INCREMENTAL_EXTRACT_SQL),
    (P.period_reload, P.PERIOD_RELOAD_SQL),
    (P.regional_sales_extract, P.REGIONAL_SALES_EXTRACT_SQL),
    (P.retailer_snapshot, P.RETAILER_SNAPSHOT_SQL),
    (P.line_withdrawal, P.LINE_WITHDRAWAL_SQL),
    (P.curated_publish, P.CURATED_PUBLISH_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    sf_dir = data_dir(scale)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_global_line_keys_are_unique_and_stable(spark, sf_dir):
    a = P.global_line_keys(spark, sf_dir)
    rows = a.collect()
    keys = [r.row_key for r in rows]
    assert len(keys) == len(set(keys))
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", k) for k in keys)
    again = {(r.source, r.line_id): r.row_key for r in P.global_line_keys(spark, sf_dir).collect()}
    assert again == {(r.source, r.line_id): r.row_key for r in rows}
    con = duck(sf_dir)
    n = con.sql("SELECT (SELECT count(DISTINCT line_id) FROM invoice_lines) + (SELECT count(DISTINCT line_id) "
                "FROM pending_lines) + (SELECT count(DISTINCT line_id) FROM return_lines) + "
                "(SELECT count(DISTINCT line_id) FROM company_invoices)").fetchall()[0][0]
    assert len(rows) == n


def test_incremental_extract_replay_adds_nothing(spark, sf_dir):
    import os

    from tradeflow.sources.sinks import for_source, table_dir
    first = P.invoice_incremental_extract(spark, sf_dir).count()
    again = P.invoice_incremental_extract(spark, sf_dir, mark="2024-09-30 00:00:00").count()
    assert again == 0 and first > 0
    P.invoice_incremental_extract(spark, sf_dir, mark="2024-05-01 00:00:00")
    target = spark.read.parquet(table_dir(spark, sinks.for_source("sale_line_curated", sf_dir)))
    assert target.count() == target.select("line_id").distinct().count()
    marks = for_source("extract_marks", sf_dir)
    assert os.path.exists(table_dir(spark, marks))
    assert P.read_mark(spark, "invoice_lines", marks).isoformat(sep=" ") == "2024-09-30 00:00:00"


def test_period_reload_twice_same_and_other_months_untouched(spark, sf_dir):
    a = sorted(map(tuple, P.period_reload(spark, sf_dir, 2024, 7).collect()))
    P.period_reload(spark, sf_dir, 2024, 8)
    b = sorted(map(tuple, P.period_reload(spark, sf_dir, 2024, 8).collect()))
    c = sorted(map(tuple, P.period_reload(spark, sf_dir, 2024, 8).collect()))
    assert b == c
    july = sinks.read_partitions(spark, sinks.for_source("daily_sales", sf_dir)).where("year = 2024 AND month = 7")
    assert sorted(map(tuple, july.select("year", "month", "invoice_date", "dist_code", "sku", "qty", "value",
                                         "lines").collect())) == a


def test_publish_refuses_two_sources_for_one_name(spark, sf_dir):
    with pytest.raises(ValueError):
        P.publish_tables(spark, sf_dir, {"invoice_lines": "sale_line", "pending_lines": "sale_line"})


def test_create_replace_skip_insert(spark):
    name = f"table-{new_run_id()}"
    one, two = (spark.createDataFrame([(i, "x")], "id int, tag string") for i in (1, 2))
    sinks.create_table_as(one, spark, name)
    with pytest.raises(FileExistsError):
        sinks.create_table_as(two, spark, name)
    sinks.create_table_as(two, spark, name, "replace")
    assert [r.id for r in sinks.create_table_as(one, spark, name, "skip").collect()] == [2]
    sinks.insert_into(one.select("id"), spark, name, {"tag": "new"})
    assert sorted(map(tuple, sinks.latest_version(spark, name).collect())) == [(1, "new"), (2, "x")]


def test_saved_state_is_found_from_any_working_directory(spark, monkeypatch, tmp_path):
    before = sinks.for_source("marks", "file:///data/landing")
    monkeypatch.chdir(tmp_path)
    assert sinks.for_source("marks", "file:///data/landing") == before


def test_reruns_leave_history_and_audit_unchanged(spark, sf_dir):
    for job, name in ((stock.stock_change_set, "stock_position_history"), (stock.stock_change_audit, "stock_audit")):
        sizes = []
        for _ in range(2):
            job(spark, sf_dir)
            sizes.append(sinks.read_partitions(spark, sinks.for_source(name, sf_dir)).count())
        assert sizes[0] == sizes[1] > 0


def test_forbidden_deletions_refuse_the_batch(spark, tmp_path):
    # made-up counts: the only position falls to zero between the two times
    rows = [("D1", "S1", dt.datetime(2024, 6, 1), "B1", 5), ("D1", "S1", dt.datetime(2024, 7, 1), "B1", 0)]
    spark.createDataFrame(rows, SCHEMAS["stock_counts"]).write.parquet(str(tmp_path / "stock_counts.parquet"))
    with pytest.raises(ValueError, match="deletions"):
        stock.stock_change_set(spark, str(tmp_path), forbid_delete=True)


def test_failed_reload_leaves_the_old_month_readable(spark, sf_dir):
    name, month = f"sales-{new_run_id()}", {"year": 2024, "month": 7}
    old = spark.createDataFrame([(1,), (2,)], "qty int")
    sinks.replace_partition(old, spark, name, month)
    with pytest.raises(Exception, match="broken row"):
        sinks.replace_partition(old.selectExpr("IF(qty = 2, raise_error('broken row'), qty) AS qty"), spark, name, month)
    sinks.replace_partition(old.limit(0), spark, name, {"year": 2024, "month": 8})
    assert sorted(map(tuple, sinks.read_partitions(spark, name).collect())) == [(1, 2024, 7), (2, 2024, 7)]
    sinks.replace_partition(old.limit(0), spark, name, month)
    assert sinks.read_partitions(spark, name).count() == 0


def test_withdrawal_rewrites_only_files_with_the_distributors_lines(spark, sf_dir):
    P.invoice_clustered_copy(spark, sf_dir, files=12)
    folder = sinks.latest_path(spark, "sale_line_clustered")
    total = spark.read.parquet(folder).count()
    before = P.withdraw_lines(spark, folder, "no such code")
    assert len(before) == 12 and before == sinks.current_files(spark, folder)
    after = P.withdraw_lines(spark, folder, " 10000001 ")
    kept = set(before.values()) & set(after.values())
    assert 0 < len(kept) < 12 and P.withdraw_lines(spark, folder, "10000001") == after
    left = spark.read.parquet(*after.values())
    gone = spark.read.parquet(folder).where("dist_code = '10000001'").count()
    assert left.where("dist_code = '10000001'").count() == 0 and left.count() == total - gone < total


def test_numbers_are_reserved_once(spark):
    counter = sinks.table_dir(spark, f"orders-{new_run_id()}")
    with ThreadPoolExecutor(4) as pool:  # several runs at once
        firsts = sorted(pool.map(lambda _: journal.reserve(spark, counter, 10, start=100), range(12)))
    assert firsts == list(range(100, 220, 10)) and journal.last_number(spark, counter) == 219


def test_last_fact_id_is_kept(spark, sf_dir):
    got = P.fact_line_numbers(spark, sf_dir, existing_max=50)
    assert P.last_fact_id(spark, sf_dir) == 50 + got.count() == got.agg({"fact_id": "max"}).first()[0]


def test_accepted_lines_are_unchanged(spark, sf_dir):
    bad = quality.invoice_line_rules(spark, sf_dir)
    accepted = sinks.latest_version(spark, "invoice_lines_accepted")
    feed = spark.read.parquet(f"{sf_dir}/invoice_lines.parquet").distinct()
    assert accepted.columns == feed.columns and accepted.exceptAll(feed).isEmpty()
    assert accepted.count() + bad.count() == feed.count() and bad.count() > 0
