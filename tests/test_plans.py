"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from tradeflow.plans import key_accounts, publishing, quality, sales, stock, subtotals, trends
from tradeflow.sources import paths, sinks
from tradeflow.sources.tables import INVOICE_COLUMNS, SCHEMAS, range_partitions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filter_and_columns_reach_the_scan(spark, sf_dir):
    text = formatted(sales.net_sales_report(spark, sf_dir))
    assert "GreaterThanOrEqual(invoice_date,2024-07-28)" in text
    assert "LessThan(bill_status,3)" in text
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schema and all("created_at" not in s and "reason" not in s for s in schema)


def test_business_year_becomes_a_pushed_range(spark, sf_dir):
    text = formatted(subtotals.sales_geo_rollup(spark, sf_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(invoice_date,", text)


@pytest.mark.parametrize("job", [sales.net_sales_report, trends.cumulative_rows_vs_range,
                                 trends.retailer_rank_in_distributor, trends.distributor_running_sales,
                                 stock.pending_line_stock_asof, key_accounts.invoice_amount_first_line,
                                 sales.retailer_first_last_purchase, sales.third_highest_invoice])
def test_no_single_partition_window_or_python_udf(spark, sf_dir, job):
    text = plan(job(spark, sf_dir))
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_line_dedup_is_hash_based(spark, sf_dir):
    text = plan(sales.net_sales_report(spark, sf_dir))
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    text = formatted(sales.top_skus_per_zone(spark, sf_dir))
    assert text.count("WindowGroupLimit") >= 2


def feed(spark, folder, lines, files=1):
    """An invoice feed of made-up lines, given as (line_id, dist_code, invoice_no, qty, wds_amount)."""
    rows = [tuple({"line_id": i, "dist_code": d, "invoice_no": n, "invoice_date": dt.date(2024, 8, 1), "qty": q,
                   "wds_amount": Decimal(a)}.get(c) for c in INVOICE_COLUMNS) for i, d, n, q, a in lines]
    spark.createDataFrame(rows, SCHEMAS["invoice_lines"]).repartitionByRange(files, "line_id").write.parquet(
        f"{folder}/invoice_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("job, left", [(publishing.invoice_line_dedup, 3), (quality.invoice_line_rules, 1)])
def test_whole_lines_are_shuffled_before_copies_are_looked_for(spark, tmp_path, monkeypatch, job, left):
    base = feed(spark, tmp_path, [(1, "D1", "A", 2, 5), (2, "D1", "A", -2, 5), (3, "D1", "B", 2, 5)] * 2)
    written, write = [], sinks.write_version
    monkeypatch.setattr(sinks, "write_version", lambda df, *a, **k: written.append(plan(df)) or write(df, *a, **k))
    assert job(spark, base).count() == left
    assert written and all(text.rindex("HashAggregate") < text.index("Exchange") for text in written)


def test_sorted_partitions_stay_small(spark, monkeypatch):
    monkeypatch.setattr(paths, "stored_bytes", lambda *_: 64 << 30)
    assert range_partitions(spark, "any", "invoice_lines") >= 2048


def test_withdrawal_sorts_one_file_at_a_time(spark, tmp_path):
    base = feed(spark, tmp_path, [(i, f"D{i % 2}", "A", 1, 5) for i in range(400)], files=20)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        files = publishing.withdraw_lines(spark, f"{base}/invoice_lines.parquet", "D1")
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(files) > 10 and spark.read.parquet(*files.values()).count() == 200


def test_invoice_amounts_need_no_second_copy_of_the_lines(spark, tmp_path):
    base = feed(spark, tmp_path, [(2, "D1", "A", 1, 5), (1, "D1", "A", 1, 7), (1, "D1", "A", 1, 7), (3, None, "A", 1, 9),
                                  (None, "D1", "A", 1, 4), (None, "D1", "B", 1, 4)])
    found = key_accounts.invoice_amount_first_line(spark, base)
    assert "HashAggregate" not in plan(found) and plan(found).count("Exchange") == 1
    assert sorted((r.line_id or 0, r.invoice_no, r.wds_amount) for r in found.collect()) == [
        (0, "A", 0), (0, "B", 0), (1, "A", 7), (2, "A", 0), (3, "A", 9)]
