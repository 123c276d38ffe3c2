"""Searching invoice lines: results against SQL, filters in the scan, and a copy that follows the landed files."""

import os

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import search
from tradeflow.sources.tables import load


@pytest.mark.parametrize("scale", SCALES)
def test_search_matches_sql(spark, scale):
    assert_same(search.invoice_search(spark, data_dir(scale)), duck(data_dir(scale)), search.INVOICE_SEARCH_SQL)


def test_copy_follows_the_landed_files_and_filters_reach_it(spark, sf_dir, tmp_path):
    base, feed = str(tmp_path), str(tmp_path / "invoice_lines.parquet")
    lines = load(spark, sf_dir, "invoice_lines")
    line = lines.where("retailer_code IS NOT NULL").first()
    criteria = {"dist_code": f" {line.dist_code.lower()}", "retailer_code": line.retailer_code, "sku": line.sku,
                "from_date": str(line.invoice_date), "to_date": str(line.invoice_date)}

    def found():
        return search.invoice_search(spark, base, **criteria)

    def copies():
        return {f for f in search.searchable_lines(spark, base).inputFiles()}

    lines.where(f"line_id != {line.line_id}").limit(500).coalesce(1).write.parquet(feed)
    assert found().where(f"line_id = {line.line_id}").isEmpty()
    before = copies()
    lines.where(f"line_id = {line.line_id}").coalesce(1).write.mode("append").parquet(feed)
    assert found().where(f"line_id = {line.line_id}").count() == 1 and before < copies()
    plan = found()._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = next(text for text in plan.splitlines() if "PushedFilters" in text)
    assert all(f"EqualTo({k}," in pushed for k in search.KEYS) and "OrEqual(invoice_date," in pushed
    lines.limit(0).coalesce(1).write.mode("overwrite").parquet(feed)
    assert found().isEmpty() and not before & copies() and os.path.isdir(feed)
