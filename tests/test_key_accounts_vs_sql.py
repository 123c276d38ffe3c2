"""Weekly key-account flows and calendar reports against their SQL statements run by DuckDB."""

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import calendar as C
from tradeflow.plans import key_accounts as K

CASES = [
    (C.reporting_week, C.REPORTING_WEEK_SQL),
    (C.fiscal_period_bounds, C.FISCAL_PERIOD_BOUNDS_SQL),
    (K.indirect_sales_flow, K.INDIRECT_SALES_FLOW_SQL),
    (K.direct_sales_flow, K.DIRECT_SALES_FLOW_SQL),
    (K.direct_returns_flow, K.DIRECT_RETURNS_FLOW_SQL),
    (K.indirect_returns_flow, K.INDIRECT_RETURNS_FLOW_SQL),
    (K.monthly_key_account_returns, K.MONTHLY_KEY_ACCOUNT_RETURNS_SQL),
    (K.invoice_amount_first_line, K.INVOICE_AMOUNT_FIRST_LINE_SQL),
    (K.billing_qty_in_pieces, K.BILLING_QTY_IN_PIECES_SQL),
    (K.control_totals, K.CONTROL_TOTALS_SQL),
    (K.rep_summary, K.REP_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    sf_dir = data_dir(scale)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_weekly_fact_reconciles_with_control_totals(spark, sf_dir):
    first = sorted(map(tuple, K.weekly_key_account_fact(spark, sf_dir).collect()), key=str)
    fact = K.weekly_key_account_fact(spark, sf_dir)
    # a rerun of the week replaces it with the same rows
    assert sorted(map(tuple, fact.collect()), key=str) == first
    ct = K.control_totals(spark, sf_dir)
    by_flow = {r["flow"]: r["n"] for r in ct.groupBy("flow").agg({"lines": "sum"})
               .withColumnRenamed("sum(lines)", "n").collect()}
    fact_flow = {r["flow"]: r["count"] for r in fact.groupBy("flow").count().collect()}
    assert by_flow == fact_flow


def test_fact_control_totals_equal_flow_control_totals(spark, sf_dir):
    from tradeflow.sources import sinks
    K.weekly_key_account_fact(spark, sf_dir)
    written = sinks.read_partitions(spark, sinks.for_source("weekly_control_totals", sf_dir)).where("week_start = '2024-08-04'")
    direct = K.control_totals_of(K.weekly_flows(spark, sf_dir, "2024-08-14"))
    cols = ["dist_code", "confirm", "flow", "lines", "total"]
    assert sorted(map(tuple, written.select(*cols).collect()), key=str) == \
        sorted(map(tuple, direct.select(*cols).collect()), key=str)
