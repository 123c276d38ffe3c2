"""Sales reports against their SQL statements, run by DuckDB on the same tables."""

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import sales as S

CASES = [
    (S.net_sales_report, S.NET_SALES_REPORT_SQL),
    (S.gross_vs_list_report, S.GROSS_VS_LIST_REPORT_SQL),
    (S.monthly_reach, S.MONTHLY_REACH_SQL),
    (S.high_value_retailers, S.HIGH_VALUE_RETAILERS_SQL),
    (S.lapsed_retailers, S.LAPSED_RETAILERS_SQL),
    (S.retained_retailers, S.RETAINED_RETAILERS_SQL),
    (S.active_retailers_either_month, S.ACTIVE_RETAILERS_EITHER_MONTH_SQL),
    (S.retailers_without_sales, S.RETAILERS_WITHOUT_SALES_SQL),
    (S.third_highest_invoice, S.THIRD_HIGHEST_INVOICE_SQL),
    (S.invoice_page, S.INVOICE_PAGE_SQL),
    (S.top_skus_per_zone, S.TOP_SKUS_PER_ZONE_SQL),
    (S.top_skus_per_retailer, S.TOP_SKUS_PER_RETAILER_SQL),
    (S.retailer_first_last_purchase, S.RETAILER_FIRST_LAST_PURCHASE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    sf_dir = data_dir(scale)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
