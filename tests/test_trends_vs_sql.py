"""Window and subtotal reports against their SQL statements run by DuckDB."""

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import subtotals as U
from tradeflow.plans import trends as W

CASES = [
    (W.distributor_running_sales, W.DISTRIBUTOR_RUNNING_SALES_SQL),
    (W.distributor_day_neighbours, W.DISTRIBUTOR_DAY_NEIGHBOURS_SQL),
    (W.cumulative_rows_vs_range, W.CUMULATIVE_ROWS_VS_RANGE_SQL),
    (W.retailer_rank_in_distributor, W.RETAILER_RANK_IN_DISTRIBUTOR_SQL),
    (W.retailer_value_quartile, W.RETAILER_VALUE_QUARTILE_SQL),
    (W.sku_share_in_distributor, W.SKU_SHARE_IN_DISTRIBUTOR_SQL),
    (W.weekly_distributor_sales, W.WEEKLY_DISTRIBUTOR_SALES_SQL),
    (W.return_reason_summary, W.RETURN_REASON_SUMMARY_SQL),
    (U.sales_geo_rollup, U.SALES_GEO_ROLLUP_SQL),
    (U.sales_channel_cube, U.SALES_CHANNEL_CUBE_SQL),
    (U.sales_grouping_sets, U.SALES_GROUPING_SETS_SQL),
    (U.sku_week_pivot, U.SKU_WEEK_PIVOT_SQL),
    (U.sku_week_unpivot, U.SKU_WEEK_UNPIVOT_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    sf_dir = data_dir(scale)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
