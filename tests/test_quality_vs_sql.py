"""Quality checks and master-data jobs against their SQL statements run by DuckDB."""

import pytest

from tests.conftest import SCALES, data_dir
from tests.oracle import assert_same, duck
from tradeflow.plans import masters as M
from tradeflow.plans import quality as Q

CASES = [
    (Q.repeated_line_ids, Q.REPEATED_LINE_IDS_SQL),
    (Q.line_retailer_orphans, Q.LINE_RETAILER_ORPHANS_SQL),
    (Q.line_sku_orphans, Q.LINE_SKU_ORPHANS_SQL),
    (Q.zero_net_rate_audit, Q.ZERO_NET_RATE_AUDIT_SQL),
    (Q.table_profile, Q.TABLE_PROFILE_SQL),
    (Q.retailer_count_reconcile, Q.RETAILER_COUNT_RECONCILE_SQL),
    (Q.invoice_line_rules, Q.INVOICE_LINE_RULES_SQL),
    (Q.billing_schema_check, Q.BILLING_SCHEMA_CHECK_SQL),
    (Q.direct_accounts_never_billed, Q.DIRECT_ACCOUNTS_NEVER_BILLED_SQL),
    (M.retailer_duplicate_codes, M.RETAILER_DUPLICATE_CODES_SQL),
    (M.retailer_master_dedup, M.RETAILER_MASTER_DEDUP_SQL),
    (M.retailer_flag_typing, M.RETAILER_FLAG_TYPING_SQL),
    (M.geo_hierarchy_resolve, M.GEO_HIERARCHY_RESOLVE_SQL),
    (M.line_code_fix, M.LINE_CODE_FIX_SQL),
    (M.pending_repricing, M.PENDING_REPRICING_SQL),
    (M.latest_retailer_attribute, M.LATEST_RETAILER_ATTRIBUTE_SQL),
    (Q.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (Q.unit_ratio_conflicts, Q.UNIT_RATIO_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    sf_dir = data_dir(scale)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
