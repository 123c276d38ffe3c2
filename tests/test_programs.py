"""Business jobs over tables that are not landed, checked on small frames built by the tests."""

import datetime as dt

from tests.conftest import data_dir
from tradeflow.plans import access, claims, promotions, salvage

D = dt.date


def srt(items):
    return sorted(items, key=lambda t: [(v is None, str(v)) for v in t])


def rows(df, *cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


def calendar(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/fiscal_days.parquet")


def test_scheme_payout_for_schedules_starting_in_month(spark):
    # made-up payout schedules, reports and lines
    sched = spark.createDataFrame([(1, D(2024, 8, 5)), (2, D(2024, 9, 20)), (3, D(2024, 8, 10))],
                                  "schedule_id int, start_date date")
    reports = spark.createDataFrame([(10, 1), (20, 2)], "report_id int, schedule_id int")
    det_cols = ("report_id int, dist_code string, scheme_code string, invoice_no string, sku string, "
                "scheme_type string, amount int, invoice_date date, retailer_code string, claimable string")
    details = spark.createDataFrame([(10, "D1", "S1", "I1", "P1", "FREE", 5, D(2024, 8, 6), "R1", "Y"),
                                     (20, "D1", "S2", "I2", "P1", "DISC", 3, D(2024, 9, 21), "R1", "N")], det_cols)
    arch_rep = spark.createDataFrame([(30, 3)], "report_id int, schedule_id int")
    arch_det = spark.createDataFrame([(30, "D2", "S3", "I3", "P2", "DISC", 7, D(2024, 8, 11), "R2", "Y")], det_cols)
    out = promotions.scheme_payout(sched, reports, details, calendar(spark), 2024, 8, (arch_rep, arch_det))
    assert rows(out, "scheme_code", "timestamp") == [("S1", "20240806"), ("S3", "20240811")]


def test_order_eligibility(spark):
    # made-up order lines, limits, activations and schemes
    lines = spark.createDataFrame([("D1", "P1", 0, 0), ("D1", "P2", 0, 0), ("D1", "P3", 0, 0), ("D1", "P4", 5, 0),
                                   ("D1", "P5", 0, 0)], "dist_code string, sku string, allocation_qty int, multiplier int")
    dist = spark.createDataFrame([("D1", 11, "GT")], "dist_code string, zone_code int, channel string")
    limits = spark.createDataFrame([("P2", D(2024, 1, 1), D(2025, 1, 31), "promo", False)],
                                   "sku string, starts date, ends date, limit_type string, deleted boolean")
    acts = spark.createDataFrame([("P3", "MT", False), ("P5", "GT", False), ("P5", "MT", False)],
                                 "sku string, channel string, deleted boolean")
    schemes = spark.createDataFrame([(11, "P1", D(2025, 3, 1), D(2025, 3, 31), 10, 2, True, False),
                                     (11, "P4", D(2025, 3, 1), D(2025, 3, 31), 10, 2, True, False),
                                     (12, "P5", D(2025, 3, 1), D(2025, 3, 31), 10, 2, True, False)],
                                    "zone_code int, sku string, valid_from date, valid_to date, base_qty int, "
                                    "free_qty int, active boolean, deleted boolean")
    out = promotions.order_eligibility(lines, dist, limits, acts, schemes, "2025-03-26")
    assert rows(out, "sku", "base_qty", "free_qty") == [("P1", 10, 2), ("P4", 0, 0), ("P5", 0, 0)]


def test_salvage_report_latest_mapping_and_regions(spark):
    # made-up write-offs and product mapping
    sal = spark.createDataFrame([("10000001", "S1", D(2024, 8, 5), "C1", 3), ("10000002", "S2", D(2024, 8, 6), "C2", 1),
                                 ("10000001", "S3", D(2024, 9, 25), "C1", 2)],
                                "dist_code string, ref_no string, salvage_date date, product_code string, qty int")
    mapping = spark.createDataFrame([("C1", "SK1", dt.datetime(2024, 1, 1)), ("C1", "SK9", dt.datetime(2024, 5, 1))],
                                    "product_code string, sku_code string, modified_at timestamp_ntz")
    skus = spark.createDataFrame([("C1", "Soap ")], "sku string, sku_name string")
    dist = spark.createDataFrame([("10000001", 2, True), ("10000002", 3, False)],
                                 "dist_code string, region_code int, active boolean")
    out = salvage.salvage_report(sal, mapping, skus, calendar(spark), dist, 2024, 8)
    assert rows(out, "ref_no", "mapped_sku", "sku_name", "region_code") == [("S1", "SK9", "Soap", 2),
                                                                            ("S2", None, None, None)]


def test_roles_and_access(spark):
    # made-up users, roles and sales-geography mapping
    users = spark.createDataFrame([("U1", 241, 84, 241, "N"), ("U2", 241, 84, 264, " n"), ("U3", 241, 84, 241, "Y")],
                                  "user_code string, territory_code int, zone_code int, claim_territory int, "
                                  "deleted string")
    members = spark.createDataFrame([("U1", 1), ("U2", 2), ("U3", 1)], "user_code string, group_code int")
    groups = spark.createDataFrame([(1, "FLM"), (2, "ASM")], "group_code int, group_name string")
    assert rows(access.users_in_role(users, members, groups, "flm", territory=241), "user_code") == [("U1",)]
    assert rows(access.roles_of_user(members, groups, "U2"), "group_name") == [("ASM",)]
    assert rows(access.territory_mismatch(users), "user_code") == [("U2",)]
    mapping = spark.createDataFrame([(1, 0, "T1"), (2, 1, "R1"), (3, 0, "R1"), (4, 2, "Z1")],
                                    "user_id int, level_id int, code string")
    hier = spark.createDataFrame([(100, "T1", "R1", "Z1", "Terr", "Reg", "Zone"), (101, "T2", "R1", "Z2", "T", "R", "Z")],
                                 "dist_id int, territory_code string, region_code string, zone_code string, "
                                 "territory_name string, region_name string, zone_name string")
    out = access.user_access_report(mapping, hier)
    assert rows(out, "user_id", "dist_id") == [(1, 100), (2, 100), (4, 100)]


def test_claim_checks(spark):
    # made-up claims, activities, templates and journal batches
    acts = spark.createDataFrame([(1, 11, 7, True, "X1", 9.0, 9.0, 18.0), (1, 12, 7, True, "null", 9.0, 9.0, 18.0),
                                  (2, 21, 8, False, "X2", None, 9.0, 18.0), (3, 31, 9, True, "X3", None, 1.0, 1.0)],
                                 "claim_code int, activity_code int, scheduler_id int, je_generated boolean, "
                                 "tax_code string, s_tax_rate double, c_tax_rate double, i_tax_rate double")
    cl = spark.createDataFrame([(1, 100, "C1", "DOC1"), (2, 100, "C1", "DOC2"), (3, 101, "C1", "DOC3"),
                                (4, 100, "C1", "DOC4")], "claim_code int, template_code int, customer_code string, "
                                                        "ref_doc string")
    tp = spark.createDataFrame([(100, 8, 2017), (101, 6, 2017)], "template_code int, template_month int, "
                                                                 "template_year int")
    cu = spark.createDataFrame([("C1", 31, "P2")], "customer_code string, state_code int, supplied_by string")
    pl = spark.createDataFrame([("P2", 7)], "plant_code string, state_code int")
    st = spark.createDataFrame([(31, "Alpha"), (7, "Beta")], "state_code int, state_name string")
    gaps = claims.claim_tax_gaps(acts, cl, tp, cu, pl, st)
    assert rows(gaps, "activity_code", "from_state", "to_state") == [(12, "Alpha", "Beta"), (21, "Alpha", "Beta")]
    journal = spark.createDataFrame([(7, None, "B1"), (None, "DOC3", "B3")], "scheduler_id int, ref_doc string, "
                                                                            "batch_no string")
    trace = claims.claim_trace(cl, acts, journal)
    assert rows(trace, "claim_code", "status") == [(1, "journalled"), (2, "open"), (3, "journalled"),
                                                   (4, "no activities")]
