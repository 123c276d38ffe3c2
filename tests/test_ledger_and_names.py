"""Posted bills, probable double entries and reports with bound values, against brute force and planted rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import SCALES, data_dir
from tradeflow.plans import ledger, masters, sales
from tradeflow.sources import sinks


@pytest.mark.parametrize("scale", SCALES)
def test_bills_are_posted_in_order_within_the_limit(spark, scale):
    base = data_dir(scale)
    owed = {}
    for d in spark.read.parquet(f"{base}/distributors.parquet").collect():
        code = d.dist_code.strip().upper()
        owed[code] = owed.get(code, 0) + (d.outstanding or 0)
    before, bills = dict(owed), {}
    lines = {b.line_id: b for b in spark.read.parquet(f"{base}/company_invoices.parquet").collect()}
    for b in lines.values():
        if b.account_code is None and dt.date(2025, 3, 20) <= b.invoice_date <= dt.date(2025, 3, 29):
            bill = bills.setdefault(b.invoice_no, [b.created_at, b.invoice_no, b.dist_code.strip().upper(), 0])
            bill[0] = min(bill[0], b.created_at)
            bill[3] += b.subtotal + b.tax_amount - (b.discount or 0)
    posted = {}
    for _, number, code, value in sorted(bills.values()):
        posted[number] = code in owed and owed[code] + value <= 1_000_000
        if posted[number]:
            owed[code] += value
    got = {r.dist_code: r for r in ledger.balance_transfers(spark, base).collect()}
    assert {c: (r.opening, r.outstanding) for c, r in got.items() if c in owed} == {
        c: (before[c], owed[c]) for c in {b[2] for b in bills.values()} & owed.keys()}
    written = sinks.latest_version(spark, sinks.for_source("bill_postings", base)).collect()
    assert {r.invoice_no: r.applied for r in written} == posted
    numbers = sorted(r.posting_no for r in written if r.applied)
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers))) if numbers else not any(posted.values())


def apart(a, b):
    """Whether one insertion, deletion or replacement turns a into b, or none."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or len(b) - len(a) < 2 and a[k + (len(a) == len(b)):] == b[k + 1:]


def matches_by_brute_force(rows):
    found = {}
    clean = [(d.strip().upper(), c.strip().upper(), " ".join(n.lower().split())) for d, c, n in rows]
    for d, c, n in clean:
        for e, k, m in clean:
            if d == e and c < k and apart(n, m):
                found[d, c, k] = min(found.get((d, c, k), 1), int(n != m))
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_name_matches_equal_brute_force(spark, scale):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/retailers.parquet").select(
        "dist_code", "retailer_code", "retailer_name").collect()]
    got = {(r.dist_code, r.code_a, r.code_b): r.edits for r in masters.retailer_name_matches(spark, data_dir(scale)).collect()}
    assert got == matches_by_brute_force(rows)


def test_every_planted_misspelling_is_found(spark):
    # made-up shop names, each with a copy that has one wrong character
    r, letters = random.Random(2), "abc सारकापñé漢"
    rows = [("d1 ", "X1", ""), ("D1", "X2", "a"), ("D1", "X3", "A "), ("D2", "X4", "a")]
    for i in range(120):
        name = "".join(r.choices(letters, k=r.choice((3, 8, 20, 300)))).strip() + "z"
        at, new = r.randrange(len(name)), r.choice(("", "q", name[0]))
        rows += [("D1", f"A{i}", name), ("d1", f" b{i}", name[:at] + new + name[at + r.choice((0, 1)):])]
    frame = spark.createDataFrame(rows, "dist_code string, retailer_code string, retailer_name string")
    got = {(x.dist_code, x.code_a, x.code_b): x.edits for x in masters.name_matches(frame).collect()}
    assert got == matches_by_brute_force(rows) and sum(("D1", f"A{i}", f"B{i}") in got for i in range(120)) == 120


def test_names_and_their_keys_are_never_broadcast(spark, tmp_path):
    # A small file of made-up names: Spark expects little from it, however many keys the names have.
    spark.createDataFrame([("D1", f"R{i}", f"shop {i} " + "x" * 200) for i in range(50)],
                          "dist_code string, retailer_code string, retailer_name string").write.parquet(f"{tmp_path}/r")
    found = masters.name_matches(spark.read.parquet(f"{tmp_path}/r"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0


def test_report_values_are_never_read_as_sql(spark, sf_dir):
    total = sum(r.lines for r in sales.distributor_feed_report(spark, sf_dir).collect())
    for text in ("' OR '1'='1", "10000000' --", "x'; DROP TABLE pending_lines; --", '"'):
        assert sales.distributor_feed_report(spark, sf_dir, dist_code=text).count() == 0
    assert sum(r.lines for r in sales.distributor_feed_report(spark, sf_dir, dist_code=" 10000000 ").collect()) == total > 0
    for feed in ("retailers", "pending_lines; SELECT 1", "`pending_lines`"):
        with pytest.raises(ValueError, match="unknown feed"):
            sales.distributor_feed_report(spark, "no such folder", feed=feed)
    assert isinstance(sales.distributor_feed_report(spark, sf_dir, "invoice_lines").first().value, Decimal)
