"""The net sales report on a few rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from tradeflow.plans.sales import net_sales
from tradeflow.sources.tables import SCHEMAS

DAY = dt.date(2024, 8, 5)


def lines(spark, table, *rows):
    """Made-up feed lines; columns that are not given are missing."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[table])


def test_net_sales_by_hand(spark):
    one = {"line_id": 1, "dist_code": "d1 ", "retailer_code": "r1", "sku": "S1", "invoice_date": DAY, "qty": 3,
           "net_rate": Decimal("2.50")}
    sales = lines(spark, "invoice_lines", one, one,  # an exact copy counts once
                  one | {"line_id": 2, "dist_code": "D1", "qty": -1},
                  one | {"line_id": 3, "qty": 5, "net_rate": None},  # counts, but has no value
                  one | {"line_id": 4, "invoice_date": DAY + dt.timedelta(1)})
    bills = lines(spark, "pending_lines", one | {"bill_status": 2}, one | {"line_id": 5, "bill_status": 3},
                  one | {"line_id": 6})
    returns = lines(spark, "return_lines", {"line_id": 7, "dist_code": "D1", "retailer_code": "R1", "sku": "s1", "return_date": DAY,
                                            "saleable_qty": 1, "unsaleable_qty": 2, "net_rate": Decimal("4.00")})
    got = sorted(map(tuple, net_sales(sales, bills, returns, "2024-08-05", "2024-08-05").collect()))
    key = (DAY, "D1", "R1", "S1")
    assert got == [(*key, "d", 7, Decimal("5.00")), (*key, "s", 3, Decimal("-12.00")), (*key, "u", 3, Decimal("7.50"))]
