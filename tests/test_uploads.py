"""Distributor uploads and invoice requests against rows worked out by hand."""

import datetime as dt

from tradeflow.plans import quality, stock
from tradeflow.sources.tables import SCHEMAS


def test_uploaded_stock_prefers_pieces_then_latest(spark):
    # made-up uploads
    t = dt.datetime(2025, 3, 1)
    rows = [(1, "d1", "A", "CS", 5, 1, t + dt.timedelta(days=2), "N"),   # a later upload, but not in pieces
            (2, "D1 ", "a", " pc", 7, None, t, "n"),
            (3, "D1", "B", "CS", 2, 3, t, "N"), (4, "D1", "B", "CS", 1, 1, t, "N"),  # same time: the higher id
            (5, "D1", "C", None, 9, 9, t, "N"), (6, "D1", "A", "PC", 100, 0, t, "Y"), (7, "D1", "Z", "PC", 1, 1, t, "N"),
            (8, "D2", "A", "PC", 1, 1, t, None)]
    uploads = spark.createDataFrame(rows, SCHEMAS["stock_uploads"])
    ratios = spark.createDataFrame([("B", "CS", "PC", 12.5), ("B", "CS", "PC", 20.0), ("B", "CS", "DZ", 1.0)],
                                   "sku string, from_uom string, to_uom string, ratio double")
    order = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "C")], "_map_sku string, _order_sku string")
    got = stock.uploaded_stock_of(uploads, ratios, order).select("dist_code", "sku", "closing_qty", "transit_qty")
    assert sorted(map(tuple, got.collect())) == [("D1", "A", 19, 12), ("D1", "C", 0, 0)]


def test_request_validation_covers_every_request(spark, sf_dir):
    got = quality.invoice_request_validation(spark, sf_dir)
    total = spark.read.parquet(f"{sf_dir}/invoice_requests.parquet").count()
    assert got.count() == total and got.where("error_code NOT BETWEEN 0 AND 9").isEmpty()
