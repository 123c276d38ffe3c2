"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["sku_master", "unit_ratios", "fiscal_days", "distributors", "retailers", "invoice_lines",
          "pending_lines", "return_lines", "company_invoices", "stock_counts", "demand_runs",
          "stock_overrides", "order_headers", "stock_uploads", "allocation_entries", "events"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)):
        return ("n", str(Decimal(v).normalize()) if isinstance(v, Decimal) else str(v))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x) for x in v))
    return ("s", str(v))


def _norm_num(c):
    # integers and decimals compare by value
    if c[0] == "n":
        d = Decimal(c[1])
        return ("n", str(d.normalize()) if d != 0 else "0")
    return c


def rows_of_spark(df):
    return [tuple(_norm_num(canon(v)) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    tbl = con.sql(sql).to_arrow_table()
    cols = [c.to_pylist() for c in tbl.columns]
    return [tuple(_norm_num(canon(c[i])) for c in cols) for i in range(tbl.num_rows)], tbl.column_names


def row_count(con, sql):
    return con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want, names = rows_of_duck(con, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
