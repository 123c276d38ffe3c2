"""Order-dependent jobs checked against plain-Python brute force."""

import datetime as dt
from collections import defaultdict

import pandas as pd

from tests.conftest import data_dir
from tradeflow.operators.fold import fold_requests
from tradeflow.operators.hierarchy import walk_to_root
from tradeflow.plans import stock as S


def norm(s: pd.Series) -> pd.Series:
    return s.str.strip().str.upper()


def brute_fold(pending: pd.DataFrame, counts: pd.DataFrame, start: dt.datetime):
    c = counts.assign(dist_code=norm(counts.dist_code), sku=norm(counts.sku))
    c = c[c.counted_at < start]
    opening = {}
    for (d, s), g in c.groupby(["dist_code", "sku"]):
        last = g.counted_at.max()
        opening[(d, s)] = int(g[g.counted_at == last].qty.fillna(0).sum())
    p = pending.drop_duplicates("line_id")
    p = p[(p.created_at >= start) & (p.qty > 0)].assign(dist_code=norm(p.dist_code), sku=norm(p.sku))
    out = {}
    for (d, s), g in p.groupby(["dist_code", "sku"]):
        stock = opening.get((d, s), 0)
        for r in g.sort_values(["created_at", "line_id"]).itertuples():
            ok = r.qty <= stock
            if ok:
                stock -= r.qty
            out[r.line_id] = (d, s, int(r.qty), bool(ok), int(stock))
    return out


def test_fold_matches_brute_force(spark):
    base = data_dir("sf0.01")
    got = {r.line_id: (r.dist_code, r.sku, r.qty, r.accepted, r.stock_after)
           for r in S.stock_request_fold(spark, base).collect()}
    pending = pd.read_parquet(f"{base}/pending_lines.parquet")
    counts = pd.read_parquet(f"{base}/stock_counts.parquet")
    want = brute_fold(pending, counts, dt.datetime(2024, 8, 1))
    assert got == want
    assert any(v[3] for v in got.values()) and not all(v[3] for v in got.values())


def test_fold_small_example(spark):
    # made-up requests against one pair holding 10 pieces
    rows = [(1, "D1", "P1", 6, dt.datetime(2024, 8, 1, 9), 10),
            (2, "D1", "P1", 7, dt.datetime(2024, 8, 1, 10), 10),
            (3, "D1", "P1", 4, dt.datetime(2024, 8, 1, 11), 10),
            (4, "D2", "P1", 1, dt.datetime(2024, 8, 1, 11), 0)]
    df = spark.createDataFrame(rows, "line_id long, dist_code string, sku string, qty int, created_at timestamp_ntz, "
                                     "opening long")
    got = {r.line_id: (r.accepted, r.stock_after) for r in fold_requests(df).collect()}
    assert got == {1: (True, 4), 2: (False, 4), 3: (True, 0), 4: (False, 0)}


def brute_chain(parents: dict, max_steps=100):
    out = {}
    for s in parents:
        seen, cur, depth = {s}, s, 0
        while True:
            p = parents.get(cur)
            if p is None:
                out[s] = (cur, depth, False)
                break
            if p in seen or depth + 1 > max_steps:
                out[s] = (None, None, True)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_walk_handles_loops_and_long_chains(spark):
    # made-up hierarchy: a loop a->b->a, a tail c->a into it, and a 120-step chain
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("top", None)]
    edges += [(f"n{i}", f"n{i + 1}") for i in range(120)] + [("n120", None)]
    df = spark.createDataFrame(edges, "node string, parent string")
    got = {r.node: (r.root, r.depth, r.cyclic) for r in walk_to_root(df, "node", "parent", 100).collect()}
    assert got["a"] == (None, None, True) and got["c"] == (None, None, True)
    assert got["top"] == ("top", 0, False)
    assert got["n20"] == ("n120", 100, False)
    assert got["n19"] == (None, None, True)
