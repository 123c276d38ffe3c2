"""General operators on small frames built by the tests (NULLs, ties and repeats included)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import audit_logs, constraints, joins, schema, transfers, updates
from tradeflow.operators.asof import asof_join
from tradeflow.operators.keys import dense_ids
from tradeflow.operators.latest import latest_per_key
from tradeflow.operators.ranking import nth_distinct_desc, paginate, top_k_per_group
from tradeflow.operators.running import running_sums
from tradeflow.sources.generate import generate_rows


def _key(t):
    return [(v is None, str(v)) for v in t]


def srt(items):
    return sorted(items, key=_key)


def rows(df, *cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id int")
    right_null = spark.createDataFrame([(2,), (None,)], "id int")
    right = spark.createDataFrame([(2,)], "id int")
    assert joins.not_in(left, right_null, "id").count() == 0
    assert rows(joins.not_in(left, right, "id"), "id") == [(1,), (3,)]


def test_interval_join(spark):
    sales = spark.createDataFrame([("Z1", dt.date(2024, 8, 5)), ("Z1", dt.date(2024, 9, 5)), ("Z2", dt.date(2024, 8, 5))],
                                  "zone string, day date")
    schemes = spark.createDataFrame([("Z1", dt.date(2024, 8, 1), dt.date(2024, 8, 31), 5)],
                                    "zone string, valid_from date, valid_to date, free_qty int")
    out = joins.interval_join(sales, schemes, ["zone"], "day", "valid_from", "valid_to")
    assert rows(out, "zone", "day", "free_qty") == [("Z1", dt.date(2024, 8, 5), 5)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_meets_each_pair_once_at_slice_edges(spark, how):
    first = dt.date(2000, 1, 1)  # slices of ten days begin here
    days = [("K", first + dt.timedelta(n)) for n in range(-25, 45)] + [("K", None), ("L", first)]
    spans = [("K", first + dt.timedelta(a), first + dt.timedelta(b), i) for i, (a, b) in enumerate(
        [(0, 9), (9, 10), (10, 20), (-10, -1), (-11, 31), (5, 5), (7, 3)])] + [("K", None, first, 99)]
    out = joins.interval_join(spark.createDataFrame(days, "k string, day date"), spark.createDataFrame(
        spans, "k string, lo date, hi date, n int"), ["k"], "day", "lo", "hi", how, width=10)
    want = [(k, d, n) for k, d in days for q, lo, hi, n in spans if d and lo and k == q and lo <= d <= hi]
    want += [(k, d, None) for k, d in days if how == "left" and not any(x[:2] == (k, d) for x in want)]
    assert rows(out, "k", "day", "n") == srt(want)


def test_update_where_sees_old_row_and_skips_null_condition(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5), (3, 7, 8)], "id int, a int, b int")
    out = updates.update_where(df, F.col("a") > 5, {"a": F.col("b"), "b": F.col("a")})
    assert rows(out, "id", "a", "b") == [(1, 20, 10), (2, None, 5), (3, 8, 7)]
    assert rows(updates.delete_where(df, F.col("a") > 8), "id") == [(2,), (3,)]


def test_update_from_never_multiplies(spark):
    t = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, name string")
    s = spark.createDataFrame([(1, "b", 2), (1, "a", 1)], "id int, name string, rank int")
    out = updates.update_from(t, s, ["id"], {"name": "name"}, order="rank")
    assert rows(out, "id", "name") == [(1, "a"), (2, "keep")]


def test_merge_updates_inserts_and_deletes(spark):
    target = spark.createDataFrame([(1, "X"), (3, "C")], "id int, name string")
    source = spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")
    out = updates.merge(target, source, ["id"], ["name"], delete_missing=True)
    assert rows(out, "id", "name", "action") == [(1, "A", "updated"), (2, "B", "inserted"), (3, "C", "deleted")]
    with pytest.raises(ValueError):
        updates.merge(target, source.unionByName(source), ["id"], ["name"])


def test_batches_apply_whole_or_not_at_all(spark):
    # made-up ledger balances and transfer legs
    bal = spark.createDataFrame([("A", 100), ("B", 50)], "account string, balance int")
    legs = spark.createDataFrame([(1, "A", -30), (1, "B", 30), (2, "A", -10), (2, "Z", 10), (3, "B", -90),
                                  (3, "A", 90)], "batch_id int, account string, amount int")
    new, status = transfers.apply_transfers(bal, legs, floor=0)
    assert rows(status, "batch_id", "applied", "reason") == [(1, True, None), (2, False, "unknown account"),
                                                             (3, False, "below floor")]
    assert rows(new, "account", "balance") == [("A", 70), ("B", 80)]


def test_transfers_in_order_equal_brute_force(spark):
    """Batches that are valid alone but not together: the later one is refused, and so on along shared accounts."""
    r = random.Random(7)
    opening = {f"A{i:02}": r.choice((0, 40, 90, 10_000)) for i in range(30)}
    batches = []
    for b in range(150):
        a, c = r.sample(sorted(opening), 2)
        amount = r.randint(1, 60)
        batches.append((b, [(a, -amount), (c, amount)] + [(r.choice((a, c)), -5)] * (b % 3 == 0), r.randint(1, 20)))
    now, want = dict(opening), {}
    for b, legs, _ in sorted(batches, key=lambda x: (x[2], x[0])):
        change = {}
        for account, amount in legs:
            change[account] = change.get(account, 0) + amount
        want[b] = all(d >= 0 or now[a] + d >= 0 for a, d in change.items())
        if want[b]:
            now.update({a: now[a] + d for a, d in change.items()})
    rows_of = [(b, a, d, t) for b, legs, t in batches for a, d in legs]
    new, status = transfers.apply_transfers(
        spark.createDataFrame(list(opening.items()), "account string, balance int"),
        spark.createDataFrame(rows_of, "batch_id int, account string, amount int, at int"), "at", 0)
    assert {x.batch_id: x.applied for x in status.collect()} == want and 0 < sum(want.values()) < len(want)
    assert {x.account: x.balance for x in new.collect()} == now


def test_accounts_tied_by_long_chains(spark):
    legs = [(i, f"{a:03}") for i in range(60) for a in (i, i + 1)] + [(99, "500"), (98, "501"), (97, "501"), (97, "500")]
    got = transfers.tied_groups(spark.createDataFrame(legs, "batch_id int, account string"))
    assert {x.account: x.tied for x in got.collect()} == {f"{a:03}": "000" for a in range(61)} | {"500": "500", "501": "500"}


def test_supersede_cancels_latest_live_header_only(spark):
    cols = "order_id int, dist_code string, order_day date, created_at timestamp_ntz, cancelled boolean, " \
           "cancel_reason string"
    d = dt.date(2025, 3, 26)
    old = spark.createDataFrame([(1, "D1", d, dt.datetime(2025, 3, 26, 8), False, None),
                                 (2, "D1", d, dt.datetime(2025, 3, 26, 9), False, None),
                                 (3, "D2", d, dt.datetime(2025, 3, 26, 9), False, None)], cols)
    new = spark.createDataFrame([(4, "D1", d, dt.datetime(2025, 3, 26, 10), False, None)], cols)
    out = updates.supersede(old, new, ["dist_code", "order_day"], "created_at")
    assert rows(out, "order_id", "cancelled") == [(1, False), (2, True), (3, False), (4, False)]


def test_unique_and_foreign_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "id int, v string")
    assert rows(constraints.check_unique(df, ["id"]), "id", "rows") == srt([(1, 2), (None, 2)])
    assert ("null_key",) in rows(constraints.check_unique(df, ["id"], primary=True), "rule")
    parent = spark.createDataFrame([(1,)], "pid int")
    assert rows(constraints.check_foreign_key(df, parent, {"id": "pid"}), "id", "v") == [(2, "e")]


def test_request_validation_codes(spark):
    # made-up invoice requests covering each rule
    cols = "req int, action int, invoice_no string, invoice_date date, customer_id string, customer_name string, " \
           "addr1 string, addr2 string, zip string"
    d = dt.date(2024, 8, 1)
    data = [(1, 9, None, None, None, None, None, None, None), (2, 0, " ", None, None, None, None, None, None),
            (3, 1, "INV1", None, "C1", None, None, None, None), (4, 1, None, None, "", None, None, None, None),
            (5, 2, "INV1", None, "C1", "N", "A", None, "1"), (6, 2, "INV1", d, "C1", "N", "A", None, None),
            (7, 2, "INV1", d, "C1", "N", "A", None, "123"), (8, 1, None, None, "C1", None, None, None, None)]
    out = constraints.validate_requests(spark.createDataFrame(data, cols))
    assert rows(out, "req", "error_code") == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 9), (7, 0), (8, 0)]


def test_sequence_exhaustion_and_cycle(spark):
    df = spark.range(7).select(F.col("id").alias("pos"))
    cyc = df.select(constraints.sequence_values(F.col("pos"), 100, 10, 100, 150, cycle=True).alias("v"))
    assert [r.v for r in cyc.orderBy("v").collect()] == sorted([100, 110, 120, 130, 140, 150, 100])
    with pytest.raises(Exception):
        df.select(constraints.sequence_values(F.col("pos"), 100, 10, 100, 150)).collect()
    down = spark.range(4).select(constraints.sequence_values(F.col("id"), 3, -1, 1, 3, cycle=True).alias("v"))
    assert sorted(r.v for r in down.collect()) == sorted([3, 2, 1, 3])


def test_ddl_event_log(spark):
    # made-up schema-change events
    def ev(kind, obj):
        return (f"<EVENT_INSTANCE><EventType>{kind}</EventType><PostTime>2024-08-04T10:00:00</PostTime>"
                f"<ObjectName>{obj}</ObjectName><TSQLCommand><CommandText>x</CommandText></TSQLCommand>"
                f"</EVENT_INSTANCE>")
    df = spark.createDataFrame([(1, ev("CREATE_TABLE", "mytable")), (2, ev("GRANT_DATABASE", "db"))],
                               "id int, xml string")
    out = audit_logs.ddl_event_log(df)
    assert rows(out, "id", "event_type", "object_name", "action") == [(1, "CREATE_TABLE", "mytable", "CREATE")]


def test_session_limit(spark):
    # made-up login sessions
    t = dt.datetime(2024, 1, 1, 9)
    h = dt.timedelta(hours=1)
    data = [("u1", t, t + 4 * h), ("u1", t + h, None), ("u1", t + h, t + 3 * h), ("u1", t + 2 * h, t + 5 * h),
            ("u2", t, t + h), ("u2", t + h, t + 2 * h), ("u2", t + h, t + 2 * h), ("u2", t + h, t + 2 * h)]
    df = spark.createDataFrame(data, "login string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert rows(audit_logs.session_limit(df), "login", "peak_sessions") == [("u1", 4)]


def test_open_sessions_equal_brute_force(spark):
    # made-up login sessions, some still open, over several days
    r, t = random.Random(3), dt.datetime(2024, 1, 1)
    made = [(i, f"u{i % 3}", t + dt.timedelta(minutes=30 * r.randint(0, 300)), r.choice((None, 60, 600, 4000))) for i in range(150)]
    made = [(i, u, a, a and m and a + dt.timedelta(minutes=m)) for i, u, a, m in made]
    df = spark.createDataFrame(made, "id int, login string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    want = {i: sum(v == u and b <= a and (e is None or e > a) for _, v, b, e in made) for i, u, a, _ in made}
    assert {x.id: x.open_sessions for x in audit_logs.open_sessions(df).collect()} == want


def test_run_history_latest_run(spark):
    t = dt.datetime(2024, 8, 4, 10)
    runs = spark.createDataFrame([("a", "r1", t), ("a", "r2", t + dt.timedelta(days=1)), ("b", "r3", t)],
                                 "job string, run_id string, finished_at timestamp_ntz")
    per_day, latest = audit_logs.run_history(runs)
    assert rows(latest, "job", "run_id") == [("a", "r2"), ("b", "r3")]
    assert per_day.count() == 3


def test_schema_changes(spark):
    df = spark.createDataFrame([("1", "x"), ("", "y"), ("a", "z"), (None, "w")], "n string, s string")
    good, bad = schema.retype_columns(df, {"n": "int"})
    assert rows(good, "n", "s") == srt([(None, "w"), (None, "y"), (1, "x")])
    assert rows(bad, "s") == [("z",)]
    assert schema.add_missing_columns(df, {"n": "int", "m": "date"}).columns == ["n", "s", "m"]


def test_latest_per_key_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 2, "z"), (None, 1, "n")],
                               "k string, t int, v string")
    assert rows(latest_per_key(df, ["k"], "t"), "k", "v") == srt([("a", "y"), ("a", "y"), ("a", "z"), (None, "n")])


def test_asof_join_at_or_before(spark):
    left = spark.createDataFrame([("p", 5), ("p", 10), ("p", 1), ("q", 3)], "k string, t int")
    right = spark.createDataFrame([("p", 2, 20), ("p", 10, 100)], "k string, ts int, v int")
    out = asof_join(left, right, ["k"], "t", "ts", ["v"])
    assert rows(out, "k", "t", "v") == srt([("p", 1, None), ("p", 5, 20), ("p", 10, 100), ("q", 3, None)])


def test_bucketed_asof_equals_plain_asof(spark):
    import random
    rnd = random.Random(5)
    left = [(rnd.choice("pq"), rnd.randint(0, 400)) for _ in range(300)]
    right = {(rnd.choice("pqr"), rnd.randint(0, 400)) for _ in range(80)}
    ldf = spark.createDataFrame(left, "k string, t int")
    rdf = spark.createDataFrame([(k, t, t * 10) for k, t in right], "k string, ts int, v int")
    plain = asof_join(ldf, rdf, ["k"], "t", "ts", ["v"])
    bucketed = asof_join(ldf, rdf, ["k"], "t", "ts", ["v"], bucket=lambda c: F.floor(c / 37))
    assert rows(plain, "k", "t", "v") == rows(bucketed, "k", "t", "v")


def test_running_sums_equal_plain_window(spark):
    data = [("D", dt.date(2024, 8, d % 5 + 1), i, float(i % 7)) for d, i in enumerate(range(0, 4000, 3))]
    df = spark.createDataFrame(data, "dist string, day date, id long, v double")
    got = {r.id: (r.rows_total, r.range_total) for r in running_sums(df, ["dist"], "day", "id", "v", 64).collect()}
    ordered = sorted(data, key=lambda x: (x[1], x[2]))
    run, by_day = 0.0, {}
    for r in ordered:
        by_day[r[1]] = by_day.get(r[1], 0.0) + r[3]
    want = {}
    for r in ordered:
        run += r[3]
        want[r[2]] = (run, sum(v for d, v in by_day.items() if d <= r[1]))
    assert got == want


def test_dense_ids_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "id long, t long")
    out, last = dense_ids(df, ["t", "id"], 1000, "fid", partitions=7)
    got = [r.fid for r in out.orderBy("t", "id").collect()]
    assert got == list(range(1001, 1501)) and last == 1500


def test_ranking_helpers(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2)], "g string, v int")
    assert rows(nth_distinct_desc(df, ["g"], "v", 2), "g", "v") == [("a", 3)]
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 1, "rank", "r")
    assert rows(top, "g", "v") == [("a", 5), ("a", 5), ("b", 2)]
    page = paginate(df, [F.col("v").desc(), F.col("g")], 2, 2)
    assert rows(page, "position", "v") == [(3, 3), (4, 2)]


def test_generated_rows_do_not_depend_on_partitioning(spark):
    specs = {"qty": ("int", 1, 10), "name": ("name", "Product-"), "cls": ("pick", ["A", "B", "C"])}
    a = rows(generate_rows(spark, 200, specs, seed=3, partitions=1), "id", "qty", "name", "cls")
    b = rows(generate_rows(spark, 200, specs, seed=3, partitions=9), "id", "qty", "name", "cls")
    assert a == b and all(1 <= r[1] <= 10 for r in a) and {r[0]: r[2] for r in a}[17] == "Product-17"


def test_bucketed_ranks_equal_plain_windows(spark):
    from pyspark.sql import Window

    from tradeflow.operators.bucketed_rank import ntile_of, ranks_desc
    data = [("g" + str(i % 3), f"r{i:04d}", float((i * 37) % 50) * (1 if i % 5 else -1) if i % 11 else None)
            for i in range(600)]
    data += [("h", "x1", 5.0), ("h", "x2", 5.0), ("h", "x3", 1.0)]
    df = spark.createDataFrame(data, "g string, k string, v double").where(F.col("v").isNotNull())
    got = ranks_desc(df, ["g"], "v", "k").withColumn("q", ntile_of(F.col("row_no"), F.col("group_rows"), 4))
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    wr = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k"))
    want = df.select("g", "k", F.row_number().over(wr).alias("row_no"), F.rank().over(w).alias("rnk"),
                     F.dense_rank().over(w).alias("dense_rnk"), F.ntile(4).over(wr).alias("q"))
    assert rows(got, "g", "k", "row_no", "rnk", "dense_rnk", "q") == rows(want, "g", "k", "row_no", "rnk",
                                                                          "dense_rnk", "q")


def test_ranks_keep_rows_without_value_or_group(spark):
    from tradeflow.operators.bucketed_rank import ranks_desc
    rows = [("a", 1, 5.0), ("a", 2, None), ("a", 3, 900.0), ("a", 4, 5.0), (None, 5, 1.0), (None, 6, None)]
    got = ranks_desc(spark.createDataFrame(rows, "g string, id int, v double"), ["g"], "v", "id").collect()
    assert {r.id: (r.row_no, r.rnk, r.dense_rnk, r.group_rows) for r in got} == {
        3: (1, 1, 1, 4), 1: (2, 2, 2, 4), 4: (3, 2, 2, 4), 2: (4, 4, 3, 4), 5: (1, 1, 1, 2), 6: (2, 2, 2, 2)}
