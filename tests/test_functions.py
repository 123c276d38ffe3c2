"""Scalar functions on small frames built by the tests, including NULLs and odd values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.functions import dates as D
from tradeflow.functions import numbers as N
from tradeflow.functions import text as X


def one(spark, col, data=None, schema="x string"):
    df = spark.createDataFrame(data or [(None,)], schema)
    return df.select(col.alias("r")).collect()[0]["r"]


def test_text_functions(spark):
    df = spark.createDataFrame([("HELLO", "PRAVEEN", "SQL Tutorial", "ab  ")], "a string, b string, c string, d string")
    r = df.select(
        X.code_point("a").alias("ascii"), X.char_of(F.lit(90)).alias("nchar"),
        X.char_index("L", "a").alias("ci"), X.char_index("l", "a").alias("ci_case"),
        X.char_index("Z", "a").alias("ci_none"), X.pattern_index("%EEN%", "b").alias("pat"),
        X.sub_string("b", 3, 2).alias("sub"), X.sub_string("b", -1, 4).alias("sub_neg"),
        X.stuff("c", 1, 3, "HTML").alias("stuff"), X.stuff("c", 40, 3, "x").alias("stuff_out"),
        X.text_len("d").alias("len"), X.data_length("d").alias("dl"), X.data_length("d", wide=True).alias("dlw"),
        X.replace_ci(F.lit("NAVEEN"), "n", "M").alias("rep"), X.concat_plus("a", F.lit(None)).alias("plus"),
        X.concat_skip("a", F.lit(None), "b", sep="-").alias("skip"), X.quote_name("a").alias("q"),
        X.quote_name(F.lit("a]b")).alias("q2"), X.quote_name(F.lit("AHTML"), "(").alias("q3"),
        X.parse_name(F.lit("srv.db.dbo.[my]]tab]"), 1).alias("p1"), X.parse_name(F.lit("db.dbo.t"), 4).alias("p4"),
        X.number_text(F.lit(185)).alias("str"), X.number_text(F.lit(12345678901), 10).alias("stars"),
        X.ci_equal(F.lit("Abc "), F.lit("aBC")).alias("eq"),
        X.like_match(F.lit("A7x"), "[A-C][0-9]%").alias("like"),
        X.like_match(F.lit("Z7x"), "[^A-C]_x").alias("like_neg"),
        X.sound_difference(F.lit("Smith"), F.lit("Smyth")).alias("diff"),
        X.guid_state(F.lit("00000000-0000-0000-0000-000000000000")).alias("g0"),
        X.guid_state(F.lit(None).cast("string")).alias("gn"),
    ).first()
    assert (r.ascii, r.nchar, r.ci, r.ci_case, r.ci_none, r.pat) == (72, "Z", 3, 3, 0, 5)
    assert (r.sub, r.sub_neg) == ("AV", "PR")
    assert (r.stuff, r.stuff_out) == ("HTML Tutorial", None)
    assert (r.len, r.dl, r.dlw) == (2, 4, 8)
    assert r.rep == "MAVEEM" and r.plus is None and r.skip == "HELLO-PRAVEEN"
    assert (r.q, r.q2, r.q3) == ("[HELLO]", "[a]]b]", "(AHTML)")
    assert (r.p1, r.p4) == ("my]tab", None)
    assert (r.str, r.stars) == ("       185", "**********")
    assert r.eq is True and r.like is True and r.like_neg is True and r.diff == 4
    assert (r.g0, r.gn) == ("empty", "null")


def test_date_functions(spark):
    df = spark.createDataFrame([(dt.date(2020, 8, 7), dt.date(2019, 12, 31), dt.date(2020, 1, 1))],
                               "d date, a date, b date")
    r = df.select(
        D.end_of_month("d").alias("e0"), D.end_of_month("d", 2).alias("e2"), D.end_of_month("d", -1).alias("em1"),
        D.date_diff("year", "a", "b").alias("dy"), D.date_diff("month", "a", "b").alias("dm"),
        D.date_diff("day", "a", "b").alias("dd"), D.date_diff("week", F.lit(dt.date(2024, 8, 10)),
                                                             F.lit(dt.date(2024, 8, 11))).alias("dw"),
        D.date_add("month", 1, F.lit(dt.date(2024, 1, 31))).alias("add_m"),
        D.fiscal_year_label(F.lit(dt.date(2022, 3, 2))).alias("fy"),
        D.fiscal_year_label(F.lit(dt.date(2022, 4, 1))).alias("fy2"),
        D.week_of_year(F.lit(dt.date(2024, 1, 7))).alias("wk"),
        D.convert_date(F.lit(dt.date(2024, 8, 4)), 112).alias("c112"),
        D.convert_date(F.lit(dt.datetime(2024, 8, 4, 5, 6, 7)), 120, 10).alias("c120"),
        D.parse_date(F.lit("08/07/2020"), 101).alias("p101"),
        D.is_date(F.lit("2024-02-30")).alias("bad"), D.is_date(F.lit("2024-02-29")).alias("ok"),
        D.is_date(F.lit("1899-05-05"), "smalldatetime").alias("small"),
        D.age_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2021, 2, 28))).alias("age_before"),
        D.age_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2021, 3, 1))).alias("age_after"),
        D.age_ymd(F.lit(dt.date(1990, 5, 20)), F.lit(dt.date(2024, 8, 14))).alias("ymd"),
        D.long_date(F.lit(dt.date(2020, 8, 7)), "en-US").alias("ld"),
        D.round_to_scale(F.lit(dt.datetime(2024, 1, 1, 0, 0, 0, 123456)), 3).alias("r3"),
        D.round_to_minute(F.lit(dt.datetime(2024, 1, 1, 0, 0, 29, 998000))).alias("rm"),
        D.time_from_parts(F.lit(13), F.lit(30), F.lit(15), F.lit(5), 1).alias("tfp"),
        D.datetime_from_parts(F.lit(2024), F.lit(8), F.lit(4), F.lit(10), F.lit(5), F.lit(6), F.lit(250), 3)
        .alias("dtfp"),
        D.date_from_parts(F.lit(2024), F.lit(None).cast("int"), F.lit(1)).alias("dfp_null"),
    ).first()
    assert (r.e0, r.e2, r.em1) == (dt.date(2020, 8, 31), dt.date(2020, 10, 31), dt.date(2020, 7, 31))
    assert (r.dy, r.dm, r.dd, r.dw) == (1, 1, 1, 1)
    assert r.add_m == dt.date(2024, 2, 29)
    assert (r.fy, r.fy2, r.wk) == ("2021-2022", "2022-2023", 2)
    assert (r.c112, r.c120, r.p101) == ("20240804", "2024-08-04", dt.date(2020, 8, 7))
    assert (r.bad, r.ok, r.small) == (0, 1, 0)
    assert (r.age_before, r.age_after) == (20, 21)
    assert (r.ymd.years, r.ymd.months, r.ymd.days) == (34, 2, 25)
    assert r.ld == "Friday, August 7, 2020"
    assert r.r3 == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert r.rm == dt.datetime(2024, 1, 1, 0, 1)
    assert r.tfp == (13 * 3600 + 30 * 60 + 15) * 1_000_000 + 500_000
    assert r.dtfp == dt.datetime(2024, 8, 4, 10, 5, 6, 250000)
    assert r.dfp_null is None


def test_date_from_parts_rejects_bad_month(spark):
    with pytest.raises(Exception):
        spark.range(1).select(D.date_from_parts(F.lit(2024), F.lit(15), F.lit(1))).collect()
    with pytest.raises(ValueError):
        D.time_from_parts(F.lit(1), F.lit(1), F.lit(1), F.lit(1), 8)


def test_number_functions(spark):
    r = spark.range(1).select(
        N.int_div(F.lit(-7), F.lit(2)).alias("div"), N.int_mod(F.lit(-7), F.lit(2)).alias("mod"),
        N.sql_round(F.lit(Decimal("12.345")), 2).alias("r2"), N.sql_round(F.lit(Decimal("12.345")), 2, True).alias("t2"),
        N.sql_round(F.lit(Decimal("-12.345")), 2, True).alias("tn"), N.sql_round(F.lit(Decimal("-2.5")), 0).alias("rn"),
        F.ceil(F.lit(Decimal("-20.45"))).alias("ceil"), F.floor(F.lit(Decimal("-12.34"))).alias("floor"),
        N.power_as(F.lit(2), 10, "int").alias("pow"), N.choose(F.lit(2), "a", "b", "c").alias("ch"),
        N.choose(F.lit(5), "a", "b").alias("ch_out"), N.to_int_lenient(F.lit("")).alias("blank"),
        N.try_int(F.lit("99")).alias("t99"), N.try_int(F.lit("ABC")).alias("tabc"),
        N.try_money(F.lit("$1,234.50")).alias("money"), N.simple_interest(F.lit(10000), F.lit(8), F.lit(5)).alias("si"),
        N.random_in_range(F.lit(42), 1, 6, 1).alias("die"),
    ).first()
    assert (r.div, r.mod) == (-3, -1)
    assert (r.r2, r.t2, r.tn, r.rn) == (Decimal("12.35"), Decimal("12.34"), Decimal("-12.34"), Decimal("-3"))
    assert (r.ceil, r.floor, r.pow) == (-20, -13, 1024)
    assert (r.ch, r.ch_out, r.blank, r.t99, r.tabc) == ("b", None, 0, 99, None)
    assert (r.money, r.si) == (Decimal("1234.50"), 4000)
    assert 1 <= r.die <= 6
    with pytest.raises(Exception):
        spark.range(1).select(N.int_div(F.lit(1), F.lit(0))).collect()
    with pytest.raises(Exception):
        spark.range(1).select(N.checked(F.acos, F.lit(2.0))).collect()


def test_avg_int_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    assert df.agg(N.avg_int("v").alias("a")).first().a == 1
    neg = spark.createDataFrame([(-1,), (-2,)], "v int")
    assert neg.agg(N.avg_int("v").alias("a")).first().a == -1


def test_xml_value(spark):
    # made-up schema-change event for the test
    xml = ("<EVENT_INSTANCE><EventType>CREATE_TABLE</EventType><ObjectName>mytable</ObjectName>"
           "<TSQLCommand><CommandText>CREATE TABLE mytable (id int)</CommandText></TSQLCommand></EVENT_INSTANCE>")
    df = spark.createDataFrame([(xml,)], "x string")
    r = df.select(X.xml_value("x", "/EVENT_INSTANCE/EventType").alias("t"),
                  X.xml_value("x", "/EVENT_INSTANCE/ObjectName").alias("o"),
                  X.xml_value("x", "/EVENT_INSTANCE/TSQLCommand").alias("cmd")).first()
    assert (r.t, r.o, r.cmd) == ("CREATE_TABLE", "mytable", "CREATE TABLE mytable (id int)")


def test_in_days_counts_the_last_day_whole(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 10, 18, 0),), (dt.datetime(2024, 8, 11, 0, 0),)],
                               "ts timestamp_ntz")
    got = [r.ts for r in df.where(D.in_days("ts", dt.date(2024, 8, 4), dt.date(2024, 8, 10))).collect()]
    assert got == [dt.datetime(2024, 8, 10, 18, 0)]
