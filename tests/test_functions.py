import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pathwright.functions import dates, flags, money, text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_case_mapping_is_unicode_default(spark):
    df = spark.createDataFrame([("straße", "ÉCOLE"), ("", None)], "a string, b string")
    rows = df.select(text.upper_name("a").alias("u"), text.lower_name("b").alias("l")).collect()
    assert rows[0]["u"] == "STRASSE" and rows[0]["l"] == "école"
    assert rows[1]["u"] == "" and rows[1]["l"] is None
    dotted = spark.createDataFrame([("İlava",)], "a string").select(text.lower_name("a")).first()[0]
    assert dotted == "i\u0307lava"


def test_trim_control_strips_tabs_and_line_breaks_only_at_ends(spark):
    value = "\t\n  Big  Shovels \x01\r\n"
    assert one(spark, text.trim_control("s"), value, "s string") == "Big  Shovels"
    assert one(spark, text.trim_control("s"), " x ", "s string") == " x "
    assert one(spark, text.trim_control("s"), " \t ", "s string") == ""
    assert one(spark, text.trim_control("s"), None, "s string") is None


def test_initials(spark):
    df = spark.createDataFrame(
        [("Nora", "Vik"), ("", "Rae"), ("cara", None), (" ann", "Ödön")], "f string, l string")
    got = [r[0] for r in df.select(text.initials("f", "l")).collect()]
    assert got == ["NV", "R", None, " Ö"]


def test_exact_sums_are_cent_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "a double")
    row = df.agg(money.exact_sum("a").alias("s"), money.exact_converted_sum("a").alias("e")).first()
    assert row["s"] == 0.3
    assert row["e"] == float(Decimal("0.3") * Decimal("1.19"))
    empty = spark.createDataFrame([(None,)], "a double").agg(money.exact_sum("a")).first()[0]
    assert empty is None


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(dates.utc_date("t")).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_range_and_partition_ids(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 30), dt.date(2026, 4, 1)), (dt.date(2026, 3, 3), dt.date(2026, 3, 1))],
                               "a date, b date")
    got = df.select(F.transform(dates.day_range("a", "b"), lambda d: dates.partition_id(d))).collect()
    assert got[0][0] == ["20260330", "20260331", "20260401"]
    assert got[1][0] == []


@pytest.mark.parametrize("bad", [None, "", "2026-3-1", "20260301", "2026-02-30", " 2026-03-01"])
def test_parse_iso_date_rejects(bad):
    with pytest.raises(ValueError):
        dates.parse_iso_date(bad)


def test_filter_flag_matches_whole_string_case_insensitive(spark):
    rows = [("Listing_Navigation", "listing refine", True), ("listingnavigation", "LISTING REFINE", True),
            ("xlisting navigation", "listing refine", False), ("listing navigation", "listing refine\n", False),
            (None, "listing refine", False), ("listing navigation", None, False)]
    df = spark.createDataFrame(rows, "t string, s string, want boolean")
    got = df.select(flags.is_filter_event("t", "s").alias("g"), "want").collect()
    assert all(r["g"] == r["want"] for r in got)


def test_listing_and_exit_flags(spark):
    df = spark.createDataFrame([("listing",), ("Listing",), ("search ",), (None,)], "p string")
    assert [r[0] for r in df.select(flags.is_listing_page("p")).collect()] == [True, False, False, False]
    ex = spark.createDataFrame([("back",), ("Back",), (" back",), ("back\t",), ("BACKGROUND",), (None,)], "e string")
    got = ex.select(flags.is_back("e"), flags.is_background("e")).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, False), (False, False), (False, False),
                                      (False, True), (False, False)]
