"""Column expressions on hand-picked odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from market_movers.functions import (
    gain_text, price, session_date_from_file_name, session_file_name, session_text,
    truncated_int, utc_date, whole_number)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first().x


def test_session_file_names(spark):
    cases = {
        "cm05JAN2024bhav.csv.zip": dt.date(2024, 1, 5),
        "cm29FEB2024bhav.csv.zip": dt.date(2024, 2, 29),
        "cm31FEB2024bhav.csv.zip": None,          # impossible date
        "cm05Jan2024bhav.csv.zip": None,          # month not upper-case
        "cm05JAN2024bhav.csv": None,              # not a zip
        "cm05JAN2024bhav.csv.zip.part": None,     # unfinished upload
        "README.txt": None,
        "cm5JAN2024bhav.csv.zip": None,           # one-digit day
    }
    for name, expected in cases.items():
        assert _one(spark, session_date_from_file_name, name) == expected, name


def test_file_name_and_session_text_round_trip(spark):
    d = dt.date(2024, 3, 7)
    assert _one(spark, session_file_name, d, "v date") == "cm07MAR2024bhav.csv.zip"
    assert _one(spark, session_text, d, "v date") == "07-MAR-2024"


def test_price_parsing(spark):
    assert _one(spark, price, " 12.5 ") == Decimal("12.50")
    assert _one(spark, price, "120") == Decimal("120.00")
    assert _one(spark, price, "0") == Decimal("0.00")
    for bad in ["-", "", None, "abc", "100000000", "-1", "99999999.995"]:
        assert _one(spark, price, bad) is None, bad
    assert _one(spark, price, "99999999.99") == Decimal("99999999.99")


def test_whole_and_truncated_numbers(spark):
    assert _one(spark, whole_number, " 10") == 10
    assert _one(spark, whole_number, "10.5") is None
    assert _one(spark, truncated_int, "2.5") == 2
    assert _one(spark, truncated_int, "-2.5") == -2
    assert _one(spark, truncated_int, " 10.0") == 10
    assert _one(spark, truncated_int, "2147483648") is None
    assert _one(spark, truncated_int, "x") is None


def test_gain_text_has_no_exponent(spark):
    for value, text in [(0.0005, "0.0005"), (1.0, "1.0"), (-0.05, "-0.05"), (1.4757575757, "1.475758"),
                        (None, "None"), (12345678.5, "12345678.5")]:
        assert _one(spark, gain_text, value, "v double") == text


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = spark.sql("SELECT TIMESTAMP'2024-01-05 20:00:00 UTC' AS v")
        assert ts.select(utc_date("v")).first()[0] == dt.date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_all_white_space_is_trimmed(spark):
    from market_movers.functions import trimmed
    row = spark.createDataFrame([("\u00a0\tA B\u2003\n",)], "x string").select(trimmed("x").alias("x")).first()
    assert row.x == "A B"
