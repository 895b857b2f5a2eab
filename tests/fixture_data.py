"""A hand-made three-session market (a Thursday, a Friday and the next Monday) whose
answers are worked out by hand.  The symbols and companies are made up for the tests."""

import datetime as dt
from decimal import Decimal

LISTING = [
    # symbol, name_of_company, series, date_of_listing, paid_up_value, market_lot, isin_number, face_value
    ("AAA", "Alpha Limited", "EQ", "06-OCT-2008", "10", "1", "XX0000000001", "10"),
    ("B&B", "Beta & Beta Limited", "EQ", "01-JAN-2010", "5", "1", "XX0000000002", "5"),
    ("CCC", "Gamma Limited", "BE", "15-MAR-2012", "2", "1", "XX0000000003", "2"),
    ("DDD", "Delta Limited", "EQ", "20-JUN-2015", "1", "1", "XX0000000004", "1"),
    ("EEE", "Epsilon Limited", "EQ", "09-SEP-2019", "10", "1", "XX0000000005", "10"),
    ("FFF", "Zeta Limited", "EQ", "11-NOV-2021", "10", "1", "XX0000000006", "10"),
]

D1, D2, D3 = dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 8)

QUOTES = [
    ("AAA", D1, "EQ", "10.00", "11.00"), ("AAA", D2, "EQ", "11.00", "12.10"),
    ("AAA", D3, "EQ", "12.00", "15.00"), ("AAA", D3, "BE", "1.00", "9.00"),
    ("B&B", D1, "EQ", "20.00", "19.00"), ("B&B", D2, "EQ", "20.00", "22.00"),
    ("B&B", D3, "EQ", "20.00", "25.00"),
    ("CCC", D1, "EQ", "16.50", "16.50"), ("CCC", D2, "EQ", "20.00", "30.00"),
    ("CCC", D3, "EQ", "40.00", "40.85"),
    ("DDD", D1, "EQ", "5.00", "4.00"), ("DDD", D3, "EQ", "10.00", "20.00"),
    ("EEE", D1, "EQ", "0.00", "2.00"), ("EEE", D2, "EQ", "2.00", "2.00"),
    ("EEE", D3, "EQ", "2.00", "1.00"),
    ("ZZZ", D3, "EQ", "1.00", "5.00"),
]

LISTING_SCHEMA = ("symbol string, name_of_company string, series string, date_of_listing string, "
                  "paid_up_value string, market_lot string, isin_number string, face_value string")
HISTORY_SCHEMA = ("symbol string, trade_date date, series string, open_price decimal(10,2), "
                  "close_price decimal(10,2)")


def frames(spark, quotes=QUOTES, listing=LISTING):
    history = spark.createDataFrame(
        [(s, d, se, Decimal(o), Decimal(c)) for s, d, se, o, c in quotes], HISTORY_SCHEMA)
    return history, spark.createDataFrame(listing, LISTING_SCHEMA)
