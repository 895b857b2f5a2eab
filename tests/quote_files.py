"""Small landing folders of quote files, made up for the tests."""

import datetime as dt

FIELDS = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose", "tottrdqty",
          "tottrdval", "session_text", "totaltrades", "isin"]


def landed(spark, files, quotes):
    """``files``: (delivery_id, day of January 2024, landed_at); ``quotes``: dicts of line fields
    with a ``delivery``.  Returns (landing_files, bhav_lines)."""
    landing = spark.createDataFrame(
        [(i, f"cm{day:02d}JAN2024bhav.csv.zip", "2024/JAN", at) for i, day, at in files],
        "delivery_id long, file_name string, folder string, landed_at timestamp")
    days = {i: f"{day:02d}-JAN-2024" for i, day, _ in files}
    rows = []
    for q in quotes:
        line = {"series": "EQ", "open": "10", "close": "10", "session_text": days.get(q["delivery"]), **q}
        rows.append((q["delivery"], *[line.get(f) for f in FIELDS]))
    return landing, spark.createDataFrame(rows, "delivery_id long, " + ", ".join(f"{f} string" for f in FIELDS))


def evening(day, hour=18):
    return dt.datetime(2024, 1, day, hour)


def listing(spark, rows):
    """``rows``: (symbol, name, isin)."""
    return spark.createDataFrame(rows, "symbol string, name_of_company string, isin_number string")
