"""Schemas of the stored tables and of the raw inputs."""

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)

# The stored price history: one row per quote, partitioned on disk by trade_date.
HISTORY = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("trade_date", T.DateType(), False),
    T.StructField("series", T.StringType(), False),
    T.StructField("open_price", PRICE, False),
    T.StructField("close_price", PRICE, False),
])

# The equity-only table derived from the history (series EQ, column dropped).
EQUITY_QUOTES = T.StructType([f for f in HISTORY.fields if f.name != "series"])

# The securities table produced by the master load, keyed by symbol.
SECURITIES = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("series", T.StringType(), False),
    T.StructField("date_of_listing", T.StringType(), False),
    T.StructField("paid_up_value", T.IntegerType(), False),
    T.StructField("market_lot", T.IntegerType(), False),
    T.StructField("isin_number", T.StringType(), False),
    T.StructField("face_value", T.IntegerType(), False),
])

# Raw securities master rows, every field as text in file order.
LISTING_FIELDS = ["symbol", "name_of_company", "series", "date_of_listing",
                  "paid_up_value", "market_lot", "isin_number", "face_value"]
LISTING_RAW = T.StructType([T.StructField(n, T.StringType(), True) for n in LISTING_FIELDS])

# Fields of a daily quote file line, in file order (positions 1 to 13).
LINE_FIELDS = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose",
               "tottrdqty", "tottrdval", "session_text", "totaltrades", "isin"]
LINES_RAW = T.StructType(
    [T.StructField("delivery_id", T.LongType(), False)]
    + [T.StructField(n, T.StringType(), True) for n in LINE_FIELDS])

# One row per delivered file in the landing folder.
LANDING = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])

# A ranked result.
RANKED = T.StructType([
    T.StructField("rank", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("gain", T.DoubleType(), True),
])
