"""The delivery-following stream ends with the same tables as the batch jobs, whatever
the arrival batches, and picks up where it stopped after a restart."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from market_movers.schemas import LINE_FIELDS
from market_movers.streaming.deliveries import (
    DeliveryProcessor, DeliveryTables, follow_deliveries, manifest_stream, read_output)
from tests.compare import diff
from tests.quote_files import evening, landed


def _stage(spark, manifest, folder, parts, first_part=0):
    """Write the manifest in landed order as numbered files, one file per part."""
    ordered = manifest.withColumn("part", F.ntile(parts).over(Window.orderBy("landed_at", "delivery_id")))
    for p in range(first_part + 1, parts + 1):
        (ordered.where(F.col("part") == p).drop("part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part-{p:03d}")))


def _run(spark, folder, lines, listing, root, outputs, max_files=2):
    t = DeliveryTables(root, tuple(outputs))
    stream = manifest_stream(spark, os.path.join(folder, "part-*"), max_files)
    q = follow_deliveries(stream, lines, t, listing)
    q.awaitTermination()
    assert q.exception() is None
    return t


def test_following_a_folder_of_archives(spark, scratch):
    import csv
    import io
    import zipfile
    import datetime as dt
    from market_movers.streaming.deliveries import follow_landing_folder

    def archive(name, rows):
        # Made-up quotes for the test.
        path = os.path.join(scratch, "landing", "2024", "JAN", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        buf = io.StringIO()
        w = csv.writer(buf)
        w.writerow(["SYMBOL", "SERIES", "OPEN", "HIGH", "LOW", "CLOSE"])
        for r in rows:
            w.writerow(r)
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr(name[:-4], buf.getvalue())

    root = os.path.join(scratch, "state")
    t = DeliveryTables(root, ("history", "breadth"))

    def run():
        q = follow_landing_folder(spark, os.path.join(scratch, "landing"), t)
        q.awaitTermination()
        assert q.exception() is None

    archive("cm04JAN2024bhav.csv.zip", [["AAA", "EQ", "10", "12", "9", "11"], ["BBB", "EQ", "5", "5", "4", "4"]])
    run()
    archive("cm05JAN2024bhav.csv.zip", [["AAA", "EQ", "11", "12", "10", "10.5"]])
    run()
    got = sorted((r.symbol, r.trade_date, float(r.close_price)) for r in read_output(spark, t, "history").collect())
    assert got == [("AAA", dt.date(2024, 1, 4), 11.0), ("AAA", dt.date(2024, 1, 5), 10.5),
                   ("BBB", dt.date(2024, 1, 4), 4.0)]
    breadth = {r.trade_date: (r.advancers, r.decliners) for r in read_output(spark, t, "breadth").collect()}
    assert breadth == {dt.date(2024, 1, 4): (1, 1), dt.date(2024, 1, 5): (0, 1)}


def test_long_running_handler_sees_lines_that_land_later(spark, scratch):
    """Made-up deliveries: one session is sent again and another arrives after the first batch."""
    path = os.path.join(scratch, "lines")
    fields = ", ".join(f"{c} string" for c in LINE_FIELDS)

    def land(delivery, close, mode):
        row = {"symbol": "AAA", "series": "EQ", "open": "10", "close": close}
        spark.createDataFrame([(delivery, *[row.get(c) for c in LINE_FIELDS])],
                              f"delivery_id long, {fields}").write.mode(mode).parquet(path)

    def manifest(*rows):
        return spark.createDataFrame(
            [(i, f"cm{day}JAN2024bhav.csv.zip", "2024/JAN", dt.datetime(2024, 1, 10 + i)) for i, day in rows],
            "delivery_id long, file_name string, folder string, landed_at timestamp")

    t = DeliveryTables(os.path.join(scratch, "state"), ("history",))
    handler = DeliveryProcessor(lambda: spark.read.parquet(path), None, t)
    land(1, "11", "overwrite")
    handler(manifest((1, "04")), 0)
    land(2, "12", "append")
    land(3, "13", "append")
    handler(manifest((2, "04"), (3, "05")), 1)
    got = {(r.trade_date.day, float(r.close_price)) for r in read_output(spark, t, "history").collect()}
    assert got == {(4, 12.0), (5, 13.0)}


def test_rejected_lines_of_every_delivery_are_quarantined(spark, scratch):
    """Made-up files: a session is delivered twice in one batch and an older copy arrives later."""
    landing, lines = landed(spark, [(1, 4, evening(4)), (2, 4, evening(5)), (3, 4, evening(3))], [
        {"delivery": 1, "symbol": "AAA", "open": "x"}, {"delivery": 1, "symbol": "BBB"},
        {"delivery": 2, "symbol": "AAA"}, {"delivery": 2, "symbol": "CCC", "close": None},
        {"delivery": 3, "symbol": "DDD", "close": "-1"}])
    t = DeliveryTables(scratch, ("history",))
    handle = DeliveryProcessor(lines, None, t)
    for batch, ids in enumerate([[1, 2], [3], [3]]):
        handle(landing.where(F.col("delivery_id").isin(ids)), min(batch, 1))
    kept = spark.read.parquet(t.paths["quarantine"]).select("delivery_id", "symbol", "reason").collect()
    assert sorted(map(tuple, kept)) == [
        (1, "AAA", "price_not_number"), (2, "CCC", "price_missing"), (3, "DDD", "price_out_of_range")]
    assert [r.symbol for r in read_output(spark, t, "history").collect()] == ["AAA"]


def test_streaks_follow_late_and_resent_files(spark, scratch):
    """Files arrive out of order, over two months; each batch leaves the streaks up to date."""
    def file(i, day, landed):
        return (i, f"cm{day}2024bhav.csv.zip", "2024/X", dt.datetime(2024, 3, landed))
    files = [file(1, "30JAN", 1), file(2, "02FEB", 2), file(3, "31JAN", 3), file(4, "02FEB", 4), file(5, "01FEB", 5)]
    closes = {1: {"AA": "11", "BB": "11"}, 2: {"AA": "11", "BB": "9"}, 3: {"AA": "11", "CC": "10"},
              4: {"AA": "12"}, 5: {"AA": "9", "BB": "12"}}
    rows = [(d, s, "EQ", *["10"] * 3, c, c, "10", "1", "1", "x", "1", None) for d, q in closes.items() for s, c in q.items()]
    lines = spark.createDataFrame(rows, "delivery_id long, " + ", ".join(f"{f} string" for f in LINE_FIELDS))
    t = DeliveryTables(scratch, ("streaks",))
    handle = DeliveryProcessor(lines, None, t)

    def land(batch):
        handle(spark.createDataFrame([files[batch]], "delivery_id long, file_name string, folder string, landed_at timestamp"), batch)
        return {r.symbol: (str(r.last_date)[5:], r.streak, r.streak_start and str(r.streak_start)[5:])
                for r in read_output(spark, t, "streaks").collect()}
    assert land(0) == {"AA": ("01-30", 1, "01-30"), "BB": ("01-30", 1, "01-30")}
    assert land(1) == {"AA": ("02-02", 2, "01-30"), "BB": ("02-02", 0, None)}
    assert land(2) == {"AA": ("02-02", 3, "01-30"), "BB": ("02-02", 0, None), "CC": ("01-31", 0, None)}
    # The second session's file is sent again, without BB.
    assert land(3) == {"AA": ("02-02", 3, "01-30"), "BB": ("01-30", 1, "01-30"), "CC": ("01-31", 0, None)}
    assert land(4) == land(4) == {"AA": ("02-02", 1, "02-02"), "BB": ("02-01", 2, "01-30"), "CC": ("01-31", 0, None)}
