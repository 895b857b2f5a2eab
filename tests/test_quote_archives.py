"""The data source of zipped quote files gives the lines that landed, in batch and as a stream."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from market_movers.plans import ingest
from market_movers.functions import session_date_from_file_name
from market_movers.functions.dates import session_of_file
from market_movers.schemas import LINE_FIELDS
from market_movers.sources import files
from market_movers.sources.quote_archives import QuoteArchives


def _land(root, delivery, name, lines, landed):
    """A made-up archive whose lines hold a symbol and a series."""
    path = os.path.join(root, str(delivery), "2024", "JAN", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("quotes.csv", "\n".join(["SYMBOL,SERIES", *lines]))
    os.utime(path, (landed, landed))


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    _land(root, 1, "cm04JAN2024bhav.csv.zip", ["AAA,EQ", "AAA,EQ", '"B,""B",', "Ünï,NA"], 1_704_400_000.125)
    _land(root, 2, "cm05JAN2024bhav.csv.zip", [], 1_704_500_000)
    _land(root, 3, "notes.csv.zip", ["CCC,EQ"], 1_704_500_000)
    return root


def test_batch_read_equals_the_file_ingest(spark, landing):
    spark.dataSource.register(QuoteArchives)
    manifest, lines = files.scan_landing_folder(spark, landing)
    expected = lines.join(manifest, "delivery_id").select("file_name", "landed_at", *LINE_FIELDS)
    for root in (landing, f"file:{landing}", f"file://{landing}"):
        found = spark.read.format("quote_archives").load(root).select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"), "landed_at", *LINE_FIELDS)
        assert found.count() == expected.count() == 4
        assert found.exceptAll(expected).isEmpty()


def test_stream_takes_new_late_and_resent_archives_once(spark, landing, scratch):
    def follow():
        table = ingest.follow_quote_archives(spark, landing, f"{scratch}/lines", f"{scratch}/checkpoint")
        return sorted((r.delivery_id, r.trade_date.day, r.symbol) for r in table.collect())
    first = [(1, 4, "AAA"), (1, 4, "AAA"), (1, 4, 'B,"B'), (1, 4, "Ünï")]
    assert follow() == follow() == first
    # An older file arrives late, and the first delivery is sent again.
    _land(landing, 4, "cm03JAN2024bhav.csv.zip", ["DDD,EQ"], 1_704_300_000)
    assert follow() == [*first, (4, 3, "DDD")]
    _land(landing, 1, "cm04JAN2024bhav.csv.zip", ["EEE,EQ"], 1_704_600_000)
    assert follow() == [(1, 4, "EEE"), (4, 3, "DDD")]
    batch = ingest.ingest_quote_archives(spark, landing, f"{scratch}/again")
    assert sorted((r.delivery_id, r.trade_date.day, r.symbol) for r in batch.collect()) == follow()


def test_corrupt_archive_fails_the_read(spark, landing):
    with open(os.path.join(landing, "cm08JAN2024bhav.csv.zip"), "wb") as f:
        f.write(b"made-up bytes that are not a zip archive")
    spark.dataSource.register(QuoteArchives)
    with pytest.raises(Exception, match="not a zip file"):
        spark.read.format("quote_archives").load(landing).collect()


def _lines(text):
    """Symbol, series and isin of the lines of an archive with this made-up text."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("quotes.csv", text)
    return [(r["symbol"], r["series"], r["isin"]) for b in files.archive_batches(archive) for r in b.to_pylist()]


def test_lines_without_quotes_are_parsed_in_blocks(monkeypatch):
    monkeypatch.setattr(files, "BLOCK_BYTES", 50)
    monkeypatch.setattr(files, "_parsed_one_by_one", lambda text: [])
    text = "H" + "," * 13 + "\n" + "".join(f"S{i}, NA{',' * 11}I{i},\r\n" for i in range(100))
    assert _lines(text) == [(f"S{i}", " NA", f"I{i}") for i in range(100)]


@pytest.mark.parametrize("block", [1, 7, 30, 1000])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_fields_are_kept_wherever_a_block_ends(monkeypatch, block, end):
    monkeypatch.setattr(files, "BLOCK_BYTES", block)
    plain = ["\ufeffSYMBOL,SERIES", "É ,EQ", "", "short", "NULL,", "long" + ",x" * 15]
    expected = [("É ", "EQ", None), ("short", None, None), ("NULL", None, None), ("long", "x", "x")]
    assert _lines(end.join(plain)) == expected
    quoted = [f'"a{end}b","say ""it"""', "last,EQ"]
    assert _lines(end.join(plain + quoted)) == [*expected, (f"a{end}b", 'say "it"', None), ("last", "EQ", None)]
    assert _lines("") == _lines("SYMBOL,SERIES") == _lines("SYMBOL,SERIES" + end) == []


def test_session_of_a_file_equals_the_column_expression(spark):
    names = [f"cm{day}bhav.csv.zip" for day in ("05JAN2024", "29FEB2024", "29FEB2023", "31APR2024", "00MAY2024",
                                                "01JAN0000", "01JAN0001", "5JAN2024", "05Jan2024")] + ["notes.csv.zip"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", session_date_from_file_name("name").cast("string").alias("session")).collect()
    found = {n: session_of_file(n) for n in names}
    assert {r["name"]: r["session"] for r in rows} == {n: d and str(d) for n, d in found.items()}
