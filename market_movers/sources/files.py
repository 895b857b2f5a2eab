"""Reading the raw files: the securities master CSV and the landing folder of zipped
daily quote files.

A quote archive cannot be split, so parallelism is across archives: Spark lists the
folder (``binaryFile``), and each task unzips and parses whole archives with a small
Python step inside ``mapInArrow``.  Fields are read by position, so header names do not
matter; extra columns are ignored and missing ones are null.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers import schemas
from market_movers.functions import SESSION_FILE_PATTERN

LINE_FIELDS = schemas.LINE_FIELDS
LINES_AT_ONCE = 20_000
BLOCK_BYTES = 2 << 20


def read_securities_csv(spark: SparkSession, path: str) -> DataFrame:
    """The master file as raw text fields (shaped like the equity_listing table).

    The header row is skipped and fields bind by position; quoted names may hold commas.
    """
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("quote", '"').option("escape", '"')
            .schema(schemas.LISTING_RAW).csv(path))


def _parsed_one_by_one(text: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """The lines after the first, LINES_AT_ONCE at a time; they may hold quotes and differ in length."""
    csv.field_size_limit(2**31 - 1)
    width = len(LINE_FIELDS)
    lines = csv.reader(text)
    next(lines, None)
    for some in itertools.batched(filter(None, lines), LINES_AT_ONCE):
        rows = [[f or None for f in r[:width]] + [None] * (width - len(r)) for r in some]
        yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows)], LINE_FIELDS)


def _parsed_block(block: bytes) -> Iterator[pa.RecordBatch]:
    """The lines after the first of a block without quotes."""
    names = [f"f{i}" for i in range(len(LINE_FIELDS))]
    try:
        table = pa_csv.read_csv(
            pa.BufferReader(block),
            pa_csv.ReadOptions(use_threads=False, block_size=len(block), skip_rows=1, autogenerate_column_names=True),
            convert_options=pa_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), include_columns=names, include_missing_columns=True,
                null_values=[""], strings_can_be_null=True))
    except pa.ArrowInvalid:  # no lines, or lines of different lengths
        yield from _parsed_one_by_one(io.StringIO(block.decode("utf-8-sig"), newline=""))
    else:
        yield from table.rename_columns(LINE_FIELDS).to_batches()


def _csv_batches(member) -> Iterator[pa.RecordBatch]:
    """The data lines of one CSV file; fields are kept exactly as written.

    Whole blocks are parsed at once up to the first quote; a quoted field may hold line
    breaks, so the rest is parsed line by line.  A block ends before a line break, which the
    next one starts with, so the first line of each is the header or empty.
    """
    block = b""
    while more := member.read(BLOCK_BYTES):
        block += more
        if b'"' in more:
            block += member.readline()
            yield from _parsed_one_by_one(itertools.chain(
                io.StringIO(block.decode("utf-8-sig"), newline=""), io.TextIOWrapper(member, "utf-8", newline="")))
            return
        end = max(block.rfind(b"\n"), block.rfind(b"\r"))
        if end > 0:
            yield from _parsed_block(block[:end])
            block = block[end:]
    if block:
        yield from _parsed_block(block)


def archive_batches(archive) -> Iterator[pa.RecordBatch]:
    """The data lines of an open archive, some thousands at a time, each cut or filled to the
    known fields; empty fields are null."""
    with zipfile.ZipFile(archive) as zf:
        for name in (n for n in zf.namelist() if not n.endswith("/")):
            with zf.open(name) as member:
                yield from _csv_batches(member)


def unzip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow step: (delivery_id, content) archives -> one row per CSV data line.

    An archive is read as a stream, so a task holds some thousands of lines beside it.
    """
    for batch in batches:
        for delivery_id, content in zip(*batch.columns):
            for lines in archive_batches(pa.BufferReader(content.as_buffer())):
                yield pa.record_batch([pa.repeat(delivery_id, lines.num_rows), *lines.columns],
                                      ["delivery_id", *LINE_FIELDS])


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: delivery_id, file_name, folder, landed_at, path.

    delivery_id hashes path and modification time, so a re-sent file is a new delivery;
    folder is the two parent folders (<YYYY>/<MON>); landed_at is the modification time.
    File contents are not read.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(root).select("path", "modificationTime"))
    parts = F.split("path", "/")
    return listing.select(
        F.xxhash64("path", "modificationTime").alias("delivery_id"),
        F.element_at(parts, -1).alias("file_name"),
        F.concat_ws("/", F.element_at(parts, -3), F.element_at(parts, -2)).alias("folder"),
        F.col("modificationTime").alias("landed_at"), "path")


def archive_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the given session archives, one task per archive."""
    archives = (spark.read.format("binaryFile").load(paths)
                .select(F.xxhash64("path", "modificationTime").alias("delivery_id"), "content"))
    return archives.mapInArrow(unzip_lines, schemas.LINES_RAW)


def scan_landing_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(landing manifest, lines) for every file below ``root``.

    Lines are read only from files named as session archives; a corrupt archive fails
    the job.
    """
    manifest = landed_files(spark, root)
    archives = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
                .select(F.xxhash64("path", "modificationTime").alias("delivery_id"),
                        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
                .where(F.col("file_name").rlike(SESSION_FILE_PATTERN))
                .select("delivery_id", "content"))
    lines = archives.mapInArrow(unzip_lines, schemas.LINES_RAW)
    return manifest.drop("path"), lines
