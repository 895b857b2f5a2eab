"""Zipped quote files as a Spark data source, for batch and streaming reads.

    spark.dataSource.register(QuoteArchives)
    spark.read.format("quote_archives").load("/landing")
    spark.readStream.format("quote_archives").load("s3://market/landing")

One row per data line of every session archive below the folder: ``path``, ``landed_at``
(the file's modification time), ``trade_date`` (the session that the file name states, null
for an impossible date) and the line's fields as text.  Files that name no session
are ignored and a corrupt archive fails the read.  Each archive is one task, which reads it
in place and holds a few thousand lines at a time, so archives may be larger than memory.
The folder can lie on any file system that Arrow reads (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from market_movers.functions.dates import SESSION_FILE_PATTERN, session_of_file
from market_movers.schemas import LINE_FIELDS
from market_movers.sources.files import archive_batches

SCHEMA = "path string, landed_at timestamp, trade_date date, " + ", ".join(f"{c} string" for c in LINE_FIELDS)
ARROW_SCHEMA = pa.schema([("path", pa.string()), ("landed_at", pa.timestamp("us", "UTC")),
                          ("trade_date", pa.date32())]
                         + [(c, pa.string()) for c in LINE_FIELDS])


@dataclass
class Archive(InputPartition):
    """One landed file: its path within the file system and its modification time."""

    path: str
    landed_ms: int


class _Folder:
    """The session archives below a folder, and their lines."""

    def __init__(self, root: str):
        # Hadoop writes local paths with one slash, which is no valid URI for Arrow.
        self.root = re.sub(r"^file:/(?!/)", "file:///", root)

    def archives(self) -> dict[str, int]:
        """Path and modification time in milliseconds of every archive, in path order."""
        system, root = fs.FileSystem.from_uri(self.root)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return {f.path: f.mtime_ns // 1_000_000 for f in sorted(found, key=lambda f: f.path)
                if f.is_file and re.match(SESSION_FILE_PATTERN, f.base_name)}

    def read(self, archive: Archive) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.root)
        session = session_of_file(os.path.basename(archive.path))
        of_file = [archive.path, archive.landed_ms * 1000, None if session is None else int(session.astype(int))]
        with system.open_input_file(archive.path) as file:
            for lines in archive_batches(file):
                fixed = [pa.repeat(pa.scalar(value, field.type), lines.num_rows) for value, field
                         in zip(of_file, ARROW_SCHEMA)]
                yield pa.record_batch([*fixed, *lines.columns], schema=ARROW_SCHEMA)


class ArchiveReader(_Folder, DataSourceReader):
    def partitions(self) -> list[Archive]:
        return [Archive(*found) for found in self.archives().items()]


class ArchiveStreamReader(_Folder, DataSourceStreamReader):
    """Each batch holds the archives that are new or were sent again since the last one.

    An offset is the folder's listing, one entry per archive, so a file that arrives late with
    an old modification time is not missed, and a batch repeated after a stop reads the same
    files.  A file taken away and put back counts as delivered again.
    """

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.archives()

    def partitions(self, start: dict, end: dict) -> list[Archive]:
        return [Archive(path, landed) for path, landed in end.items() if start.get(path) != landed]


class QuoteArchives(DataSource):
    @classmethod
    def name(cls) -> str:
        return "quote_archives"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"])

    def streamReader(self, schema) -> ArchiveStreamReader:
        return ArchiveStreamReader(self.options["path"])
