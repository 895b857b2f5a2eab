"""Round trips through the raw file formats: the master CSV and zipped quote files."""

import csv
import io
import os
import zipfile

import pytest

from market_movers import schemas
from market_movers.sources import files
from tests.compare import diff


def _write_zip(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(os.path.basename(path)[:-4], buf.getvalue())


def test_landing_folder_round_trip(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/bhav_lines.parquet")
    landing = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    picked = [r.delivery_id for r in landing.where("file_name like 'cm%bhav.csv.zip'")
              .orderBy("landed_at").limit(3).collect()]
    expected = {}
    root = os.path.join(scratch, "landing")
    for i, delivery in enumerate(picked):
        name = landing.where(f"delivery_id = {delivery}").first()
        rows = [tuple(r)[1:] for r in lines.where(f"delivery_id = {delivery}").collect()]
        folder = os.path.join(root, name.folder)
        _write_zip(os.path.join(folder, name.file_name), [c.upper() for c in schemas.LINE_FIELDS], rows)
        expected[name.file_name] = rows
    # A stray file is listed but never unzipped.
    with open(os.path.join(root, name.folder, "README.txt"), "w") as f:
        f.write("made-up stray file for the test")
    manifest, got = files.scan_landing_folder(spark, root)
    names = {r.file_name for r in manifest.collect()}
    assert names == set(expected) | {"README.txt"}
    got_by_name = (got.join(manifest, "delivery_id").select("file_name", *schemas.LINE_FIELDS).collect())
    for file_name, rows in expected.items():
        mine = [tuple(r)[1:] for r in got_by_name if r.file_name == file_name]
        assert diff(mine, rows, schemas.LINE_FIELDS) is None


def test_corrupt_archive_fails(spark, scratch):
    root = os.path.join(scratch, "landing", "2024", "JAN")
    os.makedirs(root)
    with open(os.path.join(root, "cm05JAN2024bhav.csv.zip"), "wb") as f:
        f.write(b"made-up bytes that are not a zip archive")
    _, got = files.scan_landing_folder(spark, os.path.join(scratch, "landing"))
    with pytest.raises(Exception):
        got.collect()
