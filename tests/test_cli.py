"""The command line runs a job over a data folder and writes its result."""

import os

from market_movers.__main__ import main


def test_cli_writes_a_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    main(["top_losers_one_session", small_dir, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    gains = [r.gain for r in rows if r.gain is not None]
    assert gains == sorted(gains)
