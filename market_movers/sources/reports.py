"""Pipe-delimited text reports.

A report is one text file: a header line, then one line per result row in a stated
order.  Fields are not quoted or escaped; names may contain ``&`` or commas.  A report
holds at most k rows per session, so it is written by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_movers.functions import gain_text, report_line

# Report headers, exactly as the reports print them.
ONE_SESSION_HEADER = "Rank|Name|Symbol|Gains|"
DAILY_HEADER = "Date|Name|Symbol|Gains|Respective Rank|"
PERIOD_HEADER = "Rank|Name|Symbol|Gains|"


def write_lines(df: DataFrame, line: Column, order: Sequence[str], header: str, path: str) -> None:
    """Overwrite ``path`` with the header and one line per row of ``df`` in ``order``."""
    body = df.select(F.lit(1).alias("_part"), *[F.col(c) for c in order], line.alias("value"))
    head = body.sparkSession.range(1).select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order],
        F.lit(header).alias("value"))
    (head.unionByName(body).repartition(1)
     .sortWithinPartitions("_part", *order)
     .select("value").write.mode("overwrite").text(path))


def write_one_session_report(ranked: DataFrame, path: str) -> None:
    """Rank|Name|Symbol|Gains| with every line ending in a pipe."""
    line = report_line("rank", "name", "symbol", gain_text("gain"), trailing_pipe=True)
    write_lines(ranked, line, ["rank"], ONE_SESSION_HEADER, path)


def write_daily_report(ranked: DataFrame, path: str) -> None:
    """Date|Name|Symbol|Gains|Respective Rank| sorted by date and rank, lines ending in a pipe."""
    line = report_line(F.date_format("trade_date", "yyyy-MM-dd"), "name", "symbol",
                       gain_text("gain"), "rank", trailing_pipe=True)
    write_lines(ranked, line, ["trade_date", "rank"], DAILY_HEADER, path)


def write_period_report(ranked: DataFrame, path: str) -> None:
    """Rank|Name|Symbol|Gains| header with a trailing pipe; rows without one."""
    line = report_line("rank", "name", "symbol", gain_text("gain"), trailing_pipe=False)
    write_lines(ranked, line, ["rank"], PERIOD_HEADER, path)


def read_report(spark, path: str) -> list[str]:
    """The lines of a written report, in order (for checks and small reports only)."""
    return [r.value for r in spark.read.text(path).collect()]
