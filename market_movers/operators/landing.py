"""Deliveries in the landing folder and the quotes their lines give.

A delivery is one landed file.  A file named cm<DD><MON><YYYY>bhav.csv.zip names a
session; every other file (a readme, a ``.part`` upload, an impossible date) is a
stray.  Of several deliveries of one session, the latest-landed one (then the larger
delivery_id) is in force.  The landing manifest has one row per delivered file, so it
stays small next to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_movers.functions import (
    is_blank, normalise_code, price, session_date_from_file_name, decimal_number)
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

SYMBOL_MAX = 15
LINE_FIELDS = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose",
               "tottrdqty", "tottrdval", "session_text", "totaltrades", "isin"]

# Reasons a line is rejected, in the order they are checked.
REASONS = ["symbol_length", "series_missing", "price_missing", "price_not_number",
           "price_out_of_range", "repeated_key"]


def session_deliveries(landing: DataFrame) -> DataFrame:
    """Deliveries of session files with their session date and whether they are in force.

    Columns: delivery_id, file_name, landed_at, trade_date, superseded, arrival (1 for the
    first delivery of the session), deliveries (per session).
    """
    named = landing.withColumn("trade_date", session_date_from_file_name("file_name")) \
        .where(F.col("trade_date").isNotNull())
    latest_first = Window.partitionBy("trade_date").orderBy(
        F.col("landed_at").desc(), F.col("delivery_id").desc())
    return named.select(
        "delivery_id", "file_name", "landed_at", "trade_date",
        (F.row_number().over(latest_first) > 1).alias("superseded"),
        F.count("*").over(Window.partitionBy("trade_date")).alias("deliveries"))


def stray_files(landing: DataFrame) -> DataFrame:
    """Landed files that name no session."""
    return landing.where(session_date_from_file_name("file_name").isNull())


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """The delivery in force for every session: trade_date, delivery_id, landed_at."""
    return session_deliveries(landing).where(~F.col("superseded")).select(
        "trade_date", "delivery_id", "landed_at")


def lines_of(deliveries: DataFrame, lines: DataFrame, delivery_ids=None) -> DataFrame:
    """The lines of the given deliveries, tagged with their trade_date.

    The manifest side is joined by delivery_id behind a size check, so the lines are
    never shuffled to find their session.  When the caller knows the (few) delivery ids,
    they are also applied as a filter that reaches the Parquet scan, so row groups of
    other deliveries are skipped instead of read and joined away.
    """
    if delivery_ids is not None:
        lines = lines.where(F.col("delivery_id").isin(list(delivery_ids)))
    return join_dimension(lines, deliveries.select("delivery_id", "trade_date"), "delivery_id")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with normalised fields, parsed prices and the rules it breaks.

    Adds: sym, ser (trimmed, upper-cased), open_num, close_num (DECIMAL(10,2) or null),
    one boolean per rule, ``valid`` (no rule broken), ``problems`` (the broken rules'
    names, except repeated_key) and ``line`` (struct of the raw fields, the identity of a
    line).  The booleans are plain expressions inside whole-stage code generation;
    ``problems`` is only built for the lines that need it.
    """
    open_raw, close_raw = F.col("open"), F.col("close")
    open_dec, close_dec = decimal_number(open_raw), decimal_number(close_raw)
    open_p, close_p = price(open_raw), price(close_raw)
    sym, ser = normalise_code("symbol"), normalise_code("series")
    flags = {
        "symbol_length": sym.isNull() | (F.length(sym) == 0) | (F.length(sym) > SYMBOL_MAX),
        "series_missing": ser.isNull() | (F.length(ser) == 0),
        "price_missing": is_blank(open_raw) | is_blank(close_raw),
        "price_not_number": ((~is_blank(open_raw) & open_dec.isNull())
                             | (~is_blank(close_raw) & close_dec.isNull())),
        "price_out_of_range": ((open_dec.isNotNull() & open_p.isNull())
                               | (close_dec.isNotNull() & close_p.isNull())),
    }
    any_broken = F.lit(False)
    for flag in flags.values():
        any_broken = any_broken | flag
    problems = F.array_compact(F.array(*[F.when(F.col(f"_{n}"), F.lit(n)) for n in flags]))
    return (lines.select(
                "*", sym.alias("sym"), ser.alias("ser"),
                open_p.alias("open_num"), close_p.alias("close_num"),
                *[flag.alias(f"_{n}") for n, flag in flags.items()],
                (~any_broken).alias("valid"),
                F.struct(*[F.col(c) for c in LINE_FIELDS]).alias("line"))
            .withColumn("problems", F.when(~F.col("valid"), problems).otherwise(F.array().cast("array<string>")))
            .drop(*[f"_{n}" for n in flags]))


def _differ():
    """Aggregate: do the valid lines of a group differ in any raw field?

    Compares two 64-bit hashes of the fields, as numbers need no sort and a narrower shuffle
    than whole lines do.  Hashes skip nulls, so these are hashed as flags too.
    """
    fields = [F.col(f"line.{f}") for f in LINE_FIELDS]
    fields += [c.isNull() for c in fields]
    marks = [F.when(F.col("valid"), F.xxhash64(F.lit(seed), *fields)) for seed in (1, 2)]
    return ~(F.min(marks[0]).eqNullSafe(F.max(marks[0])) & F.min(marks[1]).eqNullSafe(F.max(marks[1])))


def accepted_quotes(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Accepted quotes of the given lines: delivery_id, symbol, series, open_price, close_price
    (plus any ``trade_date`` the lines carry, and the raw ``line`` when ``keep_line``).

    A valid line's key is accepted when all its valid lines are identical; the copies
    collapse to one quote.  One aggregation with a map-side partial step decides it.
    """
    classified = classified_lines(lines).where("valid")
    keys = ["delivery_id", "sym", "ser"] + (["trade_date"] if "trade_date" in lines.columns else [])
    agg = classified.groupBy(*keys).agg(
        _differ().alias("_differ"), *([F.first("line").alias("_line")] if keep_line else []),
        F.first("open_num").alias("open_price"), F.first("close_num").alias("close_price"))
    out = agg.where(~F.col("_differ")).select(
        *[c for c in keys if c not in ("sym", "ser")],
        F.col("sym").alias("symbol"), F.col("ser").alias("series"),
        "open_price", "close_price", *(["_line"] if keep_line else []))
    return out.withColumnRenamed("_line", "line") if keep_line else out


def repeated_keys(classified: DataFrame) -> DataFrame:
    """Keys (delivery_id, sym, ser) whose valid lines still differ after identical lines
    count once, with the number of valid line copies: delivery_id, sym, ser, copies."""
    return (classified.where("valid")
            .groupBy("delivery_id", "sym", "ser")
            .agg(F.count("*").alias("copies"), _differ().alias("_differ")).where("_differ")
            .select("delivery_id", "sym", "ser", "copies"))


def line_violations(lines: DataFrame) -> DataFrame:
    """One row per line copy and broken rule: delivery_id, symbol, series, reason.

    The report names only keys, so one aggregation counts each reason per key and the counts
    are expanded again.  A repeated key is reported once per valid copy of its lines.
    """
    keys = ["delivery_id", "sym", "ser"]
    counted = classified_lines(lines).groupBy(*keys).agg(
        *[F.count_if(F.array_contains("problems", r)).alias(r) for r in REASONS[:-1]],
        F.count_if("valid").alias("copies"), _differ().alias("_differ"))
    counts = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS[:-1]],
                     F.struct(F.lit(REASONS[-1]).alias("reason"),
                              F.when(F.col("_differ"), F.col("copies")).otherwise(0).alias("n")))
    return (counted.select("delivery_id", F.col("sym").alias("symbol"), F.col("ser").alias("series"),
                           F.inline(counts))
            .where("n > 0").select("delivery_id", "symbol", "series",
                                   F.explode(F.expr("array_repeat(reason, int(n))")).alias("reason")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line as it was delivered, once per broken rule: delivery_id, symbol,
    series, reason, line (its raw fields)."""
    classified = classified_lines(lines)
    repeated = checkpoint(
        repeated_keys(classified).select("delivery_id", "sym", "ser", F.lit(True).alias("_repeated")))
    reasons = F.when(F.col("valid") & F.col("_repeated"), F.array(F.lit("repeated_key"))).otherwise(F.col("problems"))
    return (join_dimension(classified, repeated, ["delivery_id", "sym", "ser"], "left")
            .select("delivery_id", F.col("sym").alias("symbol"), F.col("ser").alias("series"),
                    F.explode(reasons).alias("reason"), "line"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per delivery: accepted quotes and the lines a load rejects (each copy counts), as
    delivery_id, accepted, rejected.  Lines are read and grouped once."""
    keys = classified_lines(lines).groupBy("delivery_id", "sym", "ser").agg(
        F.count_if("valid").alias("copies"), F.count_if(~F.col("valid")).alias("broken"), _differ().alias("_differ"))
    repeated = F.when(F.col("_differ"), F.col("copies")).otherwise(0)
    return keys.groupBy("delivery_id").agg(
        F.count_if((F.col("copies") > 0) & ~F.col("_differ")).alias("accepted"),
        F.sum(F.col("broken") + repeated).alias("rejected"))


def session_quotes(landing: DataFrame, lines: DataFrame, sessions=None,
                   keep_line: bool = False) -> DataFrame:
    """Accepted quotes of the in-force delivery of each session (optionally only some).

    Columns: symbol, trade_date, series, open_price, close_price.  ``sessions`` is a list
    of dates; the filter applies to the small manifest before the lines are touched.
    """
    latest = latest_deliveries(landing)
    ids = None
    if sessions is not None:
        latest = latest.where(F.col("trade_date").isin(list(sessions)))
        # One delivery per requested session: few enough to filter the scan by.
        ids = [r.delivery_id for r in latest.select("delivery_id").collect()]
    quotes = accepted_quotes(lines_of(latest, lines, ids), keep_line)
    return quotes.select("symbol", "trade_date", "series", "open_price", "close_price",
                         *(["delivery_id", "line"] if keep_line else []))
