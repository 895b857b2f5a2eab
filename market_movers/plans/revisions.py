"""How landed quotes change over time: versions of re-sent files, and what became of gainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_movers.functions import gain, ratio_minus_one
from market_movers.operators import landing as lnd
from market_movers.operators.cleaning import clean_equity
from market_movers.operators.joins import join_dimension
from market_movers.operators.listing import listed_names, listed_symbols
from market_movers.operators.ranking import gain_order, top_k_per_group
from market_movers.session import checkpoint
from market_movers.sources import tables


def quote_version_history(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each landed quote with the time span in which it was in force.

    Each delivery of a session replaces the session's quotes by its own accepted ones.  A
    version is a run of consecutive deliveries that accept a quote with the same prices:
    ``known_from`` is when the first of them landed, ``known_to`` when the delivery after
    the last did (null while in force).  Of deliveries landed at the same instant only the
    one with the largest id counts.
    """
    session = Window.partitionBy("trade_date").orderBy("landed_at")
    deliveries = (lnd.session_deliveries(landing).groupBy("trade_date", "landed_at")
                  .agg(F.max("delivery_id").alias("delivery_id"))
                  .select("delivery_id", "trade_date", "landed_at", F.row_number().over(session).alias("nth"),
                          F.lead("landed_at").over(session).alias("replaced_at")))
    quotes = join_dimension(lnd.accepted_quotes(lnd.lines_of(deliveries, lines)),
                            deliveries.drop("trade_date"), "delivery_id")
    version = ["symbol", "series", "trade_date", "open_price", "close_price"]
    # Consecutive deliveries keep the same distance from their count.
    run = F.col("nth") - F.row_number().over(Window.partitionBy(*version).orderBy("nth"))
    return (quotes.withColumn("run", run).groupBy(*version, "run")
            .agg(F.min("landed_at").alias("known_from"), F.max_by("replaced_at", "nth").alias("known_to"))
            .drop("run"))


def top_gainers_as_known(landing: DataFrame, lines: DataFrame, listing: DataFrame,
                         ages: tuple[int, ...] = (0, 1, 7), k: int = 25) -> DataFrame:
    """Each session's top EQ gainers as a report made ``age`` days after it would have shown them.

    ``as_of`` is the midnight (UTC) that ends the day ``trade_date + age``.  The delivery known
    then is the last one landed before it, so a file sent again later changes nothing.  Every
    delivery carries the time the next one replaced it, which makes this a filter on the
    manifest instead of a range join, and a delivery is ranked once for all its ages.
    """
    arrival = Window.partitionBy("trade_date").orderBy("landed_at", "delivery_id")
    as_of = F.timestamp_seconds((F.unix_date("trade_date").cast("long") + F.col("age") + 1) * 86400)
    known = (lnd.session_deliveries(landing)
             .select("delivery_id", "trade_date", "landed_at", F.lead("landed_at").over(arrival).alias("replaced_at"))
             .withColumn("age", F.explode(F.array(*[F.lit(a) for a in sorted(set(ages))])))
             .withColumn("as_of", as_of)
             .where((F.col("landed_at") < F.col("as_of"))
                    & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("as_of")))))
    reported = known.select("delivery_id", "trade_date").distinct()
    quotes = lnd.accepted_quotes(lnd.lines_of(reported, lines)).where(F.col("series") == "EQ")
    named = join_dimension(quotes.select("delivery_id", "symbol", gain("open_price", "close_price").alias("gain")),
                           listed_names(listing), "symbol")
    ranked = top_k_per_group(named, ["delivery_id"], gain_order(), k)
    return join_dimension(ranked, known, "delivery_id").select(
        "trade_date", "age", "as_of", "rank", "name", "symbol", "gain")


def top_gainer_follow_through(history: DataFrame, listing: DataFrame, k: int = 25,
                              horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Mean return of each session's k top gainers over the following sessions, beside that
    of all listed equities.

    One row per session and horizon whose target session exists.  Returns run from close to
    close; symbols not quoted on the target session, or with a close of 0, are skipped.
    """
    in_order = Window.orderBy("trade_date")
    sessions = checkpoint(history.select("trade_date").distinct()
                          .withColumn("place", F.row_number().over(in_order)))
    ahead_of_each = F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.lead("trade_date", h).over(in_order).alias("target_date"))
        for h in horizons])
    targets = (sessions.select("trade_date", ahead_of_each.alias("targets"))
               .select("trade_date", F.inline("targets")).where("target_date is not null"))

    rows = join_dimension(clean_equity(history), listed_symbols(listing), "symbol", "left_semi")
    ahead = Window.partitionBy("symbol").orderBy("place")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.first("close_price").over(
        ahead.rangeBetween(h, h)).alias("later_close")) for h in horizons])
    market = checkpoint(join_dimension(rows, sessions, "trade_date").select(
        "trade_date", "symbol", "close_price", gain("open_price", "close_price").alias("gain"),
        later.alias("later")))
    top = (top_k_per_group(market.select("trade_date", "symbol", "gain"), ["trade_date"], gain_order(), k)
           .select("trade_date", "symbol", F.lit(True).alias("top")))
    returns = (join_dimension(market, top, ["trade_date", "symbol"], "left")
               .select("trade_date", "top", "close_price", F.inline("later"))
               .select("trade_date", "horizon", "top",
                       ratio_minus_one("later_close", "close_price").alias("r")))
    of_top = F.when(F.col("top"), F.col("r"))
    means = returns.groupBy("trade_date", "horizon").agg(
        F.count(of_top).alias("gainers"), F.count("r").alias("market"),
        F.avg(of_top).alias("gainers_return"), F.avg("r").alias("market_return"),
        F.avg((of_top > 0).cast("double")).alias("hit_share"))
    return (targets.join(means, ["trade_date", "horizon"], "left")
            .select("trade_date", "horizon", "target_date",
                    F.coalesce("gainers", F.lit(0).cast("long")).alias("gainers"),
                    F.coalesce("market", F.lit(0).cast("long")).alias("market"),
                    "gainers_return", "market_return", "hit_share"))


def run_quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_version_history(tables.landing_files(spark, data_dir), tables.bhav_lines(spark, data_dir))


def run_top_gainer_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gainer_follow_through(tables.price_history(spark, data_dir),
                                     tables.equity_listing(spark, data_dir))


def run_top_gainers_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gainers_as_known(tables.landing_files(spark, data_dir), tables.bhav_lines(spark, data_dir),
                                tables.equity_listing(spark, data_dir))
