"""Allow and block verdicts for web pages: host rules first, then the link graph.

Pages that no rule covers are judged by their host.  Trust spreads from hosts whose pages
the rules allow, along links, as personalised PageRank over host edges.  Distrust spreads
from hosts whose pages the rules block, against the direction of links, since a host that
links to blocked hosts is suspect: it is the blocked share of the hosts that its links lead
to, however many other hosts link there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_movers.llm import ascii
from market_movers.session import checkpoint

# Targets of absolute and protocol-relative links; relative links stay on their host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``host`` covers itself and its subdomains; ``path`` is the start of the path."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.coalesce(ascii.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that covers a page, as a struct of rule and verdict; null if none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        covers = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(covers, F.struct(F.lit(r.name).alias("rule"),
                                        F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts as (src, dst, n, named), from (host, html).

    Every host is also linked with the domain one label above it, both ways: sites share
    their subdomains, and most of their links are relative and name no host.  ``named``
    tells whether a page has the link itself.
    """
    targets = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), ascii.lower)
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst"),
                         F.lit(True).alias("named"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select(F.col("host").alias("src"), parent.alias("dst")).where("dst <> ''")
    return (links.union(up.union(up.select("dst", "src")).withColumn("named", F.lit(False)))
            .where("src <> dst and src <> ''")
            .groupBy("src", "dst").agg(F.count("*").alias("n"), F.max("named").alias("named")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.5,
              tolerance: float = 1e-3) -> DataFrame:
    """Trust and distrust of every host, from host_edges() and (host, trust, distrust).

    Each round passes on ``damping`` of the mass a host received in the round before; it
    ends when what is still under way is below ``tolerance`` of the seeds.  What a host's
    links bring it of distrust is divided by what they would bring if every host with pages
    or named in a link were fully distrusted, and added to its own.
    """
    out = edges.groupBy("src").agg(F.sum("n").alias("sent"))
    zero = F.lit(0.0)
    part = F.col("n") / F.col("sent")
    shares = edges.join(out, "src")
    paths = checkpoint(
        shares.select(F.col("src").alias("host"), F.col("dst").alias("to"),
                      part.alias("t"), zero.alias("d"))
        .union(shares.select("dst", "src", zero, part)))
    own = seeds.select("host", "trust", "distrust")
    named = edges.where("named").select(F.col("dst").alias("host"), zero, zero)
    moving = checkpoint(own.union(named).groupBy("host").agg(
        F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"),
        F.lit(1.0).alias("most")))
    total = moving.select("host", "trust", "distrust", zero.alias("led"), zero.alias("most"))
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        moving = checkpoint(
            paths.join(moving, "host").groupBy(F.col("to").alias("host"))
            .agg((F.sum(F.col("t") * F.col("trust")) * damping).alias("trust"),
                 (F.sum(F.col("d") * F.col("distrust")) * damping).alias("distrust"),
                 (F.sum(F.col("d") * F.col("most")) * damping).alias("most"))
            .where("trust > 0 or most > 0"))
        total = total.union(moving.select("host", "trust", zero, "distrust", "most"))
    led = F.when(F.sum("most") > 0, F.sum("led") / F.sum("most")).otherwise(0.0)
    return total.groupBy("host").agg(F.sum("trust").alias("trust"),
                                     (F.sum("distrust") + led).alias("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html",
                block_above: float = 0.5) -> DataFrame:
    """Verdict for every row of ``pages``: id, host, path, rule, trust, distrust, verdict.

    A page that a rule covers takes the verdict of the longest such rule.  Any other page
    is blocked if its host's distrust exceeds its trust by more than ``block_above``, and
    allowed otherwise, so a host that nothing reaches is allowed.  Seeds are the shares
    of a host's pages that rules allow and block.  A null url or one without ``://`` has
    an empty host and path, is covered by no rule and allowed.  Null html has no links.
    Repeated rows are judged alike; other columns are ignored.
    """
    known = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    edges = checkpoint(host_edges(known))
    ruled = checkpoint(known.select("id", "host", "path",
                                    matching_rule(F.col("host"), F.col("path"), rules).alias("r")))

    def share(verdict: str) -> Column:
        return F.avg(F.coalesce((F.col("r.verdict") == verdict).cast("double"), F.lit(0.0)))

    seeds = (ruled.where("host <> ''").groupBy("host")
             .agg(share("allow").alias("trust"), share("block").alias("distrust")))
    scores = checkpoint(propagate(edges, seeds))
    distrusted = F.col("distrust") - F.col("trust") > block_above
    return (ruled.join(scores, "host", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("r.rule").alias("rule"),
                    "trust", "distrust",
                    F.coalesce("r.verdict", F.when(distrusted, "block"), F.lit("allow"))
                    .alias("verdict")))
