"""The main text of web pages, found with a tree of each site's pages laid over one another.

Elements at the same place of a site's pages are one node of its tree.  A node matters as
far as its pages differ there, in their layout and above all in their text: menus, notices
and other frames say the same on page after page.  Branches that matter little are left out
of every page, and so is what a page's own markup sets aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.page_tree import PageTree, hash64
from market_movers.llm.url_filter import host_of
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

# Weight that the text below a node keeps for each further layout seen at the node.
BELOW = 0.9
NODE_ROWS = "host string, path long, kind string, value long, body long, around array<long>"


def _observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each page shows at each of its nodes.

    ``kind`` is page (once, with the paths ``around`` the node), layout (the row of elements
    inside, repeats of one kind once) or text (each different block).  ``body`` stands for the
    page: pages with the same longest block are copies and count as one.
    """
    for batch in batches:
        rows = set()
        for host, html in zip(batch["host"], batch["html"]):
            tree = PageTree(html)
            blocks = tree.content()
            if not blocks:
                continue
            body = hash64(max((text for _, text in blocks), key=len))
            for node, text in blocks:
                rows.add((host, node.path, "text", hash64(text), body, ()))
            for node in {id(n): n for leaf, _ in blocks for n in leaf.chain()}.values():
                inside = [c for c, before in zip(node.children, [None, *node.children]) if c != before]
                rows.add((host, node.path, "page", 0, body, tuple(n.path for n in node.chain())))
                rows.add((host, node.path, "layout", hash64("/".join(inside)), body, ()))
        yield pd.DataFrame(list(rows), columns=["host", "path", "kind", "value", "body", "around"])


def branch_importance(pages: DataFrame) -> DataFrame:
    """(host, path, pages, importance) of every node in the trees of (host, html).

    A layout or text is as telling as it is rare: with m pages at a node, one that is on c of
    them has the importance 1 - log(c) / log(m).  A node's text counts with all text below it.
    Layouts count by their entropy, and the more, the more of them there are.

    Texts and layouts on equally many pages matter equally, so only their numbers are joined.
    """
    seen = checkpoint(pages.where("host <> ''").mapInPandas(_observe, NODE_ROWS)
                      .groupBy("host", "path", "kind", "value", "body").agg(F.first("around").alias("around"))
                      .groupBy("host", "path", "kind", "value")
                      .agg(F.count("*").alias("c"), F.first("around").alias("around"))
                      .groupBy("host", "path", "kind", "c")
                      .agg(F.count("*").alias("n"), F.first("around").alias("around")))
    nodes = seen.where("kind = 'page'").select("host", "path", F.col("c").alias("m"), "around")
    known = seen.where("kind <> 'page'").drop("around").join(nodes, ["host", "path"])
    rarity = F.when(F.col("m") > 1, 1 - F.ln("c") / F.ln("m")).otherwise(1.0)
    texts = (known.where("kind = 'text'").groupBy("host", "path")
             .agg(F.sum(rarity * F.col("n")).alias("rare"), F.sum("n").alias("n"), F.first("around").alias("around"))
             .select("host", F.explode("around").alias("path"), "rare", "n")
             .groupBy("host", "path").agg((F.sum("rare") / F.sum("n")).alias("text")))
    share = F.col("c") / F.col("m")
    entropy = F.sum(-share * F.ln(share) * F.col("n")) / F.ln(F.first("m"))
    layouts = (known.where("kind = 'layout'").groupBy("host", "path")
               .agg(F.first("m").alias("pages"), F.pow(F.lit(BELOW), F.sum("n")).alias("below"),
                    F.when(F.first("m") > 1, F.least(F.lit(1.0), entropy)).otherwise(1.0).alias("layout")))
    return layouts.join(texts, ["host", "path"]).select(
        "host", "path", "pages",
        ((1 - F.col("below")) * F.col("layout") + F.col("below") * F.col("text")).alias("importance"))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for html, removed in zip(batch["html"], batch["removed"]):
            blocks = PageTree(html).content()
            if removed is not None and len(removed):
                out = set(removed.tolist())
                kept = [(n, text) for n, text in blocks if not any(p.path in out for p in n.chain())]
                # A site whose pages all say the same has no tree to tell text from frame.
                blocks = kept or blocks
            found.append("\n\n".join(text for _, text in blocks))
        yield batch.drop(columns=["html", "removed"]).assign(text=found)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 keep: tuple[str, ...] = ("page_id", "url"), least: float = 0.4,
                 min_pages: int = 10) -> DataFrame:
    """``keep`` columns of every page and text: its blocks in page order, a blank line between.

    Branches of less than ``least`` importance on at least ``min_pages`` different pages of a
    host are left out, unless nothing else would stay.  Character references are decoded, and
    white space inside a block is one space.  A null or empty page has an empty text.  Pages
    without a host are judged by their markup alone.  Repeated rows are each returned.
    """
    named = pages.select(*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)),
                         host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    removed = checkpoint(branch_importance(named.select("host", "html"))
                         .where((F.col("pages") >= min_pages) & (F.col("importance") < least))
                         .groupBy("host").agg(F.collect_set("path").alias("removed")))
    schema = ", ".join(f"keep_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    found = (join_dimension(named, removed, "host", "left").drop("host")
             .mapInPandas(_extract, f"{schema}, text string"))
    return found.select(*(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)), "text")
