"""A web page as a tree of its block elements, with the text of each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements within a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same family ends, unless a list or table lies between.
FAMILIES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "nav"}
# Elements that never hold the main text.
ASIDE = set("aside audio button canvas datalist dialog footer head iframe math menu nav noscript object "
            "script select style svg template textarea title video".split())
# Words in a class, id or role that tell the same; elements with the second set may also
# wrap the whole page and then count as content.
ASIDE_WORDS = set("ad ads advert adverts advertisement advertising alert comment comments consent "
                  "complementary contentinfo cookie cookies disqus dialog gdpr modal newsletter notice "
                  "popup promo related replies reply respond share sharing social sponsor sponsored "
                  "subscribe".split())
FRAME_WORDS = set("banner breadcrumb breadcrumbs copyright footer header login masthead menu nav navbar "
                  "navigation pager pagination search sidebar toolbar topbar widget widgets".split())
# Elements nested deeper count as part of the one at this depth.
MAX_DEPTH = 40


def hash64(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


@dataclass
class Node:
    """An element: ``path`` names its place among all elements with the same ancestors' labels."""
    tag: str
    label: str
    path: int
    parent: "Node | None"
    depth: int
    aside: bool = False
    frame: bool = False
    holds_main: bool = False
    children: list[str] = field(default_factory=list)

    def chain(self) -> list["Node"]:
        """This element and all around it, from the inside."""
        found, node = [], self
        while node:
            found.append(node)
            node = node.parent
        return found


class PageTree(HTMLParser):
    """Parses a page into ``nodes`` and ``blocks`` of (node, text), in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        root = Node("", "", 0, None, 0)
        self.nodes, self.open, self.pieces = [root], [root], []
        self.held: Counter[str] = Counter()     # open elements by tag
        self.blocks: list[tuple[Node, str]] = []
        self.feed(html or "")
        self.close()
        self._end_block()

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag != "hr":
            return
        words = {w for k, v in attrs if v and k in ("class", "id", "role")
                 for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", v) + re.findall("[A-Za-z]+", v)}
        words = {w.lower() for w in words}
        unseen = any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "", re.I)
                     for k, v in attrs)
        named = bool(words & ASIDE_WORDS) or unseen
        if tag in INLINE:
            if not named:
                return
        else:
            # A new block ends an open paragraph and any element within its lines.
            while len(self.open) > 1 and self.open[-1].tag in INLINE:
                self._end(len(self.open) - 1)
            self._close_until({"p"})
            if tag in FAMILIES:
                self._close_until(FAMILIES[tag])
        self._end_block()
        if tag != "hr":
            self._push(tag, attrs, words, named)

    def handle_endtag(self, tag: str) -> None:
        if self.held[tag]:
            self._end(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))
        elif tag not in INLINE:
            self._end_block()

    def _close_until(self, tags: set[str]) -> None:
        """End the innermost open element with one of ``tags`` and all within it."""
        if any(self.held[t] for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in tags:
                    return self._end(i)
                if self.open[i].tag in HOLDERS:
                    return

    def _end(self, at: int) -> None:
        self._end_block()
        self.held.subtract(n.tag for n in self.open[at:])
        del self.open[at:]

    def _push(self, tag: str, attrs: list, words: set[str], named: bool) -> None:
        parent = self.open[-1]
        self.held[tag] += 1
        if parent.depth >= MAX_DEPTH:
            # Deeper elements stand for their ancestor, so that end tags still match.
            self.open.append(Node(tag, parent.label, parent.path, parent.parent, parent.depth,
                                  parent.aside or named or tag in ASIDE))
            return
        label = ".".join((tag, *sorted(words)))
        node = Node(tag, label, hash64(f"{parent.path}/{label}"), parent, parent.depth + 1)
        chain = parent.chain()
        within = {n.tag for n in chain}
        page = tag in ("html", "body", "main")
        node.aside = tag in ASIDE or named and not page
        node.frame = not page and tag != "article" and (
            tag == "form" or bool(words & FRAME_WORDS)
            or tag == "header" and not within & {"article", "main"})
        if tag == "main" or tag == "h1" and "header" not in within:
            for n in chain:
                n.holds_main = True
        parent.children.append(label)
        self.nodes.append(node)
        self.open.append(node)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.blocks.append((self.open[-1], text))

    def content(self) -> list[tuple[Node, str]]:
        """Blocks outside elements that their own markup sets aside."""
        aside: dict[int, bool] = {}
        for node in self.nodes:
            around = node.parent is not None and aside[id(node.parent)]
            aside[id(node)] = around or node.aside or node.frame and not node.holds_main
        return [(node, text) for node, text in self.blocks
                if not (aside[id(node)] if id(node) in aside
                        else node.aside or aside[id(node.parent)])]
