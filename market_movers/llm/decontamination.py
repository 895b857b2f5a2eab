"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are all windows of consecutive benchmark words.  Texts are sequences of word
hashes.  The search looks at blocks of two words: a table gives for each block how far the
text position can advance without missing a window, and most blocks occur in no pattern.
Where a block ends a window, the window's suffix bucket lists candidates, which are
compared word by word.  Windows of short items are searched by length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.llm.words import chunks, mix
from market_movers.operators.joins import dimension_bytes
from market_movers.session import checkpoint

# Words are digits, letters a-z and everything beyond ASCII; the rest separates them.
SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
# Benchmark text searched for at once; a larger benchmark is searched for in several parts.
PATTERN_BYTES = 2 << 20
TABLE_BITS = 20


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block of ``size`` words that ends at each word; the first ones are void."""
    if size == 1:
        return words
    blocks = words.copy()
    blocks[1:] = mix(words[1:] ^ mix(words[:-1]))
    return blocks


class Patterns:
    """Search tables for all windows of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.uint8)
        self.buckets: dict[int, dict[bytes, set]] = defaultdict(dict)

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def add(self, item: str | None, words: np.ndarray) -> None:
        blocks = _blocks(words, self.block)
        for end in range(self.length, len(words) + 1):
            window = words[end - self.length:end]
            self.buckets[int(blocks[end - 1])].setdefault(window.tobytes(), set()).add(item)
            slots = self._slot(blocks[end - self.length + self.block - 1:end])
            far = np.arange(len(slots) - 1, -1, -1, dtype=np.uint8)
            np.minimum.at(self.shift, slots, far)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, set]]:
        """Start and items of every window that occurs in ``words``."""
        if len(words) < self.length:
            return
        blocks = _blocks(words, self.block)
        shift = self.shift[self._slot(blocks)].tobytes()
        if 0 not in shift:
            return
        at, end = self.length - 1, len(words)
        while at < end:
            if skip := shift[at]:
                at += skip
                continue
            bucket = self.buckets.get(int(blocks[at]))
            if bucket:
                start = at - self.length + 1
                items = bucket.get(words[start:at + 1].tobytes())
                if items:
                    yield start, items
            at += 1


def build_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[Patterns]:
    """One set of tables for each length of window among the items (id, text)."""
    by_length: dict[int, Patterns] = {}
    hashed = (w for chunk in chunks([t for _, t in items], SEPARATORS) for w in chunk)
    for (item, _), words in zip(items, hashed):
        if len(words):
            length = min(window, len(words))
            by_length.setdefault(length, Patterns(length)).add(item, words)
    return list(by_length.values())


def _search(batches: Iterator[pd.DataFrame], items: list[tuple[str | None, str | None]],
            window: int) -> Iterator[pd.DataFrame]:
    patterns = build_patterns(items, window)
    for batch in batches:
        counts, spans, found = [], [], []
        texts = (w for chunk in chunks(batch["text"], SEPARATORS) for w in chunk)
        for words, old_spans, old_items in zip(texts, batch["spans"], batch["items"]):
            hits = [(s["start"], s["end"]) for s in old_spans]
            names = set(old_items)
            for p in patterns:
                for start, items_here in p.find(words):
                    hits.append((start, start + p.length))
                    names |= items_here
            merged: list[list[int]] = []
            for start, end in sorted(hits):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in merged])
            found.append(sorted(names - {None}))
        yield batch.assign(n_words=counts, spans=spans, items=found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Where documents contain ``window`` consecutive words of a benchmark item.

    An item with fewer words, but not none, is one window.  Returns one row per row of
    ``docs``: id, n_words, spans (merged half-open ranges of words inside occurring
    windows), items (ids of the items they belong to, as strings, in code point order).
    Null and empty texts have no words and match nothing.  Items that share an id count as
    one; items without an id mark words but are not listed.  Other columns are ignored.

    The benchmark goes to every task.  Its size is measured first; beyond PATTERN_BYTES it
    is searched for in parts of about that size, one pass over the texts after the other, and
    only one part is held at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"),
                             F.col(item_text_col).alias("text")).where("text is not null").distinct()
    parts = -(-dimension_bytes(items) // PATTERN_BYTES)
    schema = ("id {}, text string, n_words long, spans array<struct<start:int,end:int>>, "
              "items array<string>").format(docs.schema[id_col].dataType.simpleString())
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    for part in range(max(parts, 1)):
        some = [(r.id, r.text) for r in
                items.where(F.pmod(F.xxhash64("text"), F.lit(max(parts, 1))) == part).collect()]
        last = part + 1 >= parts

        def search(batches, some=some, last=last):
            for out in _search(batches, some, window):
                yield out.assign(text=None) if last else out
        found = found.mapInPandas(search, schema)
        if not last:
            found = checkpoint(found)
    return found.drop("text").withColumnRenamed("id", id_col)


def hit_words(spans):
    """Number of words inside ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
