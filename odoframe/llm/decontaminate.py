"""Finding passages of benchmark items in documents.

A window as long as the item slides over each document; a shorter document is one window.  SimHash fingerprints of
windows and items are compared through blocks of bits: two fingerprints within the
radius agree in one block at least, as there are more blocks than differing bits.
What is left is compared exactly, by the weights of its five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.tokens import SHINGLE_WORDS, member, shingle_hashes, word_hashes

#: At a similarity of 0.8 fingerprints differ in 10 of 64 bits on average; more than 24 is a one in a million case.
RADIUS = 24
#: Items compared in one pass over the documents: a bound on what is broadcast.
ITEMS_PER_PASS = 50_000
WINDOWS_AT_ONCE = 256
_PLACES = np.arange(64, dtype=np.uint64)


def fingerprints(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of the ``count`` shingles from each start: every shingle votes on every bit."""
    votes = ((shingles[:, None] >> _PLACES) & np.uint64(1)).astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), votes.cumsum(0, dtype=np.int32)])
    majority = 2 * (sums[starts + count] - sums[starts]) > count
    return (majority.astype(np.uint64) << _PLACES).sum(1, dtype=np.uint64)


def _bits(prints: np.ndarray, low: int, high: int) -> np.ndarray:
    return (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)


@dataclass
class SizeIndex:
    """Items of one length, by the blocks of their fingerprints."""

    ids: list
    shingles: list[np.ndarray]
    prints: np.ndarray
    edges: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[tuple[object, np.ndarray]], radius: int) -> SizeIndex:
        shingles = [s for _, s in items]
        prints = np.concatenate([fingerprints(s, np.zeros(1, int), len(s)) for s in shingles])
        edges = np.linspace(0, 64, radius + 2).astype(int)
        blocks = []
        for low, high in zip(edges, edges[1:], strict=False):
            values = _bits(prints, low, high)
            known = np.unique(values)
            blocks.append((known, np.vstack([known[:, None] == values, np.zeros((1, len(prints)), bool)])))
        return cls([i for i, _ in items], shingles, prints, edges, blocks)

    def near(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item) whose fingerprints differ in ``radius`` bits at most."""
        agree = np.zeros((len(prints), len(self.ids)), bool)
        for (known, holders), low, high in zip(self.blocks, self.edges, self.edges[1:], strict=False):
            values = _bits(prints, low, high)
            agree |= holders[np.where(member(values, known), np.searchsorted(known, values), len(known))]
        windows, items = np.nonzero(agree)
        close = np.bitwise_count(prints[windows] ^ self.prints[items]) <= radius
        return windows[close], items[close]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over joint weight; a shingle weighs as often as it occurs."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    first, second = np.bincount(places[:len(a)], minlength=len(values)), np.bincount(places[len(a):], minlength=len(values))
    return float(np.minimum(first, second).sum() / np.maximum(first, second).sum())


class ItemIndex:
    """Benchmark items, ready to be looked for in a text."""

    def __init__(self, items: list[tuple[object, str | None]], least: float, radius: int) -> None:
        self.least, self.radius = least, radius
        by_size: dict[int, list] = {}
        for item, text in items:
            words = word_hashes(text)
            if len(words) >= SHINGLE_WORDS:
                by_size.setdefault(len(words), []).append((item, shingle_hashes(words)))
        self.sizes = {n: SizeIndex.build(found, radius) for n, found in by_size.items()}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for found in by_size.values() for _, s in found)]))
        self.mask = np.uint64((1 << max(16, 7 + len(self.known).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.known & self.mask] = True

    def search(self, text: str | None) -> dict[object, tuple[float, int, int]]:
        """Per item found: similarity, first word and number of words of its best window.

        Only windows that hold enough shingles of any item are fingerprinted: no other can be similar enough.
        """
        shingles = shingle_hashes(word_hashes(text))
        hits = self.maybe[shingles & self.mask]
        hits[hits] = member(shingles[hits], self.known)
        found: dict[object, tuple[float, int, int]] = {}
        if not hits.any():
            return found
        upto = np.concatenate([[0], hits.cumsum()])
        for size, index in self.sizes.items():
            whole = size - SHINGLE_WORDS + 1
            count = min(whole, len(shingles))
            held = upto[count:] - upto[:-count]
            starts = np.flatnonzero(held * (1 + self.least) >= self.least * (count + whole) - 1e-9)
            for group in np.split(starts, np.arange(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)) if len(starts) else ():
                low = group[0]
                windows, items = index.near(self._prints(shingles, group, count), self.radius)
                for start, k in zip(group[windows], items, strict=True):
                    similarity = weighted_similarity(shingles[start:start + count], index.shingles[k])
                    if similarity >= self.least and similarity > found.get(index.ids[k], (0.0,))[0]:
                        found[index.ids[k]] = (similarity, int(start), count + SHINGLE_WORDS - 1)
        return found

    @staticmethod
    def _prints(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
        """Fingerprints at ascending starts, a stretch of near ones at a time."""
        parts = np.split(starts, np.flatnonzero(np.diff(starts) > count) + 1)
        return np.concatenate([fingerprints(shingles[p[0]:p[-1] + count], p - p[0], count) for p in parts])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, *, least: float = 0.8, radius: int = RADIUS, items_per_pass: int = ITEMS_PER_PASS,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of document and benchmark item: both ids, ``similarity``, ``first_word`` and ``n_words`` of the best window.

    Words are compared with A-Z lower-cased.  Items of fewer than five words are left out:
    ordinary text is full of them.  Null texts hold nothing.  Repeated items, and repeated
    documents, each have rows of their own.  Documents without such a passage have no row.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, similarity double, first_word int, n_words int"
    found = spark.createDataFrame([], schema)
    rows = items.select(item_col, item_text_col).toLocalIterator(prefetchPartitions=False)
    while block := [(r[0], r[1]) for r in islice(rows, items_per_pass)]:
        index = spark.sparkContext.broadcast(ItemIndex(block, least, radius))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(doc, item, *best) for doc, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True) for item, best in index.value.search(text).items()]
                yield pd.DataFrame(hits, columns=[id_col, item_col, "similarity", "first_word", "n_words"])

        found = found.unionByName(docs.select(F.col(id_col), F.col(text_col)).mapInPandas(search, schema))
    return found
