"""Benchmark passages in documents.

Documents are searched for windows of exactly a benchmark item's length. A window
can only be similar enough to an item if the two share a word shingle, so windows
are laid where one is shared. Each window's SimHash is looked up in a multi-index of
the items' fingerprints: if two differ in at most 23 bits, one of their eight bytes
differs in at most two. The items found are verified by exact weighted similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.licences import WORD_BYTES
from retailyard.llm.texts import on_text, read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Over four standard deviations above the expected distance at the lowest similarity.
RADIUS = 23
ITEMS_PER_PASS = 20_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _shingles(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` word numbers."""
    n = len(ids) - size + 1
    hashed = np.zeros(max(0, n), np.uint64)
    for i in range(size if n > 0 else 0):
        hashed = (hashed ^ ids[i : n + i]) * MIX
        hashed ^= hashed >> np.uint64(29)
    return hashed


def _simhash(shingles: np.ndarray) -> np.ndarray:
    """The fingerprint's eight bytes; shingles count as often as they occur."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.sum(axis=0) * 2 > len(shingles))


class ItemIndex:
    """Benchmark items by word, by shingle and by fingerprint."""

    def __init__(self, texts: list[str]) -> None:
        split = [words_of(t) for t in texts]
        self.numbers = {w: i for i, w in enumerate(sorted({w for words in split for w in words}), 1)}
        self.lengths = [len(words) for words in split]
        self.counts: list[Counter] = []
        self.places: dict[tuple[int, int], list[tuple[int, int]]] = {}
        prints = np.zeros((len(texts), 8), np.uint8)
        for i, words in enumerate(split):
            size = min(SHINGLE_WORDS, len(words))
            shingles = _shingles(self.ids(words), size) if words else np.zeros(0, np.uint64)
            self.counts.append(Counter(shingles.tolist()))
            for offset, s in enumerate(shingles.tolist()):
                self.places.setdefault((size, s), []).append((len(words), offset))
            if words:
                prints[i] = _simhash(shingles)
        self.sizes = {size: np.array(sorted({s for n, s in self.places if n == size}), np.uint64)
                      for size in {n for n, _ in self.places}}
        self.prints = prints
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // 8
        self.blocks = [[np.flatnonzero(near[value][prints[:, b]]) for value in range(256)] for b in range(8)]

    def ids(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; 0 for a word of no item."""
        return np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))

    def search(self, text: str) -> dict[int, tuple[int, float]]:
        """The items that the text holds, each with its best window's first word and similarity."""
        ids = self.ids(words_of(text))
        windows = set()
        for size, known in self.sizes.items():
            if len(ids) < size:
                continue
            inside = np.convolve(ids > 0, np.ones(size, int), "valid") == size
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            shingles = _shingles(ids, size)[at]
            hit = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles
            for start, s in zip(at[hit].tolist(), shingles[hit].tolist(), strict=True):
                windows.update((size, max(0, start - offset), n) for n, offset in set(self.places[size, s]))
        # Words put in or left out move the later hits; the best window may lie in between.
        ordered = sorted((size, n, start) for size, start, n in windows)
        for (size, n, start), (*same, after) in zip(ordered, ordered[1:]):
            if same == [size, n] and after - start <= n // 4:
                windows.update((size, between, n) for between in range(start + 1, after))
        found: dict[int, tuple[int, float]] = {}
        for size, start, n in sorted(windows):
            shingles = _shingles(ids[start : start + n], size)
            mark = _simhash(shingles)
            items = np.unique(np.concatenate([self.blocks[b][mark[b]] for b in range(8)]))
            items = items[np.bitwise_count(self.prints[items] ^ mark).sum(axis=1) <= RADIUS]
            counts = Counter(shingles.tolist())
            for i in items.tolist():
                if self.lengths[i] != n:
                    continue
                common = (counts & self.counts[i]).total()
                similarity = common / (len(shingles) + self.counts[i].total() - common)
                if similarity >= SIMILARITY and similarity > found.get(i, (0, 0.0))[1]:
                    found[i] = (start, similarity)
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): each benchmark item that a document holds.

    Similarity is the weighted Jaccard similarity of five-word shingles (shorter items:
    of the whole item), counted with repeats, in a window of the item's length; 0.8 or
    more is a leak. Items without words match nothing, nor do null or empty texts. The
    items travel to the tasks in blocks of bounded number, each searched in its own pass.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))

    def one_pass(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).orderBy("item_id", "text").collect()

        def make() -> Callable[[str], tuple]:
            index = ItemIndex([r.text for r in rows])

            def one(text: str) -> tuple:
                found = index.search(text)
                return (
                    [rows[i].item_id for i in found], [s for s, _ in found.values()], [x for _, x in found.values()],
                )

            return one

        hits = on_text(make, "item_id array<bigint>, first_word array<bigint>, similarity array<double>")
        return (
            docs.select("doc_id", hits.alias("h")).where(F.size("h.item_id") > 0)
            .select("doc_id", F.explode(F.arrays_zip("h.item_id", "h.first_word", "h.similarity")).alias("l"))
            .select("doc_id", "l.item_id", "l.first_word", "l.similarity")
        )

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that documents hold."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
