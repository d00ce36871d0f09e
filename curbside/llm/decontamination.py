"""Finding benchmark items in a corpus, also when their parts are reordered.

Greedy string tiling covers an item's words with the longest matches that a
document offers, each word of either side used once. Matches start from runs of
a few words that both share, found by a running Karp-Rabin hash. An item counts
as leaked when the tiles cover most of its words, in whatever order they stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import read_corpus, text_bytes, word_blocks

LEAST_TILE = 5
LEAST_COVERAGE = 0.8
BLOCK_BYTES = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word numbers, modulo 2**64."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes, numbers = np.zeros(n, np.uint64), words.astype(np.uint64) + np.uint64(1)
    for i in range(length):
        hashes = hashes * _BASE + numbers[i : i + n]
    return hashes


def tiles(item: np.ndarray, document: np.ndarray, pairs: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item start, document start, length)`` from matching seeds.

    ``pairs`` lists ``(item start, document start)`` of all equal runs of ``least``
    words. The longest match goes first; of equal ones, the first in the document.
    """
    i, j = pairs[np.lexsort((pairs[:, 0], pairs[:, 1] - pairs[:, 0]))].T
    new = np.flatnonzero(np.concatenate(([True], (np.diff(j - i) != 0) | (np.diff(i) != 1))))
    lengths = np.diff(np.append(new, len(i))) + least - 1
    heap = [(-int(n), int(b), int(a)) for a, b, n in zip(i[new], j[new], lengths, strict=True)]
    heapq.heapify(heap)
    used_i, used_j = np.zeros(len(item), bool), np.zeros(len(document), bool)
    found = []
    while heap:
        n, b, a = heapq.heappop(heap)
        n = -n
        taken = used_i[a : a + n] | used_j[b : b + n]
        if not taken.any():
            used_i[a : a + n] = used_j[b : b + n] = True
            found.append((a, b, n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True])).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= least:
                heapq.heappush(heap, (start - end, b + start, a + start))
    return found


@dataclass(frozen=True)
class Passages:
    """Benchmark items as word numbers, with an index of their seeds."""

    ids: list[int | None]
    numbers: dict[bytes, int]
    items: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_start: np.ndarray
    least: int

    @staticmethod
    def of(rows: list[tuple[int | None, list[bytes]]], least: int) -> Passages:
        numbers: dict[bytes, int] = {}
        ids, items = [], []
        for item_id, words in rows:
            ids.append(item_id)
            items.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
        hashes = [seed_hashes(item, least) for item in items]
        seeds = np.concatenate([*hashes, np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        start = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(seeds, kind="stable")
        return Passages(ids, numbers, items, seeds[order], item[order], start[order], least)

    def leaks(self, text: bytes, least_coverage: float) -> list[tuple[int | None, float, int]]:
        """``(item id, coverage, tiles)`` of the items that a text holds."""
        number = self.numbers.get
        document = np.concatenate([np.array([number(w, -1) for w in words], np.int64) for words in word_blocks(text.lower())] or [np.empty(0, np.int64)])
        hashes = seed_hashes(document, self.least)
        first = np.searchsorted(self.seeds, hashes, "left")
        many = np.searchsorted(self.seeds, hashes, "right") - first
        at = np.flatnonzero(many)
        if not len(at):
            return []
        seeds = np.concatenate([np.arange(first[k], first[k] + many[k]) for k in at])
        start = np.repeat(at, many[at])
        found = []
        for k in np.unique(self.seed_item[seeds]):
            item, own = self.items[k], self.seed_item[seeds] == k
            pairs = np.column_stack((self.seed_start[seeds[own]], start[own]))
            same = [(item[pairs[:, 0] + n] == document[pairs[:, 1] + n]) for n in range(self.least)]
            pairs = pairs[np.logical_and.reduce(same)]
            if len(np.unique(pairs[:, 0])) + self.least - 1 < least_coverage * len(item) / self.least:
                continue
            cover = tiles(item, document, pairs, self.least)
            coverage = sum(n for _, _, n in cover) / len(item)
            if coverage >= least_coverage:
                found.append((self.ids[k], coverage, len(cover)))
        return found


@dataclass(frozen=True)
class Block:
    """Part of a benchmark: items shorter than a tile by their length, and all others."""

    passages: list[Passages]

    @staticmethod
    def of(rows: list[tuple[int | None, str]], least: int) -> Block:
        by_tile: dict[int, list[tuple[int | None, list[bytes]]]] = {}
        for item_id, text in rows:
            if words := text.encode().lower().split():
                by_tile.setdefault(min(least, len(words)), []).append((item_id, words))
        return Block([Passages.of(items, tile) for tile, items in sorted(by_tile.items())])

    def leaks(self, text: bytes, least_coverage: float) -> list[tuple[int | None, float, int]]:
        return [leak for passages in self.passages for leak in passages.leaks(text, least_coverage)]


def _blocks(benchmark: DataFrame, least: int) -> Iterator[Block]:
    """The benchmark in blocks of bounded size, each small enough to send to all executors."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    for block in range(blocks):
        items = {(r[0], r[1]) for r in rows.where(F.col("block") == block).collect() if r[1]}
        yield Block.of(sorted(items, key=lambda item: (item[0] is None, item[0] or 0, item[1])), least)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_tile: int = LEAST_TILE, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Benchmark items found in documents: ``(doc_id, item_id, coverage, n_tiles)``.

    ``coverage`` is the share of the item's words, A-Z lower-cased, that tiles of
    at least ``least_tile`` words cover. Whole texts are searched.

    Null and empty texts hold nothing. An item with fewer words than a tile is found
    where it stands as a whole, and one without words nowhere; repeated items are found once. Repeated documents
    are reported once each. Null ids of either side are null. An empty table on
    either side gives no rows. Other columns are ignored, whatever their names.
    """
    sc, found = docs.sparkSession.sparkContext, []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for block in _blocks(benchmark, least_tile):
        shared = sc.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [
                    (doc_id, item_id, coverage, n)
                    for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True)
                    for item_id, coverage, n in shared.value.leaks(text, least_coverage)
                ]
                columns = list(zip(*leaks, strict=True)) or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "coverage", "n_tiles"])

        found.append(rows.mapInArrow(search, "doc_id long, item_id long, coverage double, n_tiles int"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_tile: int = LEAST_TILE, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing, with their own columns."""
    text = docs.columns.index("text")
    for block in _blocks(benchmark, least_tile):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.leaks(t, least_coverage) for t in text_bytes(batch.column(text))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that the documents of the corpus hold."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
