"""Find documents that contain benchmark items, also with their parts reordered.

Greedy string tiling: the words of an item are covered by tiles, passages of at least
``TILE_WORDS`` words that the document shares. The longest shared passage that is still
free on both sides is marked first, then the next, until none is left; windows are
compared by running Karp-Rabin hashes. The share of the item's words under tiles tells
whether the document gives the item away, wherever its parts stand.

Documents are only tiled against items with which they share a run of ``TILE_WORDS``
words. The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import BASE, INVERSE, power_table, shingles_of, slices, words_of
from ledgerflow.llm.tables import corpus_table

TILE_WORDS = 5
#: Share of an item's words found in a document from which the document counts as contaminated.
COVERAGE = 0.5
#: Benchmark text held by a task at once.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22


class _Passages:
    """A word sequence with running Karp-Rabin hashes of its windows and a mark on taken words."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), bool)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * power_table(BASE, max(len(words), 1))[: len(words)])])
        self.inverse = power_table(INVERSE, len(words) + 1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``length`` free words."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length), the longest first; equally long ones from the left."""
    a, b = _Passages(item), _Passages(text)
    tiles, longest = [], min(len(item), len(text))
    while True:
        low, high = least - 1, longest
        while low < high:  # a shared window of some length holds shared windows of all smaller lengths
            middle = (low + high + 1) // 2
            if np.isin(a.windows(middle)[1], b.windows(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            return tiles
        longest = low
        starts, hashes = a.windows(longest)
        places, found = b.windows(longest)
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        # The next place to try for each hash: one that was taken never becomes free again.
        upcoming = {}
        for start, value, first in zip(starts.tolist(), hashes.tolist(), np.searchsorted(found, hashes).tolist()):
            at = upcoming.get(value, first)
            while at < len(found) and found[at] == value and a.free[start : start + longest].all():
                place = int(places[at])
                if b.free[place : place + longest].all():
                    a.free[start : start + longest] = b.free[place : place + longest] = False
                    tiles.append((start, place, longest))
                at += 1
            upcoming[value] = at


class BenchmarkIndex:
    """The words of a block of items, and which items hold each run of ``TILE_WORDS`` words."""

    def __init__(self, texts: pa.Array):
        words = words_of(texts)
        self.items = np.split(words.hashes, words.first[1:-1])
        seeds, first = shingles_of(words, TILE_WORDS)
        self.runs = np.split(seeds, first[1:-1])
        item = np.repeat(np.arange(len(texts)), np.diff(first))
        long = np.diff(words.first)[item] >= TILE_WORDS
        self.seeds, self.item = _distinct(seeds[long], item[long])
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, int, list]]:
        """(text, item, words of the item, tiles) wherever the tiles cover the wanted share.

        A run that a text or an item repeats is looked up once.
        """
        words = words_of(texts)
        runs, first = shingles_of(words, TILE_WORDS)
        maybe = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        shared, text = _distinct(runs[maybe], np.searchsorted(first, maybe, "right") - 1)
        low, high = (np.searchsorted(self.seeds, shared, side) for side in ("left", "right"))
        times = high - low
        run = np.repeat(np.arange(len(shared)), times)
        seed = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        pair = text[run] * len(self.items) + self.item[seed]
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            t, i = int(text[run[group[0]]]), int(self.item[seed[group[0]]])
            item, own, common = self.items[i], words.hashes[words.first[t] : words.first[t + 1]], shared[run[group]]
            # Tiles lie within shared runs: these bound the coverage, and only their words need tiling.
            if _covered(np.flatnonzero(np.isin(self.runs[i], common)), len(item)).sum() < coverage * len(item):
                continue
            near = np.flatnonzero(_covered(np.flatnonzero(np.isin(runs[first[t] : first[t + 1]], common)), len(own)))
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            kept, where = np.insert(own[near], gaps, 0), np.insert(near, gaps, -1)
            tiles = [(a, int(where[b]), n) for a, b, n in greedy_tiles(item, kept)]
            if sum(n for _, _, n in tiles) >= coverage * len(item):
                yield t, i, len(item), tiles


def _distinct(runs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a run and its owner, in ascending order of the runs."""
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[fresh], owner[fresh]


def _covered(starts: np.ndarray, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + TILE_WORDS, size), -1)
    return np.cumsum(change)[:size] > 0


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and item whose tiles cover at least ``coverage`` of the item's words.

    Columns: doc_id, item_id, item_words, matched_words, coverage, tiles (the longest
    first; positions count words). Null and empty texts match nothing, nor do items of
    fewer than ``TILE_WORDS`` words. Repeated rows of either table give repeated results.
    """
    kinds = dict(docs.dtypes) | {"item_id": dict(benchmark.dtypes)["item_id"]}
    schema = (
        f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, item_words int, matched_words int, coverage double, "
        "tiles array<struct<item_word:int, doc_word:int, words:int>>"
    )
    texts = docs.select("doc_id", "text")
    found = [texts.mapInArrow(_matcher(block, coverage), schema) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that give no benchmark item away."""
    for block in _blocks(benchmark):
        docs = docs.mapInArrow(_keeper(block, coverage), docs.schema)
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The ids and the index of each block of items, about ``BLOCK_BYTES`` of text at a time."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            ids, texts = (pa.concat_arrays(part.column(k).chunks) for k in ("item_id", "text"))
            yield benchmark.sparkSession.sparkContext.broadcast((ids, BenchmarkIndex(texts)))


def _keeper(sent: Broadcast, coverage: float):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keep = np.ones(part.num_rows, bool)
            keep[[text for text, *_ in sent.value[1].matches(part.column("text"), coverage)]] = False
            yield part.filter(pa.array(keep))

    return kept


def _matcher(sent: Broadcast, coverage: float):
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = sent.value
        tile = pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())])
        for part in slices(batches, "text"):
            rows = list(index.matches(part.column("text"), coverage))
            if not rows:
                continue
            text, item, size, tiles = zip(*rows)
            words = [sum(n for _, _, n in t) for t in tiles]
            yield pa.record_batch(
                [
                    part.column("doc_id").take(pa.array(text)),
                    ids.take(pa.array(item)),
                    pa.array(size, pa.int32()),
                    pa.array(words, pa.int32()),
                    pa.array([w / n for w, n in zip(words, size)]),
                    pa.array([[dict(zip(("item_word", "doc_word", "words"), x)) for x in t] for t in tiles], pa.list_(tile)),
                ],
                ["doc_id", "item_id", "item_words", "matched_words", "coverage", "tiles"],
            )

    return matched


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that gives a benchmark item away, with the item and the matched passages."""
    return benchmark_matches(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
