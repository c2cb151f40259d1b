"""Counts of numeric keys over a whole table, with the frequent ones at hand in every task.

All counts stay a table, partitioned by key. Tasks hold the most frequent keys, of bounded
number, and look up only the others by a join; so no common key can burden one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import slices

#: Distinct keys that a counting task gathers before it passes them on.
_GATHERED = 1_000_000
#: Bytes of the sized column taken at once; every byte may stand for one key.
KEYED_BYTES = 1 << 19


def key_counts(rows: DataFrame, column: str, keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """(key, n): how often each key that ``keys_of`` finds in the rows occurs.

    ``column`` is the text or binary column by whose size the rows are taken in slices.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches, column, KEYED_BYTES):
            held.append(np.unique(keys_of(part), return_counts=True))
            if sum(len(k) for k, _ in held) > _GATHERED:
                held = [_merged(held)]
                if len(held[0][0]) > _GATHERED // 2:
                    yield _count_batch(*held.pop())
        if held:
            yield _count_batch(*_merged(held))

    return rows.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def _count_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])


def frequency_bound(counts: DataFrame, most: int) -> int:
    """The least count such that at most ``most`` keys reach it."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("keys")).orderBy(F.desc("n")).limit(most).toPandas()
    fits = sizes["n"][sizes["keys"].cumsum() <= most]
    return int(fits.min()) if len(fits) else 1 << 62


def collected_counts(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys counted at least ``least`` times in ascending order, and their counts."""
    table = counts.where(F.col("n") >= least).orderBy("key").toArrow()
    return table.column("key").to_numpy(), table.column("n").to_numpy()


def places_of(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the ascending array ``known``, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys
