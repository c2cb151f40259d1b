"""Nearest neighbours by inner product, as a block matrix join.

Vectors are dealt into blocks; every block of queries meets every block of candidates in
a tile of bounded size. A tile first multiplies vectors rounded to int8. Rounding errors
bound how far such a product can be off, so only candidates whose best case reaches the
worst case of the current top ones are computed again in double precision. Each tile
keeps a heap of the best ids for each query; these short lists are then ranked together.
The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import corpus_table

NEIGHBOURS = 20
#: Vectors on each side of a tile.
TILE_ROWS = 16_384
_QUERIES_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, no null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, their scale, and the lengths of the rounded vector and of the rounding error."""
    scale = np.abs(vectors).max(1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def _without_extra_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows without those equal vectors that ``copies`` smaller ids always beat."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    _, kind = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, kind))
    begins = np.flatnonzero(np.diff(kind[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(begins, np.diff([*begins, len(ids)]))
    return order[place < copies]


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query id, id, inner product) of the k best ids for each query; ties go to smaller ids.

    An id may have several vectors, of which the best counts, but no (id, vector) comes twice.
    """
    kept = _without_extra_copies(ids, vectors, k + 1)
    kept = kept[np.argsort(ids[kept], kind="stable")]
    ids, vectors = ids[kept], vectors[kept]
    begins = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    small, scale, length, error = _rounded(vectors)
    # Products of int8 values add up exactly in these types.
    exact = np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64
    turned = small.T.astype(exact)
    best = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries[start : start + _QUERIES_AT_ONCE]
        own_small, own_scale, own_length, own_error = _rounded(part)
        near = (own_small.astype(exact) @ turned) * own_scale[:, None] * scale
        slack = own_error[:, None] * length + (own_length + own_error)[:, None] * error
        slack += 1e-12 * (own_length + own_error)[:, None] * (length + error)
        own = query_ids[start : start + len(part), None] == ids
        near[own] = -np.inf
        if len(begins) > k:
            least = slack - near
            if len(begins) < len(ids):
                least = np.minimum.reduceat(least, begins, axis=1)
            floor = -np.partition(least, k - 1, axis=1)[:, k - 1 : k]
        else:
            floor = np.full((len(part), 1), -np.inf)
        rows, places = np.nonzero((near + slack >= floor) & ~own)
        for at, query in enumerate(part):
            mine = places[np.searchsorted(rows, at) : np.searchsorted(rows, at, "right")]
            scores = (vectors[mine] * query).sum(1)
            if len(begins) < len(ids) and len(mine):
                firsts = np.flatnonzero(np.diff(ids[mine], prepend=ids[mine[0]] - 1))
                scores, mine = np.maximum.reduceat(scores, firsts), mine[firsts]
            top = heapq.nsmallest(k, zip((-scores).tolist(), ids[mine].tolist()))
            best += [(query_ids[start + at], other, -score) for score, other in top]
    return best


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest ``candidates`` of every query, nearest first: query_id, rank, vec_id, score.

    Both tables have vec_id (an integer) and embedding. Rows with the query's own id are
    no candidates for it, and only vectors of equal length are compared. Unusable vectors
    (see ``usable``) and rows without an id take no part. If an id repeats, its best score
    counts. With fewer than k candidates all are returned.
    """

    def prepared(rows: DataFrame) -> tuple[DataFrame, int]:
        vector = F.col("embedding").cast("array<double>")
        rows = rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).distinct()
        return rows.withColumn("width", F.size("vector")), max(1, -(-rows.count() // TILE_ROWS))

    (left, left_blocks), (right, right_blocks) = prepared(queries), prepared(candidates)
    left = left.withColumns({"row": _own_block(left_blocks), "column": _every_block(right_blocks)})
    right = right.withColumns({"column": _own_block(right_blocks), "row": _every_block(left_blocks)})

    def tile(one: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if one.num_rows and other.num_rows:
            sides = [
                (t.column("id").to_numpy(), t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
                for t in (one, other)
            ]
            found = tile_neighbours(*sides[0], *sides[1], k)
        columns = list(zip(*found)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    keys = ["width", "row", "column"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours of every twentieth embedding among all others."""
    vectors = corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
