"""Join helpers: broadcast behind a size check, and salting for known hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are joined
# by shuffle, where adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Customer numbers of the internal accounts (walk-in, transfers, adjustments and the
# unknown customer 0): each may carry a large share of all transactions.
HOT_CUSTOMERS: tuple[int, ...] = (0, 1, 2, 3, 4, 5)

# Number of ways a hot key's rows are split in a salted join.
DEFAULT_SALT_BUCKETS = 64

_SALT = "__salt"


def fits_broadcast(dim: DataFrame, bound: DataFrame | None = None, max_rows: int | None = None) -> bool:
    """Whether ``dim`` is proven small enough to broadcast.

    ``bound`` is a table with at least as many rows as the dimension (the base table
    it is filtered or projected from); counting it is answered from Parquet footers
    without scanning data.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    return (bound if bound is not None else dim).count() <= limit


def bounded_broadcast(
    dim: DataFrame, bound: DataFrame | None = None, max_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast only when the dimension is proven small.

    Otherwise the dimension is returned as is and Spark plans a sort-merge join,
    which adaptive execution may still turn into a broadcast or split where a key is
    skewed.
    """
    return F.broadcast(dim) if fits_broadcast(dim, bound, max_rows) else dim


def salted_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``big`` to a dimension unique on ``key``, splitting hot keys.

    Rows of ``big`` whose key is hot or null are spread over ``buckets`` salts by a hash
    of all their columns, so a repeated task gives every row the same salt again; the
    dimension's rows for hot keys are repeated once per salt, all other rows keep salt 0. The
    shuffle then sends each hot key to ``buckets`` tasks instead of one. The result
    equals the plain join.
    """
    if not hot_keys:
        return big.join(dim, key, how)
    hot = F.col(key).isin(list(hot_keys))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(buckets))
    salted_big = big.withColumn(_SALT, F.when(hot | F.col(key).isNull(), spread).otherwise(F.lit(0).cast("long")))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(_SALT, F.explode(salts.cast("array<bigint>")))
    return salted_big.join(salted_dim, [key, _SALT], how).drop(_SALT)


def customer_join(big: DataFrame, customers: DataFrame, key: str = "custno", how: str = "inner") -> DataFrame:
    """Join customers, salted on the internal accounts, which may hold a large share of all rows.

    The plan is the same at every size: Spark broadcasts the customers where its own
    size statistics allow it, and shuffles both sides otherwise.
    """
    return salted_join(big, customers, key, HOT_CUSTOMERS, how)


def key_ranges(rows: DataFrame, key: str, most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` inclusive ranges that hold every value of a whole-number column."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    width = (high - low) // most + 1
    part = F.expr(f"({key} - {low}L) div {width}L")
    found = rows.where(F.col(key).isNotNull()).groupBy(part.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ranges: list[tuple[int, int]] = []
    for _, start, end in sorted(found.collect()):
        # Ranges with little between them are read as one.
        if ranges and start - ranges[-1][1] <= width:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return ranges


def within_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Whether a column is in one of the ranges, as plain comparisons that a scan can apply."""
    return reduce(or_, [F.col(key).between(*r) for r in ranges], F.lit(False))
