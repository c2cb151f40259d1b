"""Positions in a global order, computed without a single-partition window.

A window ordered over a whole table runs in one task. Here the rows are range
partitioned and sorted within each partition; each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition id in the upper bits, row
number in the lower 33), and each partition's offset is the running total of the
partition sizes before it. The per-partition table has one row per partition, so it
is broadcast with a proven bound. The numbered rows are checkpointed once so both
uses of them see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

_PID = "__pid"
_LOCAL = "__local"
_OFFSET = "__offset"
_TIE = "__tie"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, for rows that a plan uses several times.

    It is persisted first, so that its rows are not computed again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = kept.checkpoint(eager=True)
    kept.unpersist()
    return checkpointed


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add a 1-based position of every row in ``order`` (ties in arbitrary order).

    Ties are broken by a hash of the row, which a repeated task finds again, and then by
    a row id, so range partitioning can split even one key (or one group of identical
    rows) holding a large share of the data.
    """
    full = [*order, F.col(f"{_TIE}.hash"), F.col(f"{_TIE}.id")]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ranged = (
        df.withColumn(_TIE, F.struct(content.alias("hash"), F.monotonically_increasing_id().alias("id")))
        .repartitionByRange(*full)
        .sortWithinPartitions(*full)
        .drop(_TIE)
    )
    numbered = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(1 << 33)
    )
    numbered = computed_once(numbered)
    sizes = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        numbered.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1))
        .drop(_PID, _LOCAL, _OFFSET)
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def with_dense_key_rank(df: DataFrame, keys: Sequence[str], name: str = "key_rank") -> DataFrame:
    """Add the dense rank (1, 2, ...) of each row's key, ascending, nulls first."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranked = with_row_index(df.select(*keys).distinct(), order, name)
    return null_safe_join(df, ranked, keys)


def replicate_rows(df: DataFrame, count_col: str, block: int = 1000) -> DataFrame:
    """Emit each row ``count_col`` times.

    Copies are made in two steps: first one row per block of at most ``block``
    copies, spread over partitions, then the copies within each block. A row
    repeated very many times is thus expanded by many tasks, not one.
    """
    n = F.col(count_col).cast("long")
    blocks = df.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(block)) - 1)).alias("__block")
    ).repartition("__block", *df.columns)
    size = F.least(F.lit(block).cast("long"), n - F.col("__block") * F.lit(block))
    return blocks.select(
        *df.columns, F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("__copy")
    ).drop("__copy")


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` beyond their count in ``right``, each extra copy once.

    Both sides are counted per whole row (nulls equal), so hot rows are combined
    map-side before the shuffle; copies are regenerated with ``explode``.
    """
    cols = left.columns
    counted = (
        left.select(*cols, F.lit(1).alias("__n"))
        .unionByName(right.select(*cols, F.lit(-1).alias("__n")))
        .groupBy(*cols)
        .agg(F.sum("__n").alias("__n"))
        .where(F.col("__n") > 0)
    )
    return replicate_rows(counted, "__n").drop("__n")
