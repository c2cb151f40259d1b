"""A reproducible global shuffle that gives every row a shard and a slot.

Rows are numbered by their id. A Feistel network with modular additions permutes the
grid of a x b numbers that just holds all rows; a result beyond the last row is permuted
again until it falls inside (cycle walking). The permuted number gives the shard (its
remainder) and the slot (its quotient), so shard sizes differ by one row at most, and
place and row can be computed from each other without a lookup table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.ordering import with_row_index
from ledgerflow.operators.work_tables import written

SHARDS = 24
SEED = 20_260
ROUNDS = 4


def permuted(number: Column, rows: int, seed: int = SEED) -> Column:
    """A pseudo-random permutation of 0 .. rows - 1, as a column expression."""
    a = max(isqrt(max(rows - 1, 0)) + 1, 1)
    b = max(-(-rows // a), 1)

    def shifted(value: Column, by: Column, key: Column, size: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(by, key), F.lit(size)), F.lit(size)).cast("long")

    def rounds(pair: Column, key: Column) -> Column:
        left = shifted(pair["left"], pair["right"], key, a)
        return F.struct(left.alias("left"), shifted(pair["right"], left, key, b).alias("right"))

    def step(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left"), (x % b).cast("long").alias("right"))
        keys = F.array(*[F.lit(seed * ROUNDS + k) for k in range(ROUNDS)])
        return F.aggregate(keys, start, rounds, lambda pair: pair["left"] * b + pair["right"])

    # A walk meets each of the a * b - rows < a numbers beyond the last row at most once.
    first, beyond = step(number.cast("long")), F.sequence(F.lit(1), F.lit(max(a * b - rows, 1)))
    walked = F.aggregate(beyond, first, lambda x, _: F.when(x < rows, x).otherwise(step(x)))
    return F.when(first < rows, first).otherwise(walked)


def with_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All ``rows`` with the columns ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Numbers follow doc_id, nulls first; rows that share an id are told apart by a hash
    of all columns, so only equal rows can change places between runs. Columns named
    shard or slot are replaced. No rows give no rows.
    """
    rows = rows.drop("shard", "slot")
    fixed = written(rows.withColumn("__row", F.monotonically_increasing_id()), "rows")
    order = [F.col("doc_id").asc_nulls_first(), F.col("__hash").asc()]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    numbered = with_row_index(fixed.select("doc_id", content.alias("__hash"), "__row"), order, "__number")
    place = permuted(F.col("__number") - 1, fixed.count(), seed)
    places = numbered.select("__row", place.alias("__place"))
    return fixed.join(places, "__row").select(
        *[f"`{c}`" for c in rows.columns],
        (F.col("__place") % shards).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return with_shards(docs).withColumn("grown_shard", F.lit(None).cast("int"))
