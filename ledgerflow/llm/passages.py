"""Passages that several documents share, by content-defined chunking.

A gear rolling hash over the bytes decides where a chunk ends, so equal passages fall
into equal chunks wherever they stand; an insertion shifts only the chunks around it.
Chunks are compared by a digest. Neighbouring chunks that also occur in other documents
form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import BASE, INVERSE, mix, power_table, slices, text_bytes
from ledgerflow.llm.tables import corpus_table

#: The least length of a reported passage. A shared text of 50 words has about 300 bytes, of
#: which the parts before its first and after its last chunk end are not seen.
PASSAGE_BYTES = 100
#: A byte ends a chunk if this many top bits of the rolling hash are 0, and no other byte
#: did in the ``GAP`` bytes before. Chunks then have about 34 bytes.
BOUNDARY_BITS = 4
GAP = 12

_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions after which a chunk ends, decided by the 32 + GAP bytes before each in its text.

    Text i has the bytes bounds[i] to bounds[i + 1] - 1. Where it stands has no influence.
    """
    rolling = _GEAR[data]
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for shift in (1, 2, 4, 8, 16):  # the sum of gear[byte] << age over the last 32 bytes of the text
        later = rolling.copy()
        later[shift:] += np.where(place[shift:] >= shift, rolling[:-shift] << np.uint32(shift), np.uint32(0))
        rolling = later
    ends = np.flatnonzero(rolling >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1
    return ends[(np.diff(ends, prepend=-GAP - 1) > GAP) | (np.diff(ends - place[ends - 1], prepend=-1) != 0)]


def chunks_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, first byte, length and digest of every chunk."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    ends = np.unique(np.concatenate([chunk_ends(data, bounds), bounds[1:][np.diff(bounds) > 0]]))
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * power_table(BASE, len(data)), out=sums[1:])
    digests = mix((sums[ends] - sums[starts]) * power_table(INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    text = np.searchsorted(bounds, starts, "right") - 1
    return text, starts - bounds[text], ends - starts, digests.view(np.int64)


def document_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size, digest) of every chunk of every text; positions count UTF-8 bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text, start, size, digest = chunks_of(part.column("text"))
            ids = part.column("doc_id").take(pa.array(text))
            yield pa.record_batch(
                [ids, pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(digest)],
                ["doc_id", "start", "size", "digest"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, size long, digest long")


def shared_passages(docs: DataFrame, least_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Every passage of at least ``least_bytes`` whose chunks all occur in other documents too.

    Columns: doc_id, start and size (UTF-8 bytes), first_doc_id (the least id that has a
    chunk of it) and spare_bytes, what can be cut if each chunk stays in the least id that
    has it. All documents of a passage are listed, the first one with no spare bytes.
    Repeats within one document do not count. A run of one word repeated over and over has
    no chunk ends inside and is only found where it is equally long. Null and empty texts and rows without a
    doc_id have no passages; rows that repeat an id count as one document.
    """
    chunks = document_chunks(docs.where("doc_id is not null"))
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = chunks.join(owners.where("first != last").select("digest", "first"), "digest").drop("digest").distinct()
    place = Window.partitionBy("doc_id").orderBy("start", "size")
    gap = F.col("start") > F.coalesce(F.lag(F.col("start") + F.col("size")).over(place), F.lit(-1))
    runs = shared.withColumn("run", F.sum(gap.cast("int")).over(place))
    spare = F.when(F.col("first") == F.col("doc_id"), 0).otherwise(F.col("size"))
    return (
        runs.withColumn("spare", spare).groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max(F.col("start") + F.col("size")) - F.min("start")).alias("size"),
            F.min("first").alias("first_doc_id"),
            F.sum("spare").alias("spare_bytes"),
        )
        .where(F.col("size") >= least_bytes)
        .drop("run")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share with others."""
    return shared_passages(corpus_table(spark, folder, "documents"))
