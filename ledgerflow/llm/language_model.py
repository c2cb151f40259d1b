"""Score documents with a stupid-backoff language model of the whole corpus.

All words and word pairs of all documents are counted. A pair seen at least twice scores
log(count of the pair / count of its first word); any other backs off to log(0.4 * count
of its second word / all words), as a pair seen once is known from the scored document
alone. A document's score is the mean over its words.

The counts of words and of pairs stay tables, partitioned by key, which the documents'
words and pairs are joined to. The most frequent ones, of bounded number, are sent to the
tasks instead and never shuffled for each document, so no common key can burden one task.
How many are sent changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import BASE, Words, mix, slices, words_of
from ledgerflow.llm.hot_keys import join_by_frequency
from ledgerflow.llm.key_counts import collected_counts, frequency_bound, key_counts, places_of
from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.work_tables import written

BACKOFF = 0.4
SEEN = 2
#: Words whose counts every task holds.
FREQUENT_WORDS = 1 << 18
#: Pairs whose scores every task holds.
FREQUENT_PAIRS = 1 << 20


@dataclass
class Vocabulary:
    """The frequent words: their hashes in ascending order, their counts, and the count of all words.

    Word i has the number i + 1; all other words have the number 0.
    """

    hashes: np.ndarray
    counts: np.ndarray
    total: int

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at, found = places_of(hashes, self.hashes)
        return np.where(found, at + 1, 0)

    def usual(self, numbers: np.ndarray) -> np.ndarray:
        """The logarithm of each word's share of all words; 0 for words without a number."""
        return np.concatenate([[0.0], np.log(self.counts / self.total)])[numbers]

    def pairs_of(self, words: Words, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of each pair of neighbours in a text, and the place of its first word.

        Pairs of numbered words have keys from 0 on, made of the two numbers. Those of all other
        pairs are negative hashes.
        """
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        at = np.flatnonzero(text[1:] == text[:-1])
        keys = numbers[at] * (len(self.hashes) + 1) + numbers[at + 1]
        rare = np.flatnonzero((numbers[at] == 0) | (numbers[at + 1] == 0))
        hashes = mix(words.hashes[at[rare]] * np.uint64(BASE) + words.hashes[at[rare] + 1])
        keys[rare] = (hashes | np.uint64(1 << 63)).view(np.int64)
        return keys, at

    def pair_gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a seen pair of numbered words scores above backing off."""
        first, second = np.divmod(pairs, len(self.hashes) + 1)
        return np.log(counts / self.total / BACKOFF) - self.usual(first) - self.usual(second)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, words, score) for every id of ``docs``; higher scores are more usual texts.

    The first word of a text scores as a word alone. Texts without words have 0 words and
    a null score. Rows that repeat an id are scored as one document, as are those without.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    counts = written(key_counts(docs.select("text"), "text", lambda part: words_of(part.column("text")).hashes.view(np.int64)), "words")
    total = max(counts.agg(F.sum("n")).first()[0] or 0, 1)
    words = spark.sparkContext.broadcast(Vocabulary(*collected_counts(counts, frequency_bound(counts, FREQUENT_WORDS)), total))

    def keys_of(part: pa.RecordBatch) -> np.ndarray:
        found = words_of(part.column("text"))
        return words.value.pairs_of(found, words.value.numbers(found.hashes.view(np.int64)))[0]

    pairs = written(key_counts(docs.select("text"), "text", keys_of).where(F.col("n") >= SEEN), "pairs")
    numbered = pairs.where("key >= 0")
    least = frequency_bound(numbered, FREQUENT_PAIRS)
    known, often = collected_counts(numbered, least)
    frequent = spark.sparkContext.broadcast((known, words.value.pair_gain(known, often).astype(np.float32)))
    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.mapInArrow(_scorer(words, frequent), f"doc_id {kind}, pair long, first long, second long, n long, score double")
    scored = written(scored, "scores")

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            gain = words.value.pair_gain(part.column("key").to_numpy(), part.column("n").to_numpy())
            yield pa.record_batch([part.column("key"), pa.array(gain)], ["pair", "gain"])

    rest = numbered.where(F.col("n") < least).mapInArrow(gains, "pair long, gain double")
    joined = scored.where("pair >= 0").select("doc_id", "pair", "n").join(rest, "pair").select("doc_id", (F.col("n") * F.col("gain")).alias("score"))
    # What the words of the other pairs score alone is looked up together with the single words.
    rare = pairs.where("key < 0").select(F.col("key").alias("pair"), F.log(F.col("n") / total / BACKOFF).alias("gain"))
    seen = scored.where("pair < 0").drop("score").join(rare, "pair")
    seen = written(seen.select("doc_id", "first", "second", "n", (F.col("n") * F.col("gain")).alias("score")), "seen-pairs")
    single = scored.where("pair is null and first is not null").select("doc_id", F.col("first").alias("key"), "n")
    for word in ("first", "second"):
        single = single.union(seen.select("doc_id", word, -F.col("n")))
    usual = counts.select("key", F.log(F.col("n") / total).alias("usual"), F.col("n").alias("rows"))
    single = join_by_frequency(single, usual, "key", "rows").select("doc_id", (F.col("n") * F.col("usual")).alias("score"))
    sums = scored.where("pair is null and first is null").select("doc_id", F.col("n").alias("words"), "score")
    sums = sums.unionByName(joined.union(seen.select("doc_id", "score")).union(single), allowMissingColumns=True).groupBy("doc_id")
    sums = sums.agg(F.sum("words").alias("words"), F.sum("score").alias("score"))
    return sums.withColumn("score", F.try_divide("score", "words"))


def _times(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key of a text, and how often the text has that key."""
    order = np.lexsort((keys, text))
    fresh = np.flatnonzero((np.diff(keys[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0))
    return order[fresh], np.diff(np.append(fresh, len(keys)))


def _scorer(words: Broadcast, frequent: Broadcast):
    """Rows without a pair and first word hold the number of words of a text and what is known of its score.

    The others are to be looked up: pairs, with the hashes of both words unless these are
    numbered, and single words without a number, as ``first``. There, ``n`` says how often
    the text has them.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (known, gain) = words.value, frequent.value
        for part in slices(batches, "text"):
            found = words_of(part.column("text"))
            hashes, size = found.hashes.view(np.int64), np.diff(found.first)
            numbers, text = vocabulary.numbers(hashes), np.repeat(np.arange(len(size)), size)
            pairs, at = vocabulary.pairs_of(found, numbers)
            sums = np.bincount(text, vocabulary.usual(numbers), len(size)) + np.log(BACKOFF) * np.maximum(size - 1, 0)
            place, hit = places_of(pairs, known)
            sums += np.bincount(text[at[hit]], gain[place[hit]], len(size))
            yield _rows(part.column("doc_id"), n=size, score=sums)
            pairs, at = pairs[~hit], at[~hit]
            one, times = _times(text[at], pairs)
            pairs, at = pairs[one], at[one]
            own = {name: pa.array(hashes[at + k], mask=pairs >= 0) for k, name in enumerate(("first", "second"))}
            yield _rows(part.column("doc_id").take(pa.array(text[at])), pair=pairs, n=times, **own)
            rare = np.flatnonzero(numbers == 0)
            one, times = _times(text[rare], hashes[rare])
            yield _rows(part.column("doc_id").take(pa.array(text[rare[one]])), first=hashes[rare[one]], n=times)

    return scored


def _rows(ids: pa.Array, **columns) -> pa.RecordBatch:
    kinds = {"pair": pa.int64(), "first": pa.int64(), "second": pa.int64(), "n": pa.int64(), "score": pa.float64()}
    filled = [pa.array(columns[c], kind) if c in columns else pa.nulls(len(ids), kind) for c, kind in kinds.items()]
    return pa.record_batch([ids, *filled], ["doc_id", *kinds])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the wording of every document is, by the corpus's own language model."""
    return backoff_scores(corpus_table(spark, folder, "documents"))
