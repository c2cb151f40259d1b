"""Document quality by Bradley-Terry ranking.

Every text gets a few layout and wording features. From pairs of a good and a poor
document a linear score is learned such that the logistic of the score difference is
the probability that the good one wins (a Bradley-Terry model, fitted as a logistic
loss on feature differences). The scores are then shifted so that the cut lies at the
score quantile that the share of poor documents in the training rows gives.

Only the text enters a score. Training uses every labelled row: these are dealt into blocks
that hold good and poor ones, each step of the fit sums up all blocks, and only the sums
are collected. Scoring runs over all documents in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import slices, text_bytes, words_of
from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.ordering import with_row_index
from ledgerflow.operators.work_tables import passing_tables

#: Score from which a document counts as good.
CUT = 0.3
#: Labelled documents that are compared with each other, and the opponents that each of them meets there.
BLOCK_ROWS = 1000
OPPONENTS = 16
RIDGE = 1e-3

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "wide": bytes(range(128, 256)),
}
_CLASS_OF = np.zeros(256, np.int64)
for _k, _chars in enumerate(_BYTE_CLASSES.values(), 1):
    _CLASS_OF[list(_chars)] = _k
FEATURES = [*_BYTE_CLASSES, "word_length", "distinct", "repeat", "length", "empty"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros and ``empty`` = 1."""
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kinds = len(_BYTE_CLASSES) + 1
    counts = np.bincount(text_of * kinds + _CLASS_OF[data], minlength=len(texts) * kinds)
    shares = counts.reshape(-1, kinds)[:, 1:] / size[:, None]
    words = words_of(texts)
    count = np.diff(words.first)
    n = np.maximum(count, 1)
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    again = np.concatenate([[0, 0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])[: len(letters)]
    inner = np.minimum(words.first[:-1] + 1, words.first[1:])
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])]
    rest = np.stack(
        [
            np.diff(letters[words.first]) / n / 10,
            np.asarray(distinct, float) / n**0.8,
            (again[words.first[1:]] - again[inner]) / n,
            np.log1p(count) / 10,
            count == 0,
        ],
        axis=1,
    )
    return np.hstack([np.sqrt(shares), rest])


@dataclass(frozen=True)
class QualityModel:
    """A linear score on standardised features and its mapping to 0..1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.standardised(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; the quantile chosen in training lies at ``CUT``."""
        odds = self.raw(features) - self.cut + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _table(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _summed(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``terms`` over all batches of ``rows``; each task sums up its own."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [terms(batch) for batch in batches if batch.num_rows]
        if own:
            yield pa.record_batch([pa.array([np.sum(own, axis=0)], pa.list_(pa.float64()))], ["terms"])

    found = [row.terms for row in rows.mapInArrow(added, "terms array<double>").collect()]
    return np.sum(found, axis=0) if found else None


def _blocks(rows: DataFrame, poor: int, good: int) -> DataFrame:
    """``rows`` (good, features) dealt evenly into blocks, a row for each, that all have both kinds.

    Of a kind with fewer rows than there are blocks, a row is in several blocks.
    """
    blocks = -(-(poor + good) // BLOCK_ROWS)
    placed = with_row_index(rows, [F.col("good"), F.xxhash64("features")], "place")
    place = F.col("place") - F.when(F.col("good"), poor + 1).otherwise(1)
    kind = F.when(F.col("good"), good).otherwise(poor).cast("long")
    met = F.sequence(place % blocks, F.greatest(place % blocks, F.lit(blocks - 1).cast("long")), kind)
    dealt = placed.select(F.explode(met).alias("block"), F.struct("place", "good", "features").alias("row"))
    return dealt.groupBy("block").agg(F.sort_array(F.collect_list("row")).alias("rows")).select("rows.good", "rows.features")


def _fitted(blocks: DataFrame, start: QualityModel) -> np.ndarray:
    """The Bradley-Terry weights that explain best which rows of the blocks are good."""
    width = len(FEATURES)
    weights = np.zeros(width)
    for _ in range(25):  # Newton steps on the logistic loss

        def compared(batch: pa.RecordBatch, weights: np.ndarray = weights) -> np.ndarray:
            total = np.zeros(1 + width + width * width)
            for kinds, features in zip(batch.column("good"), batch.column("features")):
                good = kinds.values.to_numpy(zero_copy_only=False).astype(bool)
                x = start.standardised(_table(features.values))
                winners, losers = x[good], x[~good]
                games = np.arange(max(len(winners), len(losers)))
                for shift in range(min(OPPONENTS, len(winners), len(losers))):
                    # Only the kind with fewer rows is shifted, so each row meets new opponents.
                    ahead, behind = (shift, 0) if len(winners) < len(losers) else (0, shift)
                    wins = winners[(games + ahead) % len(winners)] - losers[(games + behind) % len(losers)]
                    p = 1 / (1 + np.exp(np.clip(wins @ weights, -30, 30)))
                    bend = (wins * (p * (1 - p))[:, None]).T @ wins
                    total += np.concatenate([[len(wins)], wins.T @ p, bend.ravel()])
            return total

        total = _summed(blocks, compared)
        slope = total[1 : width + 1] / total[0] - RIDGE * weights
        bend = total[width + 1 :].reshape(width, width) / total[0] + RIDGE * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents; labels other than 0 and 1 are passed over.

    With only one kind of row there is nothing to compare: all scores are then equal,
    on the side of the kind that was given (good if there are no rows at all).
    """
    width = len(FEATURES)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([part.column("doc_id"), features], ["doc_id", "features"])

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x, good = _table(batch.column("features")), batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        return np.concatenate([[(~good).sum(), good.sum()], x.sum(0), (x * x).sum(0)])

    # Features are joined to the labels, as they are much smaller than texts.
    found = docs.select("doc_id", "text").mapInArrow(featured, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<double>")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    with passing_tables(docs.sparkSession) as write:
        rows = write(found.join(known, "doc_id").select("good", "features"), "labelled")
        sums = _summed(rows, moments)
        poor, good = (0, 0) if sums is None else (int(n) for n in sums[:2])
        if not poor or not good:
            return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if poor else -1.0)
        mean, squares = sums[2:].reshape(2, width) / (poor + good)
        scale = np.maximum(np.sqrt(np.maximum(squares - mean**2, 0)), 1e-3)
        model = QualityModel(mean, scale, np.zeros(width), 0.0)
        model = replace(model, weights=_fitted(write(_blocks(rows, poor, good), "blocks"), model))

        def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch([pa.array(model.raw(_table(batch.column("features"))))], ["raw"])

        # The cut lies between as many rows as are poor and the rest.
        ranked = with_row_index(rows.select("features").mapInArrow(rated, "raw double"), [F.col("raw")], "place")
        edge = ranked.where(F.col("place").isin(poor, poor + 1)).select("raw").collect()
        return replace(model, cut=float(np.mean([row.raw for row in edge])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` with a last column ``quality_score`` (replaced if it exists).

    Rows are scored one by one, so repeated rows get equal scores. Null and empty texts
    are scored as texts without any word.
    """
    docs = docs.drop("quality_score")
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            score = pa.array(model.score(text_features(part.column("text"))))
            yield pa.record_batch([*part.columns, score], [*part.schema.names, "quality_score"])

    return docs.mapInArrow(scored, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; learn from the labelled ones that are not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    score = F.col("quality_score")
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= CUT).cast("int").alias("predicted"),
    )
