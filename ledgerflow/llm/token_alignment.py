"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so each token has an end offset, and two tokens overlap
between any two neighbouring ends of either side. All ends of a slice of texts are marked on
its bytes at once.

The result is a walk along all overlapping pairs of tokens (links): one step for each link,
which says on which side the next link has a new token. ``with_link_scores`` compares every
link with how often its two tokens are linked in the whole corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import slices
from ledgerflow.llm.key_counts import KEYED_BYTES, collected_counts, frequency_bound, key_counts, places_of
from ledgerflow.llm.tables import corpus_table
from ledgerflow.llm.token_counts import PATTERN, byte_letters
from ledgerflow.operators.work_tables import written

#: Texts that are passed to a Python worker at once.
BATCH_ROWS = 1000
#: Steps of the walk: the next link has a new token of A, of B, or of both.
NEXT_A, NEXT_B, NEXT_BOTH = 1, 2, 3
#: Pairs of tokens whose counts every task holds.
FREQUENT_PAIRS = 1 << 20
#: What follows a token in the text of groups: another of its side, the first of B, the next group, or nothing.
_SIGNS = (",", "|", ";", "")
#: Token numbers of B stay below this.
_SIDE = 1 << 31


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written in this block pass few rows at once to Python, as each holds all tokens of a text."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class BytePairs:
    """The byte-level BPE tokenizer of a JSON definition; written-out special tokens are plain text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        special = {token["content"] for token in parts.get("added_tokens") or []}
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        made = [vocabulary[a + b] for a, b in pairs]
        if made != sorted(made):
            raise ValueError("the tokens of the vocabulary are not numbered in the order of the merges")
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items()}
        self.encode = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token


class Pieces:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def walk(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The steps along all links between tokens that end at ``a`` and at ``b``, in ascending order.

    Both end at the same offset. A link ends where either of its tokens does, and there the next begins.
    """
    marks = np.zeros(a[-1] + 1 if len(a) else 0, np.uint8)
    marks[a] = NEXT_A
    marks[b] |= NEXT_B
    return marks[marks > 0]


def links_of(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens of A and of B in each link of a walk."""
    return np.cumsum(steps & 1) - (steps & 1), np.cumsum(steps >> 1) - (steps >> 1)


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return _joined(first * 4, pa.py_buffer(values.astype("<i4")), pa.large_binary())


def _joined(first: np.ndarray, data: pa.Buffer, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(first) - 1, [None, pa.py_buffer(first.astype(np.int64)), data]).cast(
        pa.string() if kind == pa.large_string() else pa.binary()
    )


def _tokens_of(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The token numbers of all texts in a row, and the place at which each text begins (and the end)."""
    return np.fromiter(chain.from_iterable(texts), np.int32), np.cumsum([0, *map(len, texts)])


def _gives_back(tokens: pa.Array, ids: np.ndarray, first: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether the bytes of its tokens make up each text."""
    _, offsets, data = tokens.take(pa.array(ids)).buffers()
    joined = data.to_pybytes() if data is not None else b""
    bounds = np.frombuffer(offsets, np.int64)[first].tolist()
    return np.array([joined[i:j] == text for i, j, text in zip(bounds, bounds[1:], texts)], bool)


def _number_labels(size: int) -> pa.Array:
    """The numbers below ``size`` as text, each followed by every sign that may stand after it in groups."""
    return pa.array([f"{number}{sign}" for number in range(size) for sign in _SIGNS], pa.large_string())


def _groups_text(labels: pa.Array, a: np.ndarray, b: np.ndarray, steps: np.ndarray, first: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; text i has the links from first[i] on."""
    closes = steps == NEXT_BOTH
    group = np.cumsum(closes) - closes
    group_a, group_b = group[(steps & 1) > 0], group[(steps >> 1) > 0]
    size_a = np.bincount(group_a, minlength=closes.sum())
    size_b = np.bincount(group_b, minlength=closes.sum())
    # Within a group, all tokens of A come before those of B.
    place_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(size_a)[group_b]
    numbers, marks = np.zeros(len(a) + len(b), np.int32), np.zeros(len(a) + len(b), np.int8)
    numbers[place_a], numbers[place_b] = a, b
    ends = np.cumsum(size_a + size_b)
    marks[ends - 1] = 2
    marks[ends - size_b - 1] = 1
    groups = np.concatenate([[0], np.cumsum(closes)])[first]
    last = np.concatenate([[0], ends])[groups]
    marks[last[1:][np.diff(last) > 0] - 1] = 3
    text = labels.take(pa.array(numbers * len(_SIGNS) + marks))
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(text) + 1]
    return _joined(bounds[last], data, pa.large_string())


def align_tokens(docs: DataFrame, pairs_file: str, pieces_file: str) -> DataFrame:
    """All columns of ``docs`` but text, with the aligned tokens of a byte-level BPE (A) and a sentencepiece model (B).

    ``a_ids`` and ``b_ids`` are the token numbers, packed as 32-bit little-endian integers (A
    also sees a space before the text, as B puts one there), ``steps`` the walk along their links, and ``groups`` the least groups that end at
    the same byte, as ``a1,a2|b1;a3|b2,b3``. Columns of these names are replaced. Texts
    that are null or empty, or that a tokenizer does not give back byte by byte, have no
    tokens. Both files are read where the job is submitted.
    """
    with open(pairs_file, encoding="utf-8") as file, open(pieces_file, "rb") as model:
        definitions = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    rest = docs.drop("a_ids", "b_ids", "steps", "groups")
    kept = [name for name in rest.columns if name != "text"]
    kinds = {"a_ids": "binary", "b_ids": "binary", "steps": "binary", "groups": "string"}
    schema = rest.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast(k).alias(c) for c, k in kinds.items()]).schema

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = BytePairs(definitions.value[0]), Pieces(definitions.value[1])
        tokens = [pa.array(side.bytes, pa.large_binary()) for side in (pairs, pieces)]
        sizes = [np.array(list(map(len, side.bytes)), np.int64) for side in (pairs, pieces)]
        labels = _number_labels(max(map(len, tokens)))
        for part in slices(batches, "text", KEYED_BYTES):
            texts = [" " + text if text else "" for text in part.column("text").to_pylist()]
            raw = [text.encode() for text in texts]
            sides = [
                _tokens_of([pairs.encode(text) if text else [] for text in texts]),
                _tokens_of([pieces.encode(text[1:]) if text else [] for text in texts]),
            ]
            whole = np.logical_and(*(_gives_back(known, *side, raw) for known, side in zip(tokens, sides)))
            ids = [own[np.repeat(whole, np.diff(at))] for own, at in sides]
            first = [np.concatenate([[0], np.cumsum(np.diff(at) * whole)]) for _, at in sides]
            steps = walk(*(np.cumsum(size[own]) for size, own in zip(sizes, ids)))
            links = np.searchsorted(links_of(steps)[0], first[0])
            columns = [_packed(own, at) for own, at in zip(ids, first)]
            columns += [_joined(links, pa.py_buffer(steps), pa.large_binary()), _groups_text(labels, *ids, steps, links)]
            yield pa.record_batch([*(part.column(c) for c in kept), *columns], [*kept, *kinds])

    return rest.mapInArrow(aligned, schema)


def _pairs_of(part: pa.RecordBatch) -> np.ndarray:
    """The pair of token numbers of every link in a batch, as one number."""
    a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), "<i4") for c in ("a_ids", "b_ids"))
    data = b"".join(part.column("steps").to_pylist())
    at_a, at_b = links_of(np.frombuffer(data, np.uint8))
    return a[at_a].astype(np.int64) * _SIDE + b[at_b]


def with_link_scores(aligned: DataFrame) -> DataFrame:
    """Rows of ``align_tokens`` with ``n_links``, ``n_best`` and ``count_sum`` in place of the alignment.

    The count of a pair of tokens is the number of links between them in all rows.
    ``count_sum`` adds up the counts of a row's links; ``n_best`` is the number of its links whose count is the
    highest that their token of B has. Rows without tokens have zeros.
    """
    with _small_batches(aligned.sparkSession):
        rows = written(aligned.drop("groups").withColumn("__row", F.monotonically_increasing_id()), "alignments")
        counts = written(key_counts(rows.select("a_ids", "b_ids", "steps"), "steps", _pairs_of), "token-pairs")
    highest = counts.groupBy(F.expr(f"key % {_SIDE}").alias("key")).agg(F.max("n").alias("n"))
    least = frequency_bound(counts, FREQUENT_PAIRS)
    known = rows.sparkSession.sparkContext.broadcast((collected_counts(counts, least), collected_counts(highest, 1)))
    kept = [name for name in aligned.columns if name not in ("a_ids", "b_ids", "steps", "groups")]
    fields = [F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    schema = rows.select("__row", F.lit(0).cast("long").alias("__pair"), *fields).schema
    for field in schema:
        field.nullable = True

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, often), (pieces, best) = known.value
        for part in slices(batches, "steps", KEYED_BYTES):
            pairs, ids = _pairs_of(part), part.column("__row").to_numpy()
            links = pc.binary_length(part.column("steps")).to_numpy()
            row = np.repeat(np.arange(len(ids)), links)
            at, found = places_of(pairs, frequent)
            n = np.where(found, often[at] if len(often) else 0, 0)
            top = found & (n == best[np.searchsorted(pieces, pairs % _SIDE)])
            size = len(ids)
            sums = np.zeros(size, np.int64)
            np.add.at(sums, row, n)
            yield _score_batch(ids, None, links, np.bincount(row[top], minlength=size), sums, schema.names)
            order = np.lexsort((pairs[~found], row[~found]))
            pairs, row = pairs[~found][order], row[~found][order]
            fresh = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
            times = np.diff(np.append(fresh, len(pairs)))
            highest = best[np.searchsorted(pieces, pairs[fresh] % _SIDE)]
            yield _score_batch(ids[row[fresh]], pairs[fresh], times, highest, np.zeros(len(fresh)), schema.names)

    with _small_batches(aligned.sparkSession):
        scores = written(rows.select("a_ids", "b_ids", "steps", "__row").mapInArrow(scored, schema), "link-scores")
    # Of a rare pair, n_links says how often the row holds it, and n_best the highest count of its token of B.
    rare = scores.where("__pair is not null").join(counts.where(F.col("n") < least), F.col("__pair") == F.col("key"))
    rare = rare.select(
        "__row",
        F.lit(0).cast("long").alias("n_links"),
        F.when(F.col("n") == F.col("n_best"), F.col("n_links")).otherwise(0).alias("n_best"),
        (F.col("n_links") * F.col("n")).alias("count_sum"),
    )
    whole = scores.where("__pair is null").drop("__pair").unionByName(rare).groupBy("__row")
    whole = whole.agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    own = rows.select("__row", *[F.col(f"`{c}`") for c in kept if c not in whole.columns])
    return own.join(whole, "__row").drop("__row")


def _score_batch(row, pair, links, best, sums, names: list[str]) -> pa.RecordBatch:
    pair = pa.nulls(len(row), pa.int64()) if pair is None else pa.array(pair, pa.int64())
    return pa.record_batch([pa.array(row, pa.int64()), pair, *(pa.array(c, pa.int64()) for c in (links, best, sums))], names)


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are.

    The tokenizers are byte_bpe_50k.json (A) and piece_bpe_32k.model (B) of
    ``tokenizer_folder``, by default ``TOKENIZER_DIR``.
    """
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    marks = F.length("groups") - F.length(F.translate("groups", ";", ""))
    counted = aligned.select(
        "*",
        (F.octet_length("a_ids") / 4).cast("long").alias("n_a"),
        (F.octet_length("b_ids") / 4).cast("long").alias("n_b"),
        # Each group but the last ends with a semicolon.
        F.when(F.col("groups") == "", 0).otherwise(marks + 1).cast("long").alias("n_groups"),
        groups.alias("groups_sha256"),
    ).drop("groups")
    return with_link_scores(counted).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
