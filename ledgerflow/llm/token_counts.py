"""Count the tokens of a byte-level BPE tokenizer by merging arrays.

Texts are split into pre-tokens. All pre-tokens not met before are held as one flat
array of symbols; in every round each of them applies its pair of lowest rank, wherever
that pair occurs in it, until no pair is left. The surviving symbols are its tokens.

Applying all occurrences of a pair at once equals applying them one by one: a pair that
contains the new symbol was learned later, so its rank is higher.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import slices
from ledgerflow.llm.tables import corpus_table

TOKEN_LIMIT = 1024
#: The pre-token pattern of byte-level BPE tokenizers of this kind.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts of texts whose counts a task remembers.
_KNOWN_PARTS = 300_000
_WHOLE = -(1 << 50)
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeCounter:
    """Token counts for the vocabulary of a tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.letters = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        special = sorted((t["content"] for t in parts.get("added_tokens") or []), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each symbol; the highest number if there is none."""
        keys = np.append(symbols[:-1] * self.size + symbols[1:], -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = np.append(word[1:] == word[:-1], False)
        return np.where(same & (self.keys[at] == keys), self.ranks[at], _NEVER)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        counts = np.zeros(len(words), np.int64)
        while len(symbols):
            ranks = self._ranks(symbols, word)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff([*begins, len(word)])
            lowest = np.minimum.reduceat(ranks, begins)
            done = lowest == _NEVER
            counts[word[begins[done]]] = lengths[done]
            apply = (ranks == np.repeat(lowest, lengths)) & (ranks != _NEVER)
            # Of overlapping pairs (a a a), the first, third and so on are merged.
            places = np.flatnonzero(apply)
            fresh = np.flatnonzero(np.diff(places, prepend=-2) > 1)
            odd = (np.arange(len(places)) - np.repeat(fresh, np.diff([*fresh, len(places)]))) % 2 == 1
            places = places[~odd]
            symbols = symbols.copy()
            symbols[places] = self.merged[ranks[places]]
            keep = np.repeat(~done, lengths)
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        return counts

    def _counted(self, texts: list[str]) -> list[int]:
        words = [self.split(text) for text in texts]
        fresh = list({w for own in words for w in own})
        known = dict(zip(fresh, self.merge([w.encode() for w in fresh]).tolist()))
        return [sum(map(known.__getitem__, own)) for own in words]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text. A special token written out in a text counts as one.

        No pre-token reaches over a single space between other characters, so the parts
        between spaces are counted once each. A text with white space before a space
        is split as a whole.
        """
        pieces = [self.special.split(text or "") if self.special else [text or ""] for text in texts]
        parts = [piece.split(" ") for own in pieces for piece in own]
        if len(self.known) > _KNOWN_PARTS:
            self.known.clear()
        fresh = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(fresh, self._counted([" " + part for part in fresh])))
        self.known.update((part, _WHOLE) for part in fresh if not part or part[-1].isspace())
        heads = self._counted([own[0] for own in parts])
        found = [head + sum(map(self.known.__getitem__, own[1:])) for head, own in zip(heads, parts)]
        unsure = [i for i, own in enumerate(parts) if found[i] < 0 or len(own) > 1 and own[0][-1:].isspace()]
        for i, number in zip(unsure, self._counted([" ".join(parts[i]) for i in unsure])):
            found[i] = number
        each = iter(found)
        return [len(own) - 1 + sum(next(each) for _ in own) for own in pieces]


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """All rows of ``docs`` with n_bytes (UTF-8), n_tokens and over_limit (replaced if present).

    ``tokenizer_file`` is read where the job is submitted. A null text counts as empty: 0
    bytes and tokens. Every row is counted by itself, so repeated rows get equal counts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(definition.value)
        for part in slices(batches, "text"):
            texts = part.column("text")
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.record_batch([*part.columns, size, tokens], [*part.schema.names, "n_bytes", "n_tokens"])

    return docs.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer is by default byte_bpe_50k.json of ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = with_token_counts(corpus_table(spark, folder, "documents").select("doc_id", "text"), path)
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")
