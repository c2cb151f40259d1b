"""Aligned tokens on small made-up texts, against a count of all overlapping tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import token_alignment
from ledgerflow.llm.token_counts import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    rng = random.Random(11)
    parts = ["the", " ", "  ", "\n", "\t", "naïve", "Straße", "…", "東京", "🙂", "<|endoftext|>", "</s>", "<0x41>", "'ll", "12345", "-", " ", "é", "​"]
    texts: list[str | None] = [None, "", " ", "a", "▁", "a ▁b", "the cat", " the cat", "x" * 30_000, "word " * 5_000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(150)]


def expected(texts: list[str | None]) -> list[tuple]:
    """Every result of a text, from the libraries' own tokens and all pairs that overlap."""
    pairs, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    pairs.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    rows, counts = [], Counter()
    for text in texts:
        sides = []
        if text:
            a = pairs.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)])
            b = pieces.encode(text)
            sides.append([(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b])
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = []
        spans = []
        for side in sides or ([], []):
            at, own = 0, []
            for i, token in side:
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        links, j = [], 0
        for start, end, a in spans[0]:
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < end:
                links.append((a, spans[1][k][2]))
                k += 1
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, place = [], [0, 0]
        for cut in cuts:
            own = []
            for k in (0, 1):
                ids = []
                while place[k] < len(spans[k]) and spans[k][place[k]][1] <= cut:
                    ids.append(str(spans[k][place[k]][2]))
                    place[k] += 1
                own.append(",".join(ids))
            groups.append("|".join(own))
        counts.update(links)
        rows.append((len(spans[0]), len(spans[1]), len(cuts), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, n, links, groups in rows
    ]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_links_equal_all_overlapping_tokens(spark, monkeypatch, tmp_path, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = odd_texts()
    rows = [(i, text, -1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_links int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(expected(texts)))
    assert found[0] == found[1] == (0, 0, 0, 0, 0, 0, "") == found[4]


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "two words", "x", 5), (1, "two words", "x", 5), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, steps string, count_sum int")
    found = token_alignment.with_link_scores(token_alignment.align_tokens(docs, *FILES)).orderBy("doc_id").collect()
    assert [r.asDict() for r in found] == [
        {"doc_id": None, "n_links": 0, "n_best": 0, "count_sum": 0},
        *[{"doc_id": 1, "n_links": 2, "n_best": 2, "count_sum": 4}] * 2,
    ]
    assert token_alignment.with_link_scores(token_alignment.align_tokens(docs.limit(0), *FILES)).collect() == []


def test_walk_jumps_long_stretches():
    rng = random.Random(5)
    for _ in range(300):
        ends = sorted(rng.sample(range(1, 400), rng.randint(1, 300))) + [400]
        other = sorted({e for e in ends if rng.random() > 0.1} | set(rng.sample(range(1, 400), 9)) | {400})
        at_a, at_b = token_alignment.links_of(token_alignment.walk(ends, other))
        starts = [0, *ends], [0, *other]
        pairs = [(i, j) for i in range(len(ends)) for j in range(len(other)) if starts[0][i] < other[j] and starts[1][j] < ends[i]]
        assert list(zip(at_a.tolist(), at_b.tolist())) == pairs
