"""Filters and scores on small made-up corpora, against results worked out otherwise."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, language_model, near_duplicates, passages, quality, token_counts, url_filter
from ledgerflow.operators import work_tables

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vu", "ze") for b in ("rn", "st", "la", "k", "ndo", "m")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def documents(spark, texts: list[str | None], first: int = 0):
    rows = [(first + i, text, "mine") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "!!!", "one two", "One, two!", prose(rng, 9000)]
    for _ in range(12):
        base = prose(rng, rng.randint(60, 400)).split()
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, len(words) // 30)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    half = base[: len(base) // 2], base[len(base) // 2 :]
    texts += [" ".join(base), " ".join(half[1] + half[0]), texts[5]]
    runs, first = near_duplicates.labelled_runs(pa.array(texts))
    own = [runs[a:b] for a, b in zip(first, first[1:])]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or near_duplicates.ordered_similarity(own[i], own[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    assert root[3] == root[4] and root[0] == root[1] != root[2]
    kept = near_duplicates.without_near_duplicates(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


@pytest.mark.parametrize(("part", "worth"), [(1000, 0.7), (100, 0.7), (100, 0.0)])
def test_few_near_duplicates_on_a_common_template(spark, monkeypatch, part, worth):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part)
    monkeypatch.setattr(near_duplicates, "WORTH", worth)
    rng = random.Random(5)
    template = prose(rng, 300).split()

    def changed(words: list[str]) -> list[str]:
        words = list(words)
        for slot in rng.sample(range(49), 6):
            words[6 * slot + 5] = f"new{rng.random()}".replace(".", "")
        return words

    texts = [changed(template) for _ in range(1000)]  # similar to each other, but below the limit
    texts += [changed(words) for words in texts[:150]]
    found = near_duplicates.near_duplicate_classes(documents(spark, [" ".join(words) for words in texts])).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i if i < 1000 else i - 1000 for i in range(1150)}


def test_most_copies_of_a_text_are_near_and_some_are_not(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 200)
    rng = random.Random(7)
    base = prose(rng, 200).split()
    texts, changes = [], []
    for i in range(500):
        words = list(base)
        changes.append(i % 5 + 1)
        for slot in rng.sample(range(1, 38), changes[-1]):  # each changed word changes five runs
            words[5 * slot] = f"new{rng.random()}".replace(".", "")
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    # Two copies are linked if words in four places at most differ: one with four changes
    # and one with a single change in one of these places, but none with five changes.
    assert {r.doc_id: r.class_id for r in found} == {i: 0 if n <= 4 else i for i, n in enumerate(changes)}


def test_near_duplicates_take_few_passes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    write, paths = work_tables._write, []
    monkeypatch.setattr(work_tables, "_write", lambda rows, path: paths.append(path) or write(rows, path))
    rng = random.Random(3)
    base = prose(rng, 200).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 200, 4)]
    found = near_duplicates.near_duplicate_classes(documents(spark, [*texts, prose(rng, 200)])).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 for i in range(50)} | {50: 50}
    assert len(paths) <= 16  # each table costs a job over all partitions, however few rows it has


def test_large_parts_lose_no_pair_at_the_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    rng = random.Random(9)
    texts = []
    for _ in range(1500):  # pairs with 10 words and 6 runs, or 9 words and 5 runs, of which 5 are the same
        words = [f"w{rng.random()}".replace(".", "") for _ in range(10)]
        texts += [" ".join(words), " ".join(words[:9])]
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    assert small_parts(docs, tmp_path) == {(i, i + 1) for i in range(0, 3000, 2)}


def test_large_parts_lose_no_pair_of_repeated_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    rng = random.Random(9)
    texts = []
    for _ in range(50):  # the middle text of each three is linked with both others, by different runs
        words = [f"w{rng.random()}".replace(".", "") for _ in range(10)]
        texts += [" ".join(words[:9]), " ".join(words), " ".join(words[1:])]
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    together = small_parts(docs.union(docs.where("id % 3 != 1")), tmp_path)
    pairs = {pair for ids in together for pair in itertools.combinations(ids, 2)}
    assert pairs >= {(i, i + 1) for i in range(150) if i % 3 < 2}


def small_parts(docs, folder) -> set[tuple[int, ...]]:
    """The ids of each part into which one part with all documents is dealt."""
    rows = docs.select(F.lit(1).cast("long").alias("part"), "id", F.col("id").alias("class")).distinct()
    made = iter(range(100))

    def write(table, name):
        path = str(folder / f"{name}-{next(made)}")
        table.write.parquet(path)
        return docs.sparkSession.read.parquet(path)

    parts = near_duplicates._small_parts(rows, docs, write)
    return {tuple(r.ids) for r in parts.groupBy("part").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()}


def test_near_duplicates_of_repeated_ids_and_no_rows(spark):
    docs = documents(spark, ["same text", "same text"]).union(documents(spark, ["same text", None], 1))
    docs = docs.union(spark.createDataFrame([(None, "same text", "x")], docs.schema))
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 0), (False, 2), (True, 0)]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_alignment_heeds_the_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.ordered_similarity(a, a) == 1
    assert near_duplicates.ordered_similarity(a, np.delete(a, [5, 50])) == 0.98
    assert near_duplicates.ordered_similarity(a, np.roll(a, 50)) == 0
    assert near_duplicates.ordered_similarity(a, a[:79]) == 0


def test_tiles_cover_reordered_passages():
    item, text = np.arange(1, 31, dtype=np.uint64), np.arange(100, 160, dtype=np.uint64)
    text[5:15], text[30:50] = item[20:], item[:20]
    assert decontamination.greedy_tiles(item, text) == [(0, 30, 20), (20, 5, 10)]
    assert decontamination.greedy_tiles(item[:4], text) == []


def test_tiles_equal_brute_force():
    def brute_force(item: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
        free_a, free_b, tiles = [True] * len(item), [True] * len(text), []
        while True:
            found = [(0, 0, 0)]
            for i in range(len(item)):
                for j in range(len(text)):
                    n = 0
                    while max(i + n - len(item), j + n - len(text)) < 0 and item[i + n] == text[j + n] and free_a[i + n] and free_b[j + n]:
                        n += 1
                    found = [(i, j, n)] if n > found[0][2] else found + [(i, j, n)] * (n == found[0][2])
            if found[0][2] < least:
                return tiles
            for i, j, n in found:
                if all(free_a[i : i + n]) and all(free_b[j : j + n]):
                    free_a[i : i + n] = free_b[j : j + n] = [False] * n
                    tiles.append((i, j, n))

    rng = random.Random(1)
    for _ in range(100):
        item, text = ([rng.randrange(3) for _ in range(rng.randrange(size))] for size in (25, 30))
        assert decontamination.greedy_tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3) == brute_force(item, text, 3)


def test_a_word_repeated_very_often_is_one_tile():
    index = decontamination.BenchmarkIndex(pa.array(["word " * 30_000, "other"]))
    assert list(index.matches(pa.array([None, "word " * 90_000]), 0.5)) == [(1, 0, 30_000, [(0, 0, 30_000)])]


def test_benchmark_matches(spark):
    rng = random.Random(5)
    items = [prose(rng, 40), prose(rng, 40), "too short", None]
    words = items[0].split()
    texts = [
        prose(rng, 50) + " " + " ".join(words[20:]) + ". " + prose(rng, 9000) + " " + " ".join(words[:20]).upper(),
        prose(rng, 100) + " " + " ".join(words[:15]),
        items[1], None, "", "too short", items[1],
    ]
    docs = documents(spark, texts)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(0, 0, 40), (2, 1, 40), (6, 1, 40)]
    kept = decontamination.without_benchmark(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, data).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50 and sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels_and_with_odd_texts(spark):
    docs = documents(spark, [None, "", "a", "!" * 50_000])
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, none)).collect()
    assert [r.score for r in scored] == ["mine"] * 4 and all(r.quality_score >= quality.CUT for r in scored)


def test_quality_learns_from_every_label(spark):
    docs = spark.range(20_300).withColumnRenamed("id", "doc_id")
    last = {r.doc_id for r in docs.orderBy(F.xxhash64("doc_id").desc()).limit(300).collect()}
    texts = ["$$ !! 12 || 7" if i in last else "a calm and plain line" for i in range(20_300)]
    labels = spark.createDataFrame([(i, int(i not in last)) for i in range(20_300)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert {r.doc_id for r in scored if r.quality_score < quality.CUT} == last


def test_quality_blocks_hold_every_row_and_both_kinds(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 10)
    rows = [(i >= 3, [float(i)]) for i in range(95)]
    blocks = quality._blocks(spark.createDataFrame(rows, "good boolean, features array<double>"), 3, 92).collect()
    assert len(blocks) == 10 and all(len(set(b.good)) == 2 and len(b.good) <= 11 for b in blocks)
    assert {x for b in blocks for (x,) in b.features} == set(map(float, range(95)))


def test_shared_passages(spark):
    rng = random.Random(8)
    passage = prose(rng, 55)
    texts = [prose(rng, 200) + passage + prose(rng, 100), prose(rng, 31) + " " + passage, prose(rng, 5000), None, ""]
    found = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.spare_bytes > 0) for r in found} == {(0, 0, False), (1, 0, True)}
    for r in found:
        assert texts[r.doc_id].encode()[r.start : r.start + r.size].decode() in passage


def test_chunks_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(2)
    text = prose(rng, 60)

    def chunks(texts: list[str | None], place: int) -> list[tuple]:
        return [chunk[1:] for chunk in zip(*(part.tolist() for part in passages.chunks_of(pa.array(texts)))) if chunk[0] == place]

    alone = chunks([text], 0)
    assert len(alone) > 5
    for _ in range(100):
        before = "".join(rng.choice("abc ") for _ in range(rng.randrange(50)))
        assert chunks([before, None, text, before], 2) == alone


def test_backoff_scores(spark):
    texts = ["the cat sat", "the cat ran", "The dog", "", None, "the cat sat"]
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    single = Counter(w for own in words for w in own)
    pairs = Counter(p for own in words for p in zip(own, own[1:]))
    total = sum(single.values())
    found = {r.doc_id: (r.words, r.score) for r in language_model.backoff_scores(documents(spark, texts)).collect()}
    for i, own in enumerate(words):
        score = log(single[own[0]] / total) if own else 0
        for a, b in zip(own, own[1:]):
            score += log(pairs[a, b] / single[a]) if pairs[a, b] > 1 else log(0.4 * single[b] / total)
        assert found[i][0] == len(own)
        assert found[i][1] == (pytest.approx(score / len(own), abs=1e-6) if own else None)


@pytest.mark.parametrize("words, pairs", [(1, 1 << 20), (3, 1), (1 << 18, 1)])
def test_backoff_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch, words, pairs):
    texts = ["the cat sat on the mat the cat", "the cat sat", "a dog sat on the mat", "a dog", None, "", "rare words"]
    whole = sorted(language_model.backoff_scores(documents(spark, texts)).collect())
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", words)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", pairs)
    joined = sorted(language_model.backoff_scores(documents(spark, texts)).collect())
    assert [tuple(r)[:2] for r in joined] == [tuple(r)[:2] for r in whole]
    assert [r.score for r in joined] == [s if s is None else pytest.approx(s, abs=1e-6) for s in (r.score for r in whole)]


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    parts = ["a", "the", " ", " ", "\n", "  ", ".", "'s", "é", "12", "<|endoftext|>", "!!", "aaaa", "日本", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["", "a" * 5000]
    with open(path, encoding="utf-8") as file:
        found = token_counts.MergeCounter(file.read()).count([*texts, None])
    library = tokenizers.Tokenizer.from_file(path)
    assert found == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)] + [0]


def test_page_rules_and_words(spark):
    urls = [
        "http://A.Example.NET/en/1?x", "https://example.net/de/", "http://x.example.com/de/5#a", "http://net", None, "no address",
        "http://myexample.net.org/fr/", "http://casino.example.com/en/", "http://casino.example.com/en/", "http://garden.example.com/en/",
    ]
    rows = [(i, u, "<p>green garden and a casino</p>", 1) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict int")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judged_pages(pages).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1][2:] == ("net/", "block") and found[2][2:] == ("example.com/de/", "block")
    assert found[3][:3] == ("net", "", None) and found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][2:] == ("org/fr/", "allow")
    assert found[7][3] == "block" and found[9][3] == "allow"


def test_names_are_cut_into_the_likeliest_words(spark):
    counts = {"green": 5, "garden": 5, "gar": 1, "den": 1, "a": 900, "b": 30, "ab": 2, "c" * 30: 1}
    names = ["greengarden", "cheapcasino", "abab", "c" * 30, "x", "torrent"]
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = url_filter.segmented(spark.createDataFrame([(n,) for n in names], "name string"), words)
    found = {row["name"]: row["words"] for row in found.collect()}
    assert found["greengarden"] == ["green", "garden"] and found["c" * 30] == ["c" * 30]
    assert found["torrent"] == ["torrent"] and found["cheapcasino"][-1] == "casino"
    counts |= {word: 1 for word in url_filter.BLOCKED_WORDS}
    total = sum(counts.values())

    def score(word):
        return log(counts[word] / total) if word in counts else log(10 / total) - len(word) * log(10)

    def every_cut(name):
        return [[name]] + [[name[:i], *rest] for i in range(1, len(name)) for rest in every_cut(name[i:])]

    for name in ("greengarden", "abab", "x", "torrent", "cheapcasino"):
        best = max(sum(map(score, words)) for words in every_cut(name))
        assert "".join(found[name]) == name and sum(map(score, found[name])) == pytest.approx(best)


def test_keys_are_the_least_runs_in_text_order():
    rng = np.random.default_rng(5)
    sizes = [0, 1, 2, 3, 17, 18, 400, 0, 5000]
    runs = near_duplicates.mix(rng.integers(1, 1 << 62, sum(sizes), dtype=np.uint64))
    first = np.cumsum([0, *sizes])
    keys = near_duplicates.order_keys(runs, first).view(np.uint64)
    for text, (a, b) in enumerate(zip(first, first[1:])):
        for sample, (salt, factor) in enumerate(zip(near_duplicates._SALTS, near_duplicates._FACTORS)):
            key = salt
            for place in sorted(np.argsort((runs[a:b] ^ salt) * factor)[: near_duplicates.PICKS]):
                key = near_duplicates.mix(np.array([key]) + runs[a + place])[0]
            assert keys[text, sample] == key


def test_sketches_pass_every_pair_at_the_similarity_limit():
    def minima(runs):
        return near_duplicates.bin_minima(runs, np.array([0, len(runs)]))

    rng = np.random.default_rng(3)
    for shared in (4, 40, 400, 4000):
        for _ in range(200):
            runs = near_duplicates.mix(rng.integers(1, 1 << 62, shared + shared // 4, dtype=np.uint64))
            own = shared // 8
            a, b = runs[: shared + own], np.concatenate([runs[:shared], runs[shared + own :]])
            assert near_duplicates.enough_equal_bins(minima(a), minima(b)).all()
    other = near_duplicates.mix(rng.integers(1, 1 << 62, 5000, dtype=np.uint64))
    assert not near_duplicates.enough_equal_bins(minima(a), minima(other)).any()
