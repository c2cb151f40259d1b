"""Search, mixing and sharding on small made-up tables, against brute-force results."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import mixing, sharding, vector_search
from ledgerflow.operators.work_tables import passing_tables, written


def test_neighbours_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 70)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 8)), 2)
    vectors[100:160] = vectors[7]  # more copies of one vector than neighbours asked for
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [1.0, None] * 4, "x"), (904, [9.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 10).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    assert len(got) == len(found) == 150
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert [got[query, k + 1] for k in range(10)] == [(i, scores[i]) for i in order]


def test_repeated_rows_take_no_neighbour_places(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(60, 8)), 2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors) for _ in range(2)]
    rows += [(5, vectors[5].tolist())] * 30  # one id more often than neighbours asked for
    rows += [(7, (vectors[7] * (1 + n / 100)).tolist()) for n in range(30)]  # and one with many vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table.where("vec_id % 20 = 0"), table, 10).collect()
    got = {(r.query_id, r.rank): r.vec_id for r in found}
    assert len(got) == len(found) == 30
    for query in (0, 20, 40):
        best: dict[int, float] = {}
        for i, v in rows:
            best[i] = max(best.get(i, -np.inf), float((np.array(v) * vectors[query]).sum()))
        order = sorted(best.keys() - {query}, key=lambda i: (-best[i], i))[:10]
        assert [got[query, k + 1] for k in range(10)] == order


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 1000])
def test_permutation_hits_every_number_once(spark, rows):
    found = spark.range(rows).select(sharding.permuted(F.col("id"), rows).alias("at")).collect()
    assert sorted(r.at for r in found) == list(range(rows))


def test_shards_are_even_and_reproducible(spark):
    rows = [(i % 90 or None, "text", i % 7) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    first, again = (sorted(map(str, sharding.with_shards(d, 8).collect())) for d in (docs, docs.repartition(5)))
    assert first == again
    places = sharding.with_shards(docs, 8).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert {r.n for r in places} == {12, 13} and all(r.last == r.n - 1 for r in places)
    assert sharding.with_shards(docs.limit(0)).count() == 0


def test_raking_meets_the_targets(spark):
    cells = [("a", "en", 800), ("a", "de", 100), ("b", "en", 300), ("b", "de", 400)]
    table = spark.createDataFrame(cells, "source string, lang string, tokens long")
    targets = {"source": {"a": 1.0, "b": 1.0}, "lang": {"en": 0.6, "de": 0.4}}
    rows = mixing.raked_cells(table, targets, keep=0.1).collect()
    share = lambda name, value: sum(r.weight for r in rows if r[name] == value) / 1600
    assert share("source", "a") == pytest.approx(0.5, abs=0.01)
    assert share("lang", "en") == pytest.approx(0.6, abs=0.01)


def test_sample_is_whole_rows_and_repeatable(spark):
    rows = [(i, None if i % 50 == 0 else "some words here", f"s{i % 3}" if i % 5 else None, "en", 1.0) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight double")
    sample = mixing.mixed_sample(docs)
    ids = sorted(r.doc_id for r in sample.collect())
    assert ids == sorted(r.doc_id for r in mixing.mixed_sample(docs.repartition(3)).collect())
    assert 800 < len(ids) < 1200 and all(i % 50 for i in ids) and "weight" in sample.columns
    assert mixing.mixed_sample(docs.limit(0)).count() == 0


def test_passing_tables_are_removed(spark):
    with passing_tables(spark) as write:
        table = write(spark.range(10), "numbers")
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        total = written(table.groupBy().sum("id"), "total")
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert total.first()[0] == 45
