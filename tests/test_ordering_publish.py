"""Global positions, dense ranks, replication and the chunked text export."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import publish
from ledgerflow.operators.ordering import replicate_rows, with_dense_key_rank, with_row_index
from ledgerflow.operators.publish import (
    read_export_header,
    read_export_rows,
    render_text,
    write_export,
)
from ledgerflow.operators.reports import chunk_summary
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD_COLUMNS


def _keys(n, seed=7):
    rnd = random.Random(seed)
    return [
        (rnd.choice([None, 1, 2, 3]), rnd.choice([None, 10, 20]), rnd.choice([None, 5, 6, 7]))
        for _ in range(n)
    ]


def _nulls_first(k):
    return tuple((0, 0) if v is None else (1, v) for v in k)


def test_row_index_is_a_permutation_in_order(spark):
    rows = _keys(500)
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    got = sorted((r["row_index"], (r["a"], r["b"], r["c"])) for r in with_row_index(df, order).collect())
    assert [i for i, _ in got] == list(range(1, 501))
    keys = [k for _, k in got]
    assert keys == sorted(keys, key=_nulls_first)


def test_dense_rank_matches_brute_force(spark):
    rows = _keys(300, seed=3)
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = [((r["a"], r["b"], r["c"]), r["key_rank"]) for r in with_dense_key_rank(df, ["a", "b", "c"]).collect()]
    distinct = sorted(set(rows), key=_nulls_first)
    rank = {k: i + 1 for i, k in enumerate(distinct)}
    want = [(k, rank[k]) for k in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_replicate_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2500), ("c", 3)], "k string, n long")
    got = {r["k"]: r["count"] for r in replicate_rows(df, "n", block=1000).groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 2500, "c": 3}


def _record_rows(spark, n):
    rows = []
    for i in range(n):
        rows.append(
            (
                i % 7,
                1000 + i,
                None,
                # Made-up text with spaces, quotes and commas to test the export.
                f' doc "{i}", x ',
                i,
                "Name, with comma",
                None,
                "",
                f"{i}/1",
                None,
                "101",
                "Board  ",
                "PANEL",
                i / 1000,
                -1234567.5 if i % 2 else 1e-4,
                20260101 + (i // 10),
                i % 7,
                1000 + i,
            )
        )
    schema = (
        "col_time int, col_nfno bigint, col_date date, document string, client_internal_code bigint, "
        "client_name string, number string, email string, order_code string, payment_date date, sku string, "
        "product_description string, category string, quantity double, total_value double, "
        "key_date int, key_time int, key_nfno bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_export_round_trip_chunks_and_single_header(spark, tmp_path):
    export = str(tmp_path / "export")
    rows = _record_rows(spark, 250)
    written, key = write_export(spark, rows, export, "b1", chunk_size=100)
    assert written == 250
    assert key == max((r["key_date"], r["key_time"], r["key_nfno"]) for r in rows.collect())
    back = read_export_rows(spark, export)
    want = sorted(tuple(r) for r in render_text(rows).select(*RECORD_COLUMNS).collect())
    got = sorted(tuple(r) for r in back.select(*RECORD_COLUMNS).collect())
    assert got == want
    sizes = sorted(r["count"] for r in back.groupBy("chunk_no").count().collect())
    assert sizes == [50, 100, 100]
    (attempt,) = (f"{export}/batch=b1/{d}" for d in os.listdir(f"{export}/batch=b1"))
    chunk_dirs = sorted(d for d in os.listdir(attempt) if d.startswith("chunk_no="))
    assert chunk_dirs == ["chunk_no=1", "chunk_no=2", "chunk_no=3"]
    write_export(spark, _record_rows(spark, 3), export, "b2", chunk_size=100)
    assert read_export_header(spark, export) == [RECORD_COLUMNS]
    empty = rows.where(F.lit(False))
    assert write_export(spark, empty, str(tmp_path / "empty"), "b", chunk_size=100) == (0, None)
    assert not os.path.exists(str(tmp_path / "empty"))


def test_chunk_summary_boundaries(spark):
    rows = _record_rows(spark, 250)
    got = {r["chunk_no"]: (r["rows"], r["first_nfno"], r["last_nfno"]) for r in chunk_summary(rows, 100).collect()}
    ordered = sorted((r["key_date"], r["key_time"], r["key_nfno"]) for r in rows.collect())
    chunks = [ordered[i : i + 100] for i in range(0, 250, 100)]
    assert got == {i + 1: (len(c), c[0][2], c[-1][2]) for i, c in enumerate(chunks)}


def test_rendered_text_is_plain(spark):
    out = render_text(_record_rows(spark, 2)).collect()
    assert out[1]["total_value"] == "-1234567.5"
    assert out[0]["total_value"] == "0.0001"
    assert out[0]["col_date"] == "" and out[0]["number"] == ""
    assert set(KEY_COLUMNS) <= set(out[0].asDict())


def test_stopped_export_is_repaired_by_a_rerun(spark, tmp_path, monkeypatch):
    export = str(tmp_path / "export")
    real = spark.createDataFrame

    def stopped(data, schema=None, **kwargs):
        if schema == publish.DELIVERIES:
            raise RuntimeError("stopped before the attempt is listed")
        return real(data, schema, **kwargs)

    rows = _record_rows(spark, 250)
    monkeypatch.setattr(spark, "createDataFrame", stopped)
    with pytest.raises(RuntimeError):
        write_export(spark, rows, export, "b1", chunk_size=100)
    monkeypatch.undo()
    write_export(spark, rows, export, "b1", chunk_size=100)
    write_export(spark, rows, export, "b1", chunk_size=100)
    assert publish.read_export_rows(spark, export).count() == 250
    assert publish.read_export_header(spark, export) == [publish.RECORD_COLUMNS]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_zero_is_plain_text_in_either_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = spark.sql("select explode(array(0D, 10D, 2.5D)) x").select(publish.plain_number(F.col("x"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r[0] for r in found] == ["0", "10", "2.5"]
