"""State scenarios of the sync on the hand-made tables: first load, reruns, late
rows, crashes between delivery and commit, failing feeds and backfill reruns."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import  write_edge_tables
from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED
from ledgerflow.operators.feeds import feed_rows
from ledgerflow.sources.files import load_sources
from ledgerflow.streaming.feed_stream import sized_by_memory


@pytest.fixture()
def landing(spark, tmp_path):
    return write_edge_tables(spark, str(tmp_path / "landing"))


def test_increment_reads_only_lines_of_its_transactions(spark, landing):
    src = load_sources(spark, landing)
    plan = feed_rows(src, SALES_FEED, after=(20260105, 36001, 400))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "qtty" in line or "precoUnitario" in line and "FileScan" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(xano,13)" in scan for scan in scans)


def test_new_cursor_state_is_saved(spark, landing, tmp_path, monkeypatch):
    from ledgerflow.plans import state

    monkeypatch.setattr(state, "new_work_folder", lambda session, purpose: str(tmp_path / "state"))
    got = {tuple(r) for r in state.cursor_init(spark, landing).collect()}
    saved = spark.read.parquet(str(tmp_path / "state" / "cursors"))
    assert {r["feed"] for r in saved.collect()} >= {SALES_FEED, RETURNS_FEED}
    assert got == {tuple(r) for r in state.cursor.current_cursors(saved.where(F.col("feed").isin(SALES_FEED, RETURNS_FEED))).collect()}


def test_streams_size_static_tables_by_their_rows_in_memory(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id div 10 as xano", "1 as storeno", "'sku' || id % 10 as prdno", "5L as price")
    rows.coalesce(1).write.parquet(str(tmp_path / "prices"))

    def planned_bytes() -> int:
        table = spark.read.parquet(str(tmp_path / "prices"))
        return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    in_memory = rows.toArrow().nbytes
    assert planned_bytes() < in_memory / 5
    with sized_by_memory(spark):
        assert planned_bytes() > in_memory / 5
    assert planned_bytes() < in_memory / 5
