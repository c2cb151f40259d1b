"""The standing jobs add what is new, from files and from a (stubbed) database."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from fixtures import LOADED, ROWS, edge_prices, write_edge_tables
from ledgerflow.__main__ import main
from ledgerflow.operators.delivery import Destination
from ledgerflow.plans import feeds
from ledgerflow.plans.deliveries import scheduled_stream, stream, sync
from ledgerflow.sources.files import read_table
from ledgerflow.sources.schemas import PXA, PXAPRD, XAPRD2


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def setting(spark):
    """Change a session setting for one test."""
    changed = []

    def change(name, value):
        changed.append(name)
        spark.conf.set(name, value)

    yield change
    for name in changed:
        spark.conf.unset(name)


def _database_of(spark, folder):
    """A stand-in for ``DataFrameReader.jdbc`` that serves the tables of a folder."""

    def from_files(self, url, table, **options):
        if table.startswith("("):
            column, name = table.split("MIN(")[1].split(")")[0], table.split(" FROM ")[1].split(")")[0]
            return read_table(spark, folder, name).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        return read_table(spark, folder, table)

    return from_files


def test_sale_written_during_the_read_is_left_whole_to_the_next_run(spark, tmp_path, monkeypatch, setting):
    # Made up: the header of sale 16 is there at the first run, one of its two lines is not yet.
    headers = ROWS["pxa"] + [(16, 1, 1, 20260202, 50, 700, "1", LOADED)]
    lines = ROWS["pxaprd"] + [(16, 1, "  101", 1000)]
    prices = edge_prices() + [(16, 1, "  101", 500), (16, 1, "  102", 500)]
    tables = {"pxa": headers, "pxaprd": lines, "xaprd2": prices}
    during = write_edge_tables(spark, str(tmp_path / "during"), tables)
    after = write_edge_tables(spark, str(tmp_path / "after"), {**tables, "pxaprd": lines + [(16, 1, "  102", 1000)]})
    setting("spark.ledgerflow.lists", during)
    sold = []
    for day, folder in (("20260201", during), ("20260202", after)):
        setting("spark.ledgerflow.jdbc.until", day)
        monkeypatch.setattr(DataFrameReader, "jdbc", _database_of(spark, folder))
        rows = sync(spark, "jdbc:example://db", str(tmp_path / "out")).where("feed = 'pxa'")
        sold.append((rows.count(), rows.where("col_nfno = 700").count()))
    assert sold == [(7, 0), (9, 2)]


def test_sync_from_a_database_equals_files(spark, sf0001, tmp_path, monkeypatch, setting):
    setting("spark.ledgerflow.jdbc.until", "99991231")
    want = _sorted(sync(spark, sf0001, str(tmp_path / "files")))
    monkeypatch.setattr(DataFrameReader, "jdbc", _database_of(spark, sf0001))
    assert want and _sorted(sync(spark, "jdbc:example://db", str(tmp_path / "database"))) == want
    assert _sorted(sync(spark, "jdbc:example://db", str(tmp_path / "database"))) == want


def test_stream_takes_each_landed_file_once(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in os.listdir(sf0001):
        if name not in ("pxa.parquet", "xalog2.parquet"):
            os.symlink(os.path.join(sf0001, name), landing / name)
    for name in ("pxa", "xalog2"):
        (landing / f"{name}.parquet").mkdir()
    rows = read_table(spark, sf0001, "pxa").cache()
    shutil.copy(os.path.join(sf0001, "xalog2.parquet"), landing / "xalog2.parquet" / "first.parquet")
    for half in (0, 1):
        part = rows.where(F.pmod(F.xxhash64("xano"), F.lit(2)) == half)
        part.coalesce(1).write.mode("append").parquet(str(landing / "pxa.parquet"))
        got = stream(spark, str(landing), str(tmp_path / "out"))
    sales = feeds.sales_extract_all_stores(spark, sf0001).where("storeno = 1")
    assert got.where("feed = 'pxa'").count() >= sales.count() > 0
    assert _sorted(stream(spark, str(landing), str(tmp_path / "out"))) == _sorted(got)


def test_standing_jobs_need_a_folder(sf0001):
    with pytest.raises(SystemExit):
        main(["sync", sf0001])


def test_scheduled_stream_tells_which_start_delivered_a_row(spark, tmp_path, monkeypatch):
    landing = write_edge_tables(spark, str(tmp_path / "landing"))
    out = str(tmp_path / "out")

    def runs():
        return {(r["feed"], r["run_no"]): r["count"] for r in scheduled_stream(spark, landing, out).groupBy("feed", "run_no").count().collect()}

    assert runs() == {("pxa", 1): 7, ("xalog2", 1): 4}
    late = [(17, 1, 1, 20250101, 100, 700, "1", LOADED)]
    spark.createDataFrame(late, PXA).coalesce(1).write.mode("append").parquet(f"{landing}/pxa.parquet")
    lines = [(17, 1, "  101", 1000)]
    spark.createDataFrame(lines, PXAPRD).coalesce(1).write.mode("append").parquet(f"{landing}/pxaprd.parquet")
    prices = [(17, 1, "  101", 500)]
    spark.createDataFrame(prices, XAPRD2).coalesce(1).write.mode("append").parquet(f"{landing}/xaprd2.parquet")
    # The second start stops after its rows are visible, before the stream notes the micro-batch as done.
    real = Destination.record

    def stopping(self, attempt, deliveries):
        real(self, attempt, deliveries)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Destination, "record", stopping)
        runs()
    assert runs() == {("pxa", 1): 7, ("xalog2", 1): 4, ("pxa", 3): 1}
    assert runs() == {("pxa", 1): 7, ("xalog2", 1): 4, ("pxa", 3): 1}
