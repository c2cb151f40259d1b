"""The feeds on hand-made edge cases: joins, filters, signs, rounding and cursors."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import write_edge_tables
from ledgerflow.operators.cursor import high_water_mark
from ledgerflow.operators.feeds import feed_rows
from ledgerflow.plans import feeds, state
from ledgerflow.sources.files import load_sources

D = dt.date


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def _key(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_first_run_sales(spark, edge):
    got = feeds.sales_extract_full(spark, edge).select(
        "col_date", "col_time", "col_nfno", "number", "order_code", "sku", "quantity", "total_value"
    )
    want = [
        (D(2026, 1, 5), 36000, 500, "(11)987654321", "500/1", "101", 2.5, 199.90),
        (D(2026, 1, 5), 36000, 501, None, "501/1", "101", 1.0, 199.90),
        (D(2026, 1, 5), 36000, 501, None, "501/1", "102", 0.125, 250.50),
        (D(2026, 1, 5), 36001, 400, "(11)987654321", "400/2", "102", 3.0, 250.50),
        (D(2026, 1, 5), 36001, 400, "(11)987654321", "400/2", "102", 3.0, 240.00),
        (D(2026, 2, 1), 100, 300, "(11)987654321", "300/1", "101", 1.0, 199.90),
        (D(2026, 2, 1), 100, 300, "(11)987654321", "300/1", "102", 4.0, 250.50),
    ]
    assert _key([tuple(r) for r in got.collect()]) == _key(want)


def test_first_run_returns(spark, edge):
    got = feeds.returns_extract_full(spark, edge).select(
        "col_date", "col_time", "col_nfno", "number", "order_code", "sku", "quantity", "total_value"
    )
    want = [
        (D(2026, 1, 10), 100, 900, "(11)987654321", "500/1", "101", -2.0, -404.80),
        (D(2026, 1, 11), 100, 901, None, "501/12", "102", -0.5, -1.01),
        (D(2026, 1, 12), 100, 902, "(11)987654321", "/77", "101", -1.0, -102.50),
        (None, 100, 905, "(11)987654321", None, "101", -1.0, -1.00),
    ]
    assert _key([tuple(r) for r in got.collect()]) == _key(want)


def test_delivery_order_is_key_order(spark, edge):
    rows = feeds.sales_extract_full(spark, edge).collect()
    keys = [(r["col_date"], r["col_time"], r["col_nfno"]) for r in rows]
    assert keys == sorted(keys)


def test_increments_after_saved_cursors(spark, edge):
    assert feeds.sales_extract_incremental(spark, edge).count() == 6
    assert feeds.returns_extract_incremental(spark, edge).count() == 3


def test_backfill_window_and_sign(spark, edge):
    assert feeds.sales_extract_backfill(spark, edge).count() == 5
    amounts = sorted(r["total_value"] for r in feeds.returns_extract_backfill(spark, edge).collect())
    assert amounts == [1.01, 102.50, 404.80]


def test_high_water_marks(spark, edge):
    src = load_sources(spark, edge)
    sales = high_water_mark(feed_rows(src, "pxa")).first()
    returns = high_water_mark(feed_rows(src, "xalog2")).first()
    assert (sales["date"], sales["time"], sales["nfno"], sales["rows"]) == (20260201, 100, 300, 7)
    assert (returns["date"], returns["time"], returns["nfno"], returns["rows"]) == (20260231, 100, 905, 4)
    by_feed = {r["feed"]: tuple(r)[1:] for r in state.high_water_mark_by_feed(spark, edge).collect()}
    assert by_feed == {"pxa": (20260201, 100, 300, 7), "xalog2": (20260231, 100, 905, 4)}


def test_all_stores_tags_header_store(spark, edge):
    rows = feeds.sales_extract_all_stores(spark, edge).collect()
    assert {r["storeno"] for r in rows} == {1, 2}
    assert sum(1 for r in rows if r["storeno"] == 1) == 7


def test_allowed_products_keep_uncategorised(spark, edge):
    rows = {r["sku"]: r["category"] for r in feeds.allowed_products_job(spark, edge).collect()}
    assert rows == {"101": "PANEL", "102": "PANEL", "103": None}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_shuffled_and_salted_customer_join_equal_broadcast(spark, folder_name, monkeypatch):
    import os

    from conftest import data_root
    from ledgerflow.operators import joins

    folder = os.path.join(data_root(), folder_name)
    want = {name: sorted(map(tuple, getattr(feeds, name)(spark, folder).collect()), key=str)
            for name in ("sales_record_all", "returns_record_all", "sales_extract_full")}
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)  # products are shuffled as well
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, rows in want.items():
            df = getattr(feeds, name)(spark, folder)
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "__salt" in plan
            assert sorted(map(tuple, df.collect()), key=str) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_on_a_stream(spark, tmp_path):
    from ledgerflow.operators.joins import salted_join

    rows = [(i, 1 if i % 3 else i) for i in range(60)]
    spark.createDataFrame(rows, "id long, custno long").write.parquet(str(tmp_path / "in"))
    dim = spark.createDataFrame([(c, f"c{c}") for c in range(60)], "custno long, name string")
    stream = spark.readStream.schema("id long, custno long").parquet(str(tmp_path / "in"))
    query = (
        salted_join(stream, dim, "custno", [1], buckets=4)
        .writeStream.format("parquet")
        .option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = sorted((r["id"], r["name"]) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted((i, f"c{c}") for i, c in rows)
