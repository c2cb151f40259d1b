"""Approximate reports within their tolerances, the forecast against a brute-force
version, schema refusal, and plan properties (pushed cursor, no Python, no
cartesian product)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.operators.forecast import trailing_mean_forecast
from ledgerflow.plans import feeds, reports
from ledgerflow.sources.files import SchemaMismatchError, read_table


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    sf = os.path.join(data_root(), folder)
    approx = {(r[0], r[1]): r[2] for r in reports.approx_distinct_customers_by_store_month(spark, sf).collect()}
    pxa = pd.read_parquet(os.path.join(sf, "pxa.parquet"))
    pxa = pxa[pxa["custno"].notna()]
    day = pd.to_datetime(pxa["date"].astype("Int64").astype(str), format="%Y%m%d", errors="coerce")
    pxa = pxa.assign(month=day.dt.strftime("%Y-%m"))[day.notna() & (pxa["date"] >= 10000101)]
    exact = pxa.groupby(["storeno", "month"])["custno"].nunique().to_dict()
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantiles_within_rank_tolerance(spark, folder):
    root = os.path.join(data_root(), folder)
    got = reports.approx_return_amount_quantiles(spark, root).collect()
    rows = feeds.returns_record_all(spark, root).where(F.col("total_value").isNotNull()).select(
        "category", "total_value"
    )
    values = {}
    for r in rows.collect():
        values.setdefault(r["category"], []).append(r["total_value"])
    assert {r["category"] for r in got} == set(values)
    for r in got:
        amounts = values[r["category"]]
        n = len(amounts)
        assert r["returns"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in amounts
            at_or_below = sum(1 for a in amounts if a <= v)
            below = sum(1 for a in amounts if a < v)
            # Ties: the run of equal amounts at v must overlap the allowed rank window.
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_weekday_forecast_matches_brute_force(spark):
    rows = []
    start = dt.date(2026, 1, 1)
    for i in range(70):
        day = start + dt.timedelta(days=i)
        if i % 3:
            rows.append(("101", day, float(i % 5)))
        if i % 4 == 0:
            rows.append(("102", day, 2.0))
    rows.append(("103", dt.date(2025, 1, 1), 9.0))  # only sold before the history window
    sales = spark.createDataFrame(rows, "sku string, col_date date, quantity double")
    end = start + dt.timedelta(days=69)
    got = {(r["sku"], r["forecast_date"]): r["units_forecast"] for r in trailing_mean_forecast(sales, end, 14, 4, by_weekday=True).collect()}
    frame = pd.DataFrame(rows, columns=["sku", "col_date", "quantity"])
    window = frame[(frame["col_date"] > end - dt.timedelta(days=28)) & (frame["col_date"] <= end)]
    want = {}
    for sku in ("101", "102", "103"):
        for h in range(1, 15):
            day = end + dt.timedelta(days=h)
            same = window[(window["sku"] == sku) & (window["col_date"].map(lambda d: d.weekday()) == day.weekday())]
            want[(sku, day)] = same["quantity"].sum() / 4
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_schema_mismatch_is_refused(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "xano string, storeno string")
    bad.write.parquet(str(tmp_path / "pxaprd.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "pxaprd")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_reaches_the_scan_and_plans_stay_native(spark, sf):
    plan = _plan(feeds.sales_extract_incremental(spark, sf))
    assert "PushedFilters: [IsNotNull(storeno), EqualTo(storeno,1), Or(" in plan
    for name in ("sales_extract_full", "returns_extract_full", "sales_record_all"):
        text = _plan(getattr(feeds, name)(spark, sf))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_command_line_runner_writes_parquet(spark, sf, tmp_path):
    from ledgerflow.__main__ import main

    out = str(tmp_path / "cursors")
    main(["cursor_read", sf, "--output", out])
    got = {r["feed"] for r in spark.read.parquet(out).collect()}
    assert got == {"pxa", "xalog2"}


def test_column_order_alone_is_accepted(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "storeno int, no int").select("no", "storeno").write.parquet(
        str(tmp_path / "prdtype.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "prdtype")
    spark.createDataFrame([("a", 1)], "name string, no int").write.parquet(str(tmp_path / "ok" / "prdtype.parquet"))
    assert read_table(spark, str(tmp_path / "ok"), "prdtype").columns == ["no", "name"]


def test_forecast_backtest_matches_brute_force(spark):
    from ledgerflow.operators.forecast import forecast_backtest

    start = dt.date(2026, 1, 1)
    rows = [("101", start + dt.timedelta(days=i), float((i * 7) % 5)) for i in range(100) if i % 2]
    sales = spark.createDataFrame(rows, "sku string, col_date date, quantity double")
    end = start + dt.timedelta(days=99)
    got = forecast_backtest(sales, end, 14, 4, by_weekday=True).first()
    frame = pd.DataFrame(rows, columns=["sku", "col_date", "quantity"])
    cutoff = end - dt.timedelta(days=14)
    hist = frame[(frame["col_date"] > cutoff - dt.timedelta(days=28)) & (frame["col_date"] <= cutoff)]
    errors, actuals, forecasts = [], [], []
    for h in range(1, 15):
        day = cutoff + dt.timedelta(days=h)
        f = hist[hist["col_date"].map(lambda d: d.weekday()) == day.weekday()]["quantity"].sum() / 4
        a = frame[frame["col_date"] == day]["quantity"].sum()
        errors.append(abs(f - a))
        actuals.append(a)
        forecasts.append(f)
    assert got["days"] == 14
    assert got["mae"] == pytest.approx(sum(errors) / 14)
    assert got["mean_actual"] == pytest.approx(sum(actuals) / 14)
    assert got["mean_forecast"] == pytest.approx(sum(forecasts) / 14)


def test_pooled_forecast_is_the_trailing_daily_mean(spark):
    start = dt.date(2026, 3, 1)
    rows = [("101", start + dt.timedelta(days=i), 7.0) for i in range(0, 28, 2)]
    sales = spark.createDataFrame(rows, "sku string, col_date date, quantity double")
    end = start + dt.timedelta(days=27)
    got = {r["units_forecast"] for r in trailing_mean_forecast(sales, end, 7, 4).collect()}
    assert got == {7.0 * 14 / 28}


@pytest.mark.parametrize("bad", ["cast(no as string) as no, name", "no"])
@pytest.mark.parametrize("first", ["good", "bad"])
def test_every_part_file_is_checked(spark, sf0001, tmp_path, bad, first):
    good = read_table(spark, sf0001, "prdtype").coalesce(1)
    parts = {"good": good, "bad": good.selectExpr(*bad.split(", "))}
    folder = tmp_path / "a b" / "prdtype.parquet"
    folder.mkdir(parents=True)
    order = ["good", "bad"] if first == "good" else ["bad", "good"]
    for n, part in enumerate(order):
        parts[part].toPandas().to_parquet(folder / f"part-{n}.parquet", index=False)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path / "a b"), "prdtype")


def test_a_part_that_arrives_later_is_checked(spark, sf0001, tmp_path):
    good = read_table(spark, sf0001, "prdtype").coalesce(1)
    path = str(tmp_path / "prdtype.parquet")
    good.write.parquet(path)
    good.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "prdtype").count() == 2 * good.count()
    good.select("no").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "prdtype")


def test_forecast_lists_products_never_sold(spark):
    end = dt.date(2026, 1, 31)
    sales = spark.createDataFrame([("101", end, 91.0)], "sku string, col_date date, quantity double")
    products = spark.createDataFrame([("101",), ("102",), ("102",)], "sku string")
    got = trailing_mean_forecast(sales, end, horizon_days=1, products=products).collect()
    assert sorted((r["sku"], r["units_forecast"]) for r in got) == [("101", 1.0), ("102", 0.0)]
