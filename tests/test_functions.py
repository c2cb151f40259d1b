"""Column functions against hand-computed values and brute-force properties."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import (
    return_amount_negated,
    return_amount_signed,
    round_cents_half_even,
)
from ledgerflow.functions.dates import date_from_key, iso_text, key_text
from ledgerflow.functions.keys import after_key, committed_key
from ledgerflow.functions.text import (
    digits_only,
    format_phone,
    order_code_from_doc,
    order_code_from_invoice,
    sku_number,
)
from ledgerflow.operators.publish import plain_number


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_half_even_cents(spark):
    got = _one(spark, "x double", [(0.125,), (1.015,), (0.545,), (-0.545,), (-0.001,)], round_cents_half_even("x"))
    assert got == [0.12, 1.01, 0.55, -0.55, 0.0]
    assert str(got[-1]) == "0.0"


def test_return_amounts(spark):
    rows = [(-2000, 19990, 500), (-500, 203, 0), (-1000, 10000, -250), (-1000, None, 0), (0, 5, 0)]
    df = spark.createDataFrame(rows, "q long, p long, d long")
    got = [tuple(r) for r in df.select(return_amount_signed("q", "p", "d"), return_amount_negated("q", "p", "d")).collect()]
    assert got == [(-404.8, 404.8), (-1.01, 1.01), (-102.5, 102.5), (None, None), (0.0, 0.0)]
    assert str(got[-1][1]) == "0.0"


def test_return_amount_does_not_overflow(spark):
    big = 9_000_000_000_000_000
    got = _one(spark, "q long, p long, d long", [(-big, big, 0)], return_amount_signed("q", "p", "d"))
    assert got[0] == pytest.approx(-8.1e26)


def test_strict_dates(spark):
    keys = [(20260105,), (0,), (20260231,), (20261332,), (20250229,), (2026011,), (None,), (20240229,)]
    got = _one(spark, "k int", keys, date_from_key("k"))
    assert got == [dt.date(2026, 1, 5), None, None, None, None, None, None, dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(20260105,), (0,)], "k int").select(
        iso_text(date_from_key("k")), key_text(date_from_key("k"))
    )
    assert [tuple(r) for r in df.collect()] == [("2026-01-05", "20260105"), (None, None)]


def test_sku_numbers(spark):
    codes = [("   7",), ("007",), ("7A",), ("+7",), ("210351/2",), ("",), (None,), ("99999999999999999999",)]
    assert _one(spark, "s string", codes, sku_number("s")) == [7, 7, None, None, None, None, None, None]


def test_order_codes(spark):
    docs = [("104233/1",), ("104233/55A",), ("777",), ("AVARIA",), (" 104233/1 ",), ("/",), (None,)]
    got = _one(spark, "d string", docs, order_code_from_doc("d"))
    assert got == ["104233/1", "104233/55", "/77", "/AV", " 104233/1 ", "/", None]
    df = spark.createDataFrame([(100, " 1"), (101, None), (None, "1")], "n long, s string")
    assert [r[0] for r in df.select(order_code_from_invoice("n", "s")).collect()] == ["100/ 1", None, None]


def test_phone(spark):
    # Made-up area codes and phone numbers.
    rows = [("011", "98765-4321"), ("", "987654321"), (None, "1"), ("11", None)]
    got = _one(spark, "a string, t string", rows, format_phone("a", "t"))
    assert got == ["(01)98765-432", "()987654321", None, None]


def test_digits_only(spark):
    # Made-up tax ids in the punctuated forms customers are registered with.
    got = _one(spark, "s string", [("049.321.919-28",), ("74.459.925/1718-49",), (" ",)], digits_only("s"))
    assert got == ["04932191928", "74459925171849", ""]


key_part = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(key_part, key_part, key_part), min_size=1, max_size=30), st.tuples(*[st.integers(-3, 3)] * 3))
def test_after_key_is_strict_tuple_order(spark, keys, bound):
    df = spark.createDataFrame(keys, "d int, t int, n long")
    got = sorted(
        (tuple(r) for r in df.where(after_key(["d", "t", "n"], bound)).collect()),
        key=lambda r: tuple(-99 if v is None else v for v in r),
    )

    def passes(k):
        d, t, n = k
        if d is None:
            return False
        if d > bound[0]:
            return True
        if d != bound[0] or t is None:
            return False
        if t > bound[1]:
            return True
        return t == bound[1] and n is not None and n > bound[2]

    want = sorted((k for k in keys if passes(k)), key=lambda r: tuple(-99 if v is None else v for v in r))
    assert got == want


def test_committed_key_is_one_tuple(spark):
    df = spark.createDataFrame([(5, 1, 9), (5, 2, None), (4, 9, 9)], "d int, t int, n long")
    k = df.agg(F.max(committed_key("d", "t", "n")).alias("k")).first()["k"]
    assert (k["date"], k["time"], k["nfno"]) == (5, 2, -1)


def test_plain_number_round_trips(spark):
    values = [0.0, -0.001, 1.234, 1e7, 12345678.9, 0.125, -404.8, 9223372036854.775, 1e-4]
    got = _one(spark, "x double", [(v,) for v in values], plain_number(F.col("x")))
    assert all("E" not in s and "e" not in s for s in got)
    assert [float(s) for s in got] == values
