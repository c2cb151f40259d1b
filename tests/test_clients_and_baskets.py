"""United clients, products bought together and reconciled returns on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from fixtures import LOADED, write_edge_tables
from ledgerflow.operators.baskets import products_bought_together
from ledgerflow.operators.clients import client_contacts, customer_identities
from ledgerflow.operators.quality import sku_code_anomalies
from ledgerflow.operators.reconciliation import invoice_number_gaps, return_reconciliation
from ledgerflow.sources.files import load_sources
from ledgerflow.sources.schemas import CUSTP, PRD, PXA, PXAPRD


def _identities(spark, rows):
    return {r[0]: (r[1], r[2]) for r in customer_identities(spark.createDataFrame(rows, CUSTP)).collect()}


def test_long_chains_and_common_emails_give_one_client_each(spark):
    # Made up: customer k shares a tax id with k + 1 or an e-mail, in turn; 40 more share one e-mail.
    chain = [
        (k, f"{10**10 + (k + 1) // 2:011d}", "n", None, None, f" Chain{k // 2}@example.com ".upper()) for k in range(100, 140)
    ]
    common = [(k, None, "n", None, None, "shop@example.com") for k in range(200, 240)]
    alone = [(1, "111.111.111-11", "n", None, None, "sem email"), (2, "11111111111", "n", None, None, "sem email"), (3, "", "n", None, None, "")]
    rows = chain + common + alone
    random.Random(4).shuffle(rows)
    got = _identities(spark, rows)
    assert {got[k] for k in range(100, 140)} == {(100, 40)}
    assert {got[k] for k in range(200, 240)} == {(200, 40)}
    assert [got[k] for k in (1, 2, 3)] == [(1, 1), (2, 1), (3, 1)]


def test_no_customers_give_no_clients(spark):
    assert _identities(spark, []) == {}


def test_contacts_prefer_the_registration_that_bought_last(spark):
    rows = [
        (1, "12345678901", "First", "11", "987654321", "a@example.com"),
        (2, "123.456.789-01", "  ", "11", "none", None),
        (3, "12345678901", "Third", "11", None, "no mail"),
    ]
    sales = [(10, 1, 1, 20260101, 0, 1, "1", LOADED), (11, 1, 2, 20260101, 0, 2, "1", LOADED + dt.timedelta(days=1))]
    got = client_contacts(spark.createDataFrame(rows, CUSTP), spark.createDataFrame(sales, PXA)).collect()
    assert [tuple(r) for r in got] == [(1, 3, "First", "123.456.789-01", "a@example.com", "(11)987654321")]


def test_pairs_and_lift_equal_brute_force_in_split_baskets(spark):
    draw = random.Random(5)
    baskets = {x: draw.sample(range(12), draw.choice([1, 2, 3, 12])) for x in range(20)}
    lines = [(x, draw.choice([1, 2]), f"  {s}", 1000) for x, own in baskets.items() for s in own]
    lines += lines[:7] + [(0, 1, "99", 0), (0, 1, "98", None), (77, 1, "97", 1000)]
    headers = [(x, 1, 1, 20260101, 0, x, "1", LOADED) for x in baskets] * 2
    result = products_bought_together(spark.createDataFrame(headers, PXA), spark.createDataFrame(lines, PXAPRD), part=3)
    got = {(r["sku_a"], r["sku_b"]): tuple(r)[2:] for r in result.collect()}
    held = Counter(str(s) for own in baskets.values() for s in own)
    both = Counter(p for own in baskets.values() for p in itertools.combinations(sorted(map(str, own)), 2))
    assert got.keys() == both.keys()
    for (a, b), n in both.items():
        assert got[a, b][:3] == (n, held[a], held[b])
        assert abs(got[a, b][3] - n * len(baskets) / (held[a] * held[b])) < 1e-12


def test_returns_get_each_status(spark, tmp_path):
    def back(xano, sku, doc, qtty):
        return (xano, 1, 1, sku, 20260110, 100, doc, qtty, 100, 0, LOADED)

    moves = [
        back(20, "  101", "500/1", -2500),
        back(21, "  102", "501/1", -100),
        back(22, "  102", "501/1", -26),
        back(23, "  999", "500/1", -1),
        back(24, "  101", "777", -1),
        back(25, "  101", None, -1),
        back(26, "  101", "500/1", -9999),
    ]
    invoices = [(1, x, x) for x in range(20, 26)] + [(2, 26, 26)]
    folder = write_edge_tables(spark, str(tmp_path / "t"), {"xalog2": moves + moves[:1], "inv": invoices * 2})
    got = {tuple(r)[1:] for r in return_reconciliation(load_sources(spark, folder)).collect()}
    assert got == {
        ("500/1", "101", 2.5, 2.5, "covered"),
        ("501/1", "102", 0.126, 0.125, "exceeds"),
        ("500/1", "999", 0.001, 0.0, "not_sold"),
        ("/77", "101", 0.001, 0.0, "no_invoice"),
        (None, "101", 0.001, 0.0, "no_invoice"),
    }


def test_gaps_are_found_within_and_between_ranges(spark):
    day = {5: 20260101, 7: 20260231, 65535: None, 65536: 20260105, 200000: 20260103}
    rows = [(n, 1, 1, d, 0, n, "1", LOADED) for n, d in day.items()] * 2 + [(1, 2, 1, 20260101, 0, 6, "1", LOADED)]
    got = {tuple(r) for r in invoice_number_gaps(spark.createDataFrame(rows, PXA)).collect()}
    first, third, fifth = (dt.date(2026, 1, d) for d in (1, 3, 5))
    assert got == {(1, 6, 6, first, first), (1, 8, 65534, None, None), (1, 65537, 199999, third, fifth)}


def test_codes_of_any_length_compare_as_whole_numbers(spark):
    codes = ["99999999999999999999", "099999999999999999999", " 0099999999999999999998", "123\n", "12", "", "0", "00"]
    rows = spark.createDataFrame([(c, "x", 5) for c in codes], PRD)
    got = {r["no"]: (r["prdno"], r["anomaly"]) for r in sku_code_anomalies(rows).collect()}
    assert got == {
        codes[0]: (None, "shared_integer"),
        codes[1]: (None, "shared_integer"),
        codes[2]: (None, "leading_zero"),
        "123\n": (None, "not_integer"),
        "": (None, "not_integer"),
        "0": (0, "shared_integer"),
        "00": (0, "shared_integer"),
    }
