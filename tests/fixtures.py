"""A small hand-made landing folder with the edge cases of the feeds.

All rows are made up for the tests: store 1, allow-list 101, 102, 103, products
padded to five characters, one product without a category, customers with and
without phone parts, invoices in another store, an impossible date, a document
without a slash and a half-cent return amount.
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerflow.sources.schemas import SOURCE_TABLES

UTC = dt.timezone.utc
LOADED = dt.datetime(2026, 2, 2, 3, 0, tzinfo=UTC)

ROWS = {
    "prdtype": [(5, "PANEL")],
    "prd": [
        ("  101", "White board", 5),
        ("  102", "Oak board", 5),
        ("  103", "Orphan", 9),
        ("  999", "Hinge", 5),
    ],
    "custp": [
        (1, "00123456789", "Customer One", "119", "9876543210", "one@example.com"),
        (2, "00000000000002", "Customer Two", None, "33334444", None),
    ],
    "pxa": [
        (10, 1, 1, 20260105, 36000, 500, "1", LOADED),
        (11, 1, 2, 20260105, 36000, 501, "1", LOADED),
        (12, 1, 1, 20260105, 36001, 400, "2", LOADED),
        (13, 1, 1, 20260201, 100, 300, "1", LOADED),
        (14, 2, 1, 20260106, 100, 600, "1", LOADED),
        (15, 1, 9, 20260106, 100, 601, "1", LOADED),
    ],
    "pxaprd": [
        (10, 1, "  101", 2500),
        (11, 1, "  101", 1000),
        (11, 1, "  102", 125),
        (12, 1, "  102", 3000),
        (12, 1, "  999", 1000),
        (12, 1, "  103", 1000),
        (13, 1, "  101", 1000),
        (14, 2, "  101", 1000),
        (15, 1, "  101", 1000),
        (13, 2, "  102", 4000),
    ],
    "xalog2": [
        (20, 1, 1, "  101", 20260110, 100, "500/1", -2000, 19990, 500, LOADED),
        (21, 1, 2, "  102", 20260111, 100, "501/123", -500, 203, 0, LOADED),
        (22, 1, 1, "  101", 20260112, 100, "777", -1000, 10000, -250, LOADED),
        (23, 1, 1, "  101", 20260113, 100, "500/1", 1000, 19990, 0, LOADED),
        (24, 1, 1, "  101", 20260114, 100, "500/1", -1000, 19990, 0, LOADED),
        (25, 1, 1, "  101", 20260231, 100, None, -1000, 100, 0, LOADED),
    ],
    "inv": [(1, 20, 900), (1, 21, 901), (1, 22, 902), (1, 23, 903), (2, 24, 904), (1, 25, 905)],
    "sku_allowlist": [(101, None), (102, None), (103, None)],
    "feed_cursor": [
        ("pxa", 20260105, 36000, 500, LOADED),
        ("xalog2", 20260110, 100, 900, LOADED),
    ],
}


def edge_prices():
    rows = []
    for xano, store, prdno, _ in ROWS["pxaprd"]:
        rows.append((xano, store, prdno, 25050 if prdno.strip() == "102" else 19990))
    rows.append((12, 1, "  102", 24000))
    return rows


def write_edge_tables(spark, folder: str, overrides: dict | None = None) -> str:
    """Write every source table of the edge fixture as Parquet under ``folder``."""
    tables = dict(ROWS)
    tables["xaprd2"] = edge_prices()
    tables.update(overrides or {})
    for name, schema in SOURCE_TABLES.items():
        spark.createDataFrame(tables[name], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
