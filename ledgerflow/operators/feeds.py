"""The two published feeds: store-scoped, allow-listed extracts after a cursor or in
a date window, delivered in raw key order.

The default configuration publishes store 1 and the products of the allow-list
table, starts cursors at ``(0, 0, 0)`` and backfills January 2026. All of it is
passed as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED, START_CURSOR
from ledgerflow.operators.records import (
    BACKFILL_SIGN,
    INCREMENTAL_SIGN,
    Selection,
    in_key_order,
    published,
    returns_rows,
    sales_rows,
)
from ledgerflow.sources.files import SourceTables

DEFAULT_STORE = 1
# The backfill window: business dates 2026-01-01 to 2026-01-31, both included.
DEFAULT_BACKFILL_WINDOW = (20260101, 20260131)


def feed_rows(
    src: SourceTables,
    feed: str,
    after: tuple[int, int, int] | None = START_CURSOR,
    window: tuple[int, int] | None = None,
    store: int | None = DEFAULT_STORE,
    sign: str | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Builder output of one feed (store, record, raw key), not yet ordered.

    Exactly one of ``after`` and ``window`` applies; with a window the return amount
    takes the backfill sign unless ``sign`` says otherwise.
    """
    if window is not None:
        after = None
    sel = Selection(store=store, allowlist=True, after=after, window=window, carry=carry)
    if feed == SALES_FEED:
        return sales_rows(src, sel)
    if feed == RETURNS_FEED:
        if sign is None:
            sign = BACKFILL_SIGN if window is not None else INCREMENTAL_SIGN
        return returns_rows(src, sel, sign)
    raise ValueError(f"unknown feed {feed!r}")


def feed_extract(
    src: SourceTables,
    feed: str,
    after: tuple[int, int, int] | None = START_CURSOR,
    window: tuple[int, int] | None = None,
    store: int | None = DEFAULT_STORE,
    with_store: bool = False,
    with_key: bool = False,
) -> DataFrame:
    """A feed's published rows, ascending by raw key, nulls first."""
    rows = feed_rows(src, feed, after=after, window=window, store=store)
    return published(in_key_order(rows), with_store=with_store, with_key=with_key)


def tag_feed(rows: DataFrame, feed: str) -> DataFrame:
    """Prefix a ``feed`` column naming the feed the rows belong to."""
    return rows.select(F.lit(feed).alias("feed"), *rows.columns)
