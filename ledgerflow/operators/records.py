"""The enriched sales and return records, with optional feed restrictions.

Both builders return ``storeno``, the 15 record columns and the raw cursor key
(``key_date``, ``key_time``, ``key_nfno``). Joins are inner equi-joins with bag
semantics: repeated rows and multiple matches multiply, unmatched or null keys drop.

Restrictions (store, allow-list, cursor, date window) are applied to the raw columns
before the joins, so they reach the Parquet scans as pushed filters and shrink every
shuffle. The allow-listed product dimension is bounded by the catalog and joined by
broadcast after a size check; the customer table grows with the data, so Spark's size
statistics decide whether it is broadcast, and hot customers are salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import (
    return_amount_negated,
    return_amount_signed,
    scale_quantity,
    scale_unit_price,
)
from ledgerflow.functions.dates import date_from_key
from ledgerflow.functions.keys import after_key, in_date_window, key_lower_bound
from ledgerflow.functions.text import (
    format_phone,
    order_code_from_doc,
    order_code_from_invoice,
    trim_sku,
)
from ledgerflow.operators.joins import bounded_broadcast, customer_join, key_ranges, within_ranges
from ledgerflow.operators.products import product_dimension
from ledgerflow.sources.files import SourceTables
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD_COLUMNS

INCREMENTAL_SIGN = "signed"
BACKFILL_SIGN = "negated"


@dataclass(frozen=True)
class Selection:
    """Which rows of a feed to take.

    ``store`` is the header's store for sales and the movement's store for returns
    (None: every store). ``allowlist`` keeps only allow-listed products. ``after`` is
    a strict cursor ``(date, time, invoice)``; ``window`` an inclusive raw date range.
    ``carry`` names extra columns of the header or movement table to keep.
    """

    store: int | None = None
    allowlist: bool = False
    after: tuple[int, int, int] | None = None
    window: tuple[int, int] | None = None
    carry: tuple[str, ...] = ()


def customer_dimension(custp: DataFrame) -> DataFrame:
    """Customer columns of the record, keyed by ``custno``."""
    return custp.select(
        F.col("no").alias("custno"),
        F.col("cpf_cgc").alias("document"),
        F.col("name").alias("client_name"),
        format_phone("ddd", "tel").alias("number"),
        "email",
    )


def _products(src: SourceTables, sel: Selection) -> DataFrame:
    allow = src.sku_allowlist if sel.allowlist else None
    return bounded_broadcast(product_dimension(src.prd, src.prdtype, allow), src.prd)


def _record(joined: DataFrame, amount, order_code, key_nfno: str, carry: tuple[str, ...] = ()) -> DataFrame:
    day = date_from_key("date")
    return joined.select(
        "storeno",
        F.col("time").alias("col_time"),
        F.col(key_nfno).alias("col_nfno"),
        day.alias("col_date"),
        "document",
        F.col("custno").alias("client_internal_code"),
        "client_name",
        "number",
        "email",
        order_code.alias("order_code"),
        day.alias("payment_date"),
        trim_sku("prdno").alias("sku"),
        "product_description",
        "category",
        scale_quantity("qtty").alias("quantity"),
        amount.alias("total_value"),
        F.col("date").alias("key_date"),
        F.col("time").alias("key_time"),
        F.col(key_nfno).alias("key_nfno"),
        *carry,
    )


def sales_rows(src: SourceTables, sel: Selection = Selection()) -> DataFrame:
    """Sale lines joined to header, price, customer, product and category.

    Lines meet headers on ``xano`` alone, so a line booked at another store enters
    the header's store; the price is matched on the line's own store. ``storeno`` is
    the header's store. After a cursor or in a window, the ranges of transactions that the
    selected headers span are found first, so that lines and prices of others are not read.
    """
    headers = src.pxa.select(
        "xano", F.col("storeno").alias("header_store"), "custno", "date", "time", "nfno", "nfse", *sel.carry
    )
    if sel.store is not None:
        headers = headers.where(F.col("header_store") == F.lit(sel.store))
    if sel.after is not None:
        headers = headers.where(after_key(["date", "time", "nfno"], sel.after))
    if sel.window is not None:
        headers = headers.where(in_date_window("date", *sel.window))

    products = _products(src, sel)
    lines = src.pxaprd.select("xano", "storeno", "prdno", "qtty")
    prices = src.xaprd2.select("xano", "storeno", "prdno", "precoUnitario")
    if (sel.window or any(sel.after or ())) and not headers.isStreaming:
        selected = within_ranges("xano", key_ranges(headers, "xano"))
        lines, prices = lines.where(selected), prices.where(selected)
    lines = lines.join(products, "prdno", "inner")
    customers = customer_dimension(src.custp)
    if sel.allowlist:
        # Same broadcast relation as the line join, so Spark builds it once.
        prices = prices.join(products, "prdno", "left_semi")
    else:
        # Without the product filter every line survives; attach customers to the
        # (fewer) headers so that no line-level result is shuffled by customer.
        headers = customer_join(headers, customers)

    joined = (
        lines.join(headers, "xano", "inner")
        .join(prices, ["xano", "prdno", "storeno"], "inner")
        .drop("storeno")
        .withColumnRenamed("header_store", "storeno")
    )
    if sel.allowlist:
        # Allow-listed lines are few: join customers last, to the small result.
        joined = customer_join(joined, customers)
    return _record(
        joined,
        scale_unit_price("precoUnitario"),
        order_code_from_invoice("nfno", "nfse"),
        "nfno",
        sel.carry,
    )


def returns_rows(
    src: SourceTables, sel: Selection = Selection(), sign: str = INCREMENTAL_SIGN
) -> DataFrame:
    """Negative movements joined to their invoice, customer, product and category.

    The invoice must sit at the movement's own store and supplies the key's third
    part, so the full cursor predicate applies after that join; its date part is
    also applied to the movement scan so it prunes early. ``sign`` selects the
    incremental (normally negative) or backfill (normally positive) amount.
    """
    moves = src.xalog2.select(
        "xano", "storeno", "custno", "prdno", "date", "time", "doc", "qtty", "price", "discount", *sel.carry
    ).where(F.col("qtty") < 0)
    invoices = src.inv.select("storeno", F.col("auxLong1").alias("xano"), "nfNfno")
    if sel.store is not None:
        moves = moves.where(F.col("storeno") == F.lit(sel.store))
        invoices = invoices.where(F.col("storeno") == F.lit(sel.store))
    if sel.after is not None:
        moves = moves.where(key_lower_bound("date", sel.after))
    if sel.window is not None:
        moves = moves.where(in_date_window("date", *sel.window))

    joined = moves.join(_products(src, sel), "prdno", "inner").join(
        invoices, ["storeno", "xano"], "inner"
    )
    if sel.after is not None:
        joined = joined.where(after_key(["date", "time", "nfNfno"], sel.after))
    joined = customer_join(joined, customer_dimension(src.custp))

    if sign == INCREMENTAL_SIGN:
        amount = return_amount_signed("qtty", "price", "discount")
    elif sign == BACKFILL_SIGN:
        amount = return_amount_negated("qtty", "price", "discount")
    else:
        raise ValueError(f"unknown amount sign {sign!r}")
    return _record(joined, amount, order_code_from_doc("doc"), "nfNfno", sel.carry)


def published(rows: DataFrame, with_store: bool = False, with_key: bool = False) -> DataFrame:
    """Project builder output to the published record (optionally store and key)."""
    cols = (["storeno"] if with_store else []) + RECORD_COLUMNS + (KEY_COLUMNS if with_key else [])
    return rows.select(*cols)


def in_key_order(rows: DataFrame) -> DataFrame:
    """Deliver rows ascending by the raw key, nulls first.

    Order within one key is free, so a hash of the row and then a row id break ties: the range partitioning of
    the sort can then split a key, or a group of copies, that holds a large share of
    the rows instead of sorting it in one task.
    """
    order = [F.col(c).asc_nulls_first() for c in KEY_COLUMNS]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    return (
        rows.withColumn("__tie", F.struct(content.alias("hash"), F.monotonically_increasing_id().alias("id")))
        .orderBy(*order, F.col("__tie.hash"), F.col("__tie.id"))
        .drop("__tie")
    )
