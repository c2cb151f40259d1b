"""Data-quality checks on the landed sources.

Each check explains rows the feeds drop, multiply or mis-key: lines and returns that
miss a join, keys with two prices or no single invoice, lines under another store's
header, re-delivered copies, impossible dates and product codes that only match
after trimming. All are grouped aggregates and equi-joins; lookup tables are made
unique per key before a left join so no source row is multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.amounts import return_amount_negated, return_amount_signed, scale_quantity
from ledgerflow.functions.dates import (
    business_moment_seconds,
    date_from_key,
    iso_text,
    key_of_date,
    key_text,
    lag_hours,
)
from ledgerflow.functions.text import (
    digits_only,
    format_phone,
    order_code_from_doc,
    order_code_from_invoice,
    sku_digits,
    sku_number,
    trim_sku,
)
from ledgerflow.operators.joins import bounded_broadcast, customer_join
from ledgerflow.sources.files import SourceTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _product_flags(src: SourceTables) -> DataFrame:
    """Per raw product code: 1 when it has a known category (bounded by the catalog)."""
    known = src.prdtype.select(F.col("no").alias("typeno"), F.lit(1).alias("category_ok"))
    return bounded_broadcast(
        src.prd.select(F.col("no").alias("prdno"), "typeno")
        .join(known, "typeno", "left")
        .select("prdno", F.lit(1).alias("product_ok"), "category_ok"),
        src.prd,
    )


def _with_customer_flag(rows: DataFrame, src: SourceTables) -> DataFrame:
    """Left-join ``customer_ok`` (1 when ``custno`` names a customer)."""
    flags = src.custp.select(F.col("no").alias("custno"), F.lit(1).alias("customer_ok"))
    return customer_join(rows, flags, how="left")


def sale_lines_unmatched(src: SourceTables) -> DataFrame:
    """Sale lines that yield no enriched sales row, with the first missing link.

    Order of reasons: no header with the line's ``xano``; no price on the line's
    exact key; no header with a known customer; unknown product code (exact text);
    product without a known category.
    """
    headers = (
        _with_customer_flag(src.pxa.select("xano", "custno"), src)
        .groupBy("xano")
        .agg(F.lit(1).alias("header_ok"), F.max("customer_ok").alias("customer_ok"))
    )
    prices = (
        src.xaprd2.select("xano", "storeno", "prdno").distinct().withColumn("price_ok", F.lit(1))
    )
    lines = (
        src.pxaprd.select("xano", "storeno", "prdno", "qtty")
        .join(headers, "xano", "left")
        .join(prices, ["xano", "storeno", "prdno"], "left")
        .join(_product_flags(src), "prdno", "left")
    )
    reason = _first_reason(
        [
            (F.col("header_ok").isNull(), "no_header"),
            (F.col("price_ok").isNull(), "no_price"),
            (F.col("customer_ok").isNull(), "no_customer"),
            (F.col("product_ok").isNull(), "no_product"),
            (F.col("category_ok").isNull(), "no_category"),
        ]
    )
    return (
        lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("xano", "storeno", "prdno", "qtty", "reason")
    )


def return_rows_unmatched(src: SourceTables) -> DataFrame:
    """Negative movements that yield no enriched return row, with the first missing
    link: customer, product, category, then an invoice in the movement's store."""
    invoices = (
        src.inv.select("storeno", F.col("auxLong1").alias("xano"))
        .distinct()
        .withColumn("invoice_ok", F.lit(1))
    )
    negative = src.xalog2.where(F.col("qtty") < 0).select(
        "xano", "storeno", "custno", "prdno", "date", "qtty"
    )
    moves = (
        _with_customer_flag(negative, src)
        .join(_product_flags(src), "prdno", "left")
        .join(invoices, ["storeno", "xano"], "left")
    )
    reason = _first_reason(
        [
            (F.col("customer_ok").isNull(), "no_customer"),
            (F.col("product_ok").isNull(), "no_product"),
            (F.col("category_ok").isNull(), "no_category"),
            (F.col("invoice_ok").isNull(), "no_invoice"),
        ]
    )
    return (
        moves.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("xano", "storeno", "custno", "prdno", "date", "qtty", "reason")
    )


def price_conflicts(src: SourceTables) -> DataFrame:
    """Sale-line keys with two or more price rows, and how many lines they multiply."""
    key = ["xano", "storeno", "prdno"]
    groups = (
        src.xaprd2.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count_distinct("precoUnitario").alias("distinct_prices"),
            F.min("precoUnitario").alias("min_price"),
            F.max("precoUnitario").alias("max_price"),
        )
        .where(F.col("price_rows") >= 2)
    )
    lines = src.pxaprd.groupBy(*key).agg(F.count(F.lit(1)).alias("line_rows"))
    return groups.join(lines, key, "left").select(
        *key,
        "price_rows",
        "distinct_prices",
        "min_price",
        "max_price",
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
    )


def return_invoice_conflicts(src: SourceTables) -> DataFrame:
    """Negative-movement transactions without exactly one invoice in their store."""
    moves = (
        src.xalog2.where(F.col("qtty") < 0)
        .groupBy("storeno", "xano")
        .agg(F.count(F.lit(1)).alias("movement_rows"))
    )
    inv = src.inv.select("storeno", F.col("auxLong1").alias("xano"))
    same_store = inv.groupBy("storeno", "xano").agg(F.count(F.lit(1)).alias("invoice_rows"))
    any_store = inv.groupBy("xano").agg(F.count(F.lit(1)).alias("all_invoices"))
    joined = moves.join(same_store, ["storeno", "xano"], "left").join(any_store, "xano", "left")
    invoice_rows = F.coalesce("invoice_rows", F.lit(0)).cast("long")
    return (
        joined.select(
            "storeno",
            "xano",
            "movement_rows",
            invoice_rows.alias("invoice_rows"),
            (F.coalesce("all_invoices", F.lit(0)) - invoice_rows).cast("long").alias("other_store_invoices"),
        )
        .where(F.col("invoice_rows") != 1)
    )


def cross_store_line_headers(src: SourceTables) -> DataFrame:
    """Sale lines whose store differs from a header with the same ``xano``."""
    header_stores = src.pxa.select("xano", F.col("storeno").alias("header_store")).distinct()
    lines = src.pxaprd.groupBy("xano", F.col("storeno").alias("line_store"), "prdno").agg(
        F.count(F.lit(1)).alias("line_rows")
    )
    return (
        lines.join(header_stores, "xano", "inner")
        .where(F.col("line_store") != F.col("header_store"))
        .select("xano", "line_store", "header_store", "prdno", "line_rows")
    )


def redelivered_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows (nulls equal) and the extra copies."""
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            per_row.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    return _union_all(frames)


def _dated_tables(src: SourceTables, *cols: str) -> DataFrame:
    return _union_all(
        [
            src.pxa.select(F.lit("pxa").alias("source_table"), *cols),
            src.xalog2.select(F.lit("xalog2").alias("source_table"), *cols),
        ]
    )


def invalid_date_keys(src: SourceTables) -> DataFrame:
    """Raw date keys of headers and movements that are not real days (and null)."""
    return (
        _dated_tables(src, "date")
        .where(date_from_key("date").isNull())
        .groupBy("source_table", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sku_padding_mismatches(src: SourceTables) -> DataFrame:
    """Line and movement codes that match a product only after trimming both sides."""
    codes = _union_all(
        [
            src.pxaprd.groupBy("prdno").agg(F.count(F.lit(1)).alias("rows")).withColumn("source_table", F.lit("pxaprd")),
            src.xalog2.groupBy("prdno").agg(F.count(F.lit(1)).alias("rows")).withColumn("source_table", F.lit("xalog2")),
        ]
    )
    catalog = bounded_broadcast(src.prd.select(F.col("no").alias("product_no")), src.prd)
    missed = codes.join(catalog, F.col("prdno") == F.col("product_no"), "left_anti")
    return (
        missed.join(catalog, F.trim("prdno") == F.trim("product_no"), "inner")
        .groupBy("source_table", "prdno", "rows")
        .agg(F.min("product_no").alias("product_no"))
        .select("source_table", "prdno", "product_no", "rows")
    )


def sku_code_anomalies(prd: DataFrame) -> DataFrame:
    """Product codes the allow-list test treats specially.

    ``not_integer``: the trimmed code is not digits only. ``shared_integer``: another
    product's code is the same integer, however long. ``leading_zero``: otherwise starts
    with 0. The catalog is bounded, so the count per integer is a small aggregate.
    """
    coded = prd.select("no", trim_sku("no").alias("sku"), sku_number("no").alias("prdno"), sku_digits("no").alias("digits"))
    shared = coded.where(F.col("digits").isNotNull()).groupBy("digits").agg(F.count(F.lit(1)).alias("holders"))
    anomaly = (
        F.when(F.col("digits").isNull(), F.lit("not_integer"))
        .when(F.col("holders") > 1, F.lit("shared_integer"))
        .when(F.col("sku").startswith("0"), F.lit("leading_zero"))
    )
    return (
        coded.join(shared, "digits", "left")
        .withColumn("anomaly", anomaly)
        .where(F.col("anomaly").isNotNull())
        .select("no", "sku", "prdno", "anomaly")
    )


def duplicate_customers_by_tax_id(custp: DataFrame) -> DataFrame:
    """Tax ids, digits only, held by two or more customer rows."""
    return (
        custp.select(digits_only("cpf_cgc").alias("tax_id"), "no")
        .where(F.col("tax_id").isNotNull() & (F.col("tax_id") != ""))
        .groupBy("tax_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("no").alias("min_no"),
            F.max("no").alias("max_no"),
        )
        .where(F.col("customers") >= 2)
    )


def customer_contact_normalized(custp: DataFrame) -> DataFrame:
    """The customer part of the published record for every customer."""
    return custp.select(
        F.col("no").alias("client_internal_code"),
        F.col("cpf_cgc").alias("document"),
        F.col("name").alias("client_name"),
        format_phone("ddd", "tel").alias("number"),
        "email",
    )


def order_codes_from_doc(xalog2: DataFrame) -> DataFrame:
    """Return order code of every distinct document text, with its row count."""
    return (
        xalog2.where(F.col("doc").isNotNull())
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("doc", order_code_from_doc("doc").alias("order_code"), "rows")
    )


def order_codes_from_invoice(pxa: DataFrame) -> DataFrame:
    """Sales order code of every distinct invoice number and series pair."""
    return (
        pxa.groupBy("nfno", "nfse")
        .agg(F.count(F.lit(1)).alias("headers"))
        .select("nfno", "nfse", order_code_from_invoice("nfno", "nfse").alias("order_code"), "headers")
    )


def return_amounts(xalog2: DataFrame) -> DataFrame:
    """Both sign conventions of the return amount for every negative movement."""
    return xalog2.where(F.col("qtty") < 0).select(
        "xano",
        "storeno",
        trim_sku("prdno").alias("sku"),
        scale_quantity("qtty").alias("quantity"),
        return_amount_signed("qtty", "price", "discount").alias("amount_signed"),
        return_amount_negated("qtty", "price", "discount").alias("amount_negated"),
    )


def date_key_forms(src: SourceTables) -> DataFrame:
    """Every distinct raw date key with its parsed date, ISO and compact texts."""
    day = date_from_key("date")
    return (
        _dated_tables(src, "date")
        .where(F.col("date").isNotNull())
        .select("date")
        .distinct()
        .select(
            "date",
            day.alias("as_date"),
            iso_text(day).alias("iso_text"),
            key_text(day).alias("key_text"),
        )
    )


def loaded_day_key(loaded_at: Column | str) -> Column:
    """``yyyyMMdd`` integer of a timestamp's UTC day, whatever the session zone."""
    c = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return key_of_date(day)


def cursor_blocking_future_rows(src: SourceTables) -> DataFrame:
    """Rows whose raw date is after the UTC day they were loaded on."""
    return _dated_tables(src, "xano", "storeno", "date", "time", "loaded_at").where(
        F.col("date") > loaded_day_key("loaded_at")
    )


def store_feed_freshness(src: SourceTables, late_hours: float = 24.0) -> DataFrame:
    """Per table and store: rows, undated rows, rows loaded late and the worst lag."""
    rows = _dated_tables(src, "storeno", "date", "time", "loaded_at").withColumn(
        "lag", lag_hours("loaded_at", "date", "time")
    )
    dated = business_moment_seconds("date", "time").isNotNull()
    return (
        rows.withColumn("dated", dated)
        .groupBy("source_table", "storeno")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(~F.col("dated"), 1).otherwise(0)).cast("long").alias("undated"),
            F.sum(F.when(F.col("dated") & (F.col("lag") > late_hours), 1).otherwise(0))
            .cast("long")
            .alias("late_rows"),
            F.max(F.when(F.col("dated"), F.col("lag"))).alias("max_lag_hours"),
        )
    )


def _type_name(dt: T.DataType) -> str:
    return {"integer": "int", "long": "bigint"}.get(dt.typeName(), dt.simpleString())


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, table rows, nulls and blank strings, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(F.col(f.name)) == "", 1)).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.col(f"n_{f.name}").cast("long").alias("nulls"),
                F.col(f"b_{f.name}").cast("long").alias("blanks"),
            )
            for f in df.schema.fields
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.col("__rows").alias("rows"), F.explode(entries).alias("e"))
        .select(
            F.lit(name).alias("table_name"),
            "e.column_name",
            "e.data_type",
            "rows",
            "e.nulls",
            "e.blanks",
        )
    )


def source_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([column_profile(name, df) for name, df in tables.items()])
