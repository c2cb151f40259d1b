"""Reports over the published feeds and the raw headers.

Distinct counts per group are computed in two grouped steps (first per group and
distinct value, then per group), so a hot group such as the walk-in customer or
store 1 is spread over many tasks instead of collecting its distinct set in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_from_key, month_text
from ledgerflow.functions.text import order_code_from_invoice


def daily_sales_by_category(sales: DataFrame) -> DataFrame:
    """Per day and category: lines, units, line value and distinct invoices."""
    per_invoice = sales.groupBy("col_date", "category", "col_nfno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("total_value")).alias("sales_value"),
    )
    return per_invoice.groupBy("col_date", "category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_value").alias("sales_value"),
        F.count("col_nfno").alias("invoices"),
    )


def returns_by_sku_month(returns: DataFrame) -> DataFrame:
    """Per product and month: return lines, units (negative) and refunded amount."""
    return (
        returns.withColumn("month", month_text("col_date"))
        .groupBy("sku", "month")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_value").alias("amount"),
        )
    )


def net_quantity_by_sku(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product: units sold, units returned (at most 0), net, and line counts."""
    both = sales.select("sku", "quantity", F.lit(True).alias("is_sale")).unionByName(
        returns.select("sku", "quantity", F.lit(False).alias("is_sale"))
    )
    agg = both.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(F.col("is_sale"), F.col("quantity"))), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.when(~F.col("is_sale"), F.col("quantity"))), F.lit(0.0)).alias("returned"),
        F.sum(F.col("is_sale").cast("long")).alias("sale_lines"),
        F.sum((~F.col("is_sale")).cast("long")).alias("return_lines"),
    )
    return agg.select(
        "sku",
        "sold",
        "returned",
        (F.col("sold") + F.col("returned")).alias("net"),
        "sale_lines",
        "return_lines",
    )


def customer_activity_summary(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer over both feeds: sale invoices, lines per feed, first/last date."""
    both = sales.select(
        "client_internal_code",
        "client_name",
        F.col("col_nfno").alias("sale_nfno"),
        F.lit(1).alias("sale_line"),
        F.lit(0).alias("return_line"),
        "col_date",
    ).unionByName(
        returns.select(
            "client_internal_code",
            "client_name",
            F.lit(None).cast("long").alias("sale_nfno"),
            F.lit(0).alias("sale_line"),
            F.lit(1).alias("return_line"),
            "col_date",
        )
    )
    per_invoice = both.groupBy("client_internal_code", "sale_nfno").agg(
        F.max("client_name").alias("client_name"),
        F.sum("sale_line").alias("sale_lines"),
        F.sum("return_line").alias("return_lines"),
        F.min("col_date").alias("first_date"),
        F.max("col_date").alias("last_date"),
    )
    return per_invoice.groupBy("client_internal_code").agg(
        F.max("client_name").alias("client_name"),
        F.count("sale_nfno").alias("sale_invoices"),
        F.sum("sale_lines").cast("long").alias("sale_lines"),
        F.sum("return_lines").cast("long").alias("return_lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def top_customers_by_sales_value(sales: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by line value; ties go to the smaller customer number.

    A distributed top-k (``orderBy`` + ``limit``); only the ``top`` rows are ranked.
    """
    order = [F.col("sales_value").desc_nulls_last(), F.col("client_internal_code").asc()]
    best = (
        sales.groupBy("client_internal_code")
        .agg(
            F.max("client_name").alias("client_name"),
            F.sum(F.col("quantity") * F.col("total_value")).alias("sales_value"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy(*order)
        .limit(top)
    )
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "client_internal_code",
        "client_name",
        "sales_value",
        "lines",
    )


def approx_distinct_customers_by_store_month(pxa: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct buying customers per store and month.

    The HLL sketches of 2**precision registers hold small groups nearly exactly and merge
    across partitions.
    """
    day = date_from_key("date")
    return (
        pxa.where(F.col("custno").isNotNull() & day.isNotNull())
        .withColumn("month", month_text(day))
        .groupBy("storeno", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("custno", precision)).alias("customers_approx"))
    )


def approx_return_amount_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of return amounts per category.

    ``percentile_approx`` returns values present in the data, with a rank error of
    about ``1/accuracy`` of the group; its sketches merge across partitions.
    """
    q = F.percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy)
    return (
        returns.where(F.col("total_value").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("returns"), q.alias("q"))
        .select(
            "category",
            "returns",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def returns_matched_to_sales(returns: DataFrame, pxa: DataFrame, store: int = 1) -> DataFrame:
    """Each return with the count and first raw date of sale headers sharing its
    order code. Headers are first reduced to one row per order code, so the join
    never multiplies returns."""
    codes = (
        pxa.where(F.col("storeno") == F.lit(store))
        .select(order_code_from_invoice("nfno", "nfse").alias("order_code"), "date")
        .where(F.col("order_code").isNotNull())
        .groupBy("order_code")
        .agg(F.count(F.lit(1)).alias("matched_sales"), F.min("date").alias("sale_date"))
    )
    return returns.join(codes, "order_code", "left").select(
        "col_nfno",
        "col_date",
        "sku",
        "client_internal_code",
        "order_code",
        "quantity",
        "total_value",
        F.coalesce("matched_sales", F.lit(0)).cast("long").alias("matched_sales"),
        "sale_date",
    )


def headers_after(pxa_after: DataFrame) -> DataFrame:
    """Per store: headers, distinct invoices and first/last raw date."""
    per_invoice = pxa_after.groupBy("storeno", "nfno").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_invoice.groupBy("storeno").agg(
        F.sum("header_rows").cast("long").alias("header_rows"),
        F.count("nfno").alias("invoices"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def chunk_summary(rows: DataFrame, chunk_size: int = 100) -> DataFrame:
    """Cut rows, in raw key order, into consecutive chunks of ``chunk_size`` rows.

    One row per chunk with its size and the raw keys of its first and last row.
    """
    from ledgerflow.operators.publish import number_chunks

    return summarize_chunks(number_chunks(rows, chunk_size))


def summarize_chunks(numbered: DataFrame) -> DataFrame:
    """Size and first and last raw key of every chunk of numbered rows."""
    key = F.struct("key_date", "key_time", "key_nfno")
    return numbered.groupBy("chunk_no").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.min_by(key, "position").alias("first"),
        F.max_by(key, "position").alias("last"),
    ).select(
        "chunk_no",
        "rows",
        F.col("first.key_date").alias("first_date"),
        F.col("first.key_time").alias("first_time"),
        F.col("first.key_nfno").alias("first_nfno"),
        F.col("last.key_date").alias("last_date"),
        F.col("last.key_time").alias("last_time"),
        F.col("last.key_nfno").alias("last_nfno"),
    )


def sales_value_by_store_month(sales: DataFrame) -> DataFrame:
    """Per header store and month: lines, units, line value and distinct invoices.

    ``total_value`` of a sale is a unit price, so the line value is quantity times
    it; a null date forms its own month.
    """
    monthly = sales.withColumn("month", month_text("col_date"))
    per_invoice = monthly.groupBy("storeno", "month", "col_nfno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("total_value")).alias("sales_value"),
    )
    return per_invoice.groupBy("storeno", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_value").alias("sales_value"),
        F.count("col_nfno").alias("invoices"),
    )


def return_rate_by_sku_month(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product and month: units sold, units returned and their ratio.

    ``returned`` is positive; ``return_rate`` is null when nothing was sold.
    """
    both = sales.select("sku", month_text("col_date").alias("month"), F.col("quantity").alias("sold"), F.lit(None).cast("double").alias("ret")).unionByName(
        returns.select("sku", month_text("col_date").alias("month"), F.lit(None).cast("double").alias("sold"), (-F.col("quantity")).alias("ret"))
    )
    agg = both.groupBy("sku", "month").agg(
        F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum("ret"), F.lit(0.0)).alias("returned"),
    )
    return agg.withColumn(
        "return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold"))
    )
