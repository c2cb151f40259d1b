"""Declared schemas of the ERP source tables and of the cursor history.

Dates are ``yyyyMMdd`` integers, times are seconds since midnight, quantities are
thousandths of a unit and money is hundredths. Every column is nullable: the landing
copies are not validated, so nullability is never part of a schema check.
"""

from __future__ import annotations

from pyspark.sql import types as T

PXA = T.StructType(
    [
        T.StructField("xano", T.LongType()),
        T.StructField("storeno", T.IntegerType()),
        T.StructField("custno", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("nfno", T.LongType()),
        T.StructField("nfse", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PXAPRD = T.StructType(
    [
        T.StructField("xano", T.LongType()),
        T.StructField("storeno", T.IntegerType()),
        T.StructField("prdno", T.StringType()),
        T.StructField("qtty", T.LongType()),
    ]
)

XAPRD2 = T.StructType(
    [
        T.StructField("xano", T.LongType()),
        T.StructField("storeno", T.IntegerType()),
        T.StructField("prdno", T.StringType()),
        T.StructField("precoUnitario", T.LongType()),
    ]
)

XALOG2 = T.StructType(
    [
        T.StructField("xano", T.LongType()),
        T.StructField("storeno", T.IntegerType()),
        T.StructField("custno", T.LongType()),
        T.StructField("prdno", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("doc", T.StringType()),
        T.StructField("qtty", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("discount", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INV = T.StructType(
    [
        T.StructField("storeno", T.IntegerType()),
        T.StructField("auxLong1", T.LongType()),
        T.StructField("nfNfno", T.LongType()),
    ]
)

CUSTP = T.StructType(
    [
        T.StructField("no", T.LongType()),
        T.StructField("cpf_cgc", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ddd", T.StringType()),
        T.StructField("tel", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PRD = T.StructType(
    [
        T.StructField("no", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("typeno", T.IntegerType()),
    ]
)

PRDTYPE = T.StructType(
    [
        T.StructField("no", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

SKU_ALLOWLIST = T.StructType(
    [
        T.StructField("prdno", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

FEED_CURSOR = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("nfno", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# The eight ERP tables the feeds are built from.
ERP_TABLES: dict[str, T.StructType] = {
    "pxa": PXA,
    "pxaprd": PXAPRD,
    "xaprd2": XAPRD2,
    "xalog2": XALOG2,
    "inv": INV,
    "custp": CUSTP,
    "prd": PRD,
    "prdtype": PRDTYPE,
}

# Every table the job reads: the ERP tables plus its own configuration and state.
SOURCE_TABLES: dict[str, T.StructType] = {
    **ERP_TABLES,
    "sku_allowlist": SKU_ALLOWLIST,
    "feed_cursor": FEED_CURSOR,
}

# The published record: both feeds deliver these 15 columns in this order.
RECORD = T.StructType(
    [
        T.StructField("col_time", T.IntegerType()),
        T.StructField("col_nfno", T.LongType()),
        T.StructField("col_date", T.DateType()),
        T.StructField("document", T.StringType()),
        T.StructField("client_internal_code", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("order_code", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)

RECORD_COLUMNS: list[str] = [f.name for f in RECORD.fields]

# Raw cursor key carried beside a record until its cursor is committed.
KEY_COLUMNS: list[str] = ["key_date", "key_time", "key_nfno"]
