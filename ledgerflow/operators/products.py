"""Product dimension: catalog products, their category and the publish allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import sku_number, trim_sku


def categories(prdtype: DataFrame) -> DataFrame:
    """``typeno -> category`` from the category table (unique on its number)."""
    return prdtype.select(F.col("no").alias("typeno"), F.col("name").alias("category"))


def allowed_numbers(sku_allowlist: DataFrame) -> DataFrame:
    """Distinct allow-listed product numbers; a number listed twice counts once."""
    return sku_allowlist.select("prdno").where(F.col("prdno").isNotNull()).distinct()


def product_dimension(
    prd: DataFrame, prdtype: DataFrame, sku_allowlist: DataFrame | None = None
) -> DataFrame:
    """Products the records can carry: ``prdno`` (raw code), description, category.

    The category is an inner join, so a product with a null or unknown category is
    not publishable. With an allow-list, only products whose code reads as a listed
    integer remain (a semi join: duplicates in the list never multiply products).
    The result is bounded by the product catalog.
    """
    products = prd.select(
        F.col("no").alias("prdno"),
        F.col("name").alias("product_description"),
        "typeno",
    )
    if sku_allowlist is not None:
        products = products.join(
            allowed_numbers(sku_allowlist).withColumnRenamed("prdno", "allowed_no"),
            sku_number(F.col("prdno")) == F.col("allowed_no"),
            "left_semi",
        )
    return products.join(categories(prdtype), "typeno", "inner").select(
        "prdno", "product_description", "category"
    )


def allowed_products(prd: DataFrame, prdtype: DataFrame, sku_allowlist: DataFrame) -> DataFrame:
    """Catalog products the feeds may publish, one row per product.

    A product qualifies when its code, outer spaces removed, is a base-10 integer on
    the allow-list. Its category is null when the category number is null or
    unknown (such a product is listed but cannot reach a record).
    """
    listed = allowed_numbers(sku_allowlist).withColumnRenamed("prdno", "allowed_no")
    return (
        prd.withColumn("number", sku_number(F.col("no")))
        .join(listed, F.col("number") == F.col("allowed_no"), "left_semi")
        .join(categories(prdtype), "typeno", "left")
        .select(
            trim_sku(F.col("no")).alias("sku"),
            F.col("number").alias("prdno"),
            F.col("name").alias("product_description"),
            "typeno",
            "category",
        )
    )
