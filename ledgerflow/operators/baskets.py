"""Products that customers buy in the same sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import trim_sku
from ledgerflow.operators.ordering import computed_once

#: A basket of more products is paired by several tasks, each with about so many of its products.
BASKET_PART = 256


def products_bought_together(pxa: DataFrame, pxaprd: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share baskets, with their counts and their ``lift``.

    A basket holds the distinct products of one sale's lines with a positive quantity. The lift is
    how many times more often the pair occurs than if both were bought independently.
    """
    sold = pxaprd.where("qtty > 0").select("xano", trim_sku("prdno").alias("sku")).distinct()
    items = computed_once(sold.join(pxa.select("xano"), "xano", "left_semi"))
    baskets = items.groupBy("xano").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    n = baskets.count()
    large = baskets.where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    split = items.join(large, "xano", "left").withColumn("parts", parts)
    # Each product of a large basket is in one part on the left, and in all of them on the right.
    left = split.select("xano", F.pmod(F.xxhash64("sku"), "parts").cast("int").alias("part"), F.col("sku").alias("sku_a"))
    right = split.select("xano", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("sku").alias("sku_b"))
    pairs = left.join(right, ["xano", "part"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets"))
    held = items.groupBy("sku").agg(F.count("*").alias("held"))
    pairs = pairs.join(held.toDF("sku_a", "baskets_a"), "sku_a").join(held.toDF("sku_b", "baskets_b"), "sku_b")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", (F.col("baskets").cast("double") * n / chance).alias("lift")
    )
