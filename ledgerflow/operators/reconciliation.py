"""Do the landed sales agree with the returns that name them, and are any missing?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_from_key
from ledgerflow.functions.text import order_code_from_doc, order_code_from_invoice, trim_sku
from ledgerflow.sources.files import SourceTables

#: Invoice numbers of a store are compared in ranges of 2**16, so that no task needs a whole store.
_RANGE_BITS = 16


def return_reconciliation(src: SourceTables) -> DataFrame:
    """Per store, order code and product: the returned and the sold quantity, and how they compare.

    ``status`` is ``no_invoice`` if no sale of the store has the code, ``not_sold`` if its sales
    lack the product, ``exceeds`` if more was returned than sold, else ``covered``. Quantities
    are summed as whole thousandths, so they compare exactly.
    """
    key = ["storeno", "order_code"]
    thousandths = F.sum(F.coalesce("qtty", F.lit(0)).cast("decimal(20,0)"))
    invoiced = src.inv.select("storeno", F.col("auxLong1").alias("xano"))
    moves = src.xalog2.where("qtty < 0").distinct().join(invoiced, ["storeno", "xano"], "left_semi")
    returns = moves.groupBy("storeno", order_code_from_doc("doc").alias("order_code"), trim_sku("prdno").alias("sku"))
    returns = returns.agg((-thousandths).alias("returned"))

    code = order_code_from_invoice("nfno", F.substring("nfse", 1, 2)).alias("order_code")
    invoices = src.pxa.select("xano", "storeno", code).distinct().join(returns.select(key), key, "left_semi")
    lines = src.pxaprd.select("xano", trim_sku("prdno").alias("sku"), "qtty")
    sold = lines.join(invoices, "xano").groupBy(*key, "sku").agg(thousandths.alias("sold"))
    known = invoices.select(*key, F.lit(True).alias("known")).distinct()

    status = (
        F.when(F.col("known").isNull(), "no_invoice")
        .when(F.col("sold").isNull(), "not_sold")
        .when(F.col("returned") > F.col("sold"), "exceeds")
        .otherwise("covered")
    )
    return returns.join(known, key, "left").join(sold, [*key, "sku"], "left").select(
        *key,
        "sku",
        (F.col("returned").cast("double") / 1000).alias("returned"),
        (F.coalesce("sold", F.lit(0)).cast("double") / 1000).alias("sold"),
        status.alias("status"),
    )


def invoice_number_gaps(pxa: DataFrame) -> DataFrame:
    """Runs of invoice numbers that a store lacks, with the days of the sales beside each run.

    The numbers of a store are compared in ranges; then the last number of each range that holds any
    is compared with the first of the next.
    """
    day = date_from_key("date")
    numbers = (
        pxa.where("storeno is not null and nfno is not null")
        .groupBy("storeno", "nfno")
        .agg(F.min(day).alias("from"), F.max(day).alias("to"))
        .select("storeno", F.shiftright("nfno", _RANGE_BITS).alias("range"), F.struct("nfno", "from", "to").alias("this"))
    )
    within = Window.partitionBy("storeno", "range").orderBy("this.nfno")
    near = numbers.select("storeno", "this", F.lead("this").over(within).alias("next"))
    ends = numbers.groupBy("storeno", "range").agg(F.min("this").alias("first"), F.max("this").alias("this"))
    ranges = Window.partitionBy("storeno").orderBy("range")
    gaps = near.union(ends.select("storeno", "this", F.lead("first").over(ranges).alias("next")))
    return gaps.where("next.nfno > this.nfno + 1").select(
        "storeno",
        (F.col("this.nfno") + 1).alias("first_missing"),
        (F.col("next.nfno") - 1).alias("last_missing"),
        F.least("this.from", "next.from").alias("from_date"),
        F.greatest("this.to", "next.to").alias("to_date"),
    )
