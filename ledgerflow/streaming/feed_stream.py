"""Both feeds as one Structured Streaming query over landed files.

Sale headers (``pxa``) and movements (``xalog2``) arrive as Parquet files in their
landing folders; the other tables are complete static tables. Each micro-batch joins
its new headers and movements to the static tables (stream-static inner joins) and
the file sink appends the published rows. Progress lives in the checkpoint and the
sink's own commit log, so a restart resumes after the last committed batch and never
delivers a file twice. Unlike the cursor sync, the stream has no key condition: late
rows and rows with a null date are delivered too.

The static tables must be complete before a header or movement arrives, since an
unmatched streaming row is not retried.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED
from ledgerflow.operators.feeds import DEFAULT_STORE, feed_rows, tag_feed
from ledgerflow.operators.products import product_dimension
from ledgerflow.operators.records import published
from ledgerflow.sources.files import SourceTables
from ledgerflow.sources.schemas import PXA, SOURCE_TABLES, XALOG2


#: How many times the size of its Parquet files a table's rows take in memory, roughly.
MEMORY_FACTOR = 10


@contextmanager
def sized_by_memory(spark: SparkSession) -> Iterator[None]:
    """Streams that run in this block broadcast a static table only if its rows are small in memory.

    Otherwise Spark goes by the size of the compressed files, and every task that joins
    several such tables would hold hundreds of megabytes of them.
    """
    name = "spark.sql.sources.fileCompressionFactor"
    before = spark.conf.get(name)
    spark.conf.set(name, str(float(MEMORY_FACTOR)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_landing(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder (and its subfolders), oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def feed_stream(
    static: SourceTables,
    sales_landing: str,
    returns_landing: str,
    store: int | None = DEFAULT_STORE,
    max_files: int | None = None,
    with_key: bool = False,
) -> DataFrame:
    """Streaming rows of both feeds: ``feed``, the 15 record columns and, if asked for, the raw key."""
    spark = static.spark
    headers = read_landing(spark, sales_landing, PXA, max_files)
    moves = read_landing(spark, returns_landing, XALOG2, max_files)
    sales = feed_rows(static.with_tables(pxa=headers), SALES_FEED, after=None, store=store)
    returns = feed_rows(static.with_tables(xalog2=moves), RETURNS_FEED, after=None, store=store)
    sales, returns = (published(rows, with_key=with_key) for rows in (sales, returns))
    return tag_feed(sales, SALES_FEED).unionByName(tag_feed(returns, RETURNS_FEED))


def prune_static(static: SourceTables, staging: str, store: int | None = DEFAULT_STORE) -> SourceTables:
    """Write the static sides once, cut to what a feed can join, and use those.

    A stream-static join reads its static side again in every micro-batch. Lines and
    prices are cut to allow-listed products and invoices to the feed's store, so each
    batch scans those small tables instead of the full ones. The cut tables keep the
    declared columns; they must be rebuilt when the static tables change.
    """
    spark = static.spark
    allowed = product_dimension(static.prd, static.prdtype, static.sku_allowlist).select("prdno")
    cut = {
        "pxaprd": static.pxaprd.join(allowed, "prdno", "left_semi"),
        "xaprd2": static.xaprd2.join(allowed, "prdno", "left_semi"),
        "inv": static.inv if store is None else static.inv.where(F.col("storeno") == F.lit(store)),
    }
    tables = {}
    for name, df in cut.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
        tables[name] = spark.read.schema(SOURCE_TABLES[name]).parquet(f"{staging}/{name}")
    return static.with_tables(**tables)


def run_feed_stream(
    static: SourceTables,
    sales_landing: str,
    returns_landing: str,
    destination: str,
    checkpoint: str,
    store: int | None = DEFAULT_STORE,
    max_files: int | None = None,
    staging: str | None = None,
) -> None:
    """Process every file available now, append to ``destination``, then stop.

    ``max_files`` bounds the files per micro-batch; by default each run takes all
    files that arrived since the last one in one batch. With ``staging`` the static
    sides are first cut to what the feeds can join (``prune_static``).
    """
    if staging is not None:
        static = prune_static(static, staging, store)
    stream = (
        feed_stream(static, sales_landing, returns_landing, store, max_files)
        .writeStream.format("parquet")
        .option("path", destination)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with sized_by_memory(static.spark):
        stream.start().awaitTermination()


def delivered(spark: SparkSession, destination: str) -> DataFrame:
    """Rows the stream has committed (the sink's log hides partial batches)."""
    return spark.read.parquet(destination)
