"""Extract jobs: each takes a session and the landing folder and returns a lazy
DataFrame of the published rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED, START_CURSOR, read_cursor_values
from ledgerflow.operators.feeds import DEFAULT_BACKFILL_WINDOW, feed_extract
from ledgerflow.operators.products import allowed_products
from ledgerflow.operators.records import published, returns_rows, sales_rows
from ledgerflow.session import apply_job_conf
from ledgerflow.sources.files import SourceTables, load_sources
from ledgerflow.sources.jdbc import DatabaseTables


def sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """Apply the job settings and open the landing folder, or the database of a JDBC URL."""
    apply_job_conf(spark)
    if source_dir.startswith("jdbc:"):
        return DatabaseTables(spark, source_dir)
    return load_sources(spark, source_dir)


def sales_record_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched sales record of every sale line of every store and product."""
    return published(sales_rows(sources(spark, source_dir)), with_store=True)


def returns_record_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched return record of every negative movement, any store or product."""
    return published(returns_rows(sources(spark, source_dir)), with_store=True)


def sales_extract_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-run sales feed: store 1, allow-listed, after cursor (0, 0, 0)."""
    return feed_extract(sources(spark, source_dir), SALES_FEED, after=START_CURSOR)


def returns_extract_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-run returns feed: store 1, allow-listed, after cursor (0, 0, 0)."""
    return feed_extract(sources(spark, source_dir), RETURNS_FEED, after=START_CURSOR)


def _incremental(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    src = sources(spark, source_dir)
    cursor = read_cursor_values(src.feed_cursor)[feed]
    return feed_extract(src, feed, after=cursor)


def sales_extract_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows strictly after the current saved sales cursor."""
    return _incremental(spark, source_dir, SALES_FEED)


def returns_extract_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows strictly after the current saved returns cursor."""
    return _incremental(spark, source_dir, RETURNS_FEED)


def sales_extract_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales feed over the January 2026 backfill window; cursors are not used."""
    return feed_extract(sources(spark, source_dir), SALES_FEED, window=DEFAULT_BACKFILL_WINDOW)


def returns_extract_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns feed over the backfill window, with the backfill's amount sign."""
    return feed_extract(sources(spark, source_dir), RETURNS_FEED, window=DEFAULT_BACKFILL_WINDOW)


def sales_extract_all_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-run sales feed of every store at once, tagged with the header's store."""
    return feed_extract(
        sources(spark, source_dir), SALES_FEED, after=START_CURSOR, store=None, with_store=True
    )


def returns_extract_all_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-run returns feed of every store, each with an invoice in its own store."""
    return feed_extract(
        sources(spark, source_dir), RETURNS_FEED, after=START_CURSOR, store=None, with_store=True
    )


def allowed_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog products the feeds may publish, with their category."""
    src = sources(spark, source_dir)
    return allowed_products(src.prd, src.prdtype, src.sku_allowlist)
