"""Publishing jobs: the incremental batch of a feed as a chunked text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED, read_cursor_values
from ledgerflow.operators.delivery import CursorStore, increment_batch
from ledgerflow.operators.feeds import feed_rows
from ledgerflow.operators.publish import (
    number_chunks,
    read_export_rows,
    render_text,
    write_chunks,
    write_export,
)
from ledgerflow.operators.reports import summarize_chunks
from ledgerflow.plans.feeds import sources
from ledgerflow.session import new_work_folder
from ledgerflow.sources.files import SourceTables
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD_COLUMNS


def publish_increment(
    src: SourceTables,
    feed: str,
    export: str,
    cursors: CursorStore,
    chunk_size: int = 100,
) -> int:
    """Publish one feed's rows after its saved cursor, then commit the new cursor.

    Nothing is written and the cursor stays when the batch is empty. The batch folder
    is named by its starting cursor. The committed key is the batch's high-water mark
    measured from the rendered rows' raw keys.
    """
    cursor = cursors.current()[feed]
    rows = feed_rows(src, feed, after=cursor).select(*RECORD_COLUMNS, *KEY_COLUMNS)
    written, key = write_export(src.spark, rows, export, increment_batch(cursor), chunk_size)
    if written and key is not None:
        cursors.commit({feed: key})
    return written


def _publish_job(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    src = sources(spark, source_dir)
    folder = new_work_folder(spark, f"publish-{feed}")
    cursors = CursorStore(spark, f"{folder}/cursors")
    cursors.seed(src.feed_cursor)
    export = f"{folder}/export"
    publish_increment(src, feed, export, cursors)
    return read_export_rows(spark, export).select(*RECORD_COLUMNS)


def publish_sales_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales increment as text; returns the data rows written."""
    return _publish_job(spark, source_dir, SALES_FEED)


def publish_returns_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the returns increment as text; returns the data rows written."""
    return _publish_job(spark, source_dir, RETURNS_FEED)


def export_feed_chunks(spark: SparkSession, source_dir: str, chunk_size: int = 100) -> DataFrame:
    """Write the sales increment as chunked export parts and summarise each chunk.

    The rows are numbered once; the parts written and the summary returned both come
    from that numbering.
    """
    src = sources(spark, source_dir)
    cursor = read_cursor_values(src.feed_cursor)[SALES_FEED]
    rows = feed_rows(src, SALES_FEED, after=cursor).select(*RECORD_COLUMNS, *KEY_COLUMNS)
    numbered = number_chunks(render_text(rows), chunk_size)
    folder = new_work_folder(spark, "export-chunks")
    write_chunks(spark, numbered, f"{folder}/export", increment_batch(cursor))
    return summarize_chunks(numbered)
