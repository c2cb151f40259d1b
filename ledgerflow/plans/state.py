"""Cursor jobs over the saved cursor history, and high-water marks of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import after_key
from ledgerflow.operators import cursor
from ledgerflow.operators.feeds import feed_rows
from ledgerflow.operators.reports import headers_after
from ledgerflow.plans.feeds import sources
from ledgerflow.plans.sync import SyncJob
from ledgerflow.session import new_work_folder


def cursor_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current cursor of every feed in the saved history."""
    return cursor.current_cursors(sources(spark, source_dir).feed_cursor)


def cursor_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save cursor state for a new destination and read it back.

    Both feeds keep their saved cursor; a feed without one starts at (0, 0, 0).
    """
    src = sources(spark, source_dir)
    job = SyncJob.at(src, new_work_folder(spark, "cursor-init"))
    job.init_state(src.feed_cursor)
    return cursor.current_cursors(job.cursors.history().where(F.col("feed").isin(list(cursor.FEEDS))))


def cursor_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits, distinct keys, regressions and save times per feed."""
    return cursor.cursor_audit(sources(spark, source_dir).feed_cursor)


def high_water_mark_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cursor and row count each first-run feed would commit."""
    src = sources(spark, source_dir)
    marks = [
        cursor.high_water_mark(feed_rows(src, feed)).select(F.lit(feed).alias("feed"), "*")
        for feed in cursor.FEEDS
    ]
    return marks[0].unionByName(marks[1])


def high_water_mark_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest sale-header key of every store, raw dates compared as integers."""
    pxa = sources(spark, source_dir).pxa.where(F.col("date").isNotNull())
    return cursor.high_water_marks_by(pxa, "storeno", "date", "time", "nfno").withColumnRenamed(
        "rows", "headers"
    )


def headers_after_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, the sale headers strictly after the current sales cursor."""
    src = sources(spark, source_dir)
    bound = cursor.read_cursor_values(src.feed_cursor)[cursor.SALES_FEED]
    after = src.pxa.where(after_key(["date", "time", "nfno"], bound))
    return headers_after(after)
