"""Standing jobs: each run adds what is new to a lasting folder and returns all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.feeds import sources
from ledgerflow.plans.sync import SyncJob
from ledgerflow.sources.files import table_path
from ledgerflow.sources.schemas import RECORD_COLUMNS
from ledgerflow.streaming.feed_stream import delivered, run_feed_stream
from ledgerflow.streaming.scheduled import run_scheduled_stream, scheduled_rows


def sync(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Deliver both feeds' rows after the cursors saved in ``folder``; the first run takes all."""
    job = SyncJob.at(sources(spark, source_dir), folder)
    job.init_state()
    job.run_incremental()
    return job.delivered_rows()


def stream(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Deliver the rows of all header and movement files that landed since the last run, late ones too."""
    headers, movements = (table_path(source_dir, name) for name in ("pxa", "xalog2"))
    run_feed_stream(sources(spark, source_dir), headers, movements, f"{folder}/rows", f"{folder}/checkpoint")
    return delivered(spark, f"{folder}/rows")


def scheduled_stream(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Like ``stream``, for a scheduler: each row also tells which start (``run_no``) delivered it."""
    headers, movements = (table_path(source_dir, name) for name in ("pxa", "xalog2"))
    src = sources(spark, source_dir)
    run_scheduled_stream(src, headers, movements, folder)
    return scheduled_rows(src, folder).select("feed", *RECORD_COLUMNS, "run_no")


DELIVERIES = {"sync": sync, "stream": stream, "scheduled_stream": scheduled_stream}
