"""The streaming sync as a job that a scheduler starts again and again.

Every start takes the header and movement files that landed since the last one, delivers
their rows and ends. Progress is in the stream's checkpoint. Each micro-batch is one batch of an
append-only destination, so one that is repeated after a stop replaces its first attempt.
``starts`` notes every start, and which attempts it wrote; so the delivered rows tell which start brought them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cursor import FEEDS
from ledgerflow.operators.delivery import Destination, read_or_none
from ledgerflow.operators.feeds import DEFAULT_STORE
from ledgerflow.sources.files import SourceTables
from ledgerflow.streaming.feed_stream import feed_stream, sized_by_memory

#: A start has one row without an attempt, and one for each micro-batch that it wrote.
STARTS = "run_no int, attempt string"


def run_scheduled_stream(
    static: SourceTables, sales_landing: str, returns_landing: str, folder: str, store: int | None = DEFAULT_STORE
) -> int:
    """Deliver what landed since the last start into ``folder`` and return this start's number, from 1 on."""
    spark = static.spark
    destination, starts = Destination(spark, f"{folder}/destination"), f"{folder}/starts"
    earlier = read_or_none(spark, starts, STARTS)
    run_no = 1 if earlier is None else earlier.agg(F.max("run_no")).first()[0] + 1

    def note(attempt: str | None) -> None:
        spark.createDataFrame([(run_no, attempt)], STARTS).coalesce(1).write.mode("append").parquet(starts)

    def deliver(rows: DataFrame, number: int) -> None:
        batch = f"stream-{number}"
        attempt = destination.write(rows.withColumn("batch", F.lit(batch)), [(feed, batch) for feed in FEEDS])
        note(attempt)
        destination.record(attempt, destination.measure(attempt))

    note(None)
    stream = feed_stream(static, sales_landing, returns_landing, store, with_key=True).writeStream
    stream = stream.foreachBatch(deliver).option("checkpointLocation", f"{folder}/checkpoint")
    with sized_by_memory(spark):
        stream.trigger(availableNow=True).start().awaitTermination()
    return run_no


def scheduled_rows(static: SourceTables, folder: str) -> DataFrame:
    """All delivered rows of ``folder``, each with the ``run_no`` of the start that delivered it."""
    starts = static.spark.read.schema(STARTS).parquet(f"{folder}/starts").where("attempt is not null")
    rows = Destination(static.spark, f"{folder}/destination").rows()
    return rows.join(starts, "attempt")
