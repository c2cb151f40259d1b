"""Monitor arrivals: hourly counts of landed headers and movements, and late ones.

A streaming aggregation keyed by table and arrival hour keeps running counts in the
checkpointed state store. Each micro-batch's updated groups are appended with their
batch id; the current value of a group is its row from the greatest batch id. A
replayed batch appends the same values again, so the result stays exact. No
watermark is used: the state holds one small row per table and hour, and every row
is counted however out of order its file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import business_moment_seconds
from ledgerflow.sources.schemas import PXA, XALOG2
from ledgerflow.streaming.feed_stream import read_landing


def arrival_counts(landed: DataFrame, table: str, late_hours: float = 24.0) -> DataFrame:
    """Per arrival hour: rows, and rows whose business moment is over a day older."""
    moment = business_moment_seconds("date", "time")
    late = (F.unix_micros("loaded_at") - moment * 1_000_000) > F.lit(late_hours * 3.6e9)
    return landed.select(
        F.lit(table).alias("source_table"),
        F.date_trunc("hour", "loaded_at").alias("hour"),
        F.coalesce(late, F.lit(False)).cast("long").alias("late"),
    )


def run_arrivals_stream(
    spark: SparkSession,
    sales_landing: str,
    returns_landing: str,
    destination: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Count arrivals of everything available now, then stop."""
    landed = arrival_counts(read_landing(spark, sales_landing, PXA, max_files), "pxa").unionByName(
        arrival_counts(read_landing(spark, returns_landing, XALOG2, max_files), "xalog2")
    )
    counts = landed.groupBy("source_table", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("late").cast("long").alias("late_rows")
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(destination)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, destination: str) -> DataFrame:
    """The latest count of every table and hour."""
    updates = spark.read.parquet(destination)
    latest = F.max_by(F.struct("rows", "late_rows"), "batch_id")
    return updates.groupBy("source_table", "hour").agg(latest.alias("v")).select(
        "source_table", "hour", "v.rows", "v.late_rows"
    )
