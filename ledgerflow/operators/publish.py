"""Render a feed batch as export text and write it as a chunked CSV export.

Every value becomes text: integers in plain decimal, dates ``yyyy-MM-dd``, doubles
in plain decimal notation (never an exponent) that reads back as the same double,
other text unchanged with its spaces, and every null as the empty string.

The export folder holds one ``header`` part (the column names, written only into an
empty export and only for a non-empty batch) and one folder per delivered batch with
one CSV part per chunk of at most ``chunk_size`` rows, numbered in raw key order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import iso_text
from ledgerflow.functions.keys import committed_key
from ledgerflow.operators.ordering import with_row_index
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD, RECORD_COLUMNS

# CSV options that keep text exactly: no trimming, quotes doubled, empty stays empty.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}

DELIVERIES = "batch string, attempt string, saved_at timestamp"
TEXT_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])


def plain_number(x: Column) -> Column:
    """A double as plain decimal text without exponent or trailing zeros."""
    fixed = x.cast("decimal(38,10)").cast("string")
    # Without ANSI mode Spark writes a zero of this scale as 0E-10.
    return F.when(x == 0, "0").otherwise(F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ""))


def render_text(rows: DataFrame) -> DataFrame:
    """The 15 record columns as export text, nulls blanked; other columns kept."""
    rendered = []
    for f in RECORD.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            text = iso_text(c)
        elif isinstance(f.dataType, T.DoubleType):
            text = plain_number(c)
        else:
            text = c.cast("string")
        rendered.append(F.coalesce(text, F.lit("")).alias(f.name))
    extra = [c for c in rows.columns if c not in RECORD_COLUMNS]
    return rows.select(*rendered, *extra)


def number_chunks(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``position`` (raw key order, nulls first) and ``chunk_no`` to rows."""
    order = [F.col(c).asc_nulls_first() for c in KEY_COLUMNS]
    return with_row_index(rows, order, "position").withColumn(
        "chunk_no", (F.floor((F.col("position") - 1) / F.lit(chunk_size)) + 1).cast("int")
    )


def write_export(
    spark: SparkSession, rows: DataFrame, export: str, batch: str, chunk_size: int = 100
) -> tuple[int, tuple[int, int, int] | None]:
    """Render, number and append one batch to a CSV export (see ``write_chunks``)."""
    return write_chunks(spark, number_chunks(render_text(rows), chunk_size), export, batch)


def write_chunks(
    spark: SparkSession, numbered: DataFrame, export: str, batch: str
) -> tuple[int, tuple[int, int, int] | None]:
    """Append numbered, rendered rows to a CSV export; return count and high-water mark.

    The rows were numbered once into a checkpoint, so the count, the key and the
    files all describe the same rows. The header is written first, only if the
    export holds no header yet; the batch is then written with one part per chunk,
    as an attempt that counts once it is listed below ``deliveries``. So a run that
    stopped anywhere can be repeated: the latest listed attempt of a batch is its
    content. An empty batch writes nothing at all.
    """
    stats = numbered.agg(
        F.count(F.lit(1)).alias("rows"), F.max(committed_key(*KEY_COLUMNS)).alias("k")
    ).first()
    count = int(stats["rows"])
    if count == 0:
        return 0, None
    k = stats["k"]
    key = (int(k["date"]), int(k["time"]), int(k["nfno"]))
    if not read_export_header(spark, export):
        spark.createDataFrame([tuple(RECORD_COLUMNS)], TEXT_RECORD).coalesce(1).write.options(
            **CSV_OPTIONS
        ).mode("append").csv(f"{export}/header")
    attempt = f"a{uuid.uuid4().hex[:16]}"
    (
        numbered.repartition("chunk_no")
        .sortWithinPartitions("chunk_no", "position")
        .select(*RECORD_COLUMNS, "chunk_no")
        .write.options(**CSV_OPTIONS)
        .partitionBy("chunk_no")
        .csv(f"{export}/batch={batch}/attempt={attempt}")
    )
    delivery = [(batch, attempt, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(delivery, DELIVERIES).write.mode("append").parquet(f"{export}/deliveries")
    return count, key


def read_export_rows(spark: SparkSession, export: str) -> DataFrame:
    """Data rows of every batch of an export, as text, with ``batch`` and ``chunk_no``."""
    schema = T.StructType(
        list(TEXT_RECORD.fields)
        + [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]
        + [T.StructField("chunk_no", T.IntegerType())]
    )
    try:
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine="true")
            .option("basePath", export)
            .csv(f"{export}/batch=*")
        )
        listed = spark.read.schema(DELIVERIES).parquet(f"{export}/deliveries")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema).drop("attempt")
        raise
    latest = listed.groupBy("batch").agg(F.max_by("attempt", "saved_at").alias("attempt"))
    df = df.join(latest, ["batch", "attempt"], "left_semi")
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RECORD_COLUMNS], "batch", "chunk_no")


def read_export_header(spark: SparkSession, export: str) -> list[list[str]]:
    """The header lines of an export (normally exactly one)."""
    try:
        lines = spark.read.text(f"{export}/header").collect()
    except AnalysisException:
        return []
    return [r[0].split(",") for r in lines]
