"""Reading the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder of part files) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
