"""Intermediate results as tables in the cluster's shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_work_folder

#: Shuffle files go when the query that made them ends, not when the driver next collects garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a Parquet table in the cluster's shared work folder.

    It is computed once, survives lost executors and cuts the lineage of iterative jobs.
    """
    return _write(rows, new_work_folder(rows.sparkSession, purpose))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``written`` whose tables are removed when the block ends.

    What is to outlast the block must be written by ``written`` before that.
    """
    made = []

    def write(rows: DataFrame, purpose: str) -> DataFrame:
        made.append(new_work_folder(spark, purpose))
        return _write(rows, made[-1])

    try:
        yield write
    finally:
        context = spark.sparkContext
        for path in map(context._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
