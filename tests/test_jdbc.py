"""The JDBC reader's split and schema handling, with the database calls stubbed.

No database runs here: ``DataFrameReader.jdbc`` is replaced by a stub that answers
the bounds query and serves the table from the Parquet copy, recording the split it
was asked for.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from conftest import data_root
from ledgerflow.sources.files import read_table
from ledgerflow.sources.jdbc import read_table_jdbc, table_counts


@pytest.fixture()
def stub_jdbc(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.01")
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append({"table": table, "column": column, "lower": lowerBound, "upper": upperBound, "parts": numPartitions})
        if table.startswith("(SELECT MIN("):
            name = table.split(" FROM ")[1].split(")")[0]
            col = table.split("MIN(")[1].split(")")[0]
            return read_table(spark, folder, name).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
        return read_table(spark, folder, table)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return folder, calls


def test_range_split_on_the_numeric_key(spark, stub_jdbc):
    folder, calls = stub_jdbc
    df = read_table_jdbc(spark, "jdbc:example://db", "pxa", num_partitions=16)
    split = [c for c in calls if c["table"] == "pxa"][0]
    lo, hi = read_table(spark, folder, "pxa").agg(F.min("xano"), F.max("xano")).first()
    assert (split["column"], split["lower"], split["upper"], split["parts"]) == ("xano", lo, hi + 1, 16)
    assert df.schema == read_table(spark, folder, "pxa").schema


def test_counts_match_the_file_copy(spark, stub_jdbc):
    folder, _ = stub_jdbc
    tables = {t: read_table_jdbc(spark, "jdbc:example://db", t) for t in ("pxa", "inv", "prd")}
    files = {t: read_table(spark, folder, t) for t in tables}
    got = {r["table_name"]: (r["rows"], r["distinct_rows"]) for r in table_counts(tables).collect()}
    want = {r["table_name"]: (r["rows"], r["distinct_rows"]) for r in table_counts(files).collect()}
    assert got == want


def test_settled_key_keeps_rows_without_a_key(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "no int, name string")
    bounds = rows.agg(F.min("no").alias("lo"), F.max("no").alias("hi"))
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda self, url, table, **options: bounds if table.startswith("(") else rows
    )
    kept = read_table_jdbc(spark, "jdbc:example://db", "prdtype", num_partitions=1, schema=rows.schema, upper_key=("no", 1))
    assert {r["name"] for r in kept.collect()} == {"a", "c"}
