"""Read source tables from a relational database with parallel range reads.

Each table is split on a numeric column into ``num_partitions`` ranges read by
separate tasks; the bounds come from one ``MIN``/``MAX`` query the database answers.
The ranges only shape the split: rows outside them still land in the first or last
range, so nothing is lost. Reads are pushed down: Spark sends the selected columns
and simple filters (the cursor predicate among them) to the database.

Parallel reads are separate transactions, not one snapshot. So ``DatabaseTables`` chooses
one settled business day before it reads anything, and takes no header or movement of a later
one: a sale whose lines are still being written is left whole to a later run, and as no
delivered key is later than that day, the cursor stays before it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.files import SourceTables, read_table
from ledgerflow.sources.schemas import SOURCE_TABLES

# Numeric split column of each source table.
SPLIT_COLUMNS = {
    "pxa": "xano",
    "pxaprd": "xano",
    "xaprd2": "xano",
    "xalog2": "xano",
    "inv": "auxLong1",
    "custp": "no",
    "prd": None,
    "prdtype": "no",
    "sku_allowlist": "prdno",
    "feed_cursor": "date",
}


def _bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 64,
    schema: T.StructType | None = None,
    upper_key: tuple[str, int] | None = None,
) -> DataFrame:
    """One source table over JDBC, split into parallel range reads.

    The result is cast to the declared schema so that it equals the Parquet copy
    column for column. ``upper_key`` ``(column, value)`` keeps rows at or below a
    settled key, and those without one.
    """
    properties = dict(properties or {})
    declared = schema or SOURCE_TABLES[table]
    column = SPLIT_COLUMNS.get(table)
    bounds = _bounds(spark, url, table, column, properties) if column else None
    if bounds is None or num_partitions <= 1:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, min(num_partitions, hi - lo + 1)),
            properties=properties,
        )
    if upper_key is not None:
        key = F.col(upper_key[0])
        df = df.where(key.isNull() | (key <= F.lit(upper_key[1])))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


#: Connection properties taken from the session, as ``spark.ledgerflow.jdbc.<name>``.
CONNECTION_PROPERTIES = ("user", "password", "driver", "fetchsize")


#: Tables that the feeds keep themselves, beside those of the business system.
OWN_TABLES = ("sku_allowlist", "feed_cursor")


def settled_day(spark: SparkSession) -> int:
    """The last business date (``yyyyMMdd``) whose transactions are complete.

    It is the setting ``spark.ledgerflow.jdbc.until``, or else the day before today (UTC).
    """
    yesterday = dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)
    return int(spark.conf.get("spark.ledgerflow.jdbc.until", None) or f"{yesterday:%Y%m%d}")


@dataclass
class DatabaseTables(SourceTables):
    """The source tables of a database; ``root`` is its JDBC URL.

    ``until`` is the last business date to read, by default the settled day when this is made:
    movements and headers of later dates may still be changing. Rows without a date are
    always read. The allow-list and saved cursors come from the folder that the setting
    ``spark.ledgerflow.lists`` names, if any, and else from the database too.
    """

    until: int | None = None

    def __post_init__(self) -> None:
        self.until = self.until or settled_day(self.spark)

    def table(self, name: str) -> DataFrame:
        lists = self.spark.conf.get("spark.ledgerflow.lists", None)
        if name not in self.overrides and lists and name in OWN_TABLES:
            self.overrides[name] = read_table(self.spark, lists, name)
        if name not in self.overrides:
            settings = {p: self.spark.conf.get(f"spark.ledgerflow.jdbc.{p}", None) for p in CONNECTION_PROPERTIES}
            properties = {p: value for p, value in settings.items() if value is not None}
            settled = ("date", self.until) if name in ("pxa", "xalog2") else None
            self.overrides[name] = read_table_jdbc(self.spark, self.root, name, properties, upper_key=settled)
        return self.overrides[name]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and distinct whole rows, to compare a copy with its source."""
    from ledgerflow.operators.quality import redelivered_rows

    return redelivered_rows(tables).select("table_name", "rows", "distinct_rows")
