"""Read the landed Parquet copies of the source tables with their declared schemas.

A table lives at ``<root>/<name>.parquet``, a single file or a folder of part files.
Each read compares the files' own column names and types with the declaration and
refuses a mismatch instead of coercing it: a silently widened or renamed column would
corrupt cursors and joins downstream. Nullability is not compared.
"""

from __future__ import annotations

import weakref
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.schemas import SOURCE_TABLES


class SchemaMismatchError(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless the column names and their types agree.

    Parquet columns are read by name, so only their order may differ.
    """
    if sorted(_shape(found)) != sorted(_shape(declared)):
        raise SchemaMismatchError(
            f"table {name!r}: files have {_shape(found)}, declared {_shape(declared)}"
        )


# Files already checked against a declaration, per session.
_VERIFIED: "weakref.WeakKeyDictionary[SparkSession, set[tuple[str, str]]]" = weakref.WeakKeyDictionary()


def _one_file_per_schema(spark: SparkSession, files: list[str]) -> Iterator[str]:
    """For each different schema among ``files``, one file that has it; tasks read the footers."""
    if len(files) < 2:
        yield from files
        return

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = []
            for uri in batch.column("file").to_pylist():
                store, path = FileSystem.from_uri(uri)
                fields = pq.read_schema(path, filesystem=store)
                shapes.append(str(sorted((f.name, str(f.type)) for f in fields)))
            yield pa.record_batch([batch.column("file"), pa.array(shapes, pa.string())], ["file", "shape"])

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    shapes = listed.mapInArrow(footers, "file string, shape string").groupBy("shape").agg(F.min("file").alias("file"))
    for row in shapes.toLocalIterator():
        yield row.file


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    validate: bool = True,
    recheck: bool = False,
) -> DataFrame:
    """Read one source table with its declared schema.

    With ``validate`` the schema of every part file (from its Parquet footer, no data
    scan) must equal the declaration. A file is checked once per session, also when it
    arrives later, unless ``recheck`` asks for a fresh check. The data is read with the
    declared schema, so no inference runs at read time and Catalyst prunes columns and
    pushes filters into the scan.
    """
    declared = schema if schema is not None else SOURCE_TABLES[name]
    path = table_path(root, name)
    rows = spark.read.schema(declared).parquet(path)
    if validate:
        verified = _VERIFIED.setdefault(spark, set())
        kind = declared.simpleString()
        files = [f for f in rows.inputFiles() if recheck or (f, kind) not in verified]
        for file in _one_file_per_schema(spark, files):
            check_schema(name, spark.read.parquet(unquote(file)).schema, declared)
        verified.update((f, kind) for f in files)
    return rows


@dataclass
class SourceTables:
    """Lazily loaded source tables of one landing folder.

    Every accessor returns a fresh lazy DataFrame; nothing is cached, so each plan
    prunes the columns it needs from the scan.
    """

    spark: SparkSession
    root: str
    validate: bool = True
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def with_tables(self, **tables: DataFrame) -> "SourceTables":
        """The same sources with some tables replaced (a stream, a snapshot)."""
        return replace(self, overrides={**self.overrides, **tables})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name, validate=self.validate)

    @property
    def pxa(self) -> DataFrame:
        return self.table("pxa")

    @property
    def pxaprd(self) -> DataFrame:
        return self.table("pxaprd")

    @property
    def xaprd2(self) -> DataFrame:
        return self.table("xaprd2")

    @property
    def xalog2(self) -> DataFrame:
        return self.table("xalog2")

    @property
    def inv(self) -> DataFrame:
        return self.table("inv")

    @property
    def custp(self) -> DataFrame:
        return self.table("custp")

    @property
    def prd(self) -> DataFrame:
        return self.table("prd")

    @property
    def prdtype(self) -> DataFrame:
        return self.table("prdtype")

    @property
    def sku_allowlist(self) -> DataFrame:
        return self.table("sku_allowlist")

    @property
    def feed_cursor(self) -> DataFrame:
        return self.table("feed_cursor")


def load_sources(spark: SparkSession, root: str, validate: bool = True) -> SourceTables:
    return SourceTables(spark, root, validate)
