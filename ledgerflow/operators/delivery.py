"""Retry-safe delivery: an append-only destination table and a cursor store.

The destination keeps every delivery under ``rows/attempt=<a>/feed=<f>/batch=<b>``.
A batch is named by what it delivers: ``after-<date>-<time>-<nfno>`` for an
increment (its starting cursor) and ``backfill-<start>-<end>`` for a window. An
attempt is noted in ``attempts`` before it is written. It becomes visible only when its
row is appended to the ``deliveries`` manifest, after its files are complete; readers
take the latest recorded attempt of each batch. So:

- a crash while writing leaves an unrecorded attempt that no reader sees;
- a crash after recording but before the cursor commit is repaired by the retry,
  which starts from the same cursor, finds the recorded batch and commits its
  high-water mark without writing the rows again;
- a repeated backfill records a newer attempt of the same batch, which replaces the
  earlier one for readers.

Nothing is ever deleted or rewritten; the cursor history and the manifest only grow.
The high-water mark and row count are measured from the files just written, never by
evaluating the extract again, which could see newer source rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import is_remote

from ledgerflow.functions.keys import committed_key
from ledgerflow.operators.cursor import CURSOR_SCHEMA, current_cursors
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD

#: How the batches of backfills and of repairs are named, before their own part.
BACKFILL, REPAIR = "backfill-", "repair-"

DELIVERY_COLUMNS = ["feed", "batch", "attempt"]

ROWS_SCHEMA = T.StructType(
    list(RECORD.fields)
    + [
        T.StructField("key_date", T.IntegerType()),
        T.StructField("key_time", T.IntegerType()),
        T.StructField("key_nfno", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in DELIVERY_COLUMNS]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("nfno", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

ATTEMPTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DELIVERY_COLUMNS] + [T.StructField("begun_at", T.TimestampType())]
)

HISTORY_SCHEMA = T.StructType(list(CURSOR_SCHEMA.fields) + [T.StructField("saved_at", T.TimestampType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}


def append_file(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append a few rows to the Parquet table at ``path`` as one file, so that all become visible at once.

    The file is written without a Spark job: a sync of thousands of runs notes each of them several times.
    """
    if is_remote():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        return
    kinds = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])
    data = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], kinds), data)
    context, name = spark.sparkContext, f"part-{uuid.uuid4().hex}.parquet"
    hidden, final = (context._jvm.org.apache.hadoop.fs.Path(path, n) for n in (f"_{name}", name))
    files = final.getFileSystem(context._jsc.hadoopConfiguration())
    out = files.create(hidden, False)
    try:
        out.write(data.getvalue().to_pybytes())
    finally:
        out.close()
    if not files.rename(hidden, final):
        raise OSError(f"could not write {final}")


def increment_batch(cursor: tuple[int, int, int]) -> str:
    return "after-{}-{}-{}".format(*cursor)


def backfill_batch(start: int, end: int) -> str:
    return f"{BACKFILL}{start}-{end}"


@dataclass(frozen=True)
class Delivery:
    """What one batch of one feed delivered: its row count and high-water mark."""

    feed: str
    batch: str
    rows: int
    key: tuple[int, int, int] | None


@dataclass(frozen=True)
class Written:
    """Batches whose rows are complete in the destination as ``attempt``, but not yet visible."""

    attempt: str
    deliveries: list[Delivery]


def _delivery(row, key) -> Delivery:
    mark = None if key is None or key["date"] is None else (int(key["date"]), int(key["time"]), int(key["nfno"]))
    return Delivery(row["feed"], row["batch"], int(row["rows"]), mark)


class CursorStore:
    """Append-only cursor history ``feed, date, time, nfno, saved_at`` at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._current: dict[str, tuple[int, int, int]] | None = None

    def history(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path, HISTORY_SCHEMA)

    def seed(self, history: DataFrame) -> None:
        """Copy an existing cursor history in (feed, key and save time only)."""
        history.select(*[f.name for f in HISTORY_SCHEMA.fields]).write.mode("append").parquet(self.path)
        self._current = None

    def current(self) -> dict[str, tuple[int, int, int]]:
        """Current cursor per feed present in the history (one row per feed).

        Read from the table once; this store's own commits keep it up to date.
        """
        if self._current is None:
            history = self.history()
            self._current = (
                {}
                if history is None
                else {
                    r["feed"]: (int(r["date"]), int(r["time"]), int(r["nfno"]))
                    for r in current_cursors(history).collect()
                }
            )
        return dict(self._current)

    def commit(self, cursors: dict[str, tuple[int, int, int]]) -> None:
        """Append one new state row per feed; older rows stay."""
        if not cursors:
            return
        current = self.current()
        now = _now()
        rows = [(feed, int(k[0]), int(k[1]), int(k[2]), now) for feed, k in cursors.items()]
        append_file(self.spark, self.path, rows, HISTORY_SCHEMA)
        for feed, key in cursors.items():
            key = (int(key[0]), int(key[1]), int(key[2]))
            if feed not in current or key > current[feed]:
                current[feed] = key
        self._current = current


class Destination:
    """Append-only destination table with a manifest of recorded deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"
        self.manifest_path = f"{self.root}/deliveries"
        self.attempts_path = f"{self.root}/attempts"

    def manifest(self) -> DataFrame | None:
        return read_or_none(self.spark, self.manifest_path, MANIFEST_SCHEMA)

    def recorded(self, prefix: str) -> dict[tuple[str, str], Delivery]:
        """The latest recorded delivery of every batch whose name begins with ``prefix``."""
        last = self._last().where(F.col("batch").startswith(prefix)).collect()
        return {(r["feed"], r["batch"]): _delivery(r, r) for r in last}

    def written(self) -> list[Written]:
        """Every recorded batch with its latest attempt, in the order of their names."""
        last = self._last().collect()
        return [Written(r["attempt"], [_delivery(r, r)]) for r in sorted(last, key=lambda r: (r["feed"], r["batch"]))]

    def _last(self) -> DataFrame:
        """The latest manifest row of every batch."""
        manifest = self.manifest()
        if manifest is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return manifest.groupBy("feed", "batch").agg(F.max_by(F.struct("*"), "saved_at").alias("last")).select("last.*")

    def write(self, rows: DataFrame, batches: list[tuple[str, str]]) -> str:
        """Write rows of the given (feed, batch) pairs as one new attempt; not yet
        visible to readers. Returns the attempt id."""
        attempt = f"a{uuid.uuid4().hex[:16]}"
        now = _now()
        begun = [(feed, batch, attempt, now) for feed, batch in batches]
        append_file(self.spark, self.attempts_path, begun, ATTEMPTS_SCHEMA)
        columns = [f.name for f in ROWS_SCHEMA.fields if f.name != "attempt"]
        rows.select(*columns).write.partitionBy("feed", "batch").parquet(f"{self.rows_path}/attempt={attempt}")
        return attempt

    def attempt_rows(self, attempt: str) -> DataFrame:
        """Rows of one attempt; only that attempt's folder is listed."""
        path = f"{self.rows_path}/attempt={attempt}"
        return self.spark.read.schema(ROWS_SCHEMA).option("basePath", self.rows_path).parquet(path)

    def measure(self, attempt: str) -> list[Delivery]:
        """Row count and high-water mark of every batch in an attempt, from its files."""
        marks = (
            self.attempt_rows(attempt)
            .groupBy("feed", "batch")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.max(committed_key(*KEY_COLUMNS)).alias("k"),
            )
            .collect()
        )
        return [_delivery(r, r["k"]) for r in marks]

    def record(self, attempt: str, deliveries: list[Delivery]) -> None:
        """Make an attempt's batches visible: append their manifest rows."""
        if not deliveries:
            return
        now = _now()
        rows = [
            (
                d.feed,
                d.batch,
                attempt,
                d.rows,
                None if d.key is None else d.key[0],
                None if d.key is None else d.key[1],
                None if d.key is None else d.key[2],
                now,
            )
            for d in deliveries
        ]
        append_file(self.spark, self.manifest_path, rows, MANIFEST_SCHEMA)

    def log(self) -> DataFrame:
        """The recorded delivery of every batch: its rows, greatest key and save time, and as
        ``attempt`` how many attempts it took. Attempts that a later one replaced are not listed."""
        last, begun = self._last(), read_or_none(self.spark, self.attempts_path, ATTEMPTS_SCHEMA)
        if begun is None:
            return last.withColumn("attempt", F.lit(None).cast("int"))
        tries = begun.select("feed", "batch", "begun_at").join(last.select("feed", "batch", "saved_at"), ["feed", "batch"])
        tries = tries.where("begun_at <= saved_at").groupBy("feed", "batch").agg(F.count("*").cast("int").alias("attempt"))
        return last.drop("attempt").join(tries, ["feed", "batch"]).select(MANIFEST_SCHEMA.names)

    def rows(self) -> DataFrame:
        """Visible rows: the latest recorded attempt of every batch."""
        data = read_or_none(self.spark, self.rows_path, ROWS_SCHEMA)
        if data is None:
            return self.spark.createDataFrame([], ROWS_SCHEMA)
        return data.join(self._last(), DELIVERY_COLUMNS, "left_semi")
