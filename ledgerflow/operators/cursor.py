"""Cursor state: one append-only history of commits per feed.

The current cursor of a feed is its greatest ``(date, time, nfno)`` compared left to
right; older commits and repeated rows change nothing. All reductions are grouped
aggregates (partial, then final), never a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.keys import committed_key

SALES_FEED = "pxa"
RETURNS_FEED = "xalog2"
FEEDS: tuple[str, ...] = (SALES_FEED, RETURNS_FEED)
START_CURSOR: tuple[int, int, int] = (0, 0, 0)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("nfno", T.LongType()),
    ]
)


def _greatest_key(date: str = "date", time: str = "time", nfno: str = "nfno"):
    return F.max(F.struct(F.col(date).alias("date"), F.col(time).alias("time"), F.col(nfno).alias("nfno")))


def current_cursors(history: DataFrame) -> DataFrame:
    """``feed, date, time, nfno``: the greatest key of every feed in the history."""
    return (
        history.groupBy("feed")
        .agg(_greatest_key().alias("k"))
        .select("feed", "k.date", "k.time", "k.nfno")
    )


def read_cursor_values(
    history: DataFrame | None, feeds: Sequence[str] = FEEDS, start: tuple[int, int, int] = START_CURSOR
) -> dict[str, tuple[int, int, int]]:
    """The current cursor of each job feed as Python literals (one row per feed).

    Literals let the cursor predicate reach the scans as pushed filters. Without a
    history every feed starts at ``start``.
    """
    out = {f: start for f in feeds}
    if history is None:
        return out
    for r in current_cursors(history.where(F.col("feed").isin(list(feeds)))).collect():
        out[r["feed"]] = (int(r["date"]), int(r["time"]), int(r["nfno"]))
    return out


def high_water_mark(rows: DataFrame) -> DataFrame:
    """``date, time, nfno, rows`` of a delivered batch, in one aggregate.

    The greatest raw key as one ordered tuple, a null time or invoice read as -1;
    all nulls and a count of 0 for an empty batch.
    """
    return rows.agg(
        F.max(committed_key("key_date", "key_time", "key_nfno")).alias("k"),
        F.count(F.lit(1)).alias("rows"),
    ).select("k.date", "k.time", "k.nfno", "rows")


def high_water_marks_by(rows: DataFrame, group: str, date: str, time: str, nfno: str) -> DataFrame:
    """Greatest key per group, null time or invoice read as -1, plus the row count."""
    return (
        rows.groupBy(group)
        .agg(F.max(committed_key(date, time, nfno)).alias("k"), F.count(F.lit(1)).alias("rows"))
        .select(group, "k.date", "k.time", "k.nfno", "rows")
    )


def cursor_audit(history: DataFrame) -> DataFrame:
    """Per feed: commits, distinct keys, regressions, first and last save time.

    A regression is a commit whose key is strictly below the greatest key among the
    same feed's commits saved strictly earlier. The window is partitioned by feed;
    the history holds one row per commit, so each partition stays small.
    """
    key = F.struct("date", "time", "nfno")
    micros = F.unix_micros("saved_at")
    earlier = (
        Window.partitionBy("feed")
        .orderBy(micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = history.withColumn("k", key).withColumn("prior", F.max("k").over(earlier))
    return flagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("date", "time", "nfno").alias("distinct_keys"),
        F.sum(F.when(F.col("k") < F.col("prior"), 1).otherwise(0)).cast("long").alias("regressions"),
        F.min("saved_at").alias("first_saved"),
        F.max("saved_at").alias("last_saved"),
    )
