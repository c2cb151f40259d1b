"""Joins that no frequent key can burden."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in this many rows; so there are fewer such keys than this.
FREQUENT_SHARE = 1000


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``table`` but ``count``; nulls where a key isn't in the table.

    ``table`` holds each key once and says in ``count`` how many rows have it. The few
    frequent keys are sent to all tasks, so their rows stay where they are; only the
    rows of other keys may be shuffled by key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * FREQUENT_SHARE > total
    frequent = F.broadcast(table.where(often).drop(count))
    others = rows.join(frequent.select(key), key, "left_anti").join(table.where(~often).drop(count), key, "left")
    return rows.join(frequent, key).unionByName(others)
