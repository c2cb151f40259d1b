"""Composite cursor keys ``(date, time, invoice)`` and the predicates built on them.

A cursor is a strict high-water mark compared left to right. The predicate is kept as
an expanded OR chain of plain comparisons, which Parquet and JDBC scans accept as
pushed filters, unlike a struct comparison. Comparisons with null are false, so a row
with a null date never passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import col_of

# A null time or invoice is stored as -1 in a committed cursor so it sorts first.
NULL_KEY_PART = -1


def after_key(columns: Sequence[Column | str], bound: Sequence[int]) -> Column:
    """Rows whose key is strictly after ``bound``, lexicographically.

    For ``(d, t, n)`` and bound ``(D, T, N)``: ``d > D OR (d = D AND t > T) OR
    (d = D AND t = T AND n > N)``. Works for any key length.
    """
    cols = [col_of(c) for c in columns]
    if len(cols) != len(bound) or not cols:
        raise ValueError("key columns and bound must have the same, non-zero length")
    clauses = []
    for i, c in enumerate(cols):
        clause = c > F.lit(bound[i])
        for j in range(i):
            clause = (cols[j] == F.lit(bound[j])) & clause
        clauses.append(clause)
    predicate = clauses[0]
    for clause in clauses[1:]:
        predicate = predicate | clause
    return predicate


def key_lower_bound(column: Column | str, bound: Sequence[int]) -> Column:
    """The implied ``first >= bound[0]`` of a cursor predicate.

    Lets a scan prune before a join completes the key from another table.
    """
    return col_of(column) >= F.lit(bound[0])


def in_date_window(date_key: Column | str, start: int, end: int) -> Column:
    """Raw integer date within ``[start, end]``; null stays out."""
    return col_of(date_key).between(F.lit(start), F.lit(end))


def committed_key(date: Column | str, time: Column | str, nfno: Column | str) -> Column:
    """The key as a cursor stores it: a struct with null time or invoice read as -1.

    Structs compare field by field, so ``max`` of this struct is the greatest key as
    one ordered tuple, never three separate maxima.
    """
    return F.struct(
        col_of(date).alias("date"),
        F.coalesce(col_of(time), F.lit(NULL_KEY_PART)).cast("int").alias("time"),
        F.coalesce(col_of(nfno), F.lit(NULL_KEY_PART)).cast("long").alias("nfno"),
    )


def key_order(columns: Sequence[Column | str]) -> list[Column]:
    """Ascending sort expressions, nulls first, as a delivery order."""
    return [col_of(c).asc_nulls_first() for c in columns]
