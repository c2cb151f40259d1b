"""Connected components of a link table, by DataFrame joins only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.work_tables import written


def downward(links: DataFrame) -> DataFrame:
    """Every link (two columns) once, as (u, v) from its larger to its smaller end."""
    a, b = links.columns
    u, v = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    return links.where(F.col(a) != F.col(b)).select(u, v).distinct()


def contracted(edges: DataFrame, write: Callable[[DataFrame, str], DataFrame] = written) -> DataFrame:
    """Downward ``edges`` with the same components but shorter paths.

    All neighbours of a node are hung on the least one among them, first the larger
    neighbours, then the smaller. A node with very many links is only met in a partial
    minimum and in joins that adaptive execution can split.
    """
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    larger = downward(both.where("v > u").join(least, "u").select("v", "m"))
    least = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = larger.join(least, "u").select("v", "m")
    return write(downward(smaller.union(least)), "links")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node of downward ``edges`` hangs on one other at most, which itself hangs on none."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > least").count() == 0


def connected_components(links: DataFrame, write: Callable[[DataFrame, str], DataFrame] = written) -> DataFrame:
    """(id, component) for every id in ``links``; a component is named by its least id.

    Contraction shrinks the paths of any component to stars in logarithmically many passes.
    """
    edges = contracted(write(downward(links), "links"), write)
    while not _all_stars(edges):
        edges = contracted(edges, write)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
