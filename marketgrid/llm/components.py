"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 500_000


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest linked node of each of the nodes 0 to ``n`` - 1, for links that fit in one task."""
    parent = list(range(n))
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        while parent[j] != j:
            parent[j] = j = parent[parent[j]]
        parent[max(i, j)] = min(i, j)
    for i in range(n):
        parent[i] = parent[parent[i]]
    return np.array(parent, np.int64)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars: each node with the smallest one that it reaches there."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ends = [table.column(c).combine_chunks() for c in ("a", "b")]
    both = pa.concat_arrays(ends)
    fields = [f.to_numpy(zero_copy_only=False) for f in (both.flatten() if pa.types.is_struct(both.type) else [both])]
    order = np.lexsort(fields[::-1])
    new = np.append(True, np.any([f[order[1:]] != f[order[:-1]] for f in fields], axis=0))
    node = np.empty(len(both), np.int64)
    node[order] = np.cumsum(new) - 1
    root = local_roots(int(new.sum()), node[: len(table)], node[len(table) :])
    linked = np.flatnonzero(root != np.arange(len(root)))
    at = order[new]
    yield pa.RecordBatch.from_arrays([both.take(pa.array(at[linked])), both.take(pa.array(at[root[linked]]))], ["a", "b"])


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs under one other, which hangs under none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("under"), F.lit(0).alias("over"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("under").alias("under"), F.max("over").alias("over")).where("under + over > 1 AND under > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (a, b), as rows (node, component).

    Nodes are integers, or structs of integers without nulls. Tasks of about ``LINKS_PER_TASK``
    links first reduce them to stars. Then nodes hang themselves under the smallest node they
    know, first their larger neighbours and then their smaller ones, until every component is
    one star. Each round is checkpointed. Links of a node to itself keep it in the result.
    """
    def pairs(a, b):
        return F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))

    links = links.where("a IS NOT NULL AND b IS NOT NULL").select(pairs(F.col("a"), F.col("b")).alias("p")).select("p.*").distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    links = links.where("a > b")
    links = links.repartition(1 + links.count() // LINKS_PER_TASK).mapInArrow(_stars, links.schema).checkpoint()
    while not _are_stars(links):
        both = links.select("a", "b").union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
        links = small.select("p.*").where("a > b").distinct().checkpoint()
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
