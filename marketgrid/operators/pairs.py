"""Pairs of symbols, formed from their returns where the pair rows are read.

The symbols of a universe are dealt to buckets and the windows to spans. A task gets the returns of two
buckets over one span and gives the pairs of each window, a few rows of the matrix at a time. Only
returns are shuffled, which grow with the symbols; pair rows, which grow with their square, go straight
to the next step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import RollingWindows

# The grouped step travels to executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN_WINDOWS = 24  # windows of one task
STRIP_PAIRS = 200_000  # pairs that a task holds at once, about

SCHEMA = "universe string, window_id int, a string, b string, cov double, corr double"
MODE_COLUMNS = ", eigenvalue double, v_a double, v_b double"


@dataclass
class Strip:
    """Some pairs of one window. ``a`` and ``b`` are positions among ``names``, which are in order.

    ``corr`` is NaN where it is undefined. ``eigenvalue`` and ``loading`` (by position) are the window's market mode, if given.
    """

    universe: str
    window_id: int
    names: pa.Array
    a: np.ndarray
    b: np.ndarray
    cov: np.ndarray
    corr: np.ndarray
    eigenvalue: float = 0.0
    loading: np.ndarray | None = None

    def rows(self) -> pa.RecordBatch:
        n = len(self.a)
        out = {
            "universe": pa.repeat(self.universe, n), "window_id": pa.repeat(pa.scalar(self.window_id, pa.int32()), n),
            "a": self.names.take(pa.array(self.a)), "b": self.names.take(pa.array(self.b)), "cov": pa.array(self.cov), "corr": pa.array(self.corr, mask=np.isnan(self.corr)),
        }
        if self.loading is not None:
            out |= {"eigenvalue": np.full(n, self.eigenvalue), "v_a": self.loading[self.a], "v_b": self.loading[self.b]}
        return pa.RecordBatch.from_pydict(out)


# What a task does with its pairs, strip by strip and window by window, and the schema of the rows it gives.
Step = tuple[Callable[[Iterator[Strip]], Iterator[pa.RecordBatch]], str]


def _strips_of(lookback: int, blocks: int, step: int, with_modes: bool):
    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[Strip]:
        table = pa.Table.from_batches(batches)
        series, members = table.filter(pc.is_valid(table["v"])), table.filter(pc.is_valid(table["window_id"]))
        names = members["symbol"].combine_chunks().unique()
        names = names.take(pc.sort_indices(names))
        row = pc.index_in(series["symbol"].combine_chunks(), names)
        series, row = series.filter(pc.is_valid(row)), row.drop_null().to_numpy()
        if not len(row):
            return
        universe = members["universe"][0].as_py()
        left, right = members["left"][0].as_py(), members["right"][0].as_py()
        block = series["block"].to_numpy()
        first = block.min()
        values = series["v"].combine_chunks().flatten().to_numpy().reshape(len(row), -1)
        x = np.zeros((len(names), np.ptp(block) + blocks, values.shape[1]))
        x[row, block - first] = values

        at = pc.index_in(members["symbol"].combine_chunks(), names).to_numpy()
        window, bucket, mean, moves = (members[c].to_numpy() for c in ("window_id", "bucket", "mean", "moves"))
        if with_modes:
            value, loading = (members[c].to_numpy() for c in ("eigenvalue", "loading"))
        order = np.lexsort((at, window))
        for rows in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
            start = int(window[rows[0]]) * step - first
            y = x[at[rows], start : start + blocks].reshape(len(rows), -1)
            # a constant series is exactly 0, whatever rounding leaves of it
            y = np.where(moves[rows, None], y - mean[rows, None], 0.0)
            variance = (y * y).sum(axis=1) / lookback
            ends = [np.flatnonzero(bucket[rows] == side) for side in (left, right)]
            strip = max(1, STRIP_PAIRS // max(1, len(ends[1])))
            for top in range(0, len(ends[0]), strip):
                own = ends[0][top : top + strip]
                cov = (y[own] @ y[ends[1]].T / lookback).ravel()
                a, b = np.repeat(own, len(ends[1])), np.tile(ends[1], len(own))
                if left == right:
                    once = a <= b
                    a, b, cov = a[once], b[once], cov[once]
                else:
                    a, b = np.minimum(a, b), np.maximum(a, b)
                cov = np.where(a == b, variance[a], cov)
                defined = (variance[a] > 0) & (variance[b] > 0)
                corr = np.clip(cov / np.sqrt(np.where(defined, variance[a] * variance[b], 1.0)), -1.0, 1.0)
                found = Strip(universe, int(window[rows[0]]), names, at[rows[a]], at[rows[b]], cov, np.where(defined, np.where(a == b, 1.0, corr), np.nan))
                if with_modes:
                    found.eigenvalue, found.loading = float(value[rows[0]]), np.zeros(len(names))
                    found.loading[at[rows]] = loading[rows]
                yield found

    return strips


def in_spans(vectors: DataFrame, rw: RollingWindows, windows: int) -> DataFrame:
    """Each block once for every universe and span of ``windows`` windows that needs it: universe, span, symbol, block, v.

    ``vectors`` has symbol, block, v (the block's returns in order) and universes.
    """
    blocks, step = rw.blocks_per_window, rw.blocks_per_step
    apart = windows * step  # blocks between the starts of two spans
    spans = F.sequence(F.greatest(F.lit(0), F.ceil((F.col("block") - blocks + 1 + step) / apart) - 1).cast("int"), F.floor(F.col("block") / apart).cast("int"))
    used = vectors.where(F.pmod("block", F.lit(step)) < blocks) if step > blocks else vectors
    series = used.select("symbol", "block", "v", F.explode("universes").alias("universe"), spans.alias("spans"))
    return series.select("universe", "symbol", "block", "v", F.explode("spans").alias("span"))


def window_pairs(vectors: DataFrame, members: DataFrame, rw: RollingWindows, buckets: int, then: Step | None = None) -> DataFrame:
    """Population covariance and correlation of every pair a <= b of a (universe, window).

    ``vectors`` has symbol, block, v (the block's returns in order) and universes; ``members`` has universe,
    window_id, symbol, mean and moves (whether the returns vary). If it also has eigenvalue and loading, each pair
    gets them as eigenvalue, v_a and v_b. With ``then``, the pairs go through that step in the task that forms them,
    and its rows are returned: most steps need far fewer rows than there are pairs.
    """
    series = in_spans(vectors, rw, SPAN_WINDOWS)
    rows = series.unionByName(members.withColumn("span", F.floor(F.col("window_id") / SPAN_WINDOWS).cast("int")), allowMissingColumns=True)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    rows = rows.withColumn("left", F.least("bucket", "other")).withColumn("right", F.greatest("bucket", "other")).drop("other")
    with_modes = "loading" in members.columns
    strips = _strips_of(rw.lookback, rw.blocks_per_window, rw.blocks_per_step, with_modes)
    step, schema = then or (lambda found: (strip.rows() for strip in found), SCHEMA + MODE_COLUMNS * with_modes)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return step(strips(batches))

    return rows.groupBy("universe", "span", "left", "right").applyInArrow(results, schema)
