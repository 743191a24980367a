"""The returns of a (universe, window) as one matrix: N symbols by T sessions.

Covariances, correlations and their shrunk forms follow from these returns, so steps that need a
group as a whole work on N x T numbers instead of N x N. T is the lookback, whatever the size of
the universe.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pairs import in_spans
from .risk import block_vectors
from .windows import RollingWindows

# The grouped steps travel to executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


KEY = ["universe", "window_id", "symbol"]
SPAN_WINDOWS = 24  # windows that one task solves; shorter spans copy more blocks, as a window reaches into the next span


def window_returns(gx: DataFrame, eligible: DataFrame, rw: RollingWindows) -> DataFrame:
    """Returns of every eligible symbol, for ``each_window``.

    Windows overlap, so a span of them has each block (symbol, block, v) once, without a window_id. Each symbol of a
    window has a row without v, whose block and last are the window's first and last.
    """
    series = in_spans(block_vectors(gx, eligible, rw), rw, SPAN_WINDOWS)
    first = F.col("window_id") * rw.blocks_per_step
    members = eligible.select(*KEY, span_of("window_id"), first.alias("block"), (first + rw.blocks_per_window - 1).alias("last"))
    return series.unionByName(members, allowMissingColumns=True)


def span_of(window_id: str):
    return F.floor(F.col(window_id) / SPAN_WINDOWS).cast("int").alias("span")


def with_values(returns: DataFrame, values: DataFrame) -> DataFrame:
    """Returns with further columns for each symbol of a window, null where ``values`` has none."""
    if "span" not in returns.columns:
        return returns.join(values, KEY, "left")
    members = returns.where(F.col("window_id").isNotNull()).join(values, KEY, "left")
    return returns.where(F.col("window_id").isNull()).unionByName(members, allowMissingColumns=True)


def windows_of(group: pa.Table) -> Iterator[pa.Table]:
    """Each window of a span, with a row per symbol and block."""
    series, members = group.filter(pc.is_null(group["window_id"])), group.filter(pc.is_valid(group["window_id"]))
    if not len(series) or not len(members):
        return
    names, (own, row) = codes(series["symbol"], members["symbol"])
    block, v = series["block"].to_numpy(), series["v"].combine_chunks()
    start = block.min()
    at = np.full((len(names), np.ptp(block) + 1), -1)
    at[own, block - start] = np.arange(len(series))
    window, first, last = (members[c].to_numpy() for c in ("window_id", "block", "last"))
    members = members.drop_columns(["span", "block", "last", "v"])
    order = np.argsort(window, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
        used = at[row[rows], int(first[rows[0]]) - start : int(last[rows[0]]) - start + 1]
        known = used >= 0
        used = used[known]
        yield members.take(pa.array(np.repeat(rows, known.sum(axis=1)))).append_column("block", pa.array(block[used])).append_column("v", v.take(pa.array(used)))


def each_window(returns: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``step`` gives for the returns of each window: rows with universe, window_id, symbol, block and v.

    ``returns`` is as ``window_returns`` gives it, or has such rows itself.
    """
    if "span" not in returns.columns:
        return returns.groupBy("universe", "window_id").applyInArrow(step, schema)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in windows_of(pa.Table.from_batches(batches)):
            yield from step(window).combine_chunks().to_batches()

    return returns.groupBy("universe", "span").applyInArrow(steps, schema)


def shrinkages(returns: DataFrame) -> DataFrame:
    """Mean variance (mu) of each group, and how far Ledoit and Wolf shrink its covariance towards mu * I."""
    def found(group: pa.Table) -> pa.Table:
        cov = Covariance(symbol_returns(group)[1])
        return group.select(["universe", "window_id"]).slice(0, 1).append_column("mu", pa.array([cov.mean])).append_column("shrinkage", pa.array([float(cov.shrinkage)]))

    return each_window(returns, found, "universe string, window_id int, mu double, shrinkage double")


def codes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct strings of some columns in order, and each column as positions among them."""
    plain = [c.combine_chunks() for c in columns]
    names = pa.chunked_array([c.unique() for c in plain]).unique()
    names = names.take(pc.sort_indices(names))
    return names, [pc.index_in(c, names).to_numpy(zero_copy_only=False) for c in plain]


def symbol_returns(group: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Symbols in order, and their returns less their means (N x T); a constant series is exactly 0."""
    names, (row,) = codes(group["symbol"])
    block = group["block"].to_numpy()
    values = group["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(row), -1)
    x = np.zeros((len(names), int(np.ptp(block)) + 1, values.shape[1]))
    x[row, block - block.min()] = values
    x = x.reshape(len(names), -1)
    moves = x.max(axis=1) > x.min(axis=1)
    return names, np.where(moves[:, None], x - x.mean(axis=1, keepdims=True), 0.0)


class Covariance:
    """V = (1 - d) S + d m I, where S is the population covariance of the returns, m its mean variance and d the shrinkage.

    With ``shrink`` the shrinkage is Ledoit and Wolf's, else 0.
    """

    def __init__(self, returns: np.ndarray, shrink: bool = True):
        self.y, self.shrinkage = returns, 0.0
        n, t = returns.shape
        variances = (returns**2).sum(axis=1) / t
        self.mean = float(variances.mean())
        if shrink:
            small = returns @ returns.T if n <= t else returns.T @ returns
            squares = float((small**2).sum()) / t**2
            d = squares / n - self.mean**2
            b = (float(((returns**2).sum(axis=0) ** 2).sum()) - t * squares) / (t**2 * n)
            self.shrinkage = min(b, d) / d if d > 0 else 0.0
        self.ridge = self.shrinkage * self.mean
        self.scale = (1 - self.shrinkage) / t
        self.variances = (1 - self.shrinkage) * variances + self.ridge

    def among(self, kept: np.ndarray) -> Covariance:
        """The same covariance for some of the symbols."""
        part = Covariance.__new__(Covariance)
        part.__dict__ = self.__dict__ | {"y": self.y[kept], "variances": self.variances[kept]}
        return part

    def times(self, w: np.ndarray) -> np.ndarray:
        return self.scale * (self.y @ (w @ self.y)) + self.ridge * w

    def row(self, i: int) -> np.ndarray:
        out = self.scale * (self.y @ self.y[i])
        out[i] = self.variances[i]
        return out

    def positive_definite(self) -> bool:
        if self.ridge > 0:
            return True
        if self.y.shape[0] >= self.y.shape[1]:
            return False
        try:
            np.linalg.cholesky(self.scale * self.y @ self.y.T)
        except np.linalg.LinAlgError:
            return False
        return True


def market_mode(returns: np.ndarray) -> tuple[float, np.ndarray]:
    """Largest eigenvalue of the returns' correlation matrix, and its unit eigenvector, from the smaller side of the returns."""
    z = returns / np.sqrt((returns**2).mean(axis=1, keepdims=True))
    n, t = z.shape
    values, vectors = np.linalg.eigh((z @ z.T if n <= t else z.T @ z) / t)
    v = vectors[:, -1] if n <= t else z @ vectors[:, -1]
    return float(values[-1]), v / np.linalg.norm(v)
