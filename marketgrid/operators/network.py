"""Correlation networks per (universe, window): de-toning, spanning trees, centrality.

The market mode of a group comes from its returns, one row per symbol; pairs are then de-toned where
they lie. Spanning trees are found from parts of a group's pairs: an edge that is in no tree of its
part is in no tree of the whole, so only the parts' trees go on. No task holds more than
``TASK_PAIRS`` pairs. Degrees, strengths, rankings and the portfolios built on them are plain
Spark aggregates and windows.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F

from .pairs import Strip
from .window_returns import codes, each_window, market_mode, symbol_returns

# The grouped steps travel to executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = ["universe", "window_id"]
TASK_PAIRS = 2_000_000  # pairs from which one task finds a tree
MAX_BROADCAST_SYMBOLS = 500_000

MODE_SCHEMA = "universe string, window_id int, symbol string, eigenvalue double, loading double"
PAIR_SCHEMA = "universe string, window_id int, a string, b string, corr double"


def _constant(value, n: int) -> pa.Array:
    return pa.array([value.as_py()] * n, value.type)


def market_modes(returns: DataFrame) -> DataFrame:
    """First principal component of each group's correlations: a loading per symbol, and the eigenvalue.

    ``returns`` is as ``window_returns`` gives it. Symbols with zero variance have no loading.
    """
    def mode(group: pa.Table) -> pa.Table:
        names, y = symbol_returns(group)
        moves = np.flatnonzero((y != 0).any(axis=1))
        value, loading = market_mode(y[moves]) if len(moves) else (0.0, np.zeros(0))
        return pa.table({
            "universe": _constant(group["universe"][0], len(moves)), "window_id": _constant(group["window_id"][0], len(moves)),
            "symbol": names.take(pa.array(moves)), "eigenvalue": np.full(len(moves), value), "loading": loading,
        })

    return each_window(returns, mode, MODE_SCHEMA)


def detone_pc1(cov: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Correlations less their group's market mode, rescaled to a unit diagonal: rows a <= b with corr.

    Without ``modes``, the pairs have their mode already, as eigenvalue, v_a and v_b. Pairs for which the rescaling
    is undefined have a null corr; symbols without a loading are left out.
    """
    rows = cov
    if modes is not None:
        ends = [modes.select(*GROUP, F.col("symbol").alias(s), F.col("loading").alias(f"v_{s}"), *(["eigenvalue"] if s == "a" else [])) for s in ("a", "b")]
        rows = cov.select(*GROUP, "a", "b", "corr").join(ends[0], [*GROUP, "a"]).join(ends[1], [*GROUP, "b"])
    left = [1 - F.col("eigenvalue") * F.col(v) * F.col(v) for v in ("v_a", "v_b")]
    corr = (F.col("corr") - F.col("eigenvalue") * F.col("v_a") * F.col("v_b")) / F.sqrt(left[0] * left[1])
    return rows.select(*GROUP, "a", "b", F.when((left[0] > 0) & (left[1] > 0), corr).alias("corr"))


def _joined(n: int, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the minimum spanning forest, and the component of each node."""
    if len(a) > 16 * n:
        # the shortest edges join most nodes; longer ones between nodes joined already are in no tree
        near = distance <= np.partition(distance, len(a) // 8)[len(a) // 8]
        if not near.all():
            first, others = np.flatnonzero(near), np.flatnonzero(~near)
            edges, part = _joined(n, a[first], b[first], distance[first])
            kept = np.concatenate((first[edges], others[part[a[others]] != part[b[others]]]))
            edges, part = _joined(n, a[kept], b[kept], distance[kept])
            return kept[edges], part
    order = np.lexsort((b, a, distance))
    a, b = a[order], b[order]
    part, left, chosen = np.arange(n), np.arange(len(a)), []
    while True:
        ends = part[a[left]], part[b[left]]
        out = ends[0] != ends[1]
        left, ends = left[out], (ends[0][out], ends[1][out])
        if not len(left):
            return (order[np.concatenate(chosen)] if chosen else left), part
        best = np.full(n, len(a))
        for end in ends:
            np.minimum.at(best, end, left)
        parts = np.flatnonzero(best < len(a))
        edges = best[parts]
        chosen.append(np.unique(edges))
        above = np.arange(n)
        above[parts] = np.where(part[a[edges]] == parts, part[b[edges]], part[a[edges]])
        above[above[above] == np.arange(n)] = np.minimum(above, np.arange(n))[above[above] == np.arange(n)]
        while (above[above] != above).any():
            above = above[above]
        part = above[part]


def spanning_forest(n: int, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Edges of the minimum spanning forest of nodes 0 to ``n`` - 1, in the total order (distance, a, b).

    In each round every component takes its smallest outgoing edge.
    """
    return _joined(n, a, b, distance)[0]


def _forest(group: pa.Table) -> pa.Table:
    names, (a, b) = codes(group["a"], group["b"])
    distance = np.sqrt(2.0 * (1.0 - np.clip(group["corr"].to_numpy(), -1.0, 1.0)))
    return group.select(["universe", "window_id", "a", "b", "corr"]).take(pa.array(spanning_forest(len(names), a, b, distance)))


def _forests(task_pairs: int):
    """Forests of the pairs that a task reads, from about ``task_pairs`` at a time."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                n += len(batch)
            if not n or (batch is not None and n < task_pairs):
                continue
            pairs, held, n = pa.Table.from_batches(held), [], 0
            window = pairs["window_id"].to_numpy()
            _, (universe,) = codes(pairs["universe"])
            order = np.lexsort((window, universe))
            cuts = np.flatnonzero((np.diff(window[order]) != 0) | (np.diff(universe[order]) != 0)) + 1
            for rows in np.split(order, cuts):
                yield from _forest(pairs.take(pa.array(rows))).combine_chunks().to_batches()

    return found


def _window_steps(trees: bool = False, detoned: bool = False, sums: bool = False):
    """What is needed of each window's pairs, found strip by strip: pairs that hold every tree, sums of each symbol, or both.

    If ``detoned``, pairs are taken less their market mode. A symbol whose correlations are then undefined is left as a
    pair with itself, without a correlation. So are all others of its window then, as each has a pair with it: no tree
    loses an edge by their leaving. Sums have their symbol as a, and no b.
    """
    def forest(n: int, a: np.ndarray, b: np.ndarray, corr: np.ndarray) -> tuple[np.ndarray, ...]:
        kept = spanning_forest(n, a, b, np.sqrt(2.0 * (1.0 - np.clip(corr, -1.0, 1.0))))
        return a[kept], b[kept], corr[kept]

    def found(strips: Iterator[Strip]) -> Iterator[pa.RecordBatch]:
        for _, window in itertools.groupby(strips, key=lambda strip: strip.window_id):
            forests, undefined, strength = [], None, None
            for strip in window:
                a, b, corr, n = strip.a, strip.b, strip.corr, len(strip.names)
                if strength is None:
                    undefined, strength, others, own = np.zeros(n, bool), np.zeros(n), np.zeros(n, int), np.zeros(n, int)
                if detoned:
                    left = 1 - strip.eigenvalue * strip.loading**2
                    known = (left[a] > 0) & (left[b] > 0)
                    undefined[a[~known]] = undefined[b[~known]] = True
                    a, b, corr = a[known], b[known], corr[known]
                    corr = (corr - strip.eigenvalue * strip.loading[a] * strip.loading[b]) / np.sqrt(left[a] * left[b])
                defined, other = ~np.isnan(corr), a != b
                if sums:
                    own += np.bincount(a[defined & ~other], minlength=n)
                a, b, corr = (x[defined & other] for x in (a, b, corr))
                if sums:
                    for end in (a, b):
                        strength += np.bincount(end, corr, n)
                        others += np.bincount(end, minlength=n)
                if trees:
                    forests.append(forest(n, a, b, corr))

            def rows(a: np.ndarray, b: np.ndarray | None, **values: np.ndarray) -> pa.RecordBatch:
                names = {c: pa.nulls(len(a), pa.string()) if x is None else strip.names.take(pa.array(x)) for c, x in (("a", a), ("b", b))}
                group = {"universe": pa.repeat(strip.universe, len(a)), "window_id": pa.repeat(pa.scalar(strip.window_id, pa.int32()), len(a))}
                numbers = {c: values.get(c, pa.nulls(len(a), t)) for c, t in NUMBERS.items() if sums or c == "corr"}
                return pa.RecordBatch.from_pydict(group | names | numbers)

            if trees:
                a, b, corr = forest(n, *map(np.concatenate, zip(*forests))) if len(forests) > 1 else forests[0]
                yield rows(a, b, corr=corr)
                yield rows(undefined.nonzero()[0], undefined.nonzero()[0])
            if sums:
                used = (others + own).nonzero()[0]
                yield rows(used, None, strength=strength[used], others=others[used], own=own[used])

    return found


NUMBERS = {"corr": pa.float64(), "strength": pa.float64(), "others": pa.int64(), "own": pa.int64()}
SUM_COLUMNS = ", strength double, others bigint, own bigint"

# Steps for ``pairs.window_pairs``: pairs that hold every tree of all pairs, and each symbol's sums.
TREE_PAIRS = (_window_steps(trees=True), PAIR_SCHEMA)
DETONED_TREE_PAIRS = (_window_steps(trees=True, detoned=True), PAIR_SCHEMA)
SYMBOL_SUMS = (_window_steps(sums=True), PAIR_SCHEMA + SUM_COLUMNS)
TREE_PAIRS_AND_SUMS = (_window_steps(trees=True, sums=True), PAIR_SCHEMA + SUM_COLUMNS)


def spanning_trees(pairs: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Minimum spanning tree of each group by d = sqrt(2 (1 - corr)), ties broken by names: rows a < b with corr and distance.

    Tasks get ``task_pairs`` pairs at most, about; that must be more than twice a group's symbols. Pairs are first
    reduced where they are read, so only trees are shuffled.
    """
    pairs = pairs.where("a < b").select(*GROUP, "a", "b", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "corr")).alias("corr"))
    pairs = pairs.mapInArrow(_forests(task_pairs), PAIR_SCHEMA).checkpoint()
    while True:
        sizes = pairs.groupBy(*GROUP).agg(F.ceil(F.count("*") / task_pairs).cast("int").alias("parts"))
        if (sizes.agg(F.max("parts")).first()[0] or 0) <= 1:
            break
        dealt = pairs.join(sizes, GROUP).withColumn("part", F.pmod(F.xxhash64("a", "b"), "parts"))
        pairs = dealt.groupBy(*GROUP, "part").applyInArrow(_forest, PAIR_SCHEMA).checkpoint()
    trees = pairs.groupBy(*GROUP).applyInArrow(_forest, PAIR_SCHEMA)
    return trees.withColumn("distance", F.sqrt(2.0 * (1.0 - F.col("corr"))))


def network_edges(cov: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Spanning trees over symbols with positive variance, whose correlations are all defined."""
    return spanning_trees(cov.where(F.col("corr").isNotNull()), task_pairs)


def network_edges_detoned(detoned: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Spanning trees on de-toned correlations; symbols with an undefined pair are left out."""
    bad = detoned.where(F.col("corr").isNull())
    bad_syms = bad.select(*GROUP, F.explode(F.array("a", "b")).alias("s")).distinct().checkpoint()
    n = bad_syms.count()
    for end in ("a", "b") if n else ():
        left_out = bad_syms.withColumnRenamed("s", end)
        detoned = detoned.join(F.broadcast(left_out) if n <= MAX_BROADCAST_SYMBOLS else left_out, [*GROUP, end], "left_anti")
    return spanning_trees(detoned, task_pairs)


def _symbol_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.Table.from_batches([batch])
        pairs = pairs.filter(pc.is_valid(pairs["corr"]))
        for keys in pairs.select(GROUP).group_by(GROUP).aggregate([]).to_pylist():
            group = pairs.filter(pc.and_(pc.equal(pairs["universe"], keys["universe"]), pc.equal(pairs["window_id"], keys["window_id"])))
            names, (a, b) = codes(group["a"], group["b"])
            corr, other, n = group["corr"].to_numpy(), a != b, len(names)
            ends = np.concatenate((a[other], b[other]))
            yield pa.RecordBatch.from_pydict({
                "universe": _constant(group["universe"][0], n), "window_id": _constant(group["window_id"][0], n), "symbol": names,
                "strength": np.bincount(ends, np.tile(corr[other], 2), n).astype(float), "others": np.bincount(ends, minlength=n), "own": np.bincount(a[~other], minlength=n),
            })


def correlation_sums(cov: DataFrame) -> DataFrame:
    """Per symbol, the sum (strength) and number (others) of its correlations with others, and whether it has its own.

    ``cov`` has pairs, or what the step ``SYMBOL_SUMS`` or ``TREE_PAIRS_AND_SUMS`` made of them.
    """
    if "strength" in cov.columns:
        parts = cov.where(F.col("b").isNull()).withColumnRenamed("a", "symbol")
    else:
        parts = cov.select(*GROUP, "a", "b", "corr").mapInArrow(_symbol_sums, "universe string, window_id int, symbol string" + SUM_COLUMNS)
    return parts.groupBy(*GROUP, "symbol").agg(*(F.sum(c).alias(c) for c in ("strength", "others", "own")))


def network_centrality(edges: DataFrame, cov: DataFrame) -> DataFrame:
    """Tree degree and correlation strength (sum of corr with every other symbol). ``cov`` is as in ``correlation_sums``."""
    ends = edges.select(*GROUP, F.col("a").alias("symbol")).unionByName(edges.select(*GROUP, F.col("b").alias("symbol")))
    degree = ends.groupBy(*GROUP, "symbol").agg(F.count("*").cast("int").alias("degree"))
    out = correlation_sums(cov).where("own > 0").join(degree, [*GROUP, "symbol"], "left")
    return out.select(*GROUP, "symbol", F.coalesce("degree", F.lit(0)).alias("degree"), "strength")


def central_peripheral(centrality: DataFrame, windows: DataFrame, k: int = 25) -> DataFrame:
    """Equal-weight 'central' (first m) and 'peripheral' (last m) portfolios, m = min(k, N // 2)."""
    order = Window.partitionBy(*GROUP).orderBy(F.col("degree").desc(), F.col("strength").desc(), F.col("symbol").asc())
    whole = Window.partitionBy(*GROUP)
    r = centrality.select(*GROUP, "symbol", F.row_number().over(order).alias("rank"), F.count("*").over(whole).alias("n"))
    r = r.withColumn("m", F.least(F.lit(k), F.floor(F.col("n") / 2)).cast("int")).where(F.col("m") > 0)
    port = F.when(F.col("rank") <= F.col("m"), "central").when(F.col("rank") > F.col("n") - F.col("m"), "peripheral")
    r = r.withColumn("portfolio", port).where(F.col("portfolio").isNotNull())
    r = r.join(windows.select("window_id", "window_end"), "window_id")
    return r.select(*GROUP, "window_end", "portfolio", "symbol", (1.0 / F.col("m")).alias("weight"))


def summary_metrics(eligible: DataFrame, cov: DataFrame, edges: DataFrame, centrality: DataFrame,
                    windows: DataFrame, run_date, run_timestamp) -> DataFrame:
    """network_n_symbols, network_mean_corr, network_tree_length, network_max_degree per group."""
    n = eligible.groupBy(*GROUP).agg(F.count("*").cast("double").alias("network_n_symbols"))
    # each pair counts for both of its ends
    mc = correlation_sums(cov).groupBy(*GROUP).agg(F.try_divide(F.sum("strength"), F.sum("others")).alias("network_mean_corr"))
    tl = edges.groupBy(*GROUP).agg(F.sum("distance").alias("network_tree_length"))
    md = centrality.groupBy(*GROUP).agg(F.max("degree").cast("double").alias("network_max_degree"))
    g = n.join(mc, GROUP, "left").join(tl, GROUP, "left").join(md, GROUP, "left")
    names = ["network_n_symbols", "network_mean_corr", "network_tree_length", "network_max_degree"]
    long = g.unpivot(GROUP, names, "metric", "value").where(F.col("value").isNotNull())
    long = long.join(windows.select("window_id", "window_end"), "window_id")
    return long.select(
        F.lit(run_date).cast("date").alias("run_date"), "universe", "metric", "value",
        F.date_format("window_end", "yyyy-MM-dd").alias("window"), F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    )


def cut_tree(edges: list[tuple[str, str]], clusters: int, min_size: int) -> dict[str, str]:
    """Cluster of every symbol, named after its first one, once edges are removed in the given order.

    An edge goes while there are fewer than ``clusters`` clusters and both parts keep ``min_size`` symbols.
    """
    near: dict[str, set[str]] = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)

    def part(start: str) -> set[str]:
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    n = 1
    for a, b in edges:
        if n >= clusters:
            break
        near[a].remove(b)
        near[b].remove(a)
        if min(len(part(a)), len(part(b))) >= min_size:
            n += 1
        else:
            near[a].add(b)
            near[b].add(a)
    names: dict[str, str] = {}
    for s in sorted(near):
        if s not in names:
            names |= dict.fromkeys(part(s), s)
    return names


def adjusted_rand(first: list, second: list) -> float | None:
    """Agreement of two groupings of the same items beyond chance; None where it is undefined."""
    def pairs(values) -> float:
        n = pd.Series(values, dtype=object).value_counts().to_numpy(dtype=float)
        return float((n * (n - 1) / 2).sum())

    total = len(first) * (len(first) - 1) / 2
    if not total:
        return None
    a, b, both = pairs(first), pairs(second), pairs(list(zip(first, second)))
    room = (a + b) / 2 - a * b / total
    return (both - a * b / total) / room if room else None


def sector_clusters(edges: DataFrame, sectors: DataFrame, min_size: int = 3) -> DataFrame:
    """Clusters of each spanning tree, as many as its symbols have sectors, and how well the two agree.

    ``sectors`` has one row per symbol (symbol, sector). The longest edges are cut first.
    """
    def clustered(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["distance", "a", "b"], ascending=False)
        sector = dict(zip(pdf["a"], pdf["sector_a"])) | dict(zip(pdf["b"], pdf["sector_b"]))
        sector = {s: x for s, x in sector.items() if isinstance(x, str)}
        cluster = cut_tree(list(zip(pdf["a"], pdf["b"])), len(set(sector.values())), min_size)
        score = adjusted_rand([cluster[s] for s in sector], list(sector.values()))
        return pd.DataFrame({
            "universe": pdf["universe"].iloc[0], "window_id": int(pdf["window_id"].iloc[0]), "symbol": list(cluster),
            "cluster": list(cluster.values()), "sector": [sector.get(s) for s in cluster], "adjusted_rand": pd.Series([score] * len(cluster), dtype=object),
        })

    rows = edges.select(*GROUP, "a", "b", "distance")
    for end in ("a", "b"):
        rows = rows.join(sectors.select(F.col("symbol").alias(end), F.col("sector").alias(f"sector_{end}")), end, "left")
    schema = "universe string, window_id int, symbol string, cluster string, sector string, adjusted_rand double"
    return rows.groupBy(*GROUP).applyInPandas(clustered, schema)
