"""Numerical operators against independent brute-force versions on a seeded factor model."""

import itertools
import math

import numpy as np
import pytest
from marketgrid.operators import network as nw
from marketgrid.operators.window_returns import Covariance


def factor_returns(n=24, t=300, seed=7):
    """A market factor, three sectors and noise: the clusters are known."""
    rng = np.random.default_rng(seed)
    market = rng.normal(0, 0.01, t)
    sectors = rng.normal(0, 0.01, (3, t))
    x = np.empty((t, n))
    for i in range(n):
        x[:, i] = 0.8 * market + 1.2 * sectors[i % 3] + rng.normal(0, 0.006 * (1 + i % 4), t)
    return x


def symbols(n):
    return [f"S{i:02d}" for i in range(n)]


def pair_frame(spark, mat, name, universe="U", window_id=0):
    syms = symbols(mat.shape[0])
    rows = [(universe, window_id, syms[i], syms[j], float(mat[i, j])) for i in range(len(syms)) for j in range(i, len(syms))]
    return spark.createDataFrame(rows, f"universe string, window_id int, a string, b string, {name} double")


def returns_frame(spark, x, block=30):
    """Returns (sessions by symbols) in blocks, as the grouped steps read them."""
    rows = [("U", 0, s, k // block + 5, x[k:k + block, i].tolist()) for i, s in enumerate(symbols(x.shape[1])) for k in range(0, len(x), block)]
    return spark.createDataFrame(rows, "universe string, window_id int, symbol string, block int, v array<double>")


@pytest.fixture(scope="module")
def model():
    x = factor_returns()
    cov = np.cov(x, rowvar=False, bias=True)
    d = np.sqrt(np.diag(cov))
    return x, cov, cov / np.outer(d, d)


def kruskal(syms, dist):
    edges = sorted((dist[i, j], syms[i], syms[j], i, j) for i, j in itertools.combinations(range(len(syms)), 2))
    parent = list(range(len(syms)))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    tree = set()
    for _, a, b, i, j in edges:
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[ri] = rj
            tree.add((a, b))
    return tree


def test_spanning_tree_is_the_unique_minimum(spark, model):
    _, _, corr = model
    edges = nw.network_edges(pair_frame(spark, corr, "corr")).collect()
    syms = symbols(corr.shape[0])
    dist = np.sqrt(2 * (1 - np.clip(corr, -1, 1)))
    assert {(r["a"], r["b"]) for r in edges} == kruskal(syms, dist)
    assert len(edges) == len(syms) - 1
    for r in edges:
        i, j = syms.index(r["a"]), syms.index(r["b"])
        assert math.isclose(r["distance"], dist[i, j], rel_tol=1e-12)


def test_trees_from_parts_are_the_same(spark, model, monkeypatch):
    _, _, corr = model
    rounded = np.round(corr, 1)  # full of ties
    for c in (corr, rounded):
        df = pair_frame(spark, c, "corr")
        parts = nw.network_edges(df, task_pairs=50).collect()
        assert sorted(parts) == sorted(nw.network_edges(df).collect())
        assert {(r["a"], r["b"]) for r in parts} == kruskal(symbols(len(c)), np.sqrt(2 * (1 - np.clip(c, -1, 1))))


def test_tree_mostly_links_symbols_of_one_sector(spark, model):
    _, _, corr = model
    edges = nw.network_edges(pair_frame(spark, corr, "corr")).collect()
    same = sum(int(r["a"][1:]) % 3 == int(r["b"][1:]) % 3 for r in edges)
    assert same >= len(edges) - 2


def test_detone_matches_direct_formula(spark, model):
    x, _, corr = model
    out = {(r["a"], r["b"]): r["corr"] for r in nw.detone_pc1(pair_frame(spark, corr, "corr"), nw.market_modes(returns_frame(spark, x))).collect()}
    vals, vecs = np.linalg.eigh(corr)
    lam, v = vals[-1], vecs[:, -1]
    syms = symbols(corr.shape[0])
    for i, j in itertools.combinations_with_replacement(range(len(syms)), 2):
        want = (corr[i, j] - lam * v[i] * v[j]) / math.sqrt((1 - lam * v[i] ** 2) * (1 - lam * v[j] ** 2))
        assert math.isclose(out[(syms[i], syms[j])], want, rel_tol=1e-6, abs_tol=1e-9)
    assert all(math.isclose(out[(s, s)], 1.0, rel_tol=1e-9) for s in syms)


def test_more_symbols_than_sessions(spark):
    """The market mode and the covariance then come from the shorter side of the returns."""
    x = factor_returns(n=40, t=30, seed=3)
    x[:, 7] = 0.01  # a constant series has no mode
    modes = {r["symbol"]: (r["eigenvalue"], r["loading"]) for r in nw.market_modes(returns_frame(spark, x, 10)).collect()}
    kept = [i for i in range(40) if i != 7]
    vals, vecs = np.linalg.eigh(np.corrcoef(x[:, kept], rowvar=False))
    sign = np.sign(vecs[0, -1] * modes["S00"][1])
    assert len(modes) == 39 and all(math.isclose(v, vals[-1], rel_tol=1e-9) for v, _ in modes.values())
    assert np.allclose([modes[f"S{i:02d}"][1] * sign for i in kept], vecs[:, -1], atol=1e-9)
    cov = Covariance(np.ascontiguousarray((x - x.mean(axis=0)).T))
    assert np.allclose([cov.times(e) for e in np.eye(40)], ledoit_wolf(x)[0], atol=1e-12) and 0 < cov.shrinkage < 1


def ledoit_wolf(x):
    """Shrunk covariance and shrinkage, written out per pair and session."""
    t, n = x.shape
    y = x - x.mean(axis=0)
    s = y.T @ y / t
    mu = np.trace(s) / n
    d = (s**2).sum() / n - mu**2
    b = sum(((np.outer(row, row) - s) ** 2).sum() for row in y) / (t**2 * n)
    delta = min(b, d) / d
    return (1 - delta) * s + delta * mu * np.eye(n), delta


def hrp_brute(cov):
    """Single linkage by repeated minimum search, then bisection along the leaf order."""
    n = cov.shape[0]
    d = np.sqrt(np.diag(cov))
    dist = np.sqrt(np.clip((1 - cov / np.outer(d, d)) / 2, 0, None))
    clusters = [[i] for i in range(n)]
    while len(clusters) > 1:
        best = None
        for p, q in itertools.combinations(range(len(clusters)), 2):
            gap = min(dist[i, j] for i in clusters[p] for j in clusters[q])
            key = (gap, min(min(clusters[p]), min(clusters[q])))
            if best is None or key < best[0]:
                best = (key, p, q)
        _, p, q = best
        a, b = clusters[p], clusters[q]
        merged = a + b if min(a) < min(b) else b + a
        clusters = [c for k, c in enumerate(clusters) if k not in (p, q)] + [merged]
    order = clusters[0]
    w = {i: 1.0 for i in order}

    def ivp_var(idx):
        sub = cov[np.ix_(idx, idx)]
        u = 1 / np.diag(sub)
        u /= u.sum()
        return u @ sub @ u

    def split(items):
        if len(items) < 2:
            return
        left, right = items[: len(items) // 2], items[len(items) // 2:]
        v1, v2 = ivp_var(left), ivp_var(right)
        for i in left:
            w[i] *= 1 - v1 / (v1 + v2)
        for i in right:
            w[i] *= v1 / (v1 + v2)
        split(left)
        split(right)

    split(order)
    return np.array([w[i] for i in range(n)])


def water_fill(w, cap):
    w = np.asarray(w, dtype=float)
    capped = np.zeros(len(w), dtype=bool)
    while True:
        free = ~capped
        s = (1 - cap * capped.sum()) / w[free].sum()
        new = free & (s * w >= cap)
        if not new.any():
            out = np.where(capped, cap, s * w)
            return out
        capped |= new


def test_spanning_forest_of_dense_parts_with_ties():
    rng = np.random.default_rng(8)
    for n, apart in ((90, False), (90, True)):
        a, b = np.triu_indices(n, 1)
        if apart:  # two components
            a, b = a[(a < 40) == (b < 40)], b[(a < 40) == (b < 40)]
        distance = rng.integers(1, 30, len(a)) / 7
        part, want = list(range(n)), set()
        for i in np.lexsort((b, a, distance)):
            if part[a[i]] != part[b[i]]:
                want.add(int(i))
                part = [part[a[i]] if p == part[b[i]] else p for p in part]
        assert set(nw.spanning_forest(n, a, b, distance).tolist()) == want and len(want) == n - 1 - apart
