"""Laws the risk, network and portfolio jobs must keep, checked on their real outputs."""

import math

import pytest
from pyspark.sql import functions as F
from marketgrid.operators import network as nw
from marketgrid.plans import risk


@pytest.fixture(scope="module")
def chain(spark, sf001):
    ri = risk.RiskInputs(spark, sf001)
    ri.materialize()
    return ri


def test_trees_span_their_groups(chain):
    edges = nw.network_edges(chain.cov).checkpoint(eager=True)
    nodes = chain.cov.where((F.col("a") == F.col("b")) & F.col("corr").isNotNull()).groupBy("universe", "window_id").count()
    per = edges.groupBy("universe", "window_id").count().withColumnRenamed("count", "e")
    rows = nodes.join(per, ["universe", "window_id"]).collect()
    assert rows and all(r["e"] == r["count"] - 1 for r in rows)
    cent = nw.network_centrality(edges, chain.cov)
    deg = cent.groupBy("universe", "window_id").agg(F.sum("degree").alias("d"), F.count("*").alias("n")).collect()
    assert all(r["d"] == 2 * (r["n"] - 1) for r in deg)


def test_detoned_diagonal_is_one(chain):
    d = nw.detone_pc1(chain.cov, nw.market_modes(chain.returns)).where(F.col("a") == F.col("b")).select("corr").collect()
    assert d and all(r["corr"] is None or math.isclose(r["corr"], 1.0, rel_tol=1e-9) for r in d)


def test_shrinkage_keeps_trace_and_scales_off_diagonal(chain):
    s = chain.shrunk()
    j = s.alias("s").join(chain.cov.alias("c"), ["universe", "window_id", "a", "b"])
    tr = j.where(F.col("a") == F.col("b")).groupBy("universe", "window_id").agg(
        F.sum("s.cov").alias("ts"), F.sum("c.cov").alias("tc")
    ).collect()
    assert tr and all(math.isclose(r["ts"], r["tc"], rel_tol=1e-9) for r in tr)
    off = j.where((F.col("a") != F.col("b")) & (F.abs(F.col("c.cov")) > 1e-12)).select(
        (F.col("s.cov") / F.col("c.cov")).alias("ratio"), (1 - F.col("shrinkage")).alias("want")
    ).collect()
    assert all(math.isclose(r["ratio"], r["want"], rel_tol=1e-6) for r in off)


def by_pair(edges):
    return {(e.universe, e.window_id, e.a, e.b): e.corr for e in edges.collect()}


def test_trees_need_few_of_the_pairs(chain):
    """Tasks that form pairs give only what trees can use, with the same trees."""
    modes = nw.market_modes(chain.returns).checkpoint(eager=True)
    for step, given, tree, every in (
        (nw.TREE_PAIRS, None, nw.network_edges, chain.cov),
        (nw.DETONED_TREE_PAIRS, modes, nw.network_edges_detoned, nw.detone_pc1(chain.cov, modes)),
    ):
        few = chain.cov_with(given, step).checkpoint(eager=True)
        assert 0 < few.count() < chain.eligible.count()
        found, want = by_pair(tree(few)), by_pair(tree(every))
        assert found.keys() == want.keys() and all(abs(found[k] - want[k]) < 1e-9 for k in want)


def test_centrality_comes_from_one_row_per_symbol(chain):
    edges = nw.network_edges(chain.cov).checkpoint(eager=True)
    sums = chain.cov_with(then=nw.SYMBOL_SUMS).checkpoint(eager=True)
    assert sums.count() == chain.eligible.count()
    found, want = ({(r.universe, r.window_id, r.symbol): (r.degree, round(r.strength, 9)) for r in nw.network_centrality(edges, c).collect()} for c in (sums, chain.cov))
    assert found == want


def test_pairs_formed_once_give_trees_and_sums(chain):
    both = chain.cov_with(then=nw.TREE_PAIRS_AND_SUMS).checkpoint(eager=True)
    trees, sums = chain.cov_with(then=nw.TREE_PAIRS), chain.cov_with(then=nw.SYMBOL_SUMS)
    assert by_pair(nw.network_edges(both)) == by_pair(nw.network_edges(trees))
    assert nw.correlation_sums(both).exceptAll(nw.correlation_sums(sums)).isEmpty()
