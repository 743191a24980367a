"""Clusters cut from spanning trees, and files that a folder reader can't see."""

import pytest

from marketgrid.operators.network import adjusted_rand, cut_tree, sector_clusters
from marketgrid.sources.prediction_files import landed_files


def test_cut_tree():
    chain = [("C", "D"), ("A", "B"), ("E", "F"), ("B", "C"), ("D", "E")]  # longest edge first
    assert cut_tree(chain, 1, 3) == dict.fromkeys("ABCDEF", "A")
    assert cut_tree(chain, 9, 3) == dict.fromkeys("ABC", "A") | dict.fromkeys("DEF", "D")
    assert len(set(cut_tree(chain, 3, 1).values())) == 3


def test_adjusted_rand():
    assert adjusted_rand([1, 1, 2, 2], ["x", "x", "y", "y"]) == pytest.approx(1)
    assert adjusted_rand([1, 1, 2, 2], ["x", "y", "x", "y"]) == pytest.approx(-0.5)
    assert adjusted_rand([1, 1], ["x", "x"]) is None and adjusted_rand([], []) is None


def test_sector_clusters(spark):
    edges = [("U", 0, a, b, d) for a, b, d in [("A", "B", 0.1), ("B", "C", 0.2), ("C", "D", 0.9), ("D", "E", 0.1), ("E", "F", 0.3)]]
    edges = spark.createDataFrame(edges, "universe string, window_id int, a string, b string, distance double")
    sectors = spark.createDataFrame([(s, "x" if s < "D" else "y") for s in "ABCDE"], "symbol string, sector string")
    rows = {r.symbol: r for r in sector_clusters(edges, sectors).collect()}
    assert {s: r.cluster for s, r in rows.items()} == dict.fromkeys("ABC", "A") | dict.fromkeys("DEF", "D")
    assert rows["F"].sector is None and rows["F"].adjusted_rand == pytest.approx(1)
    unlisted = sector_clusters(edges, sectors.limit(0)).collect()
    assert {r.cluster for r in unlisted} == {"A"} and {r.adjusted_rand for r in unlisted} == {None}


def test_files_that_spark_passes_over_are_named(spark, tmp_path):
    folder = tmp_path / "predictions" / "SP500"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("date,symbol,pred\n")
    assert landed_files(spark, str(tmp_path)).count() == 1
    (folder / "_b.csv").write_text("date,symbol,pred\n")
    with pytest.raises(ValueError, match="predictions/SP500/_b.csv"):
        landed_files(spark, str(tmp_path))
