"""Connected components against a plain walk over the links."""

import random

import pytest
from pyspark.sql import functions as F

from marketgrid.llm import components


def smallest_reachable(links):
    known = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(known[a], known[b])
            changed |= known[a] != low or known[b] != low
            known[a] = known[b] = low
    return known


@pytest.mark.parametrize("links_per_task", [500_000, 40])
def test_components(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(5000, 5000)]
    table = spark.createDataFrame(links * 2, "a bigint, b bigint")
    assert {r.node: r.component for r in components.connected_components(table).collect()} == smallest_reachable(links)

    pairs = table.select(*(F.struct((F.col(c) % 1).alias("level"), F.col(c).alias("id")).alias(c) for c in "ab"))
    assert {r.node.id: r.component.id for r in components.connected_components(pairs).collect()} == smallest_reachable(links)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
