"""Connected components against a union-find."""

from __future__ import annotations

import random

from petrofold.operators.graph import connected_components


def _smallest(links: list[tuple[int, int]]) -> dict[int, int]:
    label = {x: x for link in links for x in link}

    def root(x: int) -> int:
        while label[x] != x:
            x = label[x]
        return x

    for u, v in links:
        a, b = sorted((root(u), root(v)))
        label[b] = a
    return {x: root(x) for x in label}


def test_components_equal_union_find(spark):
    # Disjoint number ranges put many small graphs into one run; the first graph once stopped too early.
    rng = random.Random(5)
    links = [(4, 2), (5, 4), (6, 3), (6, 5)]
    for g in range(1, 400):
        links += [(100 * g + rng.randrange(9), 100 * g + rng.randrange(9)) for _ in range(rng.randrange(1, 12))]
    found = connected_components(spark, spark.createDataFrame(links, "u long, v long").where("u != v"))
    assert {r.node: r.label for r in found.collect()} == _smallest([x for x in links if x[0] != x[1]])


def test_no_links_give_no_components(spark):
    assert connected_components(spark, spark.createDataFrame([], "u long, v long")).isEmpty()
