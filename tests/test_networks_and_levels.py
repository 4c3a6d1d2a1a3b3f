"""Influence against the solved equations, and level shifts against every possible cut."""

from itertools import combinations

import numpy as np
import pytest

from tidemark.operators.influence import influence
from tidemark.operators.levels import level_cuts


def test_influence_solves_its_equations(spark):
    # Made up: a ring of three, a pair that only links to each other, and nodes without outgoing links.
    links = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 9, 5), (4, 5, 1), (5, 4, 7), (2, 9, 1), (6, 1, 1), (9, 8, 2)]
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    n, place = len(nodes), {node: i for i, node in enumerate(nodes)}
    passed = np.zeros((n, n))
    for a, b, w in links:
        passed[place[b], place[a]] += w / sum(x for f, _, x in links if f == a)
    passed[:, passed.sum(0) == 0] = 1 / n  # what nodes without links pass on goes to all
    expected = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r["node"]: r["influence"] for r in influence(spark.createDataFrame(links, "a long, b long, w long"), "a", "b", "w").collect()}
    assert [got[node] for node in nodes] == pytest.approx(expected, rel=1e-4)


def cost(counts, cuts, penalty=3.0):
    noise = np.mean(np.diff(counts) ** 2) / 2
    return sum(((p - p.mean()) ** 2).sum() + penalty * np.log(len(counts)) * noise for p in np.split(counts, cuts))


@pytest.mark.parametrize("seed", range(6))
def test_level_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(level, 8 + seed) for level in (20, 60, 20)]).astype(float)
    every = [list(c) for k in range(3) for c in combinations(range(7, len(counts) - 6), k) if all(b - a >= 7 for a, b in zip(c, c[1:]))]
    best = min(every, key=lambda cuts: (round(cost(counts, cuts), 6), len(cuts), cuts))
    assert level_cuts(counts) == [0, *best]


def test_steady_and_short_series_are_one_period():
    assert level_cuts(np.full(400, 7)) == [0] and level_cuts(np.array([1, 90] * 6)) == [0] and level_cuts(np.array([5])) == [0]
