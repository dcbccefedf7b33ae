"""Triangles, strong components and follow suggestions, compared with plain Python on small graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from edgewise.operators import strong
from edgewise.operators.strong import strong_components
from edgewise.operators.triangles import _open_pairs, triangle_counts
from edgewise.plans import structure
from conftest import rows, same_bag, sql_rows


def _graphs() -> dict[str, list[tuple[int, int]]]:
    """Named lists of (follower, followed)."""
    rng = random.Random(11)
    ring = [(i, i % 7 + 1) for i in range(1, 8)]
    chain = [(100 + i, 101 + i) for i in range(12)]
    popular = [(i, 500) for i in range(501, 590)] + [(500, i) for i in range(501, 530)]
    return {
        "random": [(rng.randrange(40), rng.randrange(40)) for _ in range(130)],
        "rings and chains": ring + chain + [(3, 100), (112, 900), (900, 901), (901, 900), (5, 5), (9, 9)],
        "three popular accounts": [(i, h) for i in range(60) for h in (100, 101, 102) if (i + h) % 3]
        + [(h, i) for h in (100, 101, 102) for i in range(10, 60, h - 98)]
        + [(rng.randrange(60), rng.randrange(60)) for _ in range(60)],
        "one popular account": popular + [(rng.randrange(501, 590), rng.randrange(501, 590)) for _ in range(80)],
        "none": [],
    }


@pytest.fixture(scope="module", params=_graphs())
def graph(request, spark):
    edges = _graphs()[request.param]
    return edges, spark.createDataFrame([(b, a) for a, b in edges + edges[:5]], "user_id bigint, follower_id bigint")


def test_triangles(graph):
    edges, follows = graph
    near = {i: set() for e in edges for i in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = []
    for i, others in near.items():
        n, linked = len(others), sum(b in near[a] for a, b in combinations(others, 2))
        want.append((i, n, linked, 2 * linked / (n * (n - 1)) if n > 1 else None))
    got = [tuple(r) for r in triangle_counts(follows, block_rows=3, paired_links=2).collect()]
    assert sorted(got) == sorted(want)


def test_accounts_without_links_are_in_no_triangle(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 4), (4, 4), (1, 1), (5, None), (None, 6), (None, None)]
    got = triangle_counts(spark.createDataFrame(pairs, "user_id bigint, follower_id bigint"))
    assert set(rows(got)) == {(i, 2, 1, 1.0) for i in (1, 2, 3)} | {(i, 0, 0, None) for i in (4, 5, 6, None)}
    assert got.count() == 7


def test_links_are_paired_in_one_pass(spark):
    links = {1: range(10, 31), 2: range(20, 24), 3: [40]}
    pointed = spark.createDataFrame([(i, j, len(to)) for i, to in links.items() for j in to], "low bigint, high bigint, n bigint")
    pairs = _open_pairs(pointed, 26 * 26, paired_links=4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
    assert sorted(rows(pairs)) == sorted((i, b, a) for i, to in links.items() for a, b in combinations(to, 2))


def test_strong_components(graph):
    edges, follows = graph
    ids = {i for e in edges for i in e}
    reach = {i: {i} | {b for a, b in edges if a == i} for i in ids}
    for k in ids:
        for i in ids:
            if k in reach[i]:
                reach[i] |= reach[k]
    want = {(i, min(j for j in reach[i] if i in reach[j])) for i in ids}
    got = [tuple(r) for r in strong_components(follows, block_rows=3).collect()]
    assert len(got) == len(want) and set(got) == want


def test_queries_match_their_sql(spark, small_dir, duck):
    pairs = [
        (structure.triangle_counts_from_tables, structure.TRIANGLE_COUNTS_SQL),
        (structure.follow_suggestions_from_tables, structure.FOLLOW_SUGGESTIONS_SQL),
    ]
    for query, sql in pairs:
        assert same_bag(rows(query(spark, small_dir)), sql_rows(duck, sql))


def test_the_largest_strong_component_needs_no_spreading(spark, monkeypatch):
    pairs = [(k, (k + 1) % 12) for k in range(12)] + [(20, 0), (21, 20), (5, 30), (30, 31)]
    monkeypatch.setattr(strong, "spread_smallest", None)
    got = strong_components(spark.createDataFrame(pairs, "user_id long, follower_id long"))
    assert sorted(rows(got)) == [(k, 0) for k in range(12)] + [(k, k) for k in (20, 21, 30, 31)]
