"""Iterative jobs: resuming after a stop, skew splitting, and brute-force checks.

Graphs built here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from edgewise import schemas
from edgewise.operators import components
from edgewise.operators.components import component_sizes, weak_components
from edgewise.operators.degrees import orient_edges, out_degree
from edgewise.operators.hops import VisitedLevels, relax_distances, seed_distances
from edgewise.operators.graph import vertex_table
from edgewise.operators.layout import build_edge_layout
from edgewise.operators.rank import propagate
from edgewise.operators.skew import join_in_blocks
from edgewise.plans.hops import shortest_hop_levels
from edgewise.plans.ranks import pagerank_rounds, propagate_ranks
from edgewise.session import is_committed, work_root
from edgewise.sources.runs import resume_or_start
from edgewise.sources.tables import read_follows

from conftest import rows

# The busiest followers of the small tables get several blocks of this size.
SMALL_BLOCKS = 26


def scratch() -> str:
    return tempfile.mkdtemp(prefix="edgewise-test-")


@pytest.fixture(scope="module")
def follows(spark, small_dir):
    df = read_follows(spark, small_dir).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def follow_pairs(follows):
    return [(r["user_id"], r["follower_id"]) for r in follows.collect()]


def python_bfs(pairs, sources, max_hops=None):
    out = collections.defaultdict(list)
    for user, follower in pairs:
        out[follower].append(user)
    dist = {s: 0 for s in sources if s in out}
    frontier = list(dist)
    d = 0
    while frontier and (max_hops is None or d < max_hops):
        d += 1
        nxt = []
        for u in frontier:
            for v in out[u]:
                if v not in dist:
                    dist[v] = d
                    nxt.append(v)
        frontier = nxt
    return sorted(dist.items())


def test_unbounded_hops_match_python_bfs(spark, follows, follow_pairs):
    got = sorted(rows(shortest_hop_levels(spark, orient_edges(follows), f"{scratch()}/s-", max_hops=None)))
    assert got == python_bfs(follow_pairs, (1, 14701391))
    assert max(d for _, d in got) > 5


def test_hops_resume_from_stored_rounds(spark, follows, follow_pairs):
    prefix = f"{scratch()}/state-"
    edges = orient_edges(follows)
    first = sorted(rows(shortest_hop_levels(spark, edges, prefix, max_hops=2)))
    assert first == python_bfs(follow_pairs, (1, 14701391), 2)
    assert is_committed(spark, f"{prefix}2") and not is_committed(spark, f"{prefix}3")
    resumed = sorted(rows(shortest_hop_levels(spark, edges, prefix, max_hops=5)))
    assert resumed == python_bfs(follow_pairs, (1, 14701391), 5)


def test_hops_with_split_hot_sources(spark, follows, follow_pairs):
    got = sorted(
        rows(shortest_hop_levels(spark, orient_edges(follows), f"{scratch()}/s-", block_rows=SMALL_BLOCKS))
    )
    assert got == python_bfs(follow_pairs, (1, 14701391), 5)


def test_layout_splits_hot_sources(spark, follows):
    layout = build_edge_layout(orient_edges(follows), SMALL_BLOCKS)
    try:
        assert 0 < layout.hot.count() <= follows.count() / SMALL_BLOCKS
        salts = layout.edges.groupBy("src").agg(F.countDistinct("salt").alias("k"))
        assert salts.agg(F.max("k")).first()[0] > 1
        assert layout.edges.groupBy("src", "salt").count().agg(F.max("count")).first()[0] < 3 * SMALL_BLOCKS
        assert layout.edges.count() == follows.count()
    finally:
        layout.release()


def test_relax_distances_rounds_compose(spark, follows, follow_pairs):
    edges = orient_edges(follows)
    layout = build_edge_layout(edges)
    try:
        two = relax_distances(seed_distances(edges), layout, rounds=2)
        three_from_two = dict(rows(relax_distances(two, layout, rounds=1)))
        three = dict(rows(relax_distances(seed_distances(edges), layout, rounds=3)))
    finally:
        layout.release()
    assert three_from_two == three
    reached = {k: v for k, v in three.items() if v is not None}
    assert sorted(reached.items()) == python_bfs(follow_pairs, (1, 14701391), 3)


def _ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def test_pagerank_resume_and_skew_split(spark, follows):
    edges = orient_edges(follows)
    fresh = _ranks(pagerank_rounds(spark, edges, scratch()))
    work = scratch()
    pagerank_rounds(spark, edges, work, iterations=3)
    resumed = _ranks(pagerank_rounds(spark, edges, work, iterations=10))
    split = _ranks(pagerank_rounds(spark, edges, scratch(), block_rows=SMALL_BLOCKS))
    generic = _ranks(propagate_ranks(spark, edges, scratch()))
    assert fresh.keys() == resumed.keys() == split.keys() == generic.keys()
    for k, v in fresh.items():
        assert resumed[k] == pytest.approx(v, rel=1e-12)
        assert split[k] == pytest.approx(v, rel=1e-12)
        assert generic[k] == pytest.approx(v, rel=1e-12)


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return sorted((x, min(g)) for g in groups.values() for x in g)


def test_weak_components_match_union_find(spark, follows, follow_pairs):
    assert sorted(rows(weak_components(follows))) == union_find_components(follow_pairs)


def test_component_sizes(spark, follows, follow_pairs):
    labels = union_find_components(follow_pairs)
    sizes = collections.Counter(c for _, c in labels)
    want = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))
    assert rows(component_sizes(weak_components(follows))) == want


def test_weak_components_odd_shapes(spark):
    # A long chain, a star, a self-follow-only account and a repeated pair; made up.
    pairs = [(k + 1, k) for k in range(10, 40)] + [(100, 200 + k) for k in range(20)]
    pairs += [(500, 500), (601, 600), (601, 600)]
    df = spark.createDataFrame(pairs, schemas.FOLLOWS)
    assert sorted(rows(weak_components(df))) == union_find_components(pairs)


def test_hot_split_join_matches_plain_join(spark, follows):
    edges = orient_edges(follows)
    one = out_degree(edges).withColumnRenamed("id", "src")
    plain = sorted(rows(edges.join(one, "src")))
    split = join_in_blocks(edges, one, "src", "dst", block_rows=SMALL_BLOCKS)
    assert sorted(rows(split.select("src", "dst", "degree"))) == plain


def test_weak_components_with_hot_split(spark, follows, follow_pairs):
    got = sorted(rows(weak_components(follows, SMALL_BLOCKS)))
    assert got == union_find_components(follow_pairs)


def test_stage_zero_cuts_hot_lists_into_blocks(spark, follows):
    prefix = f"{scratch()}/state-"
    shortest_hop_levels(spark, orient_edges(follows), prefix, block_rows=SMALL_BLOCKS)
    stage = spark.read.parquet(f"{prefix}0")
    assert stage.groupBy("id").count().agg(F.max("count")).first()[0] > 1
    assert stage.agg(F.sum(F.size("following"))).first()[0] == follows.count()
    assert stage.select("id", "block").distinct().count() == stage.count()


def test_iterative_results_independent_of_partition_count(spark, follows, follow_pairs):
    edges = orient_edges(follows)
    base = _ranks(pagerank_rounds(spark, edges, scratch()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _ranks(pagerank_rounds(spark, edges, scratch()))
        hops = sorted(rows(shortest_hop_levels(spark, edges, f"{scratch()}/s-")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other.keys() == base.keys()
    for k, v in base.items():
        assert other[k] == pytest.approx(v, rel=1e-12)
    assert hops == python_bfs(follow_pairs, (1, 14701391), 5)


def test_propagate_expresses_shortest_hops(spark, follows, follow_pairs):
    edges = orient_edges(follows)
    layout = build_edge_layout(edges)
    sources = (1, 14701391)
    vertices = vertex_table(follows).select(
        "id",
        "degree",
        F.when(F.col("id").isin(list(sources)) & (F.col("degree") > 0), F.lit(0))
        .cast("int")
        .alias("value"),
    )
    try:
        result = propagate(
            vertices,
            layout,
            send=lambda: F.col("value") + 1,
            merge=F.min,
            update=lambda: F.least(F.col("value"), F.col("msg")),
            rounds=5,
        ).where(F.col("value").isNotNull())
        got = sorted(rows(result.select("id", "value")))
    finally:
        layout.release()
    assert got == python_bfs(follow_pairs, sources, 5)


def test_an_unbounded_search_keeps_few_tables(spark):
    chain = spark.range(1, 12).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    prefix = f"{scratch()}/state-"
    found = shortest_hop_levels(spark, chain, prefix, sources=[1], max_hops=None, keep_lists=False)
    assert sorted(rows(found)) == [(i, i - 1) for i in range(1, 13)]
    visited = VisitedLevels(spark, 2)
    for level in range(11):
        visited.add(f"{prefix}{level}")
    assert [len(p) for p in visited.paths] == [8, 2, 1]
    assert [t.count() for t in visited.tables] == [8, 2, 1]
    visited.release()


def test_a_finished_call_leaves_only_its_result(spark, follows):
    folder = f"{work_root(spark)}/edgewise"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    weak_components(follows)
    layout = build_edge_layout(orient_edges(follows))
    relax_distances(seed_distances(orient_edges(follows)), layout, rounds=3)
    layout.release()
    left = {name: os.listdir(f"{folder}/{name}") for name in set(os.listdir(folder)) - before}
    assert sorted(len(tables) for tables in left.values()) == [1, 1]


def test_a_stopped_job_refuses_changed_input(spark):
    work = scratch()
    spark.range(5).write.parquet(f"{work}/in")
    first = resume_or_start(spark, f"{work}/runs", input=f"{work}/in", rounds=3)
    assert first[0] == 1 and resume_or_start(spark, f"{work}/runs", input=f"{work}/in", rounds=3) == first
    spark.range(5).write.mode("append").parquet(f"{work}/in")
    with pytest.raises(ValueError):
        resume_or_start(spark, f"{work}/runs", input=f"{work}/in", rounds=3)


def test_stored_rank_rounds_hold_only_ranks_that_can_change(spark):
    edges, work = spark.createDataFrame([(1, 2), (3, 2), (2, 4)], "src bigint, dst bigint"), scratch()
    ranked = pagerank_rounds(spark, edges, work, iterations=2)
    assert sorted(r["id"] for r in ranked.collect()) == [1, 2, 3, 4]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{work}/round-2").select("id").collect()) == [(2,), (4,)]


def test_the_largest_component_is_found_without_rounds_over_its_links(spark, monkeypatch):
    pairs = [(k % 30, (k + 1) % 30) for k in range(30)] + [(0, k) for k in range(2, 30)]
    follows = spark.createDataFrame(pairs, "user_id long, follower_id long")
    monkeypatch.setattr(components, "_large_star", None)
    assert sorted(rows(weak_components(follows))) == [(k, 0) for k in range(30)]


def test_sizes_count_accounts_beyond_a_short_search(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(3, 160), (7, 8)] + [(130, k) for k in range(300, 330)]
    follows = spark.createDataFrame(chain, "user_id long, follower_id long")
    found = weak_components(follows)
    assert sorted(rows(found)) == union_find_components(chain)
    assert rows(component_sizes(found)) == [(3, 92), (7, 2)]
