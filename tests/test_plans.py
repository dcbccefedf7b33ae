"""Physical plans: built-in expressions only, no pair enumeration, pushed-down scans,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from edgewise.operators.degrees import degree_histogram, orient_edges, out_degree
from edgewise.operators.graph import graph_summary, pair_counts, reciprocal_follows, vertex_profile
from edgewise.operators.hops import first_hop_offers
from edgewise.operators.matrix import matrix_add, matrix_add_outer
from edgewise.operators.rank import RankConstants, build_rank_layout, rank_round
from edgewise.plans.degrees import degree_distribution_sql
from edgewise.plans.ranks import update_ranks_from_tables
from edgewise.sources.tables import read_cells, read_follows

from conftest import rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def follows(spark, small_dir):
    return read_follows(spark, small_dir)


def test_core_plans_use_builtin_expressions_only(spark, small_dir, follows):
    m, n = read_cells(spark, small_dir, "m"), read_cells(spark, small_dir, "n")
    frames = [
        degree_histogram(follows),
        degree_distribution_sql(spark, follows, prefix="plans"),
        vertex_profile(follows),
        graph_summary(follows),
        reciprocal_follows(follows),
        matrix_add(m, n),
        matrix_add_outer(m, n),
    ]
    for df in frames:
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text


def test_scans_read_only_needed_columns_and_push_filters(follows):
    text = first_hop_offers(orient_edges(follows)).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(follower_id" in text or "PushedFilters: [IsNotNull(follower_id), In(follower_id" in text
    assert "ReadSchema: struct<user_id:bigint,follower_id:bigint>" in text


def test_histogram_independent_of_partitioning(follows):
    base = sorted(rows(degree_histogram(follows)))
    for n in (1, 3, 11):
        assert sorted(rows(degree_histogram(follows.repartition(n)))) == base


def test_pairs_are_counted_in_parts_of_bounded_rows(spark):
    follows = spark.range(1000).selectExpr("id % 100 AS user_id", "id % 90 AS follower_id")
    counted = pair_counts(follows, part_rows=50)
    assert counted.rdd.getNumPartitions() == 21
    assert counted.count() == follows.distinct().count()


def test_a_rank_round_moves_only_ranks_and_bare_sums(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 3), (2, 3), (3, 1), (None, 1), (2, None)], "src bigint, dst bigint")
    layout = build_rank_layout(edges, out_degree(edges), block_rows=2)
    try:
        ranks = spark.createDataFrame([(1, 0.3), (3, 0.5)], "id bigint, rank double")
        constants = RankConstants(n_vertices=3, n_sources=3, damping=0.5)
        assert rank_round(layout, None, constants).count() == 4
        updated = rank_round(layout, ranks, constants)
        moved = [line for line in plan_text(updated).splitlines() if "ENSURE_REQUIREMENTS" in line]
        assert sum("hashpartitioning(target" in line for line in moved) == 1  # the sums; the lists of targets stay
        assert "hashpartitioning(part" in moved[-1]  # the ranks
        base, start = 0.5 / 3, 0.5 / 3 + 0.5 / 3
        want = {1: base + 0.25, 2: base + 0.05, 3: base + 0.1 + start / 4, None: base + start / 4}
        assert {r["id"]: r["rank"] for r in updated.collect()} == pytest.approx(want)
    finally:
        layout.release()


def test_one_rank_update_reads_the_follows_only_for_the_shares(spark, tmp_path):
    pairs = [(2, 1), (3, 1), (3, 1), (1, 2), (4, 4), (None, 2), (1, None)]
    spark.createDataFrame(pairs, "user_id bigint, follower_id bigint").write.parquet(f"{tmp_path}/follows.parquet")
    updated = update_ranks_from_tables(spark, str(tmp_path))
    assert plan_text(updated).count("ReadSchema: struct<user_id:bigint,follower_id:bigint>") == 1
    start = 0.15 / 5 + 0.85 / 4
    got = {r["id"]: (r["degree"], r["rank"]) for r in updated.collect()}
    assert {i: degree for i, (degree, _) in got.items()} == {1: 3, 2: 2, 3: 0, 4: 1, None: 1}
    assert got[3][1] == pytest.approx(0.15 / 5 + 0.85 * start * 2 / 3)
    assert got[None][1] == start  # no account is the same as an unknown one
