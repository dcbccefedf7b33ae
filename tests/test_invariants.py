"""Laws the results must obey on the real tables, whatever the data holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgewise.operators.degrees import degree_histogram, orient_edges
from edgewise.operators.graph import adjacency_lists, graph_summary
from edgewise.operators.hops import (
    adjacency_state,
    expand_neighbors,
    merge_vertex_state,
    relax_distances,
    seed_distances,
)
from edgewise.operators.layout import build_edge_layout
from edgewise.operators.matrix import matrix_add, matrix_add_outer, matrix_add_row_sums
from edgewise.plans import degrees
from edgewise.sources.tables import read_cells, read_follows

from conftest import rows, same_bag


@pytest.fixture(scope="module")
def follows(spark, small_dir):
    df = read_follows(spark, small_dir).cache()
    yield df
    df.unpersist()


def test_histogram_sums(follows):
    hist = degree_histogram(follows)
    totals = hist.agg(F.sum("n_users"), F.sum(F.col("degree") * F.col("n_users"))).first()
    assert totals[0] == follows.select("follower_id").distinct().count()
    assert totals[1] == follows.count()
    assert hist.where("degree = 0").count() == 0


def test_histogram_forms_agree(spark, small_dir, follows):
    base = sorted(rows(degree_histogram(follows)))
    assert rows(degrees.degree_distribution_from_tables(spark, small_dir)) == base
    assert rows(degrees.degree_distribution_sql_from_tables(spark, small_dir)) == base
    assert sorted(rows(degrees.degree_distribution_by_frequency_from_tables(spark, small_dir))) == base


def test_adjacency_round_equals_relaxation_round(follows):
    edges = orient_edges(follows)
    state = adjacency_state(adjacency_lists(edges))
    merged = merge_vertex_state(state, expand_neighbors(state)).select("id", "distance")
    layout = build_edge_layout(edges)
    try:
        relaxed = relax_distances(seed_distances(edges), layout, rounds=1)
        assert same_bag(rows(merged), rows(relaxed))
    finally:
        layout.release()


def test_adjacency_sizes_sum_to_rows(follows):
    adj = adjacency_lists(orient_edges(follows))
    assert adj.agg(F.sum(F.size("following"))).first()[0] == follows.count()


def test_matrix_laws(spark, small_dir):
    m, n = read_cells(spark, small_dir, "m"), read_cells(spark, small_dir, "n")
    assert rows(matrix_add_row_sums(m, n)) == rows(matrix_add_row_sums(n, m))
    assert same_bag(rows(matrix_add_outer(m, n)), rows(matrix_add_outer(n, m)))
    summed = matrix_add(m, n).groupBy("i").agg(F.sum("value").alias("row_sum")).orderBy("i")
    assert rows(summed) == rows(matrix_add_row_sums(m, n))


def test_summary_laws(follows):
    s = graph_summary(follows).first()
    assert s["n_sinks"] == s["n_vertices"] - s["n_sources"]
    assert s["n_distinct_edges"] <= s["n_edges"]
