"""Small constructed inputs with known answers, one per rule of the analyses.

All rows here are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from edgewise import schemas
from edgewise.operators.degrees import degree_histogram, orient_edges
from edgewise.operators.matrix import matrix_add_row_sums
from edgewise.plans.degrees import (
    degree_distribution_by_frequency,
    degree_distribution_lenient_job,
    degree_distribution_sql,
)
from edgewise.plans.hops import shortest_hop_levels
from edgewise.plans.ranks import pagerank_rounds, pagerank_top30_job, rank_report_lines
from edgewise.sources.files import read_lines, write_lines

from conftest import rows

# user_id,follower_id lines of a nine-edge graph: vertex 6 is a sink, 7 is followed by nobody.
SMALL_GRAPH = [(2, 1), (3, 1), (3, 2), (4, 2), (4, 3), (5, 3), (6, 4), (6, 5), (1, 7)]

# degree -> number of followers with that degree; 10,000 rows and 9,191 followers in all.
SMALL_HISTOGRAM = {1: 8527, 2: 563, 3: 72, 4: 21, 5: 3, 6: 3, 7: 2}

DIRTY_LINES = ["1,2", "3,2", ",2", "x,4", "5,", "6", "9,", "7,8,9"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="edgewise-test-")


def follows_df(spark, pairs):
    return spark.createDataFrame(pairs, schemas.FOLLOWS)


def lines_df(spark, lines):
    data = [(f"f{k // 3}.csv", k, line) for k, line in enumerate(lines)]
    schema = "file_name string, line_no bigint, line string"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def histogram_follows(spark):
    pairs, follower = [], 0
    for degree, n_users in SMALL_HISTOGRAM.items():
        for _ in range(n_users):
            follower += 1
            pairs += [(1_000_000 + follower * 10 + k, follower) for k in range(degree)]
    assert len(pairs) == 10_000
    return follows_df(spark, pairs)


def test_histogram_golden(spark, histogram_follows):
    want = sorted(SMALL_HISTOGRAM.items())
    assert sorted(rows(degree_histogram(histogram_follows))) == want
    assert rows(degree_distribution_sql(spark, histogram_follows, prefix="golden")) == want
    assert sorted(rows(degree_distribution_by_frequency(histogram_follows))) == want


def test_by_frequency_breaks_ties_by_degree(spark):
    # Followers with degrees 1, 2, 2, 3.
    pairs = [(10, 1), (10, 2), (11, 2), (10, 3), (11, 3), (10, 4), (11, 4), (12, 4)]
    assert rows(degree_distribution_by_frequency(follows_df(spark, pairs))) == [(2, 2), (1, 1), (3, 1)]


def test_histogram_counts_repeats_and_self_follows(spark):
    pairs = [(5, 1), (5, 1), (1, 1), (7, 2)]
    assert sorted(rows(degree_histogram(follows_df(spark, pairs)))) == [(1, 1), (3, 1)]


def _hops(spark, sources=(1, 14701391), max_hops=5):
    edges = orient_edges(follows_df(spark, SMALL_GRAPH))
    return sorted(rows(shortest_hop_levels(spark, edges, f"{scratch()}/state-", sources, max_hops)))


def test_shortest_hops_golden(spark):
    assert _hops(spark) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3)]


def test_shortest_hops_two_sources(spark):
    assert _hops(spark, sources=(1, 5)) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 0), (6, 1)]


def test_shortest_hops_sink_source_is_not_seeded(spark):
    assert _hops(spark, sources=(6,)) == []


def test_shortest_hops_bound(spark):
    assert _hops(spark, sources=(1,), max_hops=1) == [(1, 0), (2, 1), (3, 1)]


def test_pagerank_golden(spark):
    edges = orient_edges(follows_df(spark, SMALL_GRAPH))
    got = {r["id"]: r["rank"] for r in pagerank_rounds(spark, edges, scratch()).collect()}
    want = {
        1: 0.160059524,
        2: 0.089453869,
        3: 0.127471763,
        4: 0.113621965,
        5: 0.075604071,
        6: 0.182270702,
        7: 0.163095238,
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert got[7] == pytest.approx(0.15 / 7 + 0.85 / 6, abs=1e-15)


CELLS = T.StructType(
    [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("value", T.DoubleType())]
)


def test_matrix_dense(spark):
    m = [(i, j, float(3 * i + j + 1)) for i in range(4) for j in range(3)]
    n = [(i, j, v / 2) for i, j, v in m]
    got = rows(matrix_add_row_sums(spark.createDataFrame(m, CELLS), spark.createDataFrame(n, CELLS)))
    assert got == [(0, 9.0), (1, 22.5), (2, 36.0), (3, 49.5)]


def test_matrix_sparse_with_repeats(spark):
    m = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 0, 4.0), (2, 2, 5.0)], CELLS)
    n = spark.createDataFrame([(0, 0, 10.0), (1, 0, 20.0), (3, 1, 30.0)], CELLS)
    assert rows(matrix_add_row_sums(m, n)) == [(0, 11.0), (1, 47.0)]
    assert rows(matrix_add_row_sums(n, m)) == [(0, 11.0), (1, 47.0)]


def test_empty_graph(spark):
    edges = orient_edges(follows_df(spark, []))
    assert pagerank_rounds(spark, edges, scratch()).count() == 0
    assert shortest_hop_levels(spark, edges, f"{scratch()}/s-").count() == 0
    assert degree_histogram(follows_df(spark, [])).count() == 0


def test_lenient_job_from_text_folder(spark):
    src, out = f"{scratch()}/in", f"{scratch()}/out"
    write_lines(spark.createDataFrame([(x,) for x in DIRTY_LINES], "line string"), src)
    got = degree_distribution_lenient_job(spark, src, out, input_format="text")
    assert sorted(rows(got)) == [(0, 1), (1, 1), (2, 1), (3, 0)]


def test_rank_report_written_and_ordered(spark):
    work = scratch()
    follows_path = f"{work}/follows"
    follows_df(spark, SMALL_GRAPH).write.parquet(follows_path)
    top = pagerank_top30_job(spark, follows_path, f"{work}/rounds", f"{work}/report")
    lines = [r[0] for r in rank_report_lines(top).collect()]
    assert sorted(lines) == sorted(r[0] for r in read_lines(spark, f"{work}/report").select("line").collect())
    assert [line.split("\t")[0].strip() for line in lines] == ["6", "7", "1", "3", "4", "2", "5"]
    assert lines[0] == "           6\t0.182271"
