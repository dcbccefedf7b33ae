"""Approximate summaries stay within their stated error against the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgewise.operators.sketches import (
    approx_distinct_follows,
    approx_out_degree_quantiles,
    approx_top_followed,
    approx_vertex_count,
    out_degree_quantiles,
)
from edgewise.sources.tables import read_follows


@pytest.fixture(scope="module")
def follows(spark, test_data_root):
    df = read_follows(spark, f"{test_data_root}/sf0.01").cache()
    yield df
    df.unpersist()


def test_distinct_estimates(follows):
    n_vertices = follows.select(F.explode(F.array("user_id", "follower_id"))).distinct().count()
    n_sources = follows.select("follower_id").distinct().count()
    n_pairs = follows.select("user_id", "follower_id").distinct().count()
    est = approx_vertex_count(follows).first()
    assert est["n_vertices_est"] == pytest.approx(n_vertices, rel=0.02)
    assert est["n_sources_est"] == pytest.approx(n_sources, rel=0.02)
    pairs_est = approx_distinct_follows(follows).first()["n_pairs_est"]
    assert pairs_est == pytest.approx(n_pairs, rel=0.02)
    doubled = approx_distinct_follows(follows.unionAll(follows).repartition(5)).first()["n_pairs_est"]
    assert doubled == pairs_est


def test_quantiles(follows):
    degrees = [r[0] for r in follows.groupBy("follower_id").count().select("count").collect()]
    n = len(degrees)
    exact = out_degree_quantiles(follows).collect()
    approx = approx_out_degree_quantiles(follows).collect()
    assert [r["p"] for r in exact] == [0.5, 0.9, 0.99, 0.999] == [r["p"] for r in approx]
    ordered = sorted(degrees)
    for e, a in zip(exact, approx):
        p = e["p"]
        assert sum(d <= e["degree"] for d in degrees) >= p * n
        assert sum(d < e["degree"] for d in degrees) < p * n
        assert e["max_degree"] == ordered[-1]
        assert sum(d <= a["degree"] for d in degrees) >= (p - 0.01) * n
        assert sum(d < a["degree"] for d in degrees) <= (p + 0.01) * n


def test_top_followed(follows):
    e = follows.count()
    exact = {r[0]: r[1] for r in follows.groupBy("user_id").count().collect()}
    c30 = sorted(exact.values(), reverse=True)[29]
    got = approx_top_followed(follows).collect()
    assert len(got) <= 30
    ids = {r["id"] for r in got}
    for r in got:
        assert abs(r["n_followers_est"] - exact[r["id"]]) <= 0.001 * e
        assert exact[r["id"]] >= c30 - 0.002 * e
    for v, c in exact.items():
        if c > c30 + 0.002 * e:
            assert v in ids
    ests = [r["n_followers_est"] for r in got]
    assert ests == sorted(ests, reverse=True)
