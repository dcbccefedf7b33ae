"""Graph-structure jobs over the follow table: edges, vertex sets, profiles, pairs, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.components import component_sizes, weak_components
from edgewise.operators.degrees import orient_edges
from edgewise.operators.graph import (
    distinct_followers,
    distinct_follows,
    duplicate_follows,
    graph_counts,
    graph_summary,
    mutual_follow_counts,
    reciprocal_follows,
    self_follows,
    sink_vertices,
    stored_adjacency_lists,
    unfollowed_vertices,
    vertex_ids,
    vertex_table,
)
from edgewise.operators.strong import strong_components
from edgewise.operators.suggestions import follow_suggestions
from edgewise.operators.triangles import triangle_counts
from edgewise.session import new_work_dir
from edgewise.sources.tables import read_follows

ORIENT_EDGES_SQL = "SELECT follower_id AS src, user_id AS dst FROM follows"

ADJACENCY_LISTS_SQL = """
SELECT follower_id AS id, list_sort(list(user_id)) AS following FROM follows GROUP BY follower_id
"""

DISTINCT_FOLLOWERS_SQL = "SELECT DISTINCT follower_id AS id FROM follows"

VERTEX_IDS_SQL = "SELECT follower_id AS id FROM follows UNION SELECT user_id FROM follows"

VERTEX_TABLE_SQL = """
WITH v AS (SELECT follower_id AS id FROM follows UNION SELECT user_id FROM follows),
d AS (SELECT follower_id AS id, COUNT(*) AS degree FROM follows GROUP BY follower_id)
SELECT v.id, COALESCE(d.degree, 0) AS degree FROM v LEFT JOIN d USING (id)
"""

GRAPH_COUNTS_SQL = """
SELECT (SELECT COUNT(DISTINCT follower_id) FROM follows) AS n_sources,
       (SELECT COUNT(*) FROM (SELECT follower_id FROM follows UNION SELECT user_id FROM follows))
         AS n_vertices
"""

GRAPH_SUMMARY_SQL = """
WITH v AS (SELECT follower_id AS id FROM follows UNION SELECT user_id FROM follows),
outd AS (SELECT follower_id AS id, COUNT(*) AS n FROM follows GROUP BY 1),
ind AS (SELECT user_id AS id, COUNT(*) AS n FROM follows GROUP BY 1)
SELECT
  (SELECT COUNT(*) FROM follows) AS n_edges,
  (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, follower_id FROM follows)) AS n_distinct_edges,
  (SELECT COUNT(*) FROM follows WHERE user_id = follower_id) AS n_self_loops,
  (SELECT COUNT(*) FROM outd) AS n_sources,
  (SELECT COUNT(*) FROM v) AS n_vertices,
  (SELECT COUNT(*) FROM v WHERE id NOT IN (SELECT id FROM outd)) AS n_sinks,
  (SELECT COUNT(*) FROM v WHERE id NOT IN (SELECT id FROM ind)) AS n_unfollowed,
  (SELECT COALESCE(MAX(n), 0) FROM outd) AS max_out_degree,
  (SELECT COALESCE(MAX(n), 0) FROM ind) AS max_in_degree
"""

SINK_VERTICES_SQL = """
SELECT user_id AS id, COUNT(*) AS n_followers FROM follows
WHERE user_id NOT IN (SELECT follower_id FROM follows)
GROUP BY user_id
"""

UNFOLLOWED_VERTICES_SQL = """
SELECT follower_id AS id, COUNT(*) AS degree FROM follows
WHERE follower_id NOT IN (SELECT user_id FROM follows)
GROUP BY follower_id
"""

DISTINCT_FOLLOWS_SQL = """
SELECT user_id, follower_id, COUNT(*) AS n_rows FROM follows GROUP BY user_id, follower_id
"""

DUPLICATE_FOLLOWS_SQL = """
SELECT user_id, follower_id, COUNT(*) AS n_rows FROM follows
GROUP BY user_id, follower_id HAVING COUNT(*) >= 2
"""

SELF_FOLLOWS_SQL = """
SELECT user_id AS id, COUNT(*) AS n_rows FROM follows WHERE user_id = follower_id GROUP BY user_id
"""

RECIPROCAL_FOLLOWS_SQL = """
SELECT DISTINCT a.follower_id AS low_id, a.user_id AS high_id
FROM follows a JOIN follows b ON a.follower_id = b.user_id AND a.user_id = b.follower_id
WHERE a.follower_id < a.user_id
"""

MUTUAL_FOLLOW_COUNTS_SQL = f"""
WITH pairs AS ({RECIPROCAL_FOLLOWS_SQL})
SELECT id, COUNT(*) AS n_mutual
FROM (SELECT low_id AS id FROM pairs UNION ALL SELECT high_id FROM pairs)
GROUP BY id
"""


def orient_edges_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return orient_edges(read_follows(spark, data_dir))


def adjacency_lists_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lists stored as a typed Parquet stage and read back."""
    edges = orient_edges(read_follows(spark, data_dir))
    return stored_adjacency_lists(edges, new_work_dir(spark, "adjacency"))


def distinct_followers_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_followers(read_follows(spark, data_dir))


def vertex_ids_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_ids(read_follows(spark, data_dir))


def vertex_table_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_table(read_follows(spark, data_dir))


def graph_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_counts(read_follows(spark, data_dir))


def graph_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_summary(read_follows(spark, data_dir))


def sink_vertices_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return sink_vertices(read_follows(spark, data_dir))


def unfollowed_vertices_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return unfollowed_vertices(read_follows(spark, data_dir))


def distinct_follows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_follows(read_follows(spark, data_dir))


def duplicate_follows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_follows(read_follows(spark, data_dir))


def self_follows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_follows(read_follows(spark, data_dir))


def reciprocal_follows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reciprocal_follows(read_follows(spark, data_dir))


def weak_components_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return weak_components(read_follows(spark, data_dir))


def mutual_follow_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_follow_counts(read_follows(spark, data_dir))


def component_sizes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_sizes(weak_components(read_follows(spark, data_dir)))


TRIANGLE_COUNTS_SQL = """
WITH l AS (
  SELECT DISTINCT greatest(user_id, follower_id) AS a, least(user_id, follower_id) AS b
  FROM follows WHERE user_id <> follower_id),
ids AS (SELECT user_id AS id FROM follows UNION SELECT follower_id FROM follows),
n AS (SELECT id, COUNT(*) AS n FROM (SELECT a AS id FROM l UNION ALL SELECT b FROM l) GROUP BY id),
t AS (SELECT p.a AS i, p.b AS j, q.b AS k FROM l p JOIN l q ON q.a = p.b JOIN l r ON r.a = p.a AND r.b = q.b),
c AS (SELECT id, COUNT(*) AS t FROM (SELECT unnest([i, j, k]) AS id FROM t) GROUP BY id)
SELECT id, COALESCE(n, 0) AS n_neighbors, COALESCE(t, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN 2 * COALESCE(t, 0) / (n * (n - 1)) END AS clustering
FROM ids LEFT JOIN n USING (id) LEFT JOIN c USING (id)
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, user_id AS b FROM follows WHERE user_id <> follower_id),
p AS (SELECT e.a, f.b AS c, COUNT(*) AS n_via FROM e JOIN e f ON f.a = e.b WHERE e.a <> f.b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n_via DESC, c) AS place FROM p ANTI JOIN e ON e.a = p.a AND e.b = p.c)
SELECT a AS id, c AS suggested_id, n_via FROM r WHERE place <= 10
"""


def triangle_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangle_counts(read_follows(spark, data_dir))


def strong_components_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_components(read_follows(spark, data_dir))


def follow_suggestions_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_suggestions(read_follows(spark, data_dir))
