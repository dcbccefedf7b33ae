"""Shortest-hop jobs from the fixed start accounts, and their single-round building blocks.

``shortest_hops_job`` is the resumable end-to-end job:

* stage 0, stored at ``<temp_prefix>0``: adjacency lists with seeded distances, as
  ``(id, block, distance, following)``; a source with a very large out-degree has its list cut
  into several blocks, every other source has one block;
* round ``r``, stored at ``<temp_prefix><r>``: the vertices first reached at distance ``r``
  (breadth-first levels, so each round writes only what is new);
* after a stop, completed stages (those with a commit marker) are reused, and the job continues
  with the first missing round; a journal at ``<temp_prefix>runs`` tells a stopped run from a finished
  one, after which the job starts afresh at ``<temp_prefix>run<n>-``;
* the union of all levels is written as headerless ``id<TAB>distance`` lines.

Each round joins only the newest level to the edges, which are shuffled once into a persisted,
skew-split layout. When a level comes out empty the remaining rounds are skipped; they could not
reach anything new.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.functions.report import format_report
from edgewise.operators.degrees import orient_edges, sort_by_key, value_histogram
from edgewise.operators.graph import adjacency_blocks, adjacency_lists
from edgewise.operators.hops import (
    VisitedLevels,
    DEFAULT_MAX_HOPS,
    DEFAULT_SOURCES,
    adjacency_state,
    distance_alternatives,
    expand_neighbors,
    first_hop_offers,
    level_zero,
    merge_vertex_state,
    min_distance,
    next_level,
    relax_distances,
    seed_distances,
)
from edgewise.operators.layout import build_edge_layout
from edgewise.operators.skew import BLOCK_ROWS
from edgewise.session import Stages, is_committed, new_work_dir
from edgewise.sources.files import read_key_values, write_key_values, write_lines
from edgewise.sources.follows import read_follows_input
from edgewise.sources.runs import finish, resume_or_start
from edgewise.plans.lines import INGEST_FOLLOW_LINES_SQL, ingest_follow_lines
from edgewise.sources.tables import read_follow_lines, read_follows, table_path

_SEEDS = "(1, 14701391)"

SHORTEST_HOPS_SQL = f"""
WITH RECURSIVE reach(id, distance) AS (
  SELECT DISTINCT follower_id, 0 FROM follows WHERE follower_id IN {_SEEDS}
  UNION
  SELECT f.user_id, r.distance + 1 FROM reach r JOIN follows f ON f.follower_id = r.id
  WHERE r.distance < 5)
SELECT id, CAST(MIN(distance) AS INTEGER) AS distance FROM reach GROUP BY id ORDER BY id
"""

HOP_DISTRIBUTION_SQL = f"""
WITH RECURSIVE reach(id, distance) AS (
  SELECT DISTINCT follower_id, 0 FROM follows WHERE follower_id IN {_SEEDS}
  UNION
  SELECT f.user_id, r.distance + 1 FROM reach r JOIN follows f ON f.follower_id = r.id
  WHERE r.distance < 5),
best AS (SELECT id, MIN(distance) AS distance FROM reach GROUP BY id)
SELECT CAST(distance AS INTEGER) AS distance, COUNT(*) AS n_vertices
FROM best GROUP BY distance ORDER BY distance
"""

SEED_DISTANCES_SQL = f"""
SELECT DISTINCT follower_id AS id,
       CAST(CASE WHEN follower_id IN {_SEEDS} THEN 0 END AS INTEGER) AS distance
FROM follows
"""

HOP_CANDIDATES_SQL = f"""
SELECT user_id AS id, CAST(1 AS INTEGER) AS distance FROM follows WHERE follower_id IN {_SEEDS}
"""

DISTANCE_ALTERNATIVES_SQL = f"""
{SEED_DISTANCES_SQL}
UNION ALL
{HOP_CANDIDATES_SQL}
"""

MIN_DISTANCE_SQL = f"""
SELECT id, CAST(MIN(distance) AS INTEGER) AS distance
FROM ({DISTANCE_ALTERNATIVES_SQL}) GROUP BY id
"""

RELAX_DISTANCES_SQL = f"""
WITH RECURSIVE reach(id, distance) AS (
  SELECT DISTINCT follower_id, 0 FROM follows WHERE follower_id IN {_SEEDS}
  UNION
  SELECT f.user_id, r.distance + 1 FROM reach r JOIN follows f ON f.follower_id = r.id
  WHERE r.distance < 2),
best AS (SELECT id, MIN(distance) AS distance FROM reach GROUP BY id),
ids AS (SELECT follower_id AS id FROM follows UNION SELECT id FROM best)
SELECT ids.id, CAST(best.distance AS INTEGER) AS distance FROM ids LEFT JOIN best USING (id)
"""

EXPAND_NEIGHBORS_SQL = HOP_CANDIDATES_SQL

MERGE_VERTEX_STATE_SQL = f"""
WITH adj AS (
  SELECT follower_id AS id, list_sort(list(user_id)) AS following FROM follows GROUP BY follower_id),
offers AS (SELECT DISTINCT user_id AS id FROM follows WHERE follower_id IN {_SEEDS}),
ids AS (SELECT id FROM adj UNION SELECT id FROM offers)
SELECT ids.id,
       CAST(CASE WHEN adj.id IS NOT NULL AND ids.id IN {_SEEDS} THEN 0
                 WHEN offers.id IS NOT NULL THEN 1 END AS INTEGER) AS distance,
       COALESCE(adj.following, CAST([] AS BIGINT[])) AS following
FROM ids LEFT JOIN adj ON adj.id = ids.id LEFT JOIN offers ON offers.id = ids.id
"""

HOP_DISTRIBUTION_FROM_INGESTED_SQL = f"""
WITH RECURSIVE kept AS ({INGEST_FOLLOW_LINES_SQL}),
reach(id, distance) AS (
  SELECT DISTINCT follower_id, 0 FROM kept WHERE follower_id IN {_SEEDS}
  UNION
  SELECT k.user_id, r.distance + 1 FROM reach r JOIN kept k ON k.follower_id = r.id
  WHERE r.distance < 5),
best AS (SELECT id, MIN(distance) AS distance FROM reach GROUP BY id)
SELECT CAST(distance AS INTEGER) AS distance, COUNT(*) AS n_vertices
FROM best GROUP BY distance ORDER BY distance
"""

_DISTANCES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("distance", T.IntegerType())]
)


def _level_path(temp_prefix: str, r: int) -> str:
    return f"{temp_prefix}{r}"


def shortest_hop_levels(
    spark: SparkSession,
    edges: DataFrame,
    temp_prefix: str,
    sources: Iterable[int] = DEFAULT_SOURCES,
    max_hops: int | None = DEFAULT_MAX_HOPS,
    block_rows: int = BLOCK_ROWS,
    keep_lists: bool = True,
) -> DataFrame:
    """``(id, distance)`` for every vertex within ``max_hops`` (``None``: no bound) of a source.

    Stages are stored under ``temp_prefix``. Those already there are reused, so they must come from the
    same edges and sources; ``shortest_hops_job`` sees to that. Without ``keep_lists`` stage 0 holds
    the start accounts only, which saves writing the whole graph when nobody needs the lists.
    """
    sources = list(sources)
    stage0 = _level_path(temp_prefix, 0)
    layout = visited = None
    paths = [stage0]
    try:
        if not is_committed(spark, stage0):
            layout = build_edge_layout(edges.select("src", "dst"), block_rows)
            if keep_lists:
                # The layout is already partitioned by source and block, so the lists are collected
                # without another shuffle of the edges, and no row holds an unbounded array.
                stage = adjacency_state(adjacency_blocks(layout.edges), sources).select("id", "block", "distance", "following")
            else:
                stage = level_zero(layout.edges, sources)
            stage.write.mode("overwrite").parquet(stage0)
        frontier = spark.read.schema(_DISTANCES).parquet(stage0).where("distance = 0").distinct()
        while max_hops is None or len(paths) <= max_hops:
            r, path = len(paths), _level_path(temp_prefix, len(paths))
            if not is_committed(spark, path):
                if layout is None:
                    layout = build_edge_layout(edges.select("src", "dst"), block_rows)
                if visited is None:
                    visited = VisitedLevels(spark, layout.num_partitions)
                    for earlier in paths:
                        visited.add(earlier)
                next_level(layout, frontier, visited.tables, r).write.mode("overwrite").parquet(path)
            frontier = spark.read.schema(_DISTANCES).parquet(path)
            if frontier.isEmpty():
                break
            paths.append(path)
            if visited is not None:
                visited.add(path)
    finally:
        if layout is not None:
            layout.release()
        if visited is not None:
            visited.release()
    starts = spark.read.schema(_DISTANCES).parquet(stage0).where("distance = 0").distinct()
    return starts.unionByName(spark.read.schema(_DISTANCES).parquet(*paths[1:])) if paths[1:] else starts


def shortest_hops_job(
    spark: SparkSession,
    input_path: str,
    temp_prefix: str,
    output_dir: str,
    sources: Iterable[int] = DEFAULT_SOURCES,
    max_hops: int = DEFAULT_MAX_HOPS,
    input_format: str = "parquet",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The iterative job from follows to ``id<TAB>distance`` lines, ordered by id.

    Returns the written lines read back with a strict schema, ordered by id. A stopped job resumes
    when it is called again with the same input, sources and bound, and fails if these differ.
    """
    sources = sorted(set(sources))
    journal = f"{temp_prefix}runs"
    run, parameters = resume_or_start(
        spark, journal, input=input_path, format=input_format, sources=sources, max_hops=max_hops
    )
    prefix = temp_prefix if run == 1 else f"{temp_prefix}run{run}-"
    edges = orient_edges(read_follows_input(spark, input_path, input_format))
    distances = shortest_hop_levels(spark, edges, prefix, sources, max_hops, block_rows)
    write_key_values(sort_by_key(distances, "id"), output_dir, "id", "distance")
    finish(spark, journal, run, parameters)
    return sort_by_key(read_key_values(spark, output_dir, _DISTANCES), "id")


def shortest_hops_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job on the follows table. Its stages are deleted, its output stays in the work folder."""
    output = f"{new_work_dir(spark, 'shortest-hops')}/out"
    with Stages(spark, "shortest-hops-stages") as stages:
        return shortest_hops_job(spark, table_path(data_dir, "follows"), f"{stages.folder('stages')}/state-", output)


def hop_distribution(distances: DataFrame) -> DataFrame:
    """``(distance, n_vertices)`` ordered by distance."""
    return sort_by_key(value_histogram(distances, "distance", "n_vertices"), "distance")


def hop_distribution_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the ``(distance,n_vertices)`` report lines in distance order."""
    report = f"{new_work_dir(spark, 'hop-distribution')}/report"
    edges = orient_edges(read_follows(spark, data_dir))
    with Stages(spark, "hop-distribution-stages") as stages:
        levels = shortest_hop_levels(spark, edges, f"{stages.folder('levels')}/", keep_lists=False)
        hist = stages.result(hop_distribution(levels), F.col("distance"))
    write_lines(format_report(hist, "tuple", "distance", "n_vertices"), report)
    return hist


def shortest_hops_unbounded_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = orient_edges(read_follows(spark, data_dir))
    with Stages(spark, "shortest-hops-unbounded") as stages:
        levels = f"{stages.folder('levels')}/"
        return stages.result(shortest_hop_levels(spark, edges, levels, max_hops=None, keep_lists=False))


def hop_distribution_unbounded_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return hop_distribution(shortest_hops_unbounded_from_tables(spark, data_dir))


def hop_distribution_from_ingested_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-hop histogram over follows ingested exactly once from the raw lines.

    Runs the line ingest into a fresh follows table, then the hop job on it, so the result can be
    compared with the histogram of the typed follows table.
    """
    with Stages(spark, "hops-from-ingested") as stages:
        work = stages.folder("ingest")
        stored = ingest_follow_lines(spark, read_follow_lines(spark, data_dir), f"{work}/follows", f"{work}/quarantine")
        edges = orient_edges(stored.select("user_id", "follower_id"))
        levels = shortest_hop_levels(spark, edges, f"{stages.folder('levels')}/", keep_lists=False)
        return stages.result(hop_distribution(levels), F.col("distance"))


def seed_distances_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_distances(orient_edges(read_follows(spark, data_dir)))


def hop_candidates_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_hop_offers(orient_edges(read_follows(spark, data_dir)))


def distance_alternatives_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = orient_edges(read_follows(spark, data_dir))
    return distance_alternatives(seed_distances(edges), first_hop_offers(edges))


def min_distance_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_distance(distance_alternatives_from_tables(spark, data_dir))


def relax_distances_from_tables(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """The seeded state advanced by ``rounds`` synchronous rounds, unreached followers kept."""
    edges = orient_edges(read_follows(spark, data_dir))
    layout = build_edge_layout(edges)
    try:
        result = relax_distances(seed_distances(edges), layout, rounds)
    finally:
        layout.release()
    return result


def _seeded_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_state(adjacency_lists(orient_edges(read_follows(spark, data_dir))))


def expand_neighbors_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_neighbors(_seeded_adjacency(spark, data_dir))


def merge_vertex_state_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _seeded_adjacency(spark, data_dir)
    return merge_vertex_state(state, expand_neighbors(state))
