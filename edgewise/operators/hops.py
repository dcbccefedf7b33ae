"""Hop distances from fixed start accounts over directed, unit-cost edges.

State tables are ``(id, distance)`` with ``distance`` an INT that is NULL while a vertex is
unreached. A round is synchronous: offers computed from the state after round ``r-1`` are merged
into it to give round ``r``. Only vertices whose distance changed in the previous round can make
a better offer, so each round expands just that frontier instead of the whole graph; the result
is the same as relaxing every edge every round.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.operators.layout import EdgeLayout
from edgewise.session import Stages

# The two start accounts of the hop analysis; each is seeded only if it follows someone.
DEFAULT_SOURCES = (1, 14701391)
DEFAULT_MAX_HOPS = 5

def _null_distance():
    return F.lit(None).cast("int")


def seed_distances(edges: DataFrame, sources: Iterable[int] = DEFAULT_SOURCES) -> DataFrame:
    """One row per distinct source vertex: 0 for a start account, otherwise NULL (unreached)."""
    sources = list(sources)
    return (
        edges.select(F.col("src").alias("id"))
        .distinct()
        .select("id", F.when(F.col("id").isin(sources), F.lit(0)).otherwise(_null_distance()).alias("distance"))
    )


def first_hop_offers(edges: DataFrame, sources: Iterable[int] = DEFAULT_SOURCES) -> DataFrame:
    """Offers of round 1 from the seeded state: each edge leaving a start account offers 1.

    Equal to ``hop_candidates(seed_distances(edges), edges)``, but as a filter that the scan can
    push down instead of a join.
    """
    return edges.where(F.col("src").isin(list(sources))).select(
        F.col("dst").alias("id"), F.lit(1).alias("distance")
    )


def hop_candidates(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Every reached vertex offers ``distance + 1`` along each of its out-edges."""
    reached = state.where(F.col("distance").isNotNull())
    return reached.join(edges, reached["id"] == edges["src"]).select(
        edges["dst"].alias("id"), (reached["distance"] + 1).alias("distance")
    )


def distance_alternatives(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Bag union of the current distances and new offers."""
    return state.select("id", "distance").unionByName(offers.select("id", "distance"))


def min_distance(candidates: DataFrame) -> DataFrame:
    """Smallest non-NULL distance per vertex (NULL when all its rows are NULL)."""
    return candidates.groupBy("id").agg(F.min("distance").alias("distance"))


def reachable_only(state: DataFrame) -> DataFrame:
    """Drop unreached vertices and any extra columns."""
    return state.where(F.col("distance").isNotNull()).select("id", "distance")


def adjacency_state(adjacency: DataFrame, sources: Iterable[int] = DEFAULT_SOURCES) -> DataFrame:
    """``(id, distance, following)``: adjacency lists with seeded distances.

    Extra columns of ``adjacency`` (such as a list's block number) are kept.
    """
    sources = list(sources)
    seeded = F.when(F.col("id").isin(sources), F.lit(0)).otherwise(_null_distance())
    extra = [c for c in adjacency.columns if c not in ("id", "following")]
    return adjacency.select("id", seeded.alias("distance"), "following", *extra)


def expand_neighbors(state_with_lists: DataFrame) -> DataFrame:
    """Each reached vertex offers ``distance + 1`` to every entry of its list, repeats kept."""
    return state_with_lists.where(F.col("distance").isNotNull()).select(
        F.explode("following").alias("id"), (F.col("distance") + 1).alias("distance")
    )


def merge_vertex_state(state_with_lists: DataFrame, offers: DataFrame) -> DataFrame:
    """Merge offers into vertex state, keeping each vertex's list.

    A vertex known only from an offer gets an empty list, never NULL.
    """
    best = min_distance(offers).withColumnRenamed("distance", "offer")
    merged = state_with_lists.join(best, "id", "full")
    return merged.select(
        "id",
        F.least("distance", "offer").alias("distance"),
        F.coalesce("following", F.array().cast(T.ArrayType(T.LongType()))).alias("following"),
    )


def _relax_once(layout: EdgeLayout, current: DataFrame, frontier: DataFrame) -> DataFrame:
    """One synchronous round: returns ``(id, distance, improved)``.

    Offers and current rows are merged by one aggregation over their union, so each round
    shuffles the state once.
    """
    offers = layout.join_sources(frontier.select("id", "distance")).select(
        F.col("dst").alias("id"), _null_distance().alias("distance"), (F.col("distance") + 1).alias("offer")
    )
    rows = current.select("id", "distance", _null_distance().alias("offer")).unionByName(offers)
    merged = rows.groupBy("id").agg(F.min("distance").alias("distance"), F.min("offer").alias("offer"))
    improved = F.col("offer").isNotNull() & (
        F.col("distance").isNull() | (F.col("offer") < F.col("distance"))
    )
    return merged.select(
        "id", F.least("distance", "offer").alias("distance"), improved.alias("improved")
    )


def relax_distances(state: DataFrame, layout: EdgeLayout, rounds: int | None = 1) -> DataFrame:
    """Advance a distance table by ``rounds`` synchronous rounds (``None``: until nothing changes), keeping all rows.

    Vertices first reached by an offer are added. The state is stored in the shared folder
    after each round, so the plan does not grow with the number of rounds; only the last state stays there.
    """
    current = state.select("id", "distance")
    frontier, done = reachable_only(current), 0
    with Stages(state.sparkSession, "relax-distances") as stages:
        stored = None
        while done != rounds:
            merged = stages.save(_relax_once(layout, current, frontier))
            if stored is not None:
                stages.drop(stored)
            stored, done = merged, done + 1
            current = merged.select("id", "distance")
            frontier = merged.where("improved").select("id", "distance")
            if frontier.isEmpty():
                break
        if stored is not None:
            stages.keep(stored)
    return current


def next_level(layout: EdgeLayout, frontier: DataFrame, visited: list[DataFrame], distance: int) -> DataFrame:
    """Vertices first reached at ``distance``: targets of ``frontier`` in none of ``visited``.

    ``visited`` holds the earlier levels in a few tables, each ideally partitioned and sorted by ``id`` (see
    ``VisitedLevels``). Then only the frontier and the candidate targets, deduplicated on the map side, are shuffled.
    """
    targets = layout.join_sources(frontier.select("id")).select(F.col("dst").alias("id")).distinct()
    for level in visited:
        targets = targets.join(level.select("id"), "id", "left_anti")
    return targets.select("id", F.lit(distance).alias("distance"))


class VisitedLevels:
    """The stored levels of a search, kept in memory as a few tables of growing size.

    Each new level is a table of its own. Whenever the last two tables hold equally many levels, they are
    merged, so after ``n`` levels there are at most ``log2(n) + 1`` tables, and a level is moved as often at most.
    A merged table is read from the stored levels again, so losing an executor costs no more than that.
    """

    def __init__(self, spark: SparkSession, num_partitions: int):
        self.spark, self.num_partitions = spark, num_partitions
        self.tables: list[DataFrame] = []
        self.paths: list[list[str]] = []

    def add(self, path: str) -> None:
        paths = [path]
        while self.paths and len(self.paths[-1]) == len(paths):
            paths = self.paths.pop() + paths
            self.tables.pop().unpersist()
        self.paths.append(paths)
        level = self.spark.read.schema("id bigint, distance int").parquet(*paths).where("distance is not null")
        self.tables.append(partitioned_level(level.select("id"), self.num_partitions))

    def release(self) -> None:
        for table in self.tables:
            table.unpersist()


def reached_from(stages: Stages, layout: EdgeLayout, start: int, least_growth: float = 0.0) -> tuple[DataFrame, int]:
    """``(id)`` of the vertices that ``start`` reaches, itself included, and their number.

    The search ends early after a step that adds at most the share ``least_growth`` to the vertices found. Only
    the newest ones are expanded, so the search moves each vertex and edge once, not once per step.
    """
    spark = stages.spark
    visited, paths = VisitedLevels(spark, layout.num_partitions), []
    frontier, n = stages.save_counted(spark.createDataFrame([(start, 0)], "id bigint, distance int"))
    total = 0
    try:
        while n > least_growth * total:
            total += n
            paths.append(stages.path(frontier))
            visited.add(paths[-1])
            frontier, n = stages.save_counted(next_level(layout, frontier, visited.tables, len(paths)))
    finally:
        visited.release()
    paths.append(stages.path(frontier))
    return spark.read.schema("id bigint").parquet(*paths), total + n


def partitioned_level(level: DataFrame, num_partitions: int) -> DataFrame:
    """A level hash-partitioned and sorted by ``id`` and kept for the rest of the search."""
    return (
        level.repartition(num_partitions, "id")
        .sortWithinPartitions("id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def level_zero(edges: DataFrame, sources: Iterable[int] = DEFAULT_SOURCES) -> DataFrame:
    """Seeded start accounts: the sources that occur as an edge source, at distance 0."""
    return (
        edges.where(F.col("src").isin(list(sources)))
        .select(F.col("src").alias("id"))
        .distinct()
        .select("id", F.lit(0).alias("distance"))
    )
