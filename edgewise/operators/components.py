"""Weakly connected components: a search from the best-connected account, then large-star and small-star rounds.

Follow graphs have one component that holds most accounts. A short search over both directions of the follows
finds most of it, and what it finds is merged into one account. Only links outside it are left for the rounds, which
would otherwise move every link several times.

The rounds are from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (SoCC 2014). Links are undirected pairs. A large-star round connects
every larger neighbour of a vertex to the smallest vertex of its neighbourhood; a small-star
round connects a vertex and its smaller neighbours to the smallest of them. Each round is a
grouping plus a join, the number of rounds grows with the logarithm of the graph size rather
than its diameter, and when no link points at a non-root the links form one star per component
centred on its smallest id.

Link tables are deduplicated and stored in the shared folder every round, and deleted when the next
round is stored. The links of a very popular account are joined in blocks (see ``operators.skew``), so
no task receives its whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.hops import reached_from
from edgewise.operators.layout import EdgeLayout, build_edge_layout
from edgewise.operators.skew import BLOCK_ROWS, join_in_blocks, replicate_hot, salt_rows
from edgewise.session import Stages

LEAST_GROWTH = 0.1  # a search step that adds less leaves the rest to the rounds


def _large_star(links: DataFrame, block_rows: int) -> DataFrame:
    """For each vertex u with neighbourhood N(u): link every v in N(u) with v > u to min(N(u) + u)."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    per_vertex = both.groupBy("a").agg(
        F.least(F.min("b"), F.col("a")).alias("m"), F.count(F.lit(1)).alias("n")
    )
    larger = both.where(F.col("b") > F.col("a"))
    joined = join_in_blocks(larger, per_vertex.select("a", "m"), "a", "b", per_vertex.select("a", "n"), block_rows)
    out = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(links: DataFrame, block_rows: int) -> DataFrame:
    """For each vertex u and its smaller neighbours S(u): link u and all of S(u) to min(S(u))."""
    per_vertex = links.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    smallest = per_vertex.select("a", "m")
    joined = join_in_blocks(links, smallest, "a", "b", per_vertex.select("a", "n"), block_rows)
    moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = smallest.select("a", F.col("m").alias("b"))
    out = moved.unionByName(centre)
    return out.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True when every vertex links to at most one smaller vertex, and that one links nowhere lower.

    Then each component is a star centred on its smallest id.
    """
    per_child = links.groupBy("a").agg(F.count(F.lit(1)).alias("n_parents"))
    if not per_child.where(F.col("n_parents") > 1).isEmpty():
        return False
    parents = links.select(F.col("b").alias("a")).distinct()
    return per_child.select("a").join(parents, "a").isEmpty()


def _links_outside(layout: EdgeLayout, merged: DataFrame, name: int) -> DataFrame:
    """The links ``(a, b)``, ``a > b``, that are left when the accounts of ``merged (id)`` become the account ``name``.

    ``layout`` has each link in both directions, so a link that is left has an end outside as its source.
    """
    inside = replicate_hot(merged, layout.hot).alias("v")
    outside = layout.edges.alias("e").join(
        inside, (F.col("e.src") == F.col("v.id")) & (F.col("e.salt") == F.col("v.salt")), "left_anti"
    )
    dealt = salt_rows(outside.select("src", "dst"), layout.hot, "dst", "src").alias("e")
    ends = dealt.join(inside, (F.col("e.dst") == F.col("v.id")) & (F.col("e.salt") == F.col("v.salt")), "left")
    other = F.when(F.col("v.id").isNull(), F.col("e.dst")).otherwise(F.lit(name))
    return ends.select(F.greatest("e.src", other).alias("a"), F.least("e.src", other).alias("b")).distinct()


def weak_components(follows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, component)`` for every account: the smallest id reachable ignoring direction."""
    with Stages(follows.sparkSession, "weak-components") as stages:
        linked = F.expr("user_id != follower_id")
        ends = follows.select(F.explode(F.array("user_id", "follower_id")).alias("id"), linked.alias("linked"))
        accounts = stages.save(ends.groupBy("id").agg(F.count_if("linked").alias("degree")))
        hub = accounts.where("degree > 0 AND id IS NOT NULL").orderBy(F.desc("degree"), "id").first()
        if hub is None:
            return stages.result(accounts.select("id", F.col("id").alias("component")))
        directions = (("user_id", "follower_id"), ("follower_id", "user_id"))
        both = F.array(*(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in directions))
        edges = follows.where(linked).select(F.inline(both))
        layout = build_edge_layout(edges, block_rows, degrees=accounts)
        try:
            merged, _ = reached_from(stages, layout, hub["id"], LEAST_GROWTH)
            name = merged.agg(F.min("id")).first()[0]
            links = stages.save(_links_outside(layout, merged, name))
        finally:
            layout.release()
        while not _is_star_forest(links):
            large = stages.save(_large_star(links, block_rows))
            stages.drop(links)
            links = stages.save(_small_star(large, block_rows))
            stages.drop(large)
        centre = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        above = centre.where(F.col("id") == name).first()
        root = F.lit(above["component"] if above else name)
        known = centre.where(F.col("id") != name).union(merged.select("id", root))
        named = accounts.join(known, "id", "left")
        return stages.result(named.select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, n_accounts)`` from ``(id, component)``, largest first, ties by smaller label."""
    return (
        components.groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_accounts"))
        .orderBy(F.col("n_accounts").desc(), F.col("component").asc())
    )
