"""Structure of the follow graph: vertex sets, per-vertex profiles, repeated and mutual pairs.

Most of these read the follow table once and shuffle once. Per-vertex facts come from a single
aggregation over both endpoint columns (``vertex_profile``) instead of a union of two scans plus
joins; pair facts come from one aggregation keyed by the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.sources.files import materialize_stage

PART_ROWS = 1_000_000


def vertex_profile(follows: DataFrame) -> DataFrame:
    """``(id, out_rows, in_rows)`` for every account occurring in either column.

    Each follow row is expanded into its two endpoints in the same scan, then aggregated once;
    partial aggregation keeps a hugely popular account from overloading one reducer.
    """
    endpoints = follows.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("follower_id").alias("id"),
                    F.lit(1).alias("is_out"),
                    F.lit(0).alias("is_in"),
                ),
                F.struct(
                    F.col("user_id").alias("id"), F.lit(0).alias("is_out"), F.lit(1).alias("is_in")
                ),
            )
        )
    )
    return endpoints.groupBy("id").agg(
        F.sum("is_out").cast("bigint").alias("out_rows"),
        F.sum("is_in").cast("bigint").alias("in_rows"),
    )


def vertex_ids(follows: DataFrame) -> DataFrame:
    """Every account in either column, once."""
    return (
        follows.select(F.explode(F.array("follower_id", "user_id")).alias("id"))
        .distinct()
    )


def vertex_table(follows: DataFrame) -> DataFrame:
    """``(id, degree)`` for every account; ``degree`` is 0 for accounts that follow nobody."""
    return vertex_profile(follows).select("id", F.col("out_rows").alias("degree"))


def distinct_followers(follows: DataFrame) -> DataFrame:
    """Accounts that follow at least one account."""
    return follows.select(F.col("follower_id").alias("id")).distinct()


def graph_counts(follows: DataFrame) -> DataFrame:
    """One row ``(n_sources, n_vertices)``: accounts with an out-edge and all accounts."""
    return vertex_profile(follows).agg(
        F.count_if(F.col("out_rows") > 0).alias("n_sources"),
        F.count(F.lit(1)).alias("n_vertices"),
    )


def sink_vertices(follows: DataFrame) -> DataFrame:
    """Followed accounts that follow nobody, with their follow-row counts."""
    return (
        vertex_profile(follows)
        .where(F.col("out_rows") == 0)
        .select("id", F.col("in_rows").alias("n_followers"))
    )


def unfollowed_vertices(follows: DataFrame) -> DataFrame:
    """Accounts that follow others but that no row points at (a self-follow is an in-edge)."""
    return (
        vertex_profile(follows)
        .where(F.col("in_rows") == 0)
        .select("id", F.col("out_rows").alias("degree"))
    )


def pair_counts(follows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """``(user_id, follower_id, n_rows)`` for each distinct follow pair.

    Follows take few bytes in a file, so one part of a file can hold more pairs than fit in a task's memory. They are
    dealt by pair into parts of about ``part_rows`` rows first, and a task counts one part.
    """
    parts = 1 + follows.count() // part_rows
    return follows.repartition(parts, "user_id", "follower_id").groupBy("user_id", "follower_id").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_follows(follows: DataFrame) -> DataFrame:
    """The follow relation as a set, with how many rows each pair had."""
    return pair_counts(follows)


def duplicate_follows(follows: DataFrame) -> DataFrame:
    """Pairs recorded two or more times."""
    return pair_counts(follows).where(F.col("n_rows") >= 2)


def self_follows(follows: DataFrame) -> DataFrame:
    """Accounts recorded as following themselves, with the number of such rows."""
    return (
        follows.where(F.col("user_id") == F.col("follower_id"))
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def reciprocal_follows(follows: DataFrame) -> DataFrame:
    """Mutual pairs ``(low_id, high_id)`` of distinct accounts that follow each other.

    Each row is keyed by its unordered pair and marked with its direction; a pair is mutual when
    both directions occur. One aggregation, no self-join, so no pairs are enumerated.
    """
    low = F.least("user_id", "follower_id")
    high = F.greatest("user_id", "follower_id")
    upward = (F.col("follower_id") < F.col("user_id")).cast("int")
    return (
        follows.where(F.col("user_id") != F.col("follower_id"))
        .groupBy(low.alias("low_id"), high.alias("high_id"))
        .agg(F.min(upward).alias("lo_dir"), F.max(upward).alias("hi_dir"))
        .where(F.col("lo_dir") != F.col("hi_dir"))
        .select("low_id", "high_id")
    )


def undirected_links(follows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``a > b`` between accounts of which one follows the other, each once."""
    return (
        follows.where(F.col("user_id") != F.col("follower_id"))
        .select(F.greatest("user_id", "follower_id").alias("a"), F.least("user_id", "follower_id").alias("b"))
        .distinct()
    )


def mutual_follow_counts(follows: DataFrame) -> DataFrame:
    """``(id, n_mutual)``: for each account in a mutual pair, how many mutual partners it has."""
    pairs = reciprocal_follows(follows)
    ends = pairs.select(F.explode(F.array("low_id", "high_id")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_mutual"))


def follower_counts(follows: DataFrame) -> DataFrame:
    """``(id, n_rows, n_followers)`` per followed account: rows and distinct followers.

    Distinct followers are counted from the pair aggregate, so an account followed by a large
    share of all rows is pre-aggregated on the map side twice instead of being deduplicated in
    one task.
    """
    return pair_counts(follows).groupBy(F.col("user_id").alias("id")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_followers"),
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, following)``: each source with the sorted targets of all its rows, repeats kept.

    Lists are collected partially on the map side and merged per source; the merged list is one
    row by definition, so its size is the source's out-degree.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_list("dst")).alias("following")
    )


def adjacency_blocks(salted_edges: DataFrame) -> DataFrame:
    """``(id, block, following)``: adjacency lists cut into blocks by the edges' ``salt``.

    Edges of a hot source carry salts ``0 .. n_blocks-1`` (see ``operators.skew``), so its list
    is spread over ``n_blocks`` rows and tasks; every other source has one block, 0. No array then
    holds many more entries than a block has rows, whatever the out-degree.
    """
    return salted_edges.groupBy(F.col("src").alias("id"), F.col("salt").alias("block")).agg(
        F.array_sort(F.collect_list("dst")).alias("following")
    )


def stored_adjacency_lists(edges: DataFrame, path: str) -> DataFrame:
    """``adjacency_lists`` stored as a typed Parquet stage and read back."""
    return materialize_stage(adjacency_lists(edges), path)


def graph_summary(follows: DataFrame) -> DataFrame:
    """One-row profile: sizes, repeats, self-follows, sinks, unfollowed accounts, largest degrees.

    Pair-level and vertex-level facts are aggregated separately and then folded into one row by
    a single global aggregation over their union, so no join of partial results is needed.
    """
    pairs = pair_counts(follows)
    pair_facts = pairs.select(
        F.col("n_rows").alias("edge_rows"),
        F.lit(1).alias("distinct_pair"),
        F.when(F.col("user_id") == F.col("follower_id"), F.col("n_rows"))
        .otherwise(0)
        .alias("self_rows"),
    )
    endpoints = pairs.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("follower_id").alias("id"),
                    F.col("n_rows").alias("out_n"),
                    F.lit(0).cast("bigint").alias("in_n"),
                ),
                F.struct(
                    F.col("user_id").alias("id"),
                    F.lit(0).cast("bigint").alias("out_n"),
                    F.col("n_rows").alias("in_n"),
                ),
            )
        )
    )
    vertex_facts = endpoints.groupBy("id").agg(
        F.sum("out_n").alias("out_rows"), F.sum("in_n").alias("in_rows")
    )
    facts = pair_facts.unionByName(vertex_facts.drop("id"), allowMissingColumns=True)
    is_vertex = F.col("out_rows").isNotNull()
    return facts.agg(
        F.coalesce(F.sum("edge_rows"), F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce(F.sum("distinct_pair"), F.lit(0)).cast("bigint").alias("n_distinct_edges"),
        F.coalesce(F.sum("self_rows"), F.lit(0)).cast("bigint").alias("n_self_loops"),
        F.count_if(is_vertex & (F.col("out_rows") > 0)).alias("n_sources"),
        F.count_if(is_vertex).alias("n_vertices"),
        F.count_if(is_vertex & (F.col("out_rows") == 0)).alias("n_sinks"),
        F.count_if(is_vertex & (F.col("in_rows") == 0)).alias("n_unfollowed"),
        F.coalesce(F.max("out_rows"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_rows"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )
