"""Triangles of the follow graph: three accounts, each linked to the other two.

Every link points from the account with fewer links to the one with more (ties: to the larger id). An account
then has at most ``sqrt(2 * links)`` outgoing links, also one that half of all accounts follow. Two links that
leave the same account are one side short of a triangle, and a join with all links closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edgewise.operators.graph import undirected_links, vertex_ids
from edgewise.operators.skew import BLOCK_ROWS, hot_keys, join_in_blocks
from edgewise.session import Stages

# Outgoing links of an account that are in one part, when any two of its parts are paired in a task.
PAIRED_LINKS = 1_000


def _pointed_links(links: DataFrame, neighbors: DataFrame, block_rows: int) -> DataFrame:
    """``(low, high, n)``: each link, from the end with fewer links to the one with more, and how many ``low`` has.

    An account with one link is in no triangle, so its link is left out.
    """
    hot = hot_keys(neighbors, "id", "n_neighbors", block_rows)
    one = join_in_blocks(links, neighbors.toDF("a", "n_a"), "a", "b", hot=hot)
    both = join_in_blocks(one, neighbors.toDF("b", "n_b"), "b", "a", hot=hot).where("n_a > 1 AND n_b > 1")
    upward = F.struct("n_a", "a") < F.struct(F.col("n_b").alias("n_a"), F.col("b").alias("a"))
    return both.select(
        F.when(upward, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(upward, F.col("b")).otherwise(F.col("a")).alias("high"),
        F.least("n_a", "n_b").alias("n"),
    )


def _open_pairs(pointed: DataFrame, n_links: int, paired_links: int) -> DataFrame:
    """``(low, a, b)`` with ``a > b``: any two accounts that links from ``low`` point to.

    No more than ``2 * n_links / n`` accounts have ``n`` links or more, so an account with ``n`` links points to no more
    than that. Its links are dealt into parts of about ``paired_links``, and any two parts meet in a group of their own.
    """
    most = F.least(F.col("n"), F.lit(2 * n_links) / F.col("n"))
    parts = F.ceil(most / paired_links).cast("int")
    part = F.pmod(F.xxhash64("high"), parts).cast("int").alias("part")
    copies = pointed.select("low", "high", part, F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    groups = copies.select("low", "high", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("last"))
    # Links of the last part meet those of the first one, or those before them if both are the same part.
    before = W.partitionBy("low", "first", "last").orderBy("part", "high").rowsBetween(W.unboundedPreceding, -1)
    met = groups.withColumn("met", F.collect_list(F.expr("CASE WHEN part = first THEN high END")).over(before))
    pairs = met.where("part = last").select("low", "high", F.explode("met").alias("other"))
    return pairs.select("low", F.greatest("high", "other").alias("a"), F.least("high", "other").alias("b"))


def triangle_counts(follows: DataFrame, block_rows: int = BLOCK_ROWS, paired_links: int = PAIRED_LINKS) -> DataFrame:
    """``(id, n_neighbors, n_triangles, clustering)`` for every account.

    Accounts are linked if one follows the other; repeated rows and self-follows change nothing. ``clustering`` is
    the share of an account's pairs of neighbours that are linked, null if it has fewer than two neighbours.
    """
    with Stages(follows.sparkSession, "triangles") as stages:
        links, n_links = stages.save_counted(undirected_links(follows))
        ends = links.select(F.explode(F.array("a", "b")).alias("id"))
        neighbors = stages.save(ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbors")))
        pointed = _pointed_links(links, neighbors, block_rows)
        closed = _open_pairs(pointed, n_links, paired_links).join(links, ["a", "b"])
        corners = closed.select(F.explode(F.array("low", "a", "b")).alias("id"), F.lit(0).alias("n_neighbors"), F.lit(1).alias("n_triangles"))
        # Accounts without any link are only in rows that undirected_links leaves out.
        others = vertex_ids(follows.where("NOT coalesce(user_id != follower_id, false)"))
        known = neighbors.unionByName(others, allowMissingColumns=True).unionByName(corners, allowMissingColumns=True)
        counts = known.groupBy("id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_neighbors", "n_triangles")))
        n = F.col("n_neighbors")
        return stages.result(counts.withColumn("clustering", F.when(n >= 2, 2 * F.col("n_triangles") / (n * (n - 1)))))
