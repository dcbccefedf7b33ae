"""Damped rank propagation over the follow graph, and the generic vertex program behind it.

Rules (``a`` is the damping factor, ``n`` the number of vertices, ``s`` the number of vertices
with an out-edge):

* every vertex starts at ``r0 = (1-a)/n + a/s``;
* in each round, a vertex that is the target of at least one edge gets
  ``(1-a)/n + a * sum(r(u) / deg(u))`` over its in-edges ``u -> v`` (parallel edges each count);
* a vertex that no edge points at keeps its previous rank, so it stays at ``r0``;
* rank held by sinks is not redistributed and nothing is normalised.

Shares are divided only after joining to an edge, so sinks (degree 0) never divide by zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.operators.layout import EdgeLayout, layout_partitions
from edgewise.operators.skew import BLOCK_ROWS, hot_keys, join_in_blocks, replicate_hot, salt_rows

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10
PART_EDGES = 1_000_000


@dataclass(frozen=True)
class RankConstants:
    """Graph counts behind the rank formula."""

    n_vertices: int
    n_sources: int
    damping: float = DEFAULT_DAMPING

    @property
    def teleport(self) -> float:
        # An empty graph has no vertex to apply the constants to.
        return (1.0 - self.damping) / self.n_vertices if self.n_vertices else 0.0

    @property
    def initial(self) -> float:
        return self.teleport + (self.damping / self.n_sources if self.n_sources else 0.0)


def rank_constants(vertices: DataFrame, damping: float = DEFAULT_DAMPING) -> RankConstants:
    """Count ``n`` and ``s`` from a vertex table ``(id, degree)`` in one pass."""
    row = vertices.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("degree") > 0).alias("s"),
    ).first()
    return RankConstants(int(row["n"]), int(row["s"]), damping)


def initial_ranks(vertices: DataFrame, constants: RankConstants) -> DataFrame:
    """``(id, degree, rank)`` with the round-zero rank on every vertex."""
    return vertices.select("id", "degree", F.lit(constants.initial).alias("rank"))


def edge_contributions(edges: DataFrame, ranked: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(src, dst, share)``: each edge carries its source's ``rank / degree``.

    The edges of a source with a very large out-degree are joined in blocks (see ``operators.skew``).
    """
    sources = ranked.where(F.col("degree") > 0).select(
        F.col("id").alias("src"), (F.col("rank") / F.col("degree")).alias("share"), "degree"
    )
    counts = sources.select("src", F.col("degree").alias("n"))
    joined = join_in_blocks(edges.select("src", "dst"), sources.drop("degree"), "src", "dst", counts, block_rows)
    return joined.select("src", "dst", "share")


def sum_contributions(shares: DataFrame) -> DataFrame:
    """``(id, total)``: rank arriving at each target."""
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("total"))


def update_ranks(ranked: DataFrame, totals: DataFrame, constants: RankConstants) -> DataFrame:
    """Damped update where a total arrived; every other vertex keeps its rank."""
    t = totals.alias("t")
    v = ranked.alias("v")
    new_rank = F.lit(constants.teleport) + F.lit(constants.damping) * F.col("t.total")
    return v.join(t, F.col("v.id") == F.col("t.id"), "left").select(
        F.col("v.id").alias("id"),
        F.col("v.degree").alias("degree"),
        F.coalesce(new_rank, F.col("v.rank")).alias("rank"),
    )


@dataclass
class RankLayout:
    """Edges in parts by their source, and which targets get a sum from which part.

    ``edges (part, src, target, dst)`` stay where they are in all rounds. ``targets (target, part, ids)`` lists the
    accounts of each group of targets that a part's edges point at. Sums are sent in that order, so they need no ids.
    ``target`` is -1 for edges to a null account. ``split (id, degree)`` are the sources whose edges lie in several parts.
    """

    edges: DataFrame
    targets: DataFrame
    hot: DataFrame
    split: pa.Table
    n_parts: int

    def release(self) -> None:
        self.targets.unpersist()
        self.edges.unpersist()


def _part(n_parts: int, account: str, block: Column) -> Column:
    """The part of an account's edges. Its number is also that of the account's group of targets if ``block`` is 0."""
    return F.pmod(F.xxhash64(F.col(account), block), F.lit(n_parts)).cast("int")


def _by_target(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table, pa.Array]:
    """How to sum up a part's edges by account: their order and where each account begins in it.

    Also the groups of targets, as ``(target, part)``, and where each of them begins among the accounts.
    """
    dst, target = edges["dst"].to_numpy(), edges["target"].to_numpy()
    order = np.lexsort((dst, target))
    dst, target = dst[order], target[order]
    first = np.flatnonzero(np.concatenate([[True], (dst[1:] != dst[:-1]) | (target[1:] != target[:-1])])[: len(dst)])
    groups, begins = np.unique(target[first], return_index=True)
    part = edges["part"].slice(0, 1).to_numpy().repeat(len(groups))
    offsets = pa.array(np.append(begins, len(first)), pa.int32())
    return order, first, pa.table({"target": groups, "part": part}), offsets


def _target_ids(edges: pa.Table) -> pa.Table:
    order, first, groups, offsets = _by_target(edges)
    return groups.append_column("ids", pa.ListArray.from_arrays(offsets, pa.array(edges["dst"].to_numpy()[order[first]])))


def build_rank_layout(edges: DataFrame, degrees: DataFrame, block_rows: int = BLOCK_ROWS) -> RankLayout:
    """Shuffle ``edges (src, dst)`` once into parts of about PART_EDGES and persist them for the rounds.

    ``degrees (id, degree)`` are the out-degrees. A source with many edges has them in several parts (see ``operators.skew``).
    """
    hot = hot_keys(degrees, "id", "degree", block_rows)
    split = degrees.join(F.broadcast(hot), F.col("id") == F.col("hot_key")).select("id", "degree").toArrow().sort_by("id")
    partitions = layout_partitions(edges.sparkSession)
    n_parts = max(2 * partitions, 1 + (degrees.agg(F.sum("degree")).first()[0] or 0) // PART_EDGES)
    salted = salt_rows(edges.where("src IS NOT NULL").select("src", "dst"), hot, "src", "dst")
    dealt = salted.select(_part(n_parts, "src", F.col("salt")).alias("part"), "src", "dst").repartition(partitions, "part")
    target = F.when(F.col("dst").isNull(), -1).otherwise(_part(n_parts, "dst", F.lit(0)))
    known = dealt.select("part", "src", target.alias("target"), F.coalesce("dst", F.lit(0)).alias("dst"))
    laid_out = known.sortWithinPartitions("part", "target", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    ids = laid_out.groupBy("part").applyInArrow(_target_ids, "target int, part int, ids array<bigint>")
    targets = ids.repartition(partitions, "target").sortWithinPartitions("target").persist(StorageLevel.MEMORY_AND_DISK)
    return RankLayout(laid_out, targets, hot, split, n_parts)


def rank_round(layout: RankLayout, ranks: DataFrame | None, constants: RankConstants) -> DataFrame:
    """``(id, rank)`` of every followed account after one more round.

    Accounts without a row in ``ranks (id, rank)`` are still at the starting rank, as those that nobody follows always are.
    Without ``ranks``, all are. So a round moves only ranks to the edges and one number per part and target.
    """
    split_ids, split_degrees = layout.split["id"].to_numpy(), layout.split["degree"].to_numpy()

    def sent(edges: pa.Table, ranks: pa.Table) -> pa.Table:
        order, first, groups, offsets = _by_target(edges)
        sources, at, degree = np.unique(edges["src"].to_numpy(), return_inverse=True, return_counts=True)
        _, here, there = np.intersect1d(sources, split_ids, assume_unique=True, return_indices=True)
        degree[here] = split_degrees[there]
        ranks = ranks.sort_by("id")
        ids = ranks["id"].to_numpy()
        place = np.searchsorted(ids, sources)
        found = np.flatnonzero(np.append(ids, 0)[place] == sources)
        found = found[place[found] < len(ids)]
        rank = np.full(len(sources), constants.initial)
        rank[found] = ranks["rank"].to_numpy()[place[found]]
        shares = (rank / degree)[at][order]
        sums = np.add.reduceat(shares, first) if len(first) else shares
        return groups.append_column("sums", pa.ListArray.from_arrays(offsets, pa.array(sums)))

    def updated(targets: pa.Table, sums: pa.Table) -> pa.Table:
        ids, at = np.unique(pc.list_flatten(targets.sort_by("part")["ids"]).to_numpy(), return_inverse=True)
        total = np.bincount(at, weights=pc.list_flatten(sums.sort_by("part")["sums"]).to_numpy())
        ids = pa.array(ids, mask=np.full(len(ids), targets["target"][0].as_py() < 0))
        return pa.table({"id": ids, "rank": constants.teleport + constants.damping * total})

    if ranks is None:
        ranks = layout.edges.sparkSession.createDataFrame([], "id bigint, rank double")
    copies = replicate_hot(ranks.where("id IS NOT NULL").select("id", "rank"), layout.hot)
    dealt = copies.select(_part(layout.n_parts, "id", F.col("salt")).alias("part"), "id", "rank")
    parts = layout.edges.groupBy("part").cogroup(dealt.groupBy("part"))
    sums = parts.applyInArrow(sent, "target int, part int, sums array<double>")
    return layout.targets.groupBy("target").cogroup(sums.groupBy("target")).applyInArrow(updated, "id bigint, rank double")


def propagate(
    vertices: DataFrame,
    layout: EdgeLayout,
    send: Callable[[], Column],
    merge: Callable[[Column], Column],
    update: Callable[[], Column],
    rounds: int,
    initial: Callable[[], Column] | None = None,
    between_rounds: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """A user-defined neighbourhood aggregation over ``vertices (id, value, ...)``.

    ``initial()`` -- optional new ``value`` for every vertex before round 1;
    ``send()``    -- the message an edge carries, from its source's columns (NULL sends nothing);
                     it is evaluated once for every vertex, before the join with the edges;
    ``merge(c)``  -- an aggregate combining the messages ``c`` arriving at one vertex;
    ``update()``  -- the new ``value`` from the vertex's columns and the merged ``msg``.

    Vertices that receive no message keep their value. ``between_rounds(r, df)`` may store or
    checkpoint the state after round ``r`` and returns the frame to continue from.
    """
    state = vertices
    if initial is not None:
        state = state.withColumn("value", initial())
    cols = state.columns
    for r in range(1, rounds + 1):
        # Messages are worked out before they meet the edges, so vertices that send nothing aren't moved.
        sent = state.select("id", send().alias("msg")).where(F.col("msg").isNotNull())
        messages = layout.join_sources(sent).select(F.col("dst").alias("id"), "msg")
        merged = messages.groupBy("id").agg(merge(F.col("msg")).alias("msg"))
        joined = state.join(merged, "id", "left")
        state = joined.select(
            *[c for c in cols if c != "value"],
            F.when(F.col("msg").isNotNull(), update()).otherwise(F.col("value")).alias("value"),
        ).select(*cols)
        if between_rounds is not None:
            state = between_rounds(r, state)
    return state
