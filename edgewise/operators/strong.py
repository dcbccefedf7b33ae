"""Strongly connected components: groups of accounts that can all reach each other along follows.

Follow graphs have one component that holds most accounts, so it is found first: it's what a well-connected
account reaches and is reached from. Two searches find both sets. Any other component lies in one of them or in
neither, so all edges between these parts are dropped.

Each pass then works on the edges that may still lie within a component:

1. Trimming drops accounts that nothing leads to or from; they are alone in their component.
2. Every account takes the smallest id that reaches it as its colour. A component has one colour throughout.
3. Back from the account that gives a colour its id, along edges of that colour, lies exactly its component.
4. The components found are dropped, and so are all edges between colours.

Trimming and spreading take one step along the graph per round, so their number grows with its longest
chains. In a round only accounts whose value has changed send it on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.graph import vertex_ids, vertex_profile
from edgewise.operators.hops import reached_from
from edgewise.operators.layout import EdgeLayout, build_edge_layout
from edgewise.operators.skew import BLOCK_ROWS, hot_keys, join_in_blocks, replicate_hot, salt_rows
from edgewise.session import Stages


@dataclass
class HotEnds:
    """Accounts whose edges are dealt into blocks: as sources and as targets. They hold for any part of the edges."""

    src: DataFrame
    dst: DataFrame

    def on_both_ends(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        """``(src, dst, value, dst_value)``: the edges whose ends both have a row in ``values (id, value)``."""
        one = join_in_blocks(edges, values.toDF("src", "value"), "src", "dst", hot=self.src)
        both = join_in_blocks(one, values.toDF("dst", "dst_value"), "dst", "src", hot=self.dst)
        return both.select("src", "dst", "value", "dst_value")


def spread_smallest(stages: Stages, edges: DataFrame, start: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Send ``(id, value)`` along ``edges (src, dst)`` until every vertex has the smallest value that reaches it.

    A vertex that no value reaches is absent from the result.
    """
    layout = build_edge_layout(edges, hot=hot)
    try:
        state, n_changed = stages.save_counted(start.select("id", "value", F.lit(True).alias("changed")))
        while n_changed:
            changed = state.where("changed").select("id", "value")
            sent = layout.join_sources(changed).select("dst", F.lit(None).cast("bigint"), "value")
            old = state.select("id", F.col("value").alias("old"), F.lit(None).cast("bigint").alias("new"))
            met = old.union(sent).groupBy("id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
            better = F.coalesce(F.col("new") < F.col("old"), F.col("new").isNotNull())
            updated = met.select("id", F.least("old", "new").alias("value"), better.alias("changed"))
            last = state
            state, n_changed = stages.save_counted(updated, "changed")
            stages.drop(last)
    finally:
        layout.release()
    return state


def _trimmed(stages: Stages, edges: DataFrame, n_edges: int, hot: HotEnds) -> tuple[DataFrame, int]:
    """Drop edges at accounts without an incoming or without an outgoing edge, until none are left."""
    before = None
    while n_edges and n_edges != before:
        ends = edges.select(F.posexplode(F.array("src", "dst")).alias("side", "id"))
        inner = ends.groupBy("id").agg(F.min("side").alias("value"), F.max("side").alias("most")).where("value < most")
        last, before = edges, n_edges
        edges, n_edges = stages.save_counted(hot.on_both_ends(edges, inner.select("id", "value")).select("src", "dst"))
        stages.drop(last)
    return edges, n_edges


def _sides(stages: Stages, forward: EdgeLayout, backward: EdgeLayout, start: int) -> DataFrame:
    """``(id, side)``: 1 for what ``start`` reaches, 2 for what reaches it, 3 for both, which is its component."""
    ahead, behind = (reached_from(stages, layout, start)[0] for layout in (forward, backward))
    marked = ahead.select("id", F.lit(1).alias("side")).union(behind.select("id", F.lit(2)))
    return stages.save(marked.groupBy("id").agg(F.sum("side").alias("side")))


def _edges_within_sides(forward: EdgeLayout, hot: HotEnds, sides: DataFrame) -> DataFrame:
    """``(src, dst)``: the distinct edges that may lie in a component other than that of side 3."""
    edges, own = forward.edges.alias("e"), replicate_hot(sides, hot.src).alias("v")
    side = F.coalesce("v.side", F.lit(0))
    known = edges.join(own, (F.col("e.src") == F.col("v.id")) & (F.col("e.salt") == F.col("v.salt")), "left")
    others = known.where(side != 3).select("src", "dst", side.alias("src_side"))
    dealt, own = salt_rows(others, hot.dst, "dst", "src").alias("e"), replicate_hot(sides, hot.dst).alias("v")
    both = dealt.join(own, (F.col("e.dst") == F.col("v.id")) & (F.col("e.salt") == F.col("v.salt")), "left")
    return both.where(F.col("src_side") == side).select("src", "dst").distinct()


def strong_components(follows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, component)`` for every account: the smallest id among those it can reach and that can reach it."""
    with Stages(follows.sparkSession, "strong-components") as stages:
        accounts = stages.save(vertex_profile(follows))
        connected = F.least("out_rows", "in_rows")
        start = accounts.where(F.col("id").isNotNull() & (connected > 0)).orderBy(connected.desc(), "id").first()
        if start is None:
            return stages.result(accounts.select("id", F.col("id").alias("component")))
        edges = follows.where("user_id != follower_id").select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
        turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        hot = HotEnds(*(hot_keys(accounts, "id", rows, block_rows) for rows in ("out_rows", "in_rows")))
        forward, backward = build_edge_layout(edges, hot=hot.src), build_edge_layout(turned, hot=hot.dst)
        try:
            sides = _sides(stages, forward, backward, start["id"])
            backward.release()
            edges, n_edges = stages.save_counted(_edges_within_sides(forward, hot, sides))
        finally:
            forward.release()
            backward.release()
        core = sides.where("side = 3")
        found = [core.select("id", F.lit(core.agg(F.min("id")).first()[0]).alias("value"))]
        while True:
            edges, n_edges = _trimmed(stages, edges, n_edges, hot)
            if not n_edges:
                break
            ids = vertex_ids(edges.toDF("follower_id", "user_id"))
            colors = spread_smallest(stages, edges, ids.select("id", F.col("id").alias("value")), hot.src)
            colored = stages.save(hot.on_both_ends(edges, colors.select("id", "value")).where("value = dst_value"))
            back = colored.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            found.append(spread_smallest(stages, back, colors.where("id = value"), hot.dst))
            rest = colors.join(found[-1], "id", "left_anti").select("id", "value")
            last = edges
            edges, n_edges = stages.save_counted(hot.on_both_ends(colored.select("src", "dst"), rest).select("src", "dst"))
            stages.drop(last, colors, colored)
        known = reduce(DataFrame.union, (part.select("id", "value") for part in found))
        result = accounts.join(known, "id", "left").select("id", F.coalesce("value", "id").alias("component"))
        return stages.result(result)
