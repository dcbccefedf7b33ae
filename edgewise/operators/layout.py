"""A loop-invariant edge layout for iterative jobs.

Every round of shortest hops, rank propagation or relaxation joins some per-vertex state to the
edges on the edge source. Re-reading and re-shuffling all edges each round would dominate the
cost, so the edges are shuffled once by source and block, sorted within partitions and persisted; each
round then shuffles only the (much smaller) per-vertex state to meet them. A source with many edges has
them in blocks of a fixed size (see ``operators.skew``), so no join task receives a huge share of the edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.degrees import out_degree
from edgewise.operators.skew import BLOCK_ROWS, hot_keys, replicate_hot, salt_rows


def layout_partitions(spark) -> int:
    """Partitions for the persisted edges: exactly ``spark.sql.shuffle.partitions``.

    Every shuffle of a round (state to the edges, targets and totals by id) uses the session's
    shuffle partition count, so a layout with the same count lines up with all of them and is
    never re-shuffled; with a different count Spark would move one side again in every join.
    Size ``spark.sql.shuffle.partitions`` for the data (edges / partitions of about 8 million).
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass
class EdgeLayout:
    """Edges ``(src, dst, salt)``, partitioned by source and block number and kept across rounds.

    ``hot`` lists the sources that have more than one block, as ``(hot_key, n_blocks)``.
    """

    edges: DataFrame
    hot: DataFrame
    num_partitions: int

    def join_sources(self, state: DataFrame, key: str = "id") -> DataFrame:
        """Each edge with the state row of its source; ``state`` has one row per ``key``.

        Returns the state columns plus ``dst``. Sources absent from ``state`` produce nothing.
        The join keys match the persisted partitioning, so only ``state`` is shuffled.
        """
        e, v = self.edges.alias("e"), replicate_hot(state, self.hot, key).alias("v")
        joined = e.join(v, (F.col("e.src") == F.col(f"v.{key}")) & (F.col("e.salt") == F.col("v.salt")))
        return joined.select(*[F.col(f"v.{c}") for c in state.columns], F.col("e.dst").alias("dst"))

    def release(self) -> None:
        self.edges.unpersist()


def build_edge_layout(
    edges: DataFrame,
    block_rows: int = BLOCK_ROWS,
    degrees: DataFrame | None = None,
    num_partitions: int | None = None,
    hot: DataFrame | None = None,
) -> EdgeLayout:
    """Shuffle ``edges (src, dst)`` once by their join keys and persist them for the loop.

    ``degrees`` -- ``(id, degree)`` out-degrees, when the caller already has them;
    ``hot``     -- the split sources, when they are known from these edges or a larger set.
    """
    if hot is None:
        hot = hot_keys(out_degree(edges) if degrees is None else degrees, "id", "degree", block_rows)
    parts = num_partitions or layout_partitions(edges.sparkSession)
    # Sorted within partitions as well, so the per-round sort-merge join sorts only the state.
    laid_out = salt_rows(edges.select("src", "dst"), hot, "src", "dst").repartition(parts, "src", "salt")
    laid_out = laid_out.sortWithinPartitions("src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    return EdgeLayout(laid_out, hot, parts)
