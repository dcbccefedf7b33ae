"""Fixity audit of WARC archives: where do two replicas differ?

Each record's bytes are hashed once. The records of an archive are then ordered by offset and hashed
into a Merkle tree: a leaf covers a range of SPAN bytes, and a node FANOUT neighbouring ranges. Ranges
depend on offsets alone, so a missing record doesn't shift the others. An audit compares the roots and
descends only into branches that differ, down to the records that were changed, lost or added.

A node has at most FANOUT children and a leaf at most what fits in SPAN bytes, so no group grows with
an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.session import reliable_checkpoint

SPAN = 1 << 20
FANOUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, offset, digest)`` of ``records(archive, offset, content)``.

    Null content counts as empty. Records without an archive or offset can't be placed and are left
    out. Records that share an offset are one entry, with the digests of all of them.
    """
    each = records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
        F.col("archive").cast("string").alias("archive"),
        F.col("offset").cast("long").alias("offset"),
        F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("digest"),
    )
    return each.groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_list("digest")), "").alias("digest"))


def merkle_levels(digests: DataFrame, last: int) -> list[DataFrame]:
    """``(archive, node, digest)`` for each level of the trees, from the leaves up to the roots.

    ``last`` is an offset that no record lies beyond. Replicas compare when it is the same for both.
    """

    def hashed(rows: DataFrame, child: str, size: int) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(child, "digest")))
        text = F.array_join(F.transform(ordered, lambda r: F.concat_ws(":", r[child], r["digest"])), ",")
        return rows.groupBy("archive", F.floor(F.col(child) / size).alias("parent")).agg(F.sha2(text, 256).alias("digest")).withColumnRenamed("parent", "node")

    levels, nodes = [reliable_checkpoint(hashed(digests, "offset", SPAN))], last // SPAN + 1
    while nodes > 1:
        levels.append(reliable_checkpoint(hashed(levels[-1], "node", FANOUT)))
        nodes = -(-nodes // FANOUT)
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    theirs = theirs.select("archive", place, F.col("digest").alias("other"))
    both = ours.select("archive", place, "digest").join(theirs, ["archive", place], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other")))


def locate_damage(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``(archive, offset, damage)`` for each record that differs between two replicas.

    ``damage`` is ``changed``, ``missing`` (only the first replica has it) or ``added``. Both inputs
    are as for ``record_digests``. Equal or empty replicas give no rows.
    """
    digests = [reliable_checkpoint(record_digests(r)) for r in (ours, theirs)]
    last = max(d.agg(F.max("offset")).first()[0] or 0 for d in digests)
    levels = [merkle_levels(d, last) for d in digests]
    bad = None
    for depth in range(len(levels[0]) - 1, -1, -1):
        sides = [tree[depth] for tree in levels]
        if bad is not None:
            parents = bad.select("archive", F.col("node").alias("parent"))
            sides = [s.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi") for s in sides]
        bad = reliable_checkpoint(_differing(*sides, "node").select("archive", "node"))
    leaves = bad.select("archive", F.col("node").alias("leaf"))
    sides = [d.withColumn("leaf", F.floor(F.col("offset") / SPAN)).join(leaves, ["archive", "leaf"], "left_semi") for d in digests]
    damage = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return _differing(*sides, "offset").select("archive", "offset", damage.alias("damage"))
