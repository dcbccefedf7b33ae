"""Exact n-gram Jaccard join: which documents are near copies, and their groups.

Two documents link when their sets of distinct 5-word shingles have a Jaccard similarity of at least
0.75. Then each shares at least ``t = ceil(0.75 n)`` of its ``n`` shingles, which gives two exact
filters and a search:

1. Take of each set the ``n - t + e`` smallest hashes, ``e = 1 + t // 8``. Linked documents have
   their ``e`` smallest common hashes in there, so a document of which fewer than ``e`` occur
   elsewhere has no partner.
2. Among what is left, a document's rarest hashes (all but ``e - 1``) contain one that its partner
   has too. Documents joined by such hashes form clusters, and links never leave a cluster.
3. Inside a cluster, a T-occurrence search finds for each set the others that occur in at least
   ``t`` of its inverted lists, in the DivideSkip way: short lists are merged, long lists are only
   probed by binary search for the candidates that the short ones left.

Exact copies have equal sets and go on as one document. A cluster larger than a task should hold is
dealt into parts, and every pair of parts is searched. Groups are reported as component ids, so a
group of copies costs one row each and not one for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from edgewise.llm.text import WordHasher, mix, runs, shingle_sets
from edgewise.operators.components import weak_components
from edgewise.session import free_shuffles, reliable_checkpoint

WIDTH = 5
PERCENT = 75
PART_SHINGLES = 2_000_000  # what one part of a cluster holds, so a task holds two of them
MERGE_COST = 0.01  # DivideSkip's weight of the logarithm of the longest list


def _least_common(n):
    """Fewest shingles that a set of ``n`` shares with any set it links to."""
    return -(-PERCENT * n // 100)


def _rows(docs: DataFrame, key: str, text: str, schema: str, row) -> DataFrame:
    """One row for each document with a key, from its shingle set."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for start, texts in runs(batch.column("text")):
                rows = [row(s) for s in shingle_sets(hasher, texts, WIDTH)]
                keys = batch.column("doc").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(c) for c in zip(*rows))], names)

    read = docs.select(docs[f"`{key}`"].cast("long").alias("doc"), docs[f"`{text}`"].alias("text"))
    return read.mapInArrow(made, schema)


def _profile(shingles: np.ndarray) -> tuple:
    whole = int(mix(np.array([np.sum(mix(shingles + np.uint64(1)), dtype=np.uint64)], np.uint64)).view(np.int64)[0])
    return len(shingles), whole, int(np.bitwise_xor.reduce(shingles).view(np.int64)) if len(shingles) else 0


def _prefix(shingles: np.ndarray) -> tuple:
    n = len(shingles)
    shared = 1 + _least_common(n) // 8
    return shared, shingles[: n - _least_common(n) + shared].view(np.int64) if n else np.zeros(0, np.int64)


def _clusters(docs: DataFrame, originals: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc, cluster)`` for documents that may have a partner; links never leave a cluster."""
    prefixes = _rows(docs, key, text, "doc long, shared long, hashes array<long>", _prefix)
    entries = prefixes.where("doc IS NOT NULL").select("doc", "shared", F.explode("hashes").alias("hash"))
    common = entries.groupBy("hash").count().where("count > 1").select("hash")
    hits = reliable_checkpoint(entries.join(common, "hash"))
    del prefixes, entries, common
    free_shuffles(docs.sparkSession)
    hits = hits.join(originals, "doc", "left_semi")
    for _ in range(2):  # what leaves makes other hashes rare, so a second pass removes more
        enough = hits.groupBy("doc").agg(F.count("*").alias("n"), F.max("shared").alias("e")).where("n >= e")
        hits = hits.join(enough.select("doc"), "doc", "left_semi")
        lists = hits.groupBy("hash").agg(F.count("*").alias("length"), F.min("doc").alias("first"))
        hits = reliable_checkpoint(hits.join(lists.where("length > 1"), "hash").select("doc", "shared", "hash", "length", "first"))
        rare = hits
        hits = hits.select("doc", "shared", "hash")
    by_rarity = W.partitionBy("doc").orderBy("length", "hash")
    rare = rare.withColumn("at", F.row_number().over(by_rarity)).withColumn("n", F.count("*").over(W.partitionBy("doc")))
    edges = rare.where("at <= n - shared + 1 AND doc > first").select(F.col("doc").alias("user_id"), F.col("first").alias("follower_id"))
    return weak_components(reliable_checkpoint(edges.distinct())).select(F.col("id").alias("doc"), F.col("component").alias("cluster"))


def t_occurrence_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links among the sets that connect whatever is linked: a spanning forest, not every pair."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, lists, lengths = np.unique(every, return_inverse=True, return_counts=True)
    postings = owner[np.argsort(lists, kind="stable")]  # ascending within each list
    begins, offsets = np.cumsum(lengths) - lengths, np.cumsum(sizes) - sizes
    group, links = np.arange(len(sets)), []
    for q in range(len(sets)):
        own = lists[offsets[q] : offsets[q] + sizes[q]]
        own = own[lengths[own] > 1]
        least = _least_common(int(sizes[q]))
        if len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        n_long = int(least / (MERGE_COST * np.log2(lengths[own[-1]]) + 1)) - 1
        cut = len(own) - max(0, min(n_long, least - 1))
        short, long = own[:cut], own[cut:]
        spans = lengths[short]
        at = np.repeat(begins[short] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        counts = np.bincount(postings[at], minlength=len(sets))
        found = np.flatnonzero(counts >= least - len(long))
        found = found[(found > q) & (group[found] != group[q])]
        for k in long:
            if not len(found):
                break
            members = postings[begins[k] : begins[k] + lengths[k]]
            counts[found] += members[np.minimum(np.searchsorted(members, found), len(members) - 1)] == found
        both = counts[found]
        for other in found[100 * both >= PERCENT * (sizes[q] + sizes[found] - both)]:
            if group[other] != group[q]:
                group[group == group[other]] = group[q]
                links.append((int(ids[q]), int(ids[other])))
    return links


def _search(part: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
    return pd.DataFrame(t_occurrence_links(part["doc"].to_numpy(), sets), columns=["a", "b"], dtype="int64")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row: its set size and its group's smallest key.

    A document without words links with nothing, and neither does a row without a key, which has no
    component. Rows that repeat a key are one document with several texts: each keeps its row, and
    what links to any of them is in the same group.
    """
    profile = reliable_checkpoint(_rows(docs, key, text, "doc long, n long, whole long, parity long", _profile))
    full = profile.where("n > 0 AND doc IS NOT NULL")
    classes = full.groupBy("whole", "parity", "n").agg(F.min("doc").alias("original"))
    copies = full.join(classes, ["whole", "parity", "n"]).where("doc > original").select("doc", "original")
    clusters = reliable_checkpoint(_clusters(docs, classes.select(F.col("original").alias("doc")).distinct(), key, text))
    free_shuffles(docs.sparkSession)

    sizes = clusters.join(full.groupBy("doc").agg(F.max("n").alias("n")), "doc").groupBy("cluster").agg(F.sum("n").alias("total"))
    parts = clusters.join(sizes, "cluster").select("doc", "cluster", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts"))
    left = docs.select(docs[f"`{key}`"].cast("long").alias("doc"), docs[f"`{text}`"].alias("text")).join(parts.select("doc"), "doc", "left_semi")
    sets = _rows(left, "doc", "text", "doc long, shingles binary", lambda s: (s.tobytes(),)).join(parts, "doc")
    own = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    dealt = sets.where("octet_length(shingles) > 0").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = (
        dealt.select("doc", "shingles", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("cluster", "low", "high")
        .applyInPandas(_search, "a long, b long")
    )
    every = reliable_checkpoint(links.union(copies).toDF("user_id", "follower_id"))
    free_shuffles(docs.sparkSession)
    groups = weak_components(every).select(F.col("id").alias("doc"), "component")
    return profile.join(groups, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``, its number of distinct shingles and its group of near copies."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
