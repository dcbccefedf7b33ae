"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

Pivots divide the space in cells, and every vector and query belongs to the cell of its nearest pivot.
For each cell a summary (count and radius) bounds the product of a query with any vector in it. The
cells that are surely good enough give each query a score that its k-th result reaches at least, and a
cell whose upper bound is below that is never sent to the query's group. Groups are solved locally, and
their results are merged.

Large cells and large query groups are dealt into parts of bounded size, so one vector that a third of
all rows repeat doesn't land in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

K = 20
CELL_ROWS = 16_384  # vectors for each pivot, until MAX_PIVOTS is reached
MAX_PIVOTS = 256
PART_ROWS = 16_384
_EXACT = 2.0**53


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector with a null or non-finite one."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~wrong, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are continued with zeros."""
    sizes = [len(v) for v in vectors]
    width = max([width, *sizes])
    if sizes and min(sizes) == width:
        return np.stack(list(vectors)).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if largest < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _assigned(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's cell and its distance to the pivot."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vec").to_numpy(zero_copy_only=False), pivots.shape[1]).astype(np.float64)
                points = np.pad(pivots, ((0, 0), (0, rows.shape[1] - pivots.shape[1]))).astype(np.float64)
                cells = ((points**2).sum(axis=1) - 2 * rows @ points.T).argmin(axis=1)
                away = np.sqrt(((rows - points[cells]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(away)], ["id", "vec", "cell", "away"])

    return vectors.mapInArrow(nearest, "id long, vec array<long>, cell long, away double")


def _needed(queries: DataFrame, pivots: np.ndarray, counts: np.ndarray, radii: np.ndarray, k: int) -> DataFrame:
    """For each query the cells it needs, and a score that its k-th result surely reaches."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vec").to_numpy(zero_copy_only=False), pivots.shape[1]).astype(np.float64)
            middle = rows[:, : pivots.shape[1]] @ pivots.T.astype(np.float64)
            reach = np.sqrt((rows**2).sum(axis=1))[:, None] * radii * (1 + 1e-9) + 1e-6
            low = middle - reach
            order = np.argsort(-low, axis=1)
            enough = (np.cumsum(counts[order], axis=1) > k).argmax(axis=1)  # more than k: the query itself may be one
            floor = np.where(counts.sum() > k, low[np.arange(len(low)), order[np.arange(len(low)), enough]], -np.inf)
            cells = [np.flatnonzero(r).tolist() for r in middle + reach >= floor[:, None]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor), pa.array(cells, pa.list_(pa.int64()))], ["id", "vec", "home", "floor", "cells"])

    return queries.mapInArrow(bounded, "id long, vec array<long>, home long, floor double, cells array<long>")


def _solver(k: int):
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            ids = data["id"].to_numpy()
            vectors = _matrix(data["vec"])
            for start in range(0, len(queries), 256):
                some = queries.iloc[start : start + 256]
                for own, floor, scores in zip(some["id"], some["floor"], _products(_matrix(some["vec"]), vectors)):
                    rows = np.flatnonzero((ids != own) & (scores >= floor))
                    if len(rows) > k:
                        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
                    rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
                    found.append((np.full(len(rows), own), ids[rows], scores[rows]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)), dtype="int64")

    return solve


def top_k(vectors: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest products of each query with the other vectors.

    ``vectors`` has ``id`` and ``vec array<long>``; ``queries`` is a condition on ``id``. Ties go to
    the smaller id. Null ids and null vectors take no part, and vectors of different length compare as
    if continued with zeros. A row that repeats counts as often as it is there.
    """
    vectors = vectors.select(F.col("id").cast("long").alias("id"), F.col("vec").cast("array<long>").alias("vec")).dropna()
    n_pivots = min(MAX_PIVOTS, math.ceil(vectors.count() / CELL_ROWS))
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()  # pivots set the speed, not the result
    pivots = _matrix([r["vec"] for r in picked]) if picked else np.zeros((1, 0), np.int64)
    data = _assigned(vectors, pivots)
    summary = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect()
    counts, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for row in summary:
        counts[row["cell"]], radii[row["cell"]] = row["n"], row["r"]

    asked = data.where(queries).select("id", "vec", F.col("cell").alias("home"))
    parts = F.get(F.array(*(F.lit(max(1, math.ceil(n / PART_ROWS))) for n in counts.tolist())), F.col("home").cast("int"))
    asked = _needed(asked, pivots, counts, radii, k).withColumn("block", F.pmod(F.xxhash64("id"), parts))
    wanted = asked.select("*", F.explode("cells").alias("cell")).drop("cells")
    routes = wanted.select("home", "block", "cell").distinct().toDF("home", "block", "cell")
    cell_parts = F.get(F.array(*(F.lit(max(1, math.ceil(n / PART_ROWS))) for n in counts.tolist())), F.col("cell").cast("int"))
    sent = data.withColumn("part", F.pmod(F.xxhash64("id"), cell_parts.cast("long"))).join(routes, "cell")
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), cell_parts.cast("long") - 1)))
    group = ["home", "block", "cell", "part"]
    solved = wanted.groupBy(*group).cogroup(sent.groupBy(*group)).applyInPandas(_solver(k), "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings`` among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vec"))
    return top_k(vectors, F.col("id") % 20 == 0)
