"""Degree counts and their histograms.

A follower's (out-)degree is its number of follow rows, repeats and self-follows included, so the
counts are plain ``count(*)`` aggregations. Spark aggregates partially on the map side before the
shuffle, so an account holding a large share of all rows costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orient_edges(follows: DataFrame) -> DataFrame:
    """Follow rows as directed edges ``(src, dst)`` from the follower to the followed account."""
    return follows.select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: rows per source; accounts with no out-edge are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(id, n_followers)``: rows per destination; accounts nobody follows are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_followers"))


def value_histogram(df: DataFrame, column: str, count_name: str = "n_users") -> DataFrame:
    """Rows per distinct value of ``column`` (a degree or a distance)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def degree_histogram(follows: DataFrame) -> DataFrame:
    """``(degree, n_users)``: how many followers follow exactly ``degree`` accounts. Unordered."""
    degrees = out_degree(orient_edges(follows))
    return value_histogram(degrees, "degree")


def in_degree_histogram(follows: DataFrame) -> DataFrame:
    """``(in_degree, n_users)``: how many accounts are followed by exactly ``in_degree`` rows."""
    counts = in_degree(orient_edges(follows)).select(F.col("n_followers").alias("in_degree"))
    return value_histogram(counts, "in_degree")


def lenient_degree_histogram(follows: DataFrame) -> DataFrame:
    """Degree histogram over possibly-NULL fields, with NULL-skipping counts.

    Stage 1 groups rows by ``follower_id`` (all NULL followers form one group) and counts the
    rows whose ``user_id`` is not NULL. Stage 2 groups those degrees and counts the groups whose
    ``follower_id`` is not NULL, so a degree of 0 or a bucket of 0 users can occur.
    """
    per_follower = follows.groupBy("follower_id").agg(F.count("user_id").alias("degree"))
    return per_follower.groupBy("degree").agg(F.count("follower_id").alias("n_users"))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending total order on ``keys``."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def sort_by_value_desc(df: DataFrame, value: str, key: str) -> DataFrame:
    """Descending order on a measure, ties by ascending key."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc())


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by smaller ``key`` (a bounded top-k)."""
    return sort_by_value_desc(df, value, key).limit(k)
