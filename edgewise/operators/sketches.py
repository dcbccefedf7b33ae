"""Approximate and exact summaries used to size jobs: distinct counts, quantiles, heavy hitters.

The approximate versions are single aggregation passes over mergeable sketches (HyperLogLog++,
the quantile summary behind ``percentile_approx``, and a frequent-items sketch), so each task
builds a small sketch and only sketches are shuffled. Their estimates do not depend on row order
or on repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.degrees import orient_edges, out_degree, value_histogram

DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)

# Relative standard deviation of the HyperLogLog++ distinct counts: 0.5% (2^16 registers) keeps
# estimates well inside 2% of the exact count. The estimate is a function of the registers only,
# and registers keep maxima, so neither row order, partitioning nor repeated rows change it.
DISTINCT_RSD = 0.005
# Accuracy of percentile_approx: rank error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; count error shrinks as this grows.
TOP_K_TRACKED = 10_000


def approx_vertex_count(follows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``(n_vertices_est, n_sources_est)`` from HyperLogLog++ sketches."""
    ids = follows.select(
        F.col("follower_id"), F.explode(F.array("user_id", "follower_id")).alias("id")
    )
    return ids.agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("n_vertices_est"),
        F.approx_count_distinct("follower_id", rsd).cast("double").alias("n_sources_est"),
    )


def approx_distinct_follows(follows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``n_pairs_est``: distinct ``(user_id, follower_id)`` pairs, estimated."""
    pair = F.struct("user_id", "follower_id")
    return follows.agg(F.approx_count_distinct(pair, rsd).cast("double").alias("n_pairs_est"))


def _quantile_rows(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Unpivot a one-row frame of columns ``q0..qk`` into ``(p, degree)`` rows."""
    pairs = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), F.col(f"q{k}").cast("bigint").alias("degree"))
            for k, p in enumerate(probabilities)
        ]
    )
    return values.select(F.inline(pairs))


def approx_out_degree_quantiles(
    follows: DataFrame,
    probabilities: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``(p, degree)`` rows: approximate quantiles of follower out-degrees, ordered by p."""
    degrees = out_degree(orient_edges(follows))
    q = degrees.agg(F.percentile_approx("degree", list(probabilities), accuracy).alias("q"))
    q = q.select(*[F.col("q")[k].alias(f"q{k}") for k in range(len(probabilities))])
    return _quantile_rows(q, probabilities).orderBy("p")


def _exact(p: float):
    """``p`` as a decimal literal, so ``p * N`` is compared without binary rounding."""
    return F.lit(repr(float(p))).cast("decimal(20,10)")


def out_degree_quantiles(
    follows: DataFrame, probabilities: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """``(p, degree, max_degree)``: exact quantiles of follower out-degrees.

    ``degree`` is the smallest d with at least ``p * N`` followers of degree <= d. The running
    total runs over the degree histogram, whose size is bounded by the number of distinct
    degrees (at most sqrt(2 * rows)), not by the number of followers.
    """
    hist = value_histogram(out_degree(orient_edges(follows)), "degree")
    cumulative = hist.select(
        "degree",
        F.sum("n_users").over(Window.orderBy("degree")).alias("at_most"),
        F.sum("n_users").over(Window.partitionBy()).alias("total"),
    )
    q = cumulative.agg(
        *[
            F.min(F.when(F.col("at_most") >= _exact(p) * F.col("total"), F.col("degree"))).alias(f"q{k}")
            for k, p in enumerate(probabilities)
        ],
        F.max("degree").alias("max_degree"),
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("p"),
                F.col(f"q{k}").cast("bigint").alias("degree"),
                F.col("max_degree").cast("bigint").alias("max_degree"),
            )
            for k, p in enumerate(probabilities)
        ]
    )
    return q.select(F.inline(pairs)).orderBy("p")


def approx_top_followed(follows: DataFrame, k: int = 30, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """``(id, n_followers_est)``: the most-followed accounts from one frequent-items sketch pass."""
    top = follows.agg(
        F.expr(f"approx_top_k(user_id, {int(k)}, {int(tracked)})").alias("top")
    )
    return (
        top.select(F.inline("top"))
        .select(F.col("item").cast("bigint").alias("id"), F.col("count").cast("bigint").alias("n_followers_est"))
        .orderBy(F.col("n_followers_est").desc(), F.col("id").asc())
    )
