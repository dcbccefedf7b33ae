"""Sizing summaries of the follow graph: estimated counts, degree quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.sketches import (
    approx_distinct_follows,
    approx_out_degree_quantiles,
    approx_top_followed,
    approx_vertex_count,
    out_degree_quantiles,
)
from edgewise.sources.tables import read_follows

OUT_DEGREE_QUANTILES_SQL = """
WITH d AS (SELECT follower_id, COUNT(*) AS degree FROM follows GROUP BY follower_id),
h AS (SELECT degree, COUNT(*) AS n FROM d GROUP BY degree),
c AS (SELECT degree, SUM(n) OVER (ORDER BY degree) AS at_most, SUM(n) OVER () AS total FROM h),
p AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES (0.5), (0.9), (0.99), (0.999)) t(p))
SELECT p.p,
       (SELECT MIN(degree) FROM c WHERE at_most >= CAST(p.p AS DECIMAL(20, 10)) * total) AS degree,
       (SELECT MAX(degree) FROM d) AS max_degree
FROM p ORDER BY p.p
"""


def approx_vertex_count_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_vertex_count(read_follows(spark, data_dir))


def approx_distinct_follows_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_follows(read_follows(spark, data_dir))


def approx_out_degree_quantiles_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_out_degree_quantiles(read_follows(spark, data_dir))


def approx_top_followed_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_followed(read_follows(spark, data_dir))


def out_degree_quantiles_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_degree_quantiles(read_follows(spark, data_dir))
