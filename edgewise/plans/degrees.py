"""Degree jobs: the out-degree histogram in its four forms, and per-account degree reports.

Each ``*_from_tables(spark, data_dir)`` function runs one job over the tables in ``data_dir`` and
returns its result as a DataFrame; jobs that write files put them in a fresh folder under the
shared work root. The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables, and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise import schemas
from edgewise.functions.report import format_report
from edgewise.operators.degrees import (
    degree_histogram,
    in_degree,
    in_degree_histogram,
    lenient_degree_histogram,
    orient_edges,
    out_degree,
    sort_by_key,
    sort_by_value_desc,
    top_by,
    value_histogram,
)
from edgewise.operators.graph import follower_counts
from edgewise.session import new_work_dir
from edgewise.sources.files import (
    materialize_stage,
    read_csv,
    read_key_values,
    read_lines,
    register_views,
    write_csv,
    write_key_values,
    write_lines,
)
from edgewise.sources.follows import parse_follows_lenient, read_follows_input
from edgewise.sources.tables import read_follows, table_path

DEGREE_DISTRIBUTION_SQL = """
SELECT degree, COUNT(*) AS n_users
FROM (SELECT follower_id, COUNT(*) AS degree FROM follows GROUP BY follower_id)
GROUP BY degree
ORDER BY degree
"""

DEGREE_DISTRIBUTION_BY_FREQUENCY_SQL = """
SELECT degree, COUNT(*) AS n_users
FROM (SELECT follower_id, COUNT(*) AS degree FROM follows GROUP BY follower_id)
GROUP BY degree
ORDER BY n_users DESC, degree
"""

# Pig-style counts over the lenient parse of every raw line (NULL fields are skipped by COUNT).
DEGREE_DISTRIBUTION_LENIENT_SQL = r"""
WITH parsed AS (
  SELECT
    CASE WHEN regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(line, ',', 1) AS BIGINT) END AS user_id,
    CASE WHEN len(string_split(line, ',')) >= 2
          AND regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(line, ',', 2) AS BIGINT) END AS follower_id
  FROM follow_lines),
per_follower AS (SELECT follower_id, COUNT(user_id) AS degree FROM parsed GROUP BY follower_id)
SELECT degree, COUNT(follower_id) AS n_users FROM per_follower GROUP BY degree
"""

DEGREE_REPORT_LINES_SQL = """
SELECT '[' || degree || ',' || n_users || ']' AS line
FROM (SELECT degree, COUNT(*) AS n_users
      FROM (SELECT follower_id, COUNT(*) AS degree FROM follows GROUP BY follower_id)
      GROUP BY degree)
ORDER BY degree
"""

OUT_DEGREE_SQL = "SELECT follower_id AS id, COUNT(*) AS degree FROM follows GROUP BY follower_id"

FOLLOWER_COUNTS_SQL = """
SELECT user_id AS id, COUNT(*) AS n_rows, COUNT(DISTINCT follower_id) AS n_followers
FROM follows GROUP BY user_id
"""

IN_DEGREE_DISTRIBUTION_SQL = """
SELECT in_degree, COUNT(*) AS n_users
FROM (SELECT user_id, COUNT(*) AS in_degree FROM follows GROUP BY user_id)
GROUP BY in_degree
ORDER BY in_degree
"""

TOP_FOLLOWED_ACCOUNTS_SQL = """
SELECT user_id AS id, COUNT(*) AS n_followers FROM follows
GROUP BY user_id ORDER BY n_followers DESC, id LIMIT 30
"""

TOP_FOLLOWING_ACCOUNTS_SQL = """
SELECT follower_id AS id, COUNT(*) AS degree FROM follows
GROUP BY follower_id ORDER BY degree DESC, id LIMIT 30
"""

KEY_VALUES_ROUND_TRIP_SQL = OUT_DEGREE_SQL


def degree_distribution_job(
    spark: SparkSession, input_path: str, temp_dir: str, output_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """The two-stage histogram job: per-follower counts, then followers per count.

    Stage 1 stores ``(id, degree)`` in ``temp_dir``; stage 2 writes headerless
    ``degree<TAB>n_users`` lines ordered by degree to ``output_dir``. Returns the written
    histogram read back, ordered by degree.
    """
    follows = read_follows_input(spark, input_path, input_format)
    counts = materialize_stage(out_degree(orient_edges(follows)), f"{temp_dir}/out_degree")
    histogram = sort_by_key(value_histogram(counts, "degree"), "degree")
    write_key_values(histogram, output_dir, "degree", "n_users")
    return sort_by_key(read_key_values(spark, output_dir, schemas.DEGREE_HISTOGRAM), "degree")


def degree_distribution_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "degree-distribution")
    return degree_distribution_job(spark, table_path(data_dir, "follows"), f"{work}/tmp", f"{work}/out")


def degree_distribution_by_frequency(follows: DataFrame) -> DataFrame:
    """The histogram with the most common degree first, ties by smaller degree."""
    return sort_by_value_desc(degree_histogram(follows), "n_users", "degree")


def _report_read_back(spark: SparkSession, path: str, pattern: str, key_type: str) -> DataFrame:
    """Report lines read back and put in report order by the number they start with."""
    lines = read_lines(spark, path)
    key = F.regexp_extract("line", pattern, 1).cast(key_type)
    return lines.select("line", key.alias("_key"))


def degree_report_by_frequency(follows: DataFrame, output_dir: str) -> DataFrame:
    """Writes the report as ``(degree,n_users)`` lines in output order and returns it read back.

    Reading the small report back, instead of returning the histogram's plan, avoids scanning
    the follow table a second time.
    """
    hist = degree_distribution_by_frequency(follows)
    write_lines(format_report(hist, "tuple", "degree", "n_users"), output_dir)
    pair = r"^\((-?\d+),(-?\d+)\)$"
    back = read_lines(follows.sparkSession, output_dir).select(
        F.regexp_extract("line", pair, 1).cast("bigint").alias("degree"),
        F.regexp_extract("line", pair, 2).cast("bigint").alias("n_users"),
    )
    return sort_by_value_desc(back, "n_users", "degree")


def degree_distribution_by_frequency_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_report_by_frequency(read_follows(spark, data_dir), new_work_dir(spark, "degree-by-frequency"))


def degree_distribution_lenient_job(
    spark: SparkSession, input_path: str, output_dir: str, input_format: str = "lines"
) -> DataFrame:
    """Histogram from raw follow lines with a forgiving parse; writes ``degree,n_users`` CSV lines.

    ``input_format`` is ``"lines"`` for a Parquet line table with a ``line`` column, or
    ``"text"`` for raw ``user_id,follower_id`` text files. Returns the written lines read back.
    """
    if input_format == "lines":
        lines = spark.read.parquet(input_path).select("line")
    elif input_format == "text":
        lines = read_lines(spark, input_path)
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    hist = lenient_degree_histogram(parse_follows_lenient(lines))
    write_csv(hist, output_dir)
    return read_csv(spark, output_dir, schemas.DEGREE_HISTOGRAM)


def degree_distribution_lenient_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "degree-lenient")
    return degree_distribution_lenient_job(spark, table_path(data_dir, "follow_lines"), out)


def degree_distribution_sql(spark: SparkSession, follows: DataFrame, prefix: str = "edgewise") -> DataFrame:
    """The histogram as chained SQL statements over named temporary views."""
    register_views(spark, **{f"{prefix}_follows": follows})
    per_follower = spark.sql(
        f"SELECT follower_id, COUNT(*) AS degree FROM {prefix}_follows GROUP BY follower_id"
    )
    register_views(spark, **{f"{prefix}_follower_degrees": per_follower})
    histogram = spark.sql(
        f"SELECT degree, COUNT(*) AS n_users FROM {prefix}_follower_degrees GROUP BY degree"
    )
    register_views(spark, **{f"{prefix}_degree_histogram": histogram})
    return spark.sql(f"SELECT degree, n_users FROM {prefix}_degree_histogram ORDER BY degree")


def degree_distribution_sql_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_distribution_sql(spark, read_follows(spark, data_dir))


def degree_report_lines(follows: DataFrame) -> DataFrame:
    """``[degree,n_users]`` lines ordered by degree."""
    hist = sort_by_key(degree_histogram(follows), "degree")
    return format_report(hist, "bracket", "degree", "n_users")


def degree_report_lines_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report as a text folder and returns it read back, in degree order."""
    out = new_work_dir(spark, "degree-report")
    write_lines(degree_report_lines(read_follows(spark, data_dir)), out)
    back = _report_read_back(spark, out, r"^\[(\d+),", "bigint")
    return back.orderBy("_key").select("line")


def out_degree_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_degree(orient_edges(read_follows(spark, data_dir)))


def follower_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_counts(read_follows(spark, data_dir))


def in_degree_distribution_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_key(in_degree_histogram(read_follows(spark, data_dir)), "in_degree")


def top_followed_accounts_from_tables(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    counts = in_degree(orient_edges(read_follows(spark, data_dir)))
    return top_by(counts, "n_followers", "id", k)


def top_following_accounts_from_tables(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    counts = out_degree(orient_edges(read_follows(spark, data_dir)))
    return top_by(counts, "degree", "id", k)


def key_values_round_trip(spark: SparkSession, follows: DataFrame, path: str) -> DataFrame:
    """Out-degrees written as ``id<TAB>degree`` part files and read back with a strict schema."""
    write_key_values(out_degree(orient_edges(follows)), path, "id", "degree")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("degree", T.LongType())])
    return read_key_values(spark, path, schema)


def key_values_round_trip_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_values_round_trip(spark, read_follows(spark, data_dir), new_work_dir(spark, "key-values"))
