"""Printed reports redone when new follow files have arrived.

Each job reads the stored follow table and the newly arrived lines, sets invalid lines aside, and writes
its report as text lines to a folder. The arrived lines are headerless ``user_id,follower_id`` text files,
or a line table that also knows each line's file and number; there a line delivered twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.fields import follow_line_reason
from edgewise.functions.report import format_report
from edgewise.operators.degrees import orient_edges
from edgewise.operators.hops import DEFAULT_MAX_HOPS, DEFAULT_SOURCES
from edgewise.operators.rank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from edgewise.plans.degrees import DEGREE_DISTRIBUTION_BY_FREQUENCY_SQL, degree_report_by_frequency
from edgewise.plans.hops import HOP_DISTRIBUTION_SQL, hop_distribution, shortest_hop_levels
from edgewise.plans.lines import INGEST_FOLLOW_LINES_SQL, LINE_KEY
from edgewise.plans.ranks import PAGERANK_TOP30_SQL, pagerank_rounds, rank_report_lines, top_ranked
from edgewise.session import Stages, new_work_dir
from edgewise.sources.files import read_lines, write_lines
from edgewise.sources.follows import parse_follows_lenient, read_follows_input
from edgewise.sources.tables import table_path

_ALL_FOLLOWS_SQL = f"""(
  SELECT user_id, follower_id FROM follows
  UNION ALL
  SELECT user_id, follower_id FROM (
    SELECT DISTINCT file_name, line_no, user_id, follower_id FROM ({INGEST_FOLLOW_LINES_SQL})))"""


def _over_all_follows(sql: str) -> str:
    return sql.replace("FROM follows", f"FROM {_ALL_FOLLOWS_SQL}").replace("JOIN follows", f"JOIN {_ALL_FOLLOWS_SQL}")


DEGREE_REPORT_SQL = _over_all_follows(DEGREE_DISTRIBUTION_BY_FREQUENCY_SQL)
HOP_REPORT_SQL = _over_all_follows(HOP_DISTRIBUTION_SQL)
RANK_REPORT_SQL = _over_all_follows(PAGERANK_TOP30_SQL)


def follows_with_arrivals(
    spark: SparkSession,
    stages: Stages,
    follows_path: str | None,
    arrivals_path: str,
    quarantine_dir: str,
    arrivals_format: str = "text",
) -> DataFrame:
    """``(user_id, follower_id)`` of the stored table and of every valid arrived line, repeats kept.

    ``arrivals_format`` is ``"text"`` for a folder of text files or ``"lines"`` for a line table. Invalid
    lines go to ``quarantine_dir`` with their reason; the valid ones are parsed once and stored in ``stages``. Without ``follows_path`` only the lines count.
    """
    if arrivals_format == "text":
        lines = read_lines(spark, arrivals_path)
    elif arrivals_format == "lines":
        lines = spark.read.parquet(arrivals_path).select(*LINE_KEY, "line").dropDuplicates(list(LINE_KEY))
    else:
        raise ValueError(f"unknown arrivals format {arrivals_format!r}")
    tagged = stages.save(lines.withColumn("reason", follow_line_reason(F.col("line"))))
    tagged.where("reason IS NOT NULL").write.mode("overwrite").parquet(quarantine_dir)
    arrived = stages.save(parse_follows_lenient(tagged.where("reason IS NULL")))
    stages.drop(tagged)
    if follows_path is None:
        return arrived
    return read_follows_input(spark, follows_path).unionByName(arrived)


def degree_report_job(
    spark: SparkSession,
    follows_path: str | None,
    arrivals_path: str,
    output_dir: str,
    quarantine_dir: str,
    arrivals_format: str = "text",
) -> DataFrame:
    """How many accounts follow how many others, the most common number first.

    Writes ``(degree,n_users)`` lines and returns them read back.
    """
    with Stages(spark, "degree-report") as stages:
        follows = follows_with_arrivals(spark, stages, follows_path, arrivals_path, quarantine_dir, arrivals_format)
        return degree_report_by_frequency(follows, output_dir)


def hop_report_job(
    spark: SparkSession,
    follows_path: str | None,
    arrivals_path: str,
    output_dir: str,
    quarantine_dir: str,
    arrivals_format: str = "text",
    sources: Iterable[int] = DEFAULT_SOURCES,
    max_hops: int | None = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """How many accounts are how many hops away from the sources; writes ``(distance,n_vertices)`` lines."""
    with Stages(spark, "hop-report") as stages:
        follows = follows_with_arrivals(spark, stages, follows_path, arrivals_path, quarantine_dir, arrivals_format)
        levels = f"{stages.folder('levels')}/"
        reached = shortest_hop_levels(spark, orient_edges(follows), levels, sources, max_hops, keep_lists=False)
        histogram = stages.result(hop_distribution(reached), F.col("distance"))
    write_lines(format_report(histogram, "tuple", "distance", "n_vertices"), output_dir)
    return histogram


def rank_report_job(
    spark: SparkSession,
    follows_path: str | None,
    arrivals_path: str,
    output_dir: str,
    quarantine_dir: str,
    arrivals_format: str = "text",
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    k: int = 30,
) -> DataFrame:
    """The ``k`` accounts of highest rank; writes a line for each, the highest first."""
    with Stages(spark, "rank-report") as stages:
        follows = follows_with_arrivals(spark, stages, follows_path, arrivals_path, quarantine_dir, arrivals_format)
        ranks = pagerank_rounds(spark, orient_edges(follows), stages.folder("rounds"), damping, iterations)
        top = stages.result(top_ranked(ranks, k), F.desc("rank"), F.col("id"))
    write_lines(rank_report_lines(top), output_dir)
    return top


def _from_tables(job, spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "report")
    stored, lines = table_path(data_dir, "follows"), table_path(data_dir, "follow_lines")
    return job(spark, stored, lines, f"{work}/report", f"{work}/quarantine", "lines")


def degree_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _from_tables(degree_report_job, spark, data_dir)


def hop_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _from_tables(hop_report_job, spark, data_dir)


def rank_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _from_tables(rank_report_job, spark, data_dir)
