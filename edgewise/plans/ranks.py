"""Fixed-round rank jobs over the follow graph and their single-round building blocks.

``pagerank_job`` stores the vertex table ``(id, degree)`` once at ``<work_dir>/vertices`` (round 0
is that table with the constant starting rank) and the ranks after every round at
``<work_dir>/round-<t>``. A stored round both cuts the lineage (each round reads the previous
one back) and lets a stopped run resume from the last completed round. The edges are shuffled
once into a persisted, skew-split layout; each round shuffles only the last ranks and the partially summed
shares, which need no account ids as they come in a fixed order. A stored round holds the accounts that somebody
follows; all others keep their starting rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.functions.report import format_report
from edgewise.operators.degrees import orient_edges, top_by
from edgewise.operators.graph import vertex_table
from edgewise.operators.layout import build_edge_layout
from edgewise.operators.rank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    RankConstants,
    build_rank_layout,
    edge_contributions,
    initial_ranks,
    propagate,
    rank_constants,
    rank_round,
    sum_contributions,
    update_ranks,
)
from edgewise.operators.skew import BLOCK_ROWS
from edgewise.session import Stages, is_committed, new_work_dir
from edgewise.sources.files import materialize_stage, write_lines
from edgewise.sources.follows import read_follows_input
from edgewise.sources.runs import finish, resume_or_start
from edgewise.sources.tables import read_follows, table_path

_RANK_CTES = """
deg AS (SELECT follower_id AS id, COUNT(*) AS degree FROM follows GROUP BY 1),
v AS (SELECT follower_id AS id FROM follows UNION SELECT user_id FROM follows),
c AS (
  SELECT (1 - 0.85::DOUBLE) / (SELECT COUNT(*) FROM v) AS base,
         1::DOUBLE / (SELECT COUNT(*) FROM deg) AS init),
pr(step, id, rank) AS (
  SELECT 0, id, base + 0.85 * init FROM v, c
  UNION ALL
  SELECT p.step + 1, p.id, COALESCE(c.base + 0.85 * t.total, p.rank)
  FROM pr p CROSS JOIN c LEFT JOIN (
    SELECT f.user_id AS id, SUM(s.rank / deg.degree) AS total
    FROM pr s JOIN follows f ON f.follower_id = s.id JOIN deg ON deg.id = s.id
    GROUP BY 1) t ON t.id = p.id
  WHERE p.step < 10),
final AS (SELECT id, rank FROM pr WHERE step = 10)
"""

PAGERANK_SQL = f"WITH RECURSIVE {_RANK_CTES} SELECT id, rank FROM final"

PAGERANK_TOP30_SQL = f"WITH RECURSIVE {_RANK_CTES} SELECT id, rank FROM final ORDER BY rank DESC, id LIMIT 30"

PAGERANK_REPORT_LINES_SQL = f"""
WITH RECURSIVE {_RANK_CTES}
SELECT lpad(CAST(id AS VARCHAR), 12, ' ') || chr(9) || printf('%.6f', rank) AS line
FROM final ORDER BY rank DESC, id LIMIT 30
"""

PAGERANK_RANK_MASS_SQL = f"""
WITH RECURSIVE {_RANK_CTES}
SELECT (SELECT COUNT(*) FROM v) AS n_vertices, (SELECT COUNT(*) FROM deg) AS n_sources,
       (SELECT SUM(rank) FROM final) AS rank_sum,
       (SELECT COALESCE(SUM(rank), 0) FROM final WHERE id NOT IN (SELECT id FROM deg)) AS sink_rank_sum
"""

PROPAGATE_SQL = PAGERANK_SQL

PAGERANK_ROUND_DELTAS_SQL = f"""
WITH RECURSIVE {_RANK_CTES}
SELECT CAST(cur.step AS INTEGER) AS round, SUM(ABS(cur.rank - prev.rank)) AS l1_change,
       MAX(ABS(cur.rank - prev.rank)) AS max_change
FROM pr cur JOIN pr prev ON prev.id = cur.id AND prev.step = cur.step - 1
GROUP BY cur.step ORDER BY cur.step
"""

_R0_CTES = """
deg AS (SELECT follower_id AS id, COUNT(*) AS degree FROM follows GROUP BY 1),
v AS (SELECT follower_id AS id FROM follows UNION SELECT user_id FROM follows),
c AS (SELECT (1 - 0.85::DOUBLE) / (SELECT COUNT(*) FROM v) AS base,
             (1 - 0.85::DOUBLE) / (SELECT COUNT(*) FROM v) + 0.85 / (SELECT COUNT(*) FROM deg) AS r0)
"""

INITIAL_RANKS_SQL = f"""
WITH {_R0_CTES}
SELECT v.id, COALESCE(deg.degree, 0) AS degree, c.r0 AS rank
FROM v LEFT JOIN deg USING (id) CROSS JOIN c
"""

EDGE_CONTRIBUTIONS_SQL = f"""
WITH {_R0_CTES}
SELECT f.follower_id AS src, f.user_id AS dst, c.r0 / deg.degree AS share
FROM follows f JOIN deg ON deg.id = f.follower_id CROSS JOIN c
"""

SUM_CONTRIBUTIONS_SQL = f"""
WITH {_R0_CTES}
SELECT f.user_id AS id, SUM(c.r0 / deg.degree) AS total
FROM follows f JOIN deg ON deg.id = f.follower_id CROSS JOIN c GROUP BY f.user_id
"""

UPDATE_RANKS_SQL = f"""
WITH {_R0_CTES},
t AS (SELECT f.user_id AS id, SUM(c.r0 / deg.degree) AS total
      FROM follows f JOIN deg ON deg.id = f.follower_id CROSS JOIN c GROUP BY f.user_id)
SELECT v.id, COALESCE(deg.degree, 0) AS degree, COALESCE(c.base + 0.85 * t.total, c.r0) AS rank
FROM v LEFT JOIN deg USING (id) LEFT JOIN t USING (id) CROSS JOIN c
"""


def _round_path(work_dir: str, t: int) -> str:
    return f"{work_dir}/round-{t}"


def _vertices_path(work_dir: str) -> str:
    return f"{work_dir}/vertices"


def last_stored_round(spark: SparkSession, work_dir: str, iterations: int) -> int:
    """The last round stored under ``work_dir`` (0 once the vertex stage exists), or -1.

    Rounds are written in order, so probing stops at the first missing one.
    """
    if not is_committed(spark, _vertices_path(work_dir)):
        return -1
    t = 0
    while t < iterations and is_committed(spark, _round_path(work_dir, t + 1)):
        t += 1
    return t


def pagerank_rounds(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(id, degree, rank)`` after ``iterations`` rounds; resumes from stored rounds.

    Stage 0 stores the vertex table ``(id, degree)``; round 0 is that table with the constant
    starting rank. Round ``t`` is stored at ``<work_dir>/round-<t>``. Stored rounds must come from the
    same edges and damping; ``pagerank_job`` sees to that.
    """
    last = last_stored_round(spark, work_dir, iterations)
    if last < 0:
        profile = edges.select(F.col("dst").alias("user_id"), F.col("src").alias("follower_id"))
        vertex_table(profile).write.mode("overwrite").parquet(_vertices_path(work_dir))
        last = 0
    vertices = spark.read.parquet(_vertices_path(work_dir))
    constants = rank_constants(vertices, damping)
    start = initial_ranks(vertices, constants)
    ranks = spark.read.parquet(_round_path(work_dir, last)) if last else None
    if last < iterations:
        layout = build_rank_layout(edges, vertices.where(F.col("degree") > 0), block_rows)
        try:
            for t in range(last + 1, iterations + 1):
                ranked = rank_round(layout, ranks, constants)
                ranked.write.mode("overwrite").option("compression", "zstd").parquet(_round_path(work_dir, t))
                ranks = spark.read.parquet(_round_path(work_dir, t))
        finally:
            layout.release()
    if ranks is None:
        return start
    last_ranks = ranks.select("id", F.col("rank").alias("last_rank"))
    return start.join(last_ranks, "id", "left").select("id", "degree", F.coalesce("last_rank", "rank").alias("rank"))


def pagerank_job(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    input_format: str = "parquet",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Ranks ``(id, rank)`` of every account from the follow input at ``input_path``.

    A stopped job resumes when it is called again with the same input, damping and rounds, and fails
    if these differ. After a finished one the next starts afresh, at ``<work_dir>/run-<n>``.
    """
    journal = f"{work_dir}/runs"
    run, parameters = resume_or_start(
        spark, journal, input=input_path, format=input_format, damping=damping, iterations=iterations
    )
    folder = work_dir if run == 1 else f"{work_dir}/run-{run}"
    edges = orient_edges(read_follows_input(spark, input_path, input_format))
    ranked = pagerank_rounds(spark, edges, folder, damping, iterations, block_rows).select("id", "rank")
    finish(spark, journal, run, parameters)
    return ranked


def pagerank_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    with Stages(spark, "pagerank") as stages:
        return stages.result(pagerank_job(spark, table_path(data_dir, "follows"), stages.folder("rounds")))


def top_ranked(ranks: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` highest ranks, ties by smaller id."""
    return top_by(ranks.select("id", "rank"), "rank", "id", k)


def rank_report_lines(top: DataFrame) -> DataFrame:
    """``%12d<TAB>%.6f`` lines in report order."""
    return format_report(top, "rank", "id", "rank")


def pagerank_top30_job(spark: SparkSession, input_path: str, work_dir: str, report_dir: str) -> DataFrame:
    """Top 30 ranks, also written as report lines to ``report_dir``."""
    top = top_ranked(pagerank_job(spark, input_path, work_dir), 30)
    write_lines(rank_report_lines(top), report_dir)
    return top


def pagerank_top30_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    report = f"{new_work_dir(spark, 'pagerank-top30')}/report"
    with Stages(spark, "pagerank-top30-stages") as stages:
        top = pagerank_top30_job(spark, table_path(data_dir, "follows"), stages.folder("rounds"), report)
        return stages.result(top, F.desc("rank"), F.col("id"))


def pagerank_report_lines_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report lines, written as a text folder and returned in report order.

    The order comes from the full-precision ranks of the top 30, not from the printed ones, so
    two ranks that print alike keep their true order.
    """
    return rank_report_lines(pagerank_top30_from_tables(spark, data_dir))


def pagerank_rank_mass_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank kept after ten rounds, overall and on sinks, with the two graph counts."""
    edges = orient_edges(read_follows(spark, data_dir))
    with Stages(spark, "pagerank-mass") as stages:
        ranked = pagerank_rounds(spark, edges, stages.folder("rounds"))
        mass = ranked.agg(
            F.count(F.lit(1)).alias("n_vertices"),
            F.count_if(F.col("degree") > 0).alias("n_sources"),
            F.sum("rank").alias("rank_sum"),
            F.coalesce(F.sum(F.when(F.col("degree") == 0, F.col("rank"))), F.lit(0.0)).alias("sink_rank_sum"),
        )
        return stages.result(mass)


def stored_rounds(spark: SparkSession, work_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """``(round, id, rank)`` for rounds 0 to ``iterations`` as stored by ``pagerank_rounds``.

    Accounts that nobody follows are in round 0 only, as their rank never changes.
    """
    vertices = spark.read.parquet(_vertices_path(work_dir))
    constants = rank_constants(vertices)
    frames = [initial_ranks(vertices, constants).select(F.lit(0).alias("round"), "id", "rank")]
    for t in range(1, iterations + 1):
        frames.append(spark.read.parquet(_round_path(work_dir, t)).select(F.lit(t).alias("round"), "id", "rank"))
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df)
    return result


def round_deltas(rounds: DataFrame) -> DataFrame:
    """``(round, l1_change, max_change)``: how much the ranks moved in each round.

    Each account's rows (one per round) meet in one window partition, so the job shuffles the
    stored rounds once.
    """
    by_account = Window.partitionBy("id").orderBy("round")
    change = F.abs(F.col("rank") - F.lag("rank").over(by_account))
    steps = rounds.select("round", change.alias("change")).where(F.col("change").isNotNull())
    return (
        steps.groupBy("round")
        .agg(F.sum("change").alias("l1_change"), F.max("change").alias("max_change"))
        .orderBy("round")
    )


def pagerank_round_deltas_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round, the total and the largest absolute rank change, to watch the rounds settle."""
    with Stages(spark, "pagerank-deltas") as stages:
        work = stages.folder("rounds")
        pagerank_rounds(spark, orient_edges(read_follows(spark, data_dir)), work)
        return stages.result(round_deltas(stored_rounds(spark, work)), F.col("round"))


def _round_zero(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, RankConstants]:
    follows = read_follows(spark, data_dir)
    vertices = vertex_table(follows)
    constants = rank_constants(vertices)
    return orient_edges(follows), initial_ranks(vertices, constants), constants


def initial_ranks_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _round_zero(spark, data_dir)[1]


def edge_contributions_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, ranked, _ = _round_zero(spark, data_dir)
    return edge_contributions(edges, ranked)


def sum_contributions_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, ranked, _ = _round_zero(spark, data_dir)
    return sum_contributions(edge_contributions(edges, ranked))


def update_ranks_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, ranked, constants = _round_zero(spark, data_dir)
    with Stages(spark, "update-ranks") as stages:
        ranked = stages.keep(stages.save(ranked))  # the shares and the update both read it
        return update_ranks(ranked, sum_contributions(edge_contributions(edges, ranked)), constants)


def propagate_ranks(
    spark: SparkSession,
    edges: DataFrame,
    work_dir: str,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """The rank rules written as a user-defined vertex program for ``propagate``.

    ``initial`` sets every vertex to ``r0``; ``send`` carries ``value / degree``; ``merge`` sums;
    ``update`` applies the damped formula. Each round is stored under ``work_dir``.
    """
    profile = edges.select(F.col("dst").alias("user_id"), F.col("src").alias("follower_id"))
    vertices = materialize_stage(vertex_table(profile), _vertices_path(work_dir))
    constants = rank_constants(vertices, damping)
    start = vertices.select("id", "degree", F.lit(0.0).alias("value"))
    layout = build_edge_layout(edges, degrees=vertices.where(F.col("degree") > 0))

    def store(r: int, state: DataFrame) -> DataFrame:
        path = f"{work_dir}/round-{r}"
        state.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    try:
        result = propagate(
            start,
            layout,
            send=lambda: F.try_divide(F.col("value"), F.col("degree")),
            merge=F.sum,
            update=lambda: F.lit(constants.teleport) + F.lit(constants.damping) * F.col("msg"),
            rounds=iterations,
            initial=lambda: F.lit(constants.initial),
            between_rounds=store,
        )
    finally:
        layout.release()
    return result.select("id", F.col("value").alias("rank"))


def propagate_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = orient_edges(read_follows(spark, data_dir))
    with Stages(spark, "propagate") as stages:
        return stages.result(propagate_ranks(spark, edges, stages.folder("rounds")))
