"""Folder-to-folder jobs fed with headerless text inputs, as a pipeline would run them.

The inputs are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest

from edgewise.plans.degrees import degree_distribution_job
from edgewise.plans.hops import shortest_hops_job
from edgewise.plans.matrices import matrix_add_row_sums_job
from edgewise.plans import ranks
from edgewise.plans.ranks import pagerank_job
from edgewise.plans.reports import degree_report_job, hop_report_job, rank_report_job
from edgewise.session import is_committed
from edgewise.sources.files import read_lines, write_lines

from conftest import rows

# user_id,follower_id lines of a nine-edge graph.
GRAPH_LINES = ["2,1", "3,1", "3,2", "4,2", "4,3", "5,3", "6,4", "6,5", "1,7"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="edgewise-test-")


def text_folder(spark, lines):
    path = f"{scratch()}/in"
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), path)
    return path


def output_lines(spark, path):
    return sorted(r[0] for r in read_lines(spark, path).select("line").collect())


def test_degree_job_from_text(spark):
    work = scratch()
    got = degree_distribution_job(spark, text_folder(spark, GRAPH_LINES), f"{work}/tmp", f"{work}/out", "text")
    assert rows(got) == [(1, 3), (2, 3)]
    assert is_committed(spark, f"{work}/tmp/out_degree")
    assert output_lines(spark, f"{work}/out") == ["1\t3", "2\t3"]


def test_matrix_job_from_text(spark):
    work = scratch()
    m = text_folder(spark, ["0,0,1", "0,1,2", "1,0,3", "1,0,4", "2,2,5"])
    n = text_folder(spark, ["0,0,10", "1,0,20", "3,1,30"])
    got = matrix_add_row_sums_job(spark, m, n, f"{work}/tmp", f"{work}/out", "text")
    assert rows(got) == [(0, 11.0), (1, 47.0)]
    assert output_lines(spark, f"{work}/out") == ["0\t11.0", "1\t47.0"]
    assert is_committed(spark, f"{work}/tmp/cell_sums")


def test_hops_job_from_text_writes_rounds(spark):
    work = scratch()
    got = shortest_hops_job(spark, text_folder(spark, GRAPH_LINES), f"{work}/state-", f"{work}/out", input_format="text")
    assert rows(got) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3)]
    assert output_lines(spark, f"{work}/out") == ["1\t0", "2\t1", "3\t1", "4\t2", "5\t2", "6\t3"]
    assert all(is_committed(spark, f"{work}/state-{r}") for r in range(0, 4))


def test_rank_job_from_text(spark):
    got = {r["id"]: r["rank"] for r in pagerank_job(spark, text_folder(spark, GRAPH_LINES), scratch(), input_format="text").collect()}
    assert got[7] == pytest.approx(0.15 / 7 + 0.85 / 6, abs=1e-15)
    assert got[6] == pytest.approx(0.182270702, abs=1e-9)


def test_reports_from_text_set_invalid_lines_aside(spark):
    work, lines = scratch(), text_folder(spark, [*GRAPH_LINES, "x,3", ""])
    got = degree_report_job(spark, None, lines, f"{work}/degrees", f"{work}/bad")
    assert rows(got) == [(1, 3), (2, 3)]
    assert output_lines(spark, f"{work}/degrees") == ["(1,3)", "(2,3)"]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{work}/bad").collect()) == ["bad_user_id", "empty"]
    got = hop_report_job(spark, None, lines, f"{work}/hops", f"{work}/bad", sources=[2], max_hops=2)
    assert rows(got) == [(0, 1), (1, 2), (2, 2)]
    assert output_lines(spark, f"{work}/hops") == ["(0,1)", "(1,2)", "(2,2)"]
    top = rank_report_job(spark, None, lines, f"{work}/ranks", f"{work}/bad", k=1)
    assert rows(top.select("id")) == [(6,)]
    assert output_lines(spark, f"{work}/ranks") == ["%12d\t%.6f" % (6, 0.182270702)]


def test_hops_job_answers_from_its_own_stages_only(spark):
    work, lines = scratch(), text_folder(spark, GRAPH_LINES)
    args = (f"{work}/state-", f"{work}/out")
    first = rows(shortest_hops_job(spark, lines, *args, input_format="text"))
    assert first[0] == (1, 0)
    other = rows(shortest_hops_job(spark, lines, *args, sources=[5], input_format="text"))
    assert other == [(5, 0), (6, 1)]
    write_lines(spark.createDataFrame([("9,5",)], "line string"), lines)  # the input has changed since
    assert rows(shortest_hops_job(spark, lines, *args, sources=[5], input_format="text")) == [(5, 0), (9, 1)]


def test_rank_job_resumes_only_its_own_stopped_run(spark, monkeypatch):
    work, lines = scratch(), text_folder(spark, GRAPH_LINES)
    expected = sorted(rows(pagerank_job(spark, lines, scratch(), input_format="text")))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(ranks, "finish", stop)
        with pytest.raises(KeyboardInterrupt):
            pagerank_job(spark, lines, work, input_format="text")
    with pytest.raises(ValueError, match="other parameters"):
        pagerank_job(spark, lines, work, damping=0.5, input_format="text")
    assert sorted(rows(pagerank_job(spark, lines, work, input_format="text"))) == expected
    assert not is_committed(spark, f"{work}/run-2/vertices")
    assert sorted(rows(pagerank_job(spark, lines, work, damping=0.5, input_format="text"))) != expected
    assert is_committed(spark, f"{work}/run-2/vertices")


def test_strict_text_job_fails_on_bad_input(spark):
    work = scratch()
    with pytest.raises(Exception, match="invalid line"):
        degree_distribution_job(spark, text_folder(spark, ["1,2", "x,3"]), f"{work}/tmp", f"{work}/out", "text")
