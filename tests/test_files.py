"""Sources and sinks: write-then-read round trips, strict text scans and report formats.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from edgewise import schemas
from edgewise.functions.report import format_report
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

from conftest import rows

KV = T.StructType([T.StructField("id", T.LongType()), T.StructField("degree", T.LongType())])


def scratch() -> str:
    return tempfile.mkdtemp(prefix="edgewise-test-")


def write_text(spark, lines, path):
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), path)


def test_key_values_round_trip_any_file_count(spark):
    data = [(k, k * k) for k in range(-5, 200)]
    df = spark.createDataFrame(data, KV)
    for parts in (1, 7):
        path = f"{scratch()}/kv"
        write_key_values(df.repartition(parts), path, "id", "degree")
        assert sorted(rows(read_key_values(spark, path, KV))) == sorted(data)
        assert all("\t" in r[0] for r in rows(read_lines(spark, path).select("line")))


def test_key_values_strict_read_fails_on_bad_line(spark):
    path = f"{scratch()}/kv"
    write_text(spark, ["1\t2", "3\tx"], path)
    with pytest.raises(Exception, match="invalid line"):
        read_key_values(spark, path, KV).collect()


def test_csv_round_trip(spark):
    data = [(1, 2), (3, None), (None, 5)]
    df = spark.createDataFrame(data, schemas.DEGREE_HISTOGRAM)
    path = f"{scratch()}/csv"
    write_csv(df, path)
    assert sorted(rows(read_csv(spark, path, schemas.DEGREE_HISTOGRAM)), key=repr) == sorted(data, key=repr)


def test_stage_keeps_arrays_and_types(spark):
    df = spark.createDataFrame([(1, [3, 2, 2]), (2, [])], "id bigint, following array<bigint>")
    back = materialize_stage(df, f"{scratch()}/stage")
    assert back.schema == df.schema
    assert sorted(rows(back)) == [(1, (3, 2, 2)), (2, ())]


def test_report_styles(spark):
    df = spark.createDataFrame([(1, 8527), (12, 3)], "k bigint, v bigint")
    assert rows(format_report(df, "tuple", "k", "v")) == [("(1,8527)",), ("(12,3)",)]
    assert rows(format_report(df, "bracket", "k", "v")) == [("[1,8527]",), ("[12,3]",)]
    ranks = spark.createDataFrame([(84, 0.0206887455), (1234567890123, 1.0)], "k bigint, v double")
    assert rows(format_report(ranks, "rank", "k", "v")) == [
        ("          84\t0.020689",),
        ("1234567890123\t1.000000",),
    ]
    with pytest.raises(ValueError):
        format_report(df, "nope", "k", "v")


def test_register_views(spark):
    df = spark.createDataFrame([(1, 2)], schemas.FOLLOWS)
    register_views(spark, test_view_follows=df)
    assert spark.sql("SELECT COUNT(*) FROM test_view_follows").first()[0] == 1
    assert spark.table("test_view_follows").columns == ["user_id", "follower_id"]
