"""Field and line validation: each reason, sign and range rule, and the parsed values.

The lines are made up for the tests, including deliberately malformed ones.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgewise.functions.fields import (
    cell_fields,
    follow_fields,
    follow_line_reason,
    matrix_line_reason,
)

FOLLOW_CASES = [
    ("5,6", None, (5, 6)),
    ("+5,-6", None, (5, -6)),
    ("007,8", None, (7, 8)),
    ("5,6,1", None, (5, 6)),
    ("9223372036854775807,-9223372036854775808", None, (9223372036854775807, -9223372036854775808)),
    ("", "empty", (None, None)),
    ("5", "too_few_fields", (5, None)),
    ("5\t6", "too_few_fields", (None, None)),
    (",5", "bad_user_id", (None, 5)),
    (" 5,6", "bad_user_id", (None, 6)),
    ("5 ,6", "bad_user_id", (None, 6)),
    ("5.0,6", "bad_user_id", (None, 6)),
    ("9223372036854775808,6", "bad_user_id", (None, 6)),
    ("５,6", "bad_user_id", (None, 6)),
    ("n/a,6", "bad_user_id", (None, 6)),
    ("user_id,follower_id", "bad_user_id", (None, None)),
    ("5;6", "too_few_fields", (None, None)),
    ("5,", "bad_follower_id", (5, None)),
    ("5,+", "bad_follower_id", (5, None)),
    ("5,6 ", "bad_follower_id", (5, None)),
    ("5,6\r", "bad_follower_id", (5, None)),
    ("5,6\n", "bad_follower_id", (5, None)),
    ("5\r,6", "bad_user_id", (None, 6)),
]

MATRIX_CASES = [
    ("1,2,3", None, (1, 2, 3.0)),
    ("1,2,-0.0", None, (1, 2, -0.0)),
    ("1,2,5.02e+01", None, (1, 2, 50.2)),
    ("1,2,.5", None, (1, 2, 0.5)),
    ("1,2,5.", None, (1, 2, 5.0)),
    ("3,4,1,5", None, (3, 4, 1.0)),
    ("1,2,1E3", None, (1, 2, 1000.0)),
    ("", "empty", (None, None, None)),
    ("1,2", "too_few_fields", (1, 2, None)),
    ("i,j,value", "bad_i", (None, None, None)),
    ("1.0,2,3", "bad_i", (None, 2, 3.0)),
    ("1,x,3", "bad_j", (1, None, 3.0)),
    ("1,2,", "bad_value", (1, 2, None)),
    ("1,2,NaN", "bad_value", (1, 2, None)),
    ("1,2,Infinity", "bad_value", (1, 2, None)),
    ("1,2,1e999", "bad_value", (1, 2, None)),
    ("1,2, 3", "bad_value", (1, 2, None)),
    ("1,2,3\r", "bad_value", (1, 2, None)),
    ("1,2,3\n", "bad_value", (1, 2, None)),
    ("1,2,1.2.3", "bad_value", (1, 2, None)),
    ("1,2,e5", "bad_value", (1, 2, None)),
    ("1,2,3d", "bad_value", (1, 2, None)),
]


@pytest.fixture(scope="module")
def follow_rows(spark):
    df = spark.createDataFrame([(c[0],) for c in FOLLOW_CASES], "line string")
    u, f = follow_fields(F.col("line"))
    return df.select("line", follow_line_reason(F.col("line")).alias("reason"), u, f).collect()


@pytest.fixture(scope="module")
def matrix_rows(spark):
    df = spark.createDataFrame([(c[0],) for c in MATRIX_CASES], "line string")
    i, j, v = cell_fields(F.col("line"))
    return df.select("line", matrix_line_reason(F.col("line")).alias("reason"), i, j, v).collect()


def test_follow_reasons_and_values(follow_rows):
    for (line, reason, values), row in zip(FOLLOW_CASES, follow_rows):
        assert row[0] == line
        assert row[1] == reason, line
        assert tuple(row[2:]) == values, line


def test_matrix_reasons_and_values(matrix_rows):
    for (line, reason, values), row in zip(MATRIX_CASES, matrix_rows):
        assert row[0] == line
        assert row[1] == reason, line
        assert tuple(row[2:]) == values, line
