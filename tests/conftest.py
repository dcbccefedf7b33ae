"""Shared fixtures: one local Spark session, the test-table folder and a DuckDB connection."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("follows", "follow_lines", "cells_m", "cells_n", "cell_lines")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("edgewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root: str) -> str:
    return f"{test_data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(small_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    yield con
    con.close()


def norm(value):
    """Comparable form of one value: floats to 11 significant digits, timestamps in naive UTC."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
