"""Readers for the typed Parquet tables: follows, the two cell tables and the raw line tables.

Each reader takes the folder that holds ``<name>.parquet`` and selects only the columns of the
table's schema, so Spark prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow relation ``(user_id, follower_id)``: a bag, repeats and self-follows kept."""
    return _typed(read_table(spark, data_dir, "follows"), schemas.FOLLOWS)


def read_cells(spark: SparkSession, data_dir: str, matrix: str) -> DataFrame:
    """One coordinate matrix, ``matrix`` being ``"m"`` or ``"n"``: ``(i, j, value)``."""
    return _typed(read_table(spark, data_dir, f"cells_{matrix.lower()}"), schemas.CELLS)


def read_follow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "follow_lines"), schemas.FOLLOW_LINES)


def read_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "cell_lines"), schemas.CELL_LINES)
