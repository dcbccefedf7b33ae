"""Matrix jobs over the two coordinate tables M (``cells_m``) and N (``cells_n``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgewise.operators.matrix import (
    matrix_add,
    matrix_add_outer,
    matrix_duplicate_cells,
    matrix_multiply,
    matrix_overlap_counts,
    matrix_row_sums,
    tagged_union,
)
from edgewise.session import new_work_dir
from edgewise.sources.files import materialize_stage, read_key_values, write_key_values
from edgewise.sources.follows import read_cells_input
from edgewise.sources.tables import read_cells, table_path

MATRIX_ADD_ROW_SUMS_SQL = """
SELECT m.i, SUM(m.value + n.value) AS row_sum
FROM cells_m m JOIN cells_n n ON m.i = n.i AND m.j = n.j
GROUP BY m.i ORDER BY m.i
"""

MATRIX_ADD_SQL = """
SELECT m.i, m.j, m.value + n.value AS value
FROM cells_m m JOIN cells_n n ON m.i = n.i AND m.j = n.j
"""

MATRIX_MULTIPLY_SQL = """
SELECT m.i, n.j, SUM(m.value * n.value) AS value
FROM cells_m m JOIN cells_n n ON m.j = n.i GROUP BY m.i, n.j
"""

TAGGED_UNION_SQL = """
SELECT CAST(0 AS SMALLINT) AS tag, i, j, value FROM cells_m
UNION ALL
SELECT CAST(1 AS SMALLINT) AS tag, i, j, value FROM cells_n
"""

MATRIX_ROW_SUMS_SQL = "SELECT i, SUM(value) AS row_sum FROM cells_m GROUP BY i"

MATRIX_ADD_OUTER_SQL = """
WITH m AS (SELECT i, j, SUM(value) AS v FROM cells_m GROUP BY i, j),
     n AS (SELECT i, j, SUM(value) AS v FROM cells_n GROUP BY i, j)
SELECT COALESCE(m.i, n.i) AS i, COALESCE(m.j, n.j) AS j, COALESCE(m.v, 0) + COALESCE(n.v, 0) AS value
FROM m FULL OUTER JOIN n ON m.i = n.i AND m.j = n.j
"""

MATRIX_DUPLICATE_CELLS_SQL = """
SELECT matrix, i, j, COUNT(*) AS n_rows,
       COUNT(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) AS n_values
FROM (SELECT 'M' AS matrix, * FROM cells_m UNION ALL SELECT 'N', * FROM cells_n)
GROUP BY matrix, i, j HAVING COUNT(*) >= 2
"""

MATRIX_OVERLAP_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT i, j FROM cells_m)) AS m_cells,
       (SELECT COUNT(*) FROM (SELECT DISTINCT i, j FROM cells_n)) AS n_cells,
       (SELECT COUNT(*) FROM (SELECT DISTINCT i, j FROM cells_m
                              INTERSECT SELECT DISTINCT i, j FROM cells_n)) AS both_cells,
       (SELECT COUNT(*) FROM cells_m) AS m_rows,
       (SELECT COUNT(*) FROM cells_n) AS n_rows
"""

_ROW_SUMS = T.StructType([T.StructField("i", T.LongType()), T.StructField("row_sum", T.DoubleType())])


def matrix_add_row_sums_job(
    spark: SparkSession,
    m_path: str,
    n_path: str,
    temp_dir: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Inner-join addition, then row totals.

    Stage 1 stores the paired cell sums ``(i, j, value)`` in ``temp_dir``; stage 2 writes
    headerless ``i<TAB>row_sum`` lines ordered by ``i`` to ``output_dir``. Returns the written
    lines read back, ordered by ``i``.
    """
    m = read_cells_input(spark, m_path, input_format)
    n = read_cells_input(spark, n_path, input_format)
    pairs = materialize_stage(matrix_add(m, n), f"{temp_dir}/cell_sums")
    write_key_values(matrix_row_sums(pairs).orderBy("i"), output_dir, "i", "row_sum")
    return read_key_values(spark, output_dir, _ROW_SUMS).orderBy("i")


def matrix_add_row_sums_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "matrix-add")
    return matrix_add_row_sums_job(
        spark, table_path(data_dir, "cells_m"), table_path(data_dir, "cells_n"), f"{work}/tmp", f"{work}/out"
    )


def _m_n(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_cells(spark, data_dir, "m"), read_cells(spark, data_dir, "n")


def matrix_add_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_add(*_m_n(spark, data_dir))


def tagged_union_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_union(*_m_n(spark, data_dir))


def matrix_row_sums_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_row_sums(read_cells(spark, data_dir, "m"))


def matrix_add_outer_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_add_outer(*_m_n(spark, data_dir))


def matrix_duplicate_cells_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_duplicate_cells(*_m_n(spark, data_dir))


def matrix_overlap_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_overlap_counts(*_m_n(spark, data_dir))


def matrix_multiply_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_multiply(read_cells(spark, data_dir, "m"), read_cells(spark, data_dir, "n"))
