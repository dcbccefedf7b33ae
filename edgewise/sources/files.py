"""Text and stage files: the formats chained jobs pass between each other.

* ``write_lines`` / ``read_lines``      -- one string column as plain text part files
* ``write_key_values`` / ``read_key_values`` -- headerless ``key<TAB>value`` files with an explicit schema
* ``write_csv``                          -- headerless comma-separated part files
* ``materialize_stage``                  -- store a typed intermediate (arrays included) as Parquet
  and continue from the stored copy, which also cuts the lineage
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.functions.fields import (
    fail_unless_valid,
    finite_double_or_null,
    int64_or_null,
    split_fields,
)
from edgewise.functions.report import tab_line


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; the folder is replaced if it exists."""
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text part files as ``(line, file_name)``; ``file_name`` is the part file's path."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")
    )


def write_key_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """Headerless ``key<TAB>value`` lines, numbers in plain decimal."""
    write_lines(df.select(tab_line(F.col(key), F.col(value)).alias("line")), path)


def _strict_value(text, data_type: T.DataType):
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return int64_or_null(text).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return finite_double_or_null(text).cast(data_type)
    return text.cast(data_type)


def read_key_values(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read ``sep``-separated lines strictly: a line with a missing or malformed field fails the job.

    Fields beyond the schema are ignored, as the writers of such files may append extras.
    """
    lines = read_lines(spark, path)
    fields = split_fields(F.col("line"), sep)
    parsed = lines.select(
        "line",
        "file_name",
        *[
            _strict_value(F.get(fields, k), f.dataType).alias(f.name)
            for k, f in enumerate(schema.fields)
        ],
    )
    bad = F.lit(None).cast("string")
    for f in schema.fields:
        bad = F.when(F.col(f.name).isNull(), F.lit(f"bad {f.name}")).otherwise(bad)
    checked = parsed.where(
        fail_unless_valid(bad, F.concat(F.col("file_name"), F.lit(": "), F.col("line")))
    )
    return checked.select(*[f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated part files; the folder is replaced if it exists."""
    df.write.mode("overwrite").option("header", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless comma-separated files back with an explicit schema."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def materialize_stage(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a Parquet stage at ``path`` and continue from the stored copy.

    The stored copy lives on the shared work folder, so later stages survive executor loss and
    a stopped job can restart from it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name tables and intermediate results as temporary views so SQL can scan them.

    ``register_views(spark, follows=df, follower_degrees=counts)`` makes both queryable by name
    in ``spark.sql``; the views are inlined into the plans of the queries that use them.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
