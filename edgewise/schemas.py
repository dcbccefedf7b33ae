"""Explicit schemas of the tables the jobs read and write; nothing is inferred."""

from pyspark.sql import types as T

FOLLOWS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("follower_id", T.LongType()),
    ]
)

EDGES = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])

CELLS = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

FOLLOW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CELL_LINES = T.StructType(
    [T.StructField("matrix", T.StringType())] + list(FOLLOW_LINES.fields)
)

# Outputs of the ingest jobs: one row per accepted (file_name, line_no).
INGESTED_FOLLOWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("follower_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DEGREE_HISTOGRAM = T.StructType(
    [T.StructField("degree", T.LongType()), T.StructField("n_users", T.LongType())]
)
