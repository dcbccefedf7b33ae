"""Splitting hot join keys into blocks of a fixed number of rows.

A plain join sends all rows of a key to one task. If one account holds a third of all edges, that task
never ends. So rows of a key with more than ``BLOCK_ROWS`` rows are dealt into blocks of about that many:

1. ``hot_keys`` lists those keys with their numbers of blocks. There are at most ``rows / BLOCK_ROWS``, about a
   million for 10^12 edges, so the list fits in the driver and in a broadcast.
2. ``salt_rows`` gives each row a block number, by a hash of another column; rows of other keys get 0.
3. ``replicate_hot`` copies the one row of a key on the other side once for each of its blocks.

Joining on key and block then gives no task more than a block of any key, however large the table is. Tables
without hot keys take the same way, with block 0 for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000_000


def hot_keys(counts: DataFrame, key: str, count: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(hot_key, n_blocks)`` for the keys of more than ``block_rows`` rows, held as a small local table."""
    hot = counts.where(F.col(count) > block_rows).select(
        F.col(key).alias("hot_key"), F.ceil(F.col(count) / block_rows).cast("int").alias("n_blocks")
    )
    return counts.sparkSession.createDataFrame(hot.toArrow())


def salt_rows(many: DataFrame, hot: DataFrame, key: str, spread: str) -> DataFrame:
    """Add ``salt``: a block number that spreads each hot key's rows by a hash of ``spread``."""
    joined = many.join(F.broadcast(hot), many[key] == hot["hot_key"], "left")
    salt = F.pmod(F.xxhash64(F.col(spread)), F.coalesce("n_blocks", F.lit(1))).cast("int")
    return joined.select(*[many[c] for c in many.columns], salt.alias("salt"))


def replicate_hot(one: DataFrame, hot: DataFrame, key: str = "id") -> DataFrame:
    """Add ``salt``: one copy of a hot key's row for each of its blocks, other rows once with 0."""
    joined = one.join(F.broadcast(hot), one[key] == hot["hot_key"], "left")
    blocks = F.coalesce(F.col("n_blocks"), F.lit(1))
    return joined.select(*[one[c] for c in one.columns], F.explode(F.sequence(F.lit(0), blocks - 1)).alias("salt"))


def join_in_blocks(
    many: DataFrame,
    one: DataFrame,
    key: str,
    spread: str,
    counts: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``many`` (many rows per ``key``) with ``one`` (one row per ``key``).

    ``spread`` is a column of ``many`` whose values differ within a key. ``counts (key, n)`` are the rows per
    key of ``many``, when known; ``hot`` is what ``hot_keys`` gives for them or for a larger table.
    """
    if hot is None:
        counts = many.groupBy(key).agg(F.count(F.lit(1)).alias("n")) if counts is None else counts
        hot = hot_keys(counts, key, "n", block_rows)
    return salt_rows(many, hot, key, spread).join(replicate_hot(one, hot, key), [key, "salt"]).drop("salt")
