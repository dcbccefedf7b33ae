"""Sparse coordinate matrices ``(i, j, value)``: tagged union, inner-join addition, row sums.

The inner-join addition follows the batch job it replaces: a coordinate present in only one
matrix is dropped, and a coordinate repeated p times in M and q times in N yields p*q sums.
The join key is the full coordinate ``(i, j)``, so a dense row (row 0 holds a few percent of all
cells) still spreads over many join keys and tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.skew import hot_keys, salt_rows

BLOCK_CELLS = 1 << 17
STEP_PRODUCTS = 1 << 22
M_TAG = 0
N_TAG = 1


def tagged_union(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(tag, i, j, value)``: every row of M with tag 0 and every row of N with tag 1."""

    def tag(df: DataFrame, t: int) -> DataFrame:
        return df.select(F.lit(t).cast("smallint").alias("tag"), "i", "j", "value")

    return tag(m, M_TAG).unionByName(tag(n, N_TAG))


def matrix_add(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(i, j, value)``: ``m.value + n.value`` for every pair of rows with equal ``(i, j)``."""
    a, b = m.alias("a"), n.alias("b")
    return a.join(b, (F.col("a.i") == F.col("b.i")) & (F.col("a.j") == F.col("b.j")), "inner").select(
        F.col("a.i").alias("i"),
        F.col("a.j").alias("j"),
        (F.col("a.value") + F.col("b.value")).alias("value"),
    )


def _block_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums ``(i, j, value)`` of blocks that come one after another, each with its cells of N before those of M.

    N's cells of one block are held. M's pass by in row order, and at most STEP_PRODUCTS products are open at a time.
    """
    block, held, right = None, [], None
    for batch in batches:
        part = batch.column("block").to_numpy() * 2 + batch.column("side").to_numpy()
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]):
            cells = batch.slice(start, stop - start)
            if part[start] % 2 == 0:
                if block != part[start] // 2:
                    block, held = part[start] // 2, []
                held.append(cells)
                right = None
            elif block == part[start] // 2:
                right = right or _Rows(pa.Table.from_batches(held))
                yield from right.times(cells)


class _Rows:
    """Cells of N, ready to be met by cells of M that name their row."""

    def __init__(self, cells: pa.Table):
        cells = cells.sort_by("inner").combine_chunks().to_batches()[0]
        self.row = cells["inner"].to_numpy()
        self.value, self.known = _values(cells["value"])
        columns = pc.dictionary_encode(cells["outer"], null_encoding="encode")
        self.column, self.columns = columns.indices.to_numpy().astype(np.int64), columns.dictionary

    def times(self, cells: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = pc.dictionary_encode(cells["outer"], null_encoding="encode")
        row, (value, known) = rows.indices.to_numpy().astype(np.int64), _values(cells["value"])
        first, end = (np.searchsorted(self.row, cells["inner"].to_numpy(), side) for side in ("left", "right"))
        n_met = end - first
        ends = np.cumsum(n_met)
        start = 0
        while start < len(row):
            done = ends[start] - n_met[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + STEP_PRODUCTS, "right")))
            some = np.repeat(np.arange(start, stop), n_met[start:stop])
            met = np.arange(done, done + len(some)) + (end - ends)[some]
            at = row[some] * len(self.columns) + self.column[met]
            n_cells = len(rows.dictionary) * len(self.columns)
            if n_cells < 4 * len(at):
                cell = np.arange(n_cells)
            else:
                cell, at = np.unique(at, return_inverse=True)
            with np.errstate(over="ignore", invalid="ignore"):
                sums = np.bincount(at, weights=value[some] * self.value[met], minlength=len(cell)).astype(float)
            used = np.flatnonzero(np.bincount(at, minlength=len(cell)))
            unknown = np.bincount(at[known[some] & self.known[met]], minlength=len(cell))[used] == 0
            i, j = (names.take(pa.array(x)) for names, x in zip((rows.dictionary, self.columns), np.divmod(cell[used], len(self.columns))))
            yield pa.RecordBatch.from_arrays([i, j, pa.array(sums[used], mask=unknown)], ["i", "j", "value"])
            start = stop


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, with 0 for null, and which of them are not null."""
    return tuple(x.to_numpy(zero_copy_only=False) for x in (pc.fill_null(column, 0.0), pc.is_valid(column)))


def matrix_multiply(m: DataFrame, n: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``(i, j, value)`` of M times N: each M cell meets the N cells of the row that its column names.

    Missing cells count as zero, and repeated coordinates all take part. Joined cell by cell, nearly every product
    would be shuffled, as those of one result cell come from all over the join. So the rows of M and the columns of N are
    dealt into blocks of about ``block_cells`` cells, and each pair of blocks meets in one task, which adds up
    its products. Cells are copied once for each block of the other matrix. Longer rows and columns are cut.
    """
    shared = m.select(F.col("j").alias("inner")).intersect(n.select(F.col("i").alias("inner"))).where("inner IS NOT NULL")
    left = m.select(F.col("i").alias("outer"), F.col("j").alias("inner"), "value").join(shared, "inner", "left_semi")
    right = n.select(F.col("j").alias("outer"), F.col("i").alias("inner"), "value").join(shared, "inner", "left_semi")
    n_left, n_right = (1 + cells.count() // block_cells for cells in (left, right))

    def dealt(cells: DataFrame, n_blocks: int) -> DataFrame:
        hot = hot_keys(cells.groupBy("outer").count(), "outer", "count", block_cells)
        salted = salt_rows(cells.select("outer", "inner", "value"), hot, "outer", "inner")
        return salted.withColumn("own", F.pmod(F.xxhash64("outer", "salt"), F.lit(n_blocks))).drop("salt")

    def copied(cells: DataFrame, side: int, n_others: int, block: str) -> DataFrame:
        others = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_others - 1))))
        return others.select(F.expr(block).cast("long").alias("block"), F.lit(side).alias("side"), "outer", "inner", "value")

    of_m = copied(dealt(left, n_left), 1, n_right, f"own * {n_right} + other")
    of_n = copied(dealt(right, n_right), 0, n_left, f"other * {n_right} + own")
    blocks = of_m.union(of_n).repartition(n_left * n_right, "block").sortWithinPartitions("block", "side", "outer")
    sums = blocks.mapInArrow(_block_products, "i long, j long, value double")
    return sums.groupBy("i", "j").agg(F.sum("value").alias("value"))


def matrix_row_sums(cells: DataFrame, value: str = "value") -> DataFrame:
    """``(i, row_sum)``: the total of each row, repeated coordinates each counted."""
    return cells.groupBy("i").agg(F.sum(value).alias("row_sum"))


def matrix_add_row_sums(m: DataFrame, n: DataFrame) -> DataFrame:
    """Row totals of the inner-join sum, ordered by ``i``."""
    return matrix_row_sums(matrix_add(m, n)).orderBy("i")


def matrix_add_outer(m: DataFrame, n: DataFrame) -> DataFrame:
    """Textbook sparse addition: every coordinate of either matrix, a missing cell counting 0.

    Both matrices are summed per coordinate in one aggregation over their tagged union; M and N
    totals are kept apart and added last, so swapping the inputs gives bit-identical values.
    """
    tagged = tagged_union(m, n)
    per_cell = tagged.groupBy("i", "j").agg(
        F.sum(F.when(F.col("tag") == M_TAG, F.col("value"))).alias("m_sum"),
        F.sum(F.when(F.col("tag") == N_TAG, F.col("value"))).alias("n_sum"),
    )
    return per_cell.select(
        "i",
        "j",
        (F.coalesce("m_sum", F.lit(0.0)) + F.coalesce("n_sum", F.lit(0.0))).alias("value"),
    )


def matrix_duplicate_cells(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(matrix, i, j, n_rows, n_values)`` for coordinates listed more than once in a matrix.

    ``n_values`` counts distinct values with 0.0 and -0.0 taken as equal.
    """
    tagged = tagged_union(m, n)
    value = F.when(F.col("value") == 0.0, F.lit(0.0)).otherwise(F.col("value"))
    return (
        tagged.groupBy("tag", "i", "j")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(value).alias("n_values"))
        .where(F.col("n_rows") >= 2)
        .select(
            F.when(F.col("tag") == M_TAG, F.lit("M")).otherwise(F.lit("N")).alias("matrix"),
            "i",
            "j",
            "n_rows",
            "n_values",
        )
    )


def matrix_overlap_counts(m: DataFrame, n: DataFrame) -> DataFrame:
    """One row: distinct cells of each matrix, cells in both, and each table's row count."""
    per_cell = tagged_union(m, n).groupBy("i", "j").agg(
        F.count_if(F.col("tag") == M_TAG).alias("m_rows"),
        F.count_if(F.col("tag") == N_TAG).alias("n_rows"),
    )
    return per_cell.agg(
        F.count_if(F.col("m_rows") > 0).alias("m_cells"),
        F.count_if(F.col("n_rows") > 0).alias("n_cells"),
        F.count_if((F.col("m_rows") > 0) & (F.col("n_rows") > 0)).alias("both_cells"),
        F.coalesce(F.sum("m_rows"), F.lit(0)).cast("bigint").alias("m_rows"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
