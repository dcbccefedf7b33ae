"""The matrix product in blocks, compared with the plain join, and what it shuffles."""

from __future__ import annotations

from edgewise.operators.matrix import _block_products, matrix_multiply

from conftest import rows

CELLS = "i long, j long, value double"


def test_blocks_give_the_plain_product(spark):
    m = [(i, (i * k) % 7, float(i - k)) for i in range(12) for k in range(5)] + [(0, k % 9, 1.5) for k in range(40)]
    n = [(i, (i + 3 * k) % 11, float(k)) for i in range(9) for k in range(6)] + [(2, 1, None), (50, 1, 1.0)]
    want = {}
    for i, k, a in m:
        for row, j, b in n:
            if row == k:
                want[i, j] = want.get((i, j), 0.0) + a * (b or 0.0)
    got = matrix_multiply(spark.createDataFrame(m, CELLS), spark.createDataFrame(n, CELLS), block_cells=10)
    assert sorted(rows(got)) == sorted((i, j, v) for (i, j), v in want.items())


def test_products_are_added_up_before_they_are_moved(spark):
    """Every cell of a dense product leaves its block once, however many products it sums."""
    m = spark.range(40 * 60).selectExpr("id % 40 AS i", "id DIV 40 AS j", "1D AS value")
    n = spark.range(60 * 30).selectExpr("id % 60 AS i", "id DIV 60 AS j", "2D AS value")
    assert {r["value"] for r in matrix_multiply(m, n).collect()} == {120.0}
    cells = [df.selectExpr("0L AS block", f"{s} AS side", f"{o} AS outer", f"{k} AS inner", "value") for df, s, o, k in ((n, 0, "j", "i"), (m, 1, "i", "j"))]
    block = cells[0].union(cells[1]).repartition(1).sortWithinPartitions("side", "outer")
    assert block.mapInArrow(_block_products, CELLS).count() == 40 * 30
