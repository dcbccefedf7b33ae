"""No block of a key is large, for any distribution of rows over keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgewise.operators.skew import hot_keys, salt_rows


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    counts=st.lists(st.integers(min_value=1, max_value=300), min_size=1, max_size=30),
    block_rows=st.integers(min_value=20, max_value=200),
    hot_share=st.integers(min_value=0, max_value=3),
)
def test_blocks_do_not_grow_with_the_table(spark, counts, block_rows, hot_share):
    if hot_share:  # one key holds at least a third of all rows
        counts = [*counts, sum(counts) // 2 * hot_share + 1]
    n = spark.createDataFrame(list(enumerate(counts)), "id bigint, n bigint")
    hot = hot_keys(n, "id", "n", block_rows)
    assert {r["hot_key"]: r["n_blocks"] for r in hot.collect()} == {
        k: -(-c // block_rows) for k, c in enumerate(counts) if c > block_rows
    }
    rows = n.select("id", F.explode(F.sequence(F.lit(1), "n")).alias("other"))
    blocks = salt_rows(rows, hot, "id", "other").groupBy("id", "salt").count()
    assert blocks.agg(F.sum("count"), F.max("count")).first()[0] == sum(counts)
    assert blocks.agg(F.max("count")).first()[0] < 2 * block_rows + 40
