"""Test the array expressions and DataFrame helpers shared by the operators."""

import operator
import random
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql.functions import col, expr, greatest, sort_array

from tests.support.compare import collect_dicts
from ticketlake.llm import arrays, frames
from ticketlake.session import create_local_df


def test_count_below_and_prefix_scan_match_python_across_lengths(spark):
    rng = random.Random(0)
    rows = [
        ([rng.randint(0, 9) for _ in range(size)], rng.randint(0, 10))
        for size in [*range(35), 1024]
    ]
    numbers = col("numbers")
    for row in collect_dicts(
        create_local_df(spark, rows, "numbers array<int>, value int").withColumns(
            {
                "below": arrays.count_below(sort_array(numbers), col("value")),
                "sums": arrays.prefix_scan(numbers, operator.add),
                "peaks": arrays.prefix_scan(numbers, greatest),
            }
        )
    ):
        assert row["below"] == bisect_left(sorted(row["numbers"]), row["value"])
        assert row["sums"] == list(accumulate(row["numbers"]))
        assert row["peaks"] == list(accumulate(row["numbers"], max))


def test_key_ranges_split_skewed_rank(spark):
    skewed_df = spark.range(20_000).withColumn(
        "rank", expr("IF(id % 4 = 0, id % 100, 50)")
    )
    key = frames.salted_rank_key(col("rank"), 7, "id")
    ranges = frames.KeyRanges.of(skewed_df, key)
    assert max(ranges.sizes) < 1_000
    sorted_rows = sorted(skewed_df.select(ranges.position(key, "id"), "rank").collect())
    assert [position for position, _ in sorted_rows] == list(range(20_000))
    assert [rank for _, rank in sorted_rows] == sorted(rank for _, rank in sorted_rows)
