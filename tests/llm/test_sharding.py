"""Tests for Hilbert curve indexing, balanced shard sizes and shard pruning."""

import random
from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import conflicting_columns_preserved, with_conflicting_columns
from tests.support.compare import collect_dicts, table, collect_sorted_tuples
from ticketlake.llm import queries, sharding
from ticketlake.session import create_local_df


def assert_valid_sharding(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 5), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    schema = ", ".join(f"{axis} bigint" for axis in axes)
    df = create_local_df(
        spark, [(*cell, cell) for cell in cells], f"{schema}, cell array<int>"
    )
    indexed_cells = collect_sorted_tuples(
        sharding.with_hilbert_index(df, axes, bits).select("curve_index", "cell")
    )
    assert [index for index, _ in indexed_cells] == list(range(len(cells)))
    for (_, current_cell), (_, next_cell) in pairwise(indexed_cells):
        assert (
            sum(abs(a - b) for a, b in zip(current_cell, next_cell, strict=True)) == 1
        )


def test_filter_on_any_single_dimension_prunes_most_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, f"site-{rng.randrange(500):03d}", rng.lognormvariate(0, 2))
        for n in range(10_000)
    ]
    df = create_local_df(spark, rows, "doc_id int, site string, size double")
    sharded_df = sharding.assign_shards(df, ["site", "size"], 64)
    manifest = collect_dicts(sharding.shard_manifest(sharded_df, ["site", "size"]))
    for column, value in [
        ("site", "site-040"),
        ("site", "site-340"),
        ("size", 0.05),
        ("size", 3.0),
    ]:
        assert (
            sum(
                shard[column]["min"] <= value <= shard[column]["max"]
                for shard in manifest
            )
            <= 20
        )


def test_sharding_is_balanced_and_independent_of_partitioning_with_skew_nulls_and_duplicates(
    spark,
):
    rows = [(n, "en", 1.0, date(2026, 1, 1)) for n in range(500)]
    rows += [(None, None, None, None)] * 30 + [
        (7, "", float("nan"), date(2020, 1, n + 1)) for n in range(13)
    ]
    df = create_local_df(
        spark, rows, "doc_id bigint, lang string, ratio double, day date"
    )
    dimensions = ["lang", "ratio", "day"]
    sharded_rows = collect_dicts(
        sharding.assign_shards(with_conflicting_columns(df), dimensions, 40)
    )
    assert_valid_sharding(sharded_rows, 40)
    assert len(sharded_rows) == len(rows) and conflicting_columns_preserved(
        sharded_rows
    )
    single_partition_df, multi_partition_df = (
        sharding.assign_shards(df.repartition(num_partitions), dimensions, 40).drop(
            "ratio"
        )
        for num_partitions in (1, 5)
    )
    assert collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    df = create_local_df(
        spark, [(n, None) for n in range(count)], "doc_id bigint, lang string"
    )
    sharded_rows = collect_dicts(sharding.assign_shards(df, ["lang", "doc_id"], 40))
    assert len(sharded_rows) == count
    assert_valid_sharding(sharded_rows, 40)


def test_each_output_file_holds_contiguous_curve_range(spark, tmp_path):
    sharded_df = sharding.assign_shards(
        spark.range(1_000).selectExpr("id AS doc_id", "id % 7 AS x"), ["doc_id", "x"], 3
    )
    sharding.build_shard_manifest(
        sharded_df, str(tmp_path / "shards"), rows_per_file=50
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 1_000
    assert all(
        len(slots) <= 50 and slots == list(range(slots[0], slots[-1] + 1))
        for slots in slots_per_file
    )


def test_query_shards_every_sample_document(spark, sample_dir):
    rows = collect_dicts(queries.hilbert_shards(spark, sample_dir))
    assert_valid_sharding(rows, queries.NUM_SHARDS)
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 16
        for row in table(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == expected_sizes
