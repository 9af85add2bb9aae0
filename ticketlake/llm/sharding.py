"""Cluster rows into shards on multiple metadata columns, so that a filter on any of them skips most files.

Each column is quantised, the cells are ordered along a Hilbert curve, and the curve is split into contiguous ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from ticketlake.functions.binding import bind
from ticketlake.llm.arrays import count_below, long_array
from ticketlake.llm.batches import columns_except
from ticketlake.llm.frames import KeyRanges, salted_rank_key

BITS = 8
# The remaining bits of the sort key hold the salt that splits skewed cells.
_MAX_CURVE_BITS = 40
# These bound the size of a dimension's histogram, regardless of the row count.
_STRING_STEPS = 1024
_OCTAVES = 32
_STEPS_PER_OCTAVE = 1024


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = BITS,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within the shard to each row.

    Shards follow the curve and differ in size by at most one row. ``dimensions`` are string, numeric or time columns,
    each quantised into ``2 ** bits`` cells by rank, with nulls first. Rows in the same cell are ordered by a hash of
    ``id_cols``, so a skewed cell is spread over many shards and tasks. Duplicate rows get adjacent slots. Input
    columns with any of the three output names are replaced.

    Only the dimension and id columns are evaluated more than once, so they must be deterministic. Full rows are
    shuffled once.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"need at least one shard, and from 1 to {_MAX_CURVE_BITS} bits over all dimensions"
        )
    axis_cols = [
        quantise_column(df, name, bits).alias(f"axis{i}")
        for i, name in enumerate(dimensions)
    ]
    row_struct = struct(*columns_except(df, "curve_index", "shard", "slot")).alias(
        "row"
    )
    curve_df = with_hilbert_index(
        df.select(row_struct, *axis_cols),
        [f"axis{i}" for i in range(len(axis_cols))],
        bits,
    )

    tiebreakers = [col("row")[name] for name in (*id_cols, *dimensions)]
    sort_key = salted_rank_key(col("curve_index"), bits * len(dimensions), *tiebreakers)
    ranges = KeyRanges.of(curve_df, sort_key)
    total_rows = max(sum(ranges.sizes), 1)
    ranked_df = curve_df.select(
        "row", "curve_index", ranges.position(sort_key, *tiebreakers).alias("position")
    )
    return ranked_df.withColumn(
        "shard", expr(f"position * {num_shards:d} DIV {total_rows}L")
    ).selectExpr(
        "row.*",
        "curve_index",
        "CAST(shard AS int) AS shard",
        f"position - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards} AS slot",
    )


def build_shard_manifest(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted, contiguous range of the curve."""
    file_index = expr(f"slot DIV {rows_per_file:d}")
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and the ``min`` and ``max`` of every dimension, for shard pruning."""
    bounds = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def quantise_column(df: DataFrame, name: str, bits: int) -> Column:
    """Map a column to order-preserving cells from 0 to ``2 ** bits - 1``, by rank in a histogram of all of ``df``."""
    value = col(name)
    data_type = df.select(name).schema[0].dataType
    if isinstance(data_type, DateType | TimestampNTZType):
        value = value.cast("timestamp")
    bin_col = (
        _string_bin(df, value)
        if isinstance(data_type, StringType)
        else _numeric_bin(df, value.cast("double"))
    )
    histogram = sorted(
        df.select(bin_col.alias("step")).groupBy("step").count().collect()
    )
    *ranks, total = accumulate((count for _, count in histogram), initial=0)
    first_bins = {
        (rank << bits) // total: idx
        for (idx, _), rank in reversed([*zip(histogram, ranks, strict=True)])
    }
    boundaries = long_array([idx - 1 for idx in sorted(first_bins.values())[1:]])
    return get(long_array(sorted(first_bins)), _binary_search(boundaries, bin_col))


def _binary_search(sorted_array: Column, value: Column) -> Column:
    """Run a binary search, evaluating the array and the value once rather than at every step."""
    return bind(
        sorted_array,
        lambda elements: bind(value, lambda target: count_below(elements, target)),
    )


def _string_bin(df: DataFrame, value: Column) -> Column:
    """Bin a string by its sort position among the most frequent values, giving each of those its own bin."""
    counts_df = df.select(value.alias("value")).dropna().groupBy("value").count()
    top_values = (
        counts_df.orderBy(desc("count"), xxhash64("value"))
        .limit(_STRING_STEPS)
        .collect()
    )
    literals = ", ".join(f"X'{text.encode().hex()}'" for text, _ in sorted(top_values))
    return _binary_search(expr(f"CAST(array({literals}) AS array<string>)"), value)


def _numeric_bin(df: DataFrame, value: Column) -> Column:
    """Bin a number on a log scale between the finite minimum and maximum, finely enough for skewed columns."""
    finite = when(F.abs(value) < math.inf, value)
    min_value, max_value = (
        bound or 0.0 for bound in df.select(F.min(finite), F.max(finite)).first()
    )
    scaled = least(
        greatest((value - min_value) / (max_value - min_value or 1.0), lit(0.0)),
        lit(1.0),
    )
    return floor(log2(1 + scaled * 2.0**_OCTAVES) * _STEPS_PER_OCTAVE)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the bigint columns ``axes``, of ``bits`` bits each, with their ``curve_index`` on a Hilbert curve.

    From the most significant bit down, the lower bits are transformed into their sub-cube's coordinates. Interleaving
    the result gives the index in Gray code (Skilling, "Programming the Hilbert Curve", 2004).
    """
    first = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit_set = f"getbit({axis}, {level}) = 1"
            swap = f"({first} ^ {axis}) & {low_mask}"
            updates = {
                axis: f"{axis} ^ IF({bit_set}, 0, {swap})",
                first: f"{first} ^ IF({bit_set}, {low_mask}, {swap})",
            }
            df = df.withColumns({name: expr(sql) for name, sql in updates.items()})
    bit_order = [(axis, level) for level in range(bits) for axis in reversed(axes)]
    gray_code_sql = " + ".join(
        f"getbit({axis}, {level}) * {1 << i}L"
        for i, (axis, level) in enumerate(bit_order)
    )
    df = df.withColumn("curve_index", expr(gray_code_sql)).drop(*axes)
    shifts = (shiftright("curve_index", shift) for shift in range(len(bit_order)))
    return df.withColumn(
        "curve_index", reduce(lambda left, right: left.bitwiseXOR(right), shifts)
    )
