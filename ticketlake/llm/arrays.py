"""Binary search and prefix scans over array columns, using O(log n) steps to scale to long texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    log2,
    size,
    transform,
    when,
)

from ticketlake.functions.binding import bind


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS array<bigint>)"
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search.

    The array is evaluated repeatedly, so pass a column, a literal or an expression bound with ``bind``.
    """
    return aggregate(
        _descending_powers_of_two(sorted_array),
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive running sum or maximum of an array of non-negative ints (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - step), lit(0)))
        )

    return bind(
        values.cast("array<int>"),
        lambda arr: aggregate(_descending_powers_of_two(arr), arr, scan_step),
    )


def _descending_powers_of_two(array: Column) -> Column:
    """Return the powers of two from the largest not exceeding the array size down to 1."""
    num_skipped = 30 - log2(greatest(size(array), lit(1)) + 0.5).cast("int")
    return F.slice(
        expr(f"array({', '.join(str(1 << bit) for bit in range(30, -1, -1))})"),
        num_skipped + 1,
        31,
    )
