"""Running aggregates and previous or next non-null values within groups of any size.

A window function sorts each group in a single task. When a group is too large for that, the rows are
range-partitioned evenly, the window runs within each range, and one summary row per range carries the
running values across partition boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ticketlake.partitioning import estimate_input_bytes
from ticketlake.session import materialize

ROWS_PER_TASK = 1_000_000
# Inputs with a stored size of at most rows_per_task * _BYTES_PER_ROW are too small to be worth counting.
_BYTES_PER_ROW = 8


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``column``, including the current row. The column must not contain nulls."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary_col: str, range_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        return col(local_col) + coalesce(carry_col, lit(0))


@dataclass(frozen=True)
class RunningMax:
    """The cumulative maximum of ``column``, including the current row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.column)

    def carry(self, summary_col: str, range_window: WindowSpec) -> Column:
        return F.max(summary_col).over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        return greatest(local_col, carry_col)


@dataclass(frozen=True)
class NearestNonNull:
    """The previous non-null value of ``column``, or the next one if ``after`` is set, excluding the current row."""

    column: str
    after: bool = False

    def over(self, window: WindowSpec) -> Column:
        return self.carry(self.column, window)

    def summary(self, sort_key: Column) -> Column:
        agg_fn = min_by if self.after else max_by
        return agg_fn(self.column, when(col(self.column).isNotNull(), sort_key))

    def carry(self, summary_col: str, range_window: WindowSpec) -> Column:
        return expr(
            f"{'lead' if self.after else 'lag'}({summary_col}) IGNORE NULLS"
        ).over(range_window)

    def combine(self, local_col: str, carry_col: str) -> Column:
        return coalesce(local_col, carry_col)


RunningAggregate = RunningSum | RunningMax | NearestNonNull


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, sorted ascending by ``order`` (no ties), and range-partitioned if ``ranges`` > 1."""

    keys: Sequence[str]
    order: Sequence[str]
    ranges: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ) -> OrderedGroups:
        """Choose the number of ranges from the group sizes in ``df``; only its key columns are read."""
        if estimate_input_bytes(df) <= rows_per_task * _BYTES_PER_ROW:
            return cls(keys, order, 1)
        max_group_rows, total_rows = (
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        return cls(
            keys,
            order,
            (
                math.ceil(total_rows / rows_per_task)
                if (max_group_rows or 0) > rows_per_task
                else 1
            ),
        )

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column to ``df`` for each of ``aggregates``."""
        if self.ranges == 1:
            return self._windowed(df, self.keys, aggregates)
        # Range bounds are sampled, so materialise the result to give both consumers the same partitioning.
        partitioned = materialize(
            df.repartitionByRange(self.ranges, *self.keys, *self.order).withColumns(
                {"_group": struct(*self.keys), "_range": spark_partition_id()}
            )
        )
        sort_key = struct(*self.order)
        range_window = Window.partitionBy("_group").orderBy("_range")
        carry_cols = {
            f"_carried_{name}": agg.carry(name, range_window)
            for name, agg in aggregates.items()
        }
        carry_values = (
            partitioned.groupBy("_group", "_range")
            .agg(
                *(agg.summary(sort_key).alias(name) for name, agg in aggregates.items())
            )
            .withColumns(
                {**carry_cols, "_ranges": count("*").over(Window.partitionBy("_group"))}
            )
            .where("_ranges > 1")
            .select("_group", "_range", *carry_cols)
        )
        return (
            self._windowed(partitioned, ["_group", "_range"], aggregates)
            .join(carry_values, ["_group", "_range"], "left")
            .withColumns(
                {
                    name: agg.combine(name, f"_carried_{name}")
                    for name, agg in aggregates.items()
                }
            )
            .drop("_group", "_range", *carry_cols)
        )

    def _windowed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
