"""Query plan helpers that balance work across tasks, even when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Minimum on-disk bytes that justify a separate task, by per-row processing cost.
HEAVY_BYTES_PER_TASK = 128 << 10
MEDIUM_BYTES_PER_TASK = 512 << 10
LIGHT_BYTES_PER_TASK = 2 << 20

# On-disk bytes per core above which a scan uses all cores without repartitioning.
_SATURATION_BYTES_PER_CORE = 16 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all inputs to ``df`` from Spark's file listing; very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def repartition_small_input(
    df: DataFrame, bytes_per_task: int = HEAVY_BYTES_PER_TASK
) -> DataFrame:
    """Repartition an input of a few small files to increase parallelism before expensive per-row work.

    An input with enough bytes or files to use the available cores is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, input_bytes // bytes_per_task)
    if (
        num_tasks <= 1
        or input_bytes >= num_cores * _SATURATION_BYTES_PER_CORE
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def select_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], *expressions: str
) -> DataFrame:
    """Select ``passthrough_cols`` and aliased SQL ``expressions`` that downstream filters must not re-evaluate.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference.
    A single-row generator blocks this, while filters on ``passthrough_cols`` are still pushed down.
    """
    return df.select(
        *passthrough_cols, expr(f"inline(array(struct({', '.join(expressions)})))")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (up to its ``windowGroupLimitThreshold``
    of 1,000), so a skewed group shuffles at most ``k`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k:d}")


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup`` table that is not.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, which an aggregate
    on the join key does not; joining on null-safe equality forces a separate shuffle for each side.
    Null keys still never match.
    """
    join_condition = expr(f"{key} <=> _lookup_key AND {key} IS NOT NULL")
    return df.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, how
    ).drop("_lookup_key")
