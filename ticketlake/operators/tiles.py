"""Pairwise comparison of queries and items in bounded tiles, without materializing a row per pair.

A *kernel* takes a table of queries and a stream of items, scores them with matrix operations and yields only
the selected pairs. Spark distributes the queries and items in one of two ways:

* :func:`compare_all` compares every query with every item. If their measured size fits in one task, the queries
  are broadcast and the items are scanned without a shuffle. Larger query sets are tiled as below.
* :func:`compare_routed` compares queries and items with the same ``route``. Each route is partitioned into
  query blocks and item shards, so a skewed route is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake.partitioning import skew_join
from ticketlake.session import materialize, materialize_with_metrics

Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_TILE_KEYS = ("route", "block", "shard")
_PAIRS_PER_TASK = 1 << 28
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class TileLimits:
    """Upper bounds on the data that a single task holds in memory."""

    queries: int = 32_768
    query_bytes: int = 32 << 20
    items: int = 50_000

    def holds(self, queries: DataFrame) -> bool:
        """Return whether ``queries`` fit in one task, based on their measured row count and size."""
        row_sizes = np.array(
            queries.selectExpr(_row_bytes_sql(queries))
            .limit(self.queries + 1)
            .toArrow()[0]
        )
        return len(row_sizes) <= self.queries and row_sizes.sum() <= self.query_bytes


DEFAULT_LIMITS = TileLimits()


def compare_all(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: StructType,
    limits: TileLimits = DEFAULT_LIMITS,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``kernel`` to compare each query (by ``query_id``) with each item (by ``chunk_id``) exactly once.

    If given, ``sized_like`` replaces ``queries`` in the size check. It should be a cheaper DataFrame with the
    same rows, whose size in bytes bounds that of ``queries`` within a small factor.
    """
    if limits.holds(queries if sized_like is None else sized_like):
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )
        return items.mapInArrow(
            lambda batches: kernel(broadcast_queries.value, batches), schema
        )
    constant_route = lit(0)
    return compare_routed(
        materialize(queries.withColumn("route", constant_route)),
        items.withColumn("route", constant_route),
        kernel,
        schema,
        limits,
    )


def compare_routed(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: StructType,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run ``kernel`` to compare each query once with each item in its ``route``. Both inputs are read twice."""
    route_sizes = (
        queries.selectExpr("route", f"{_row_bytes_sql(queries)} AS bytes")
        .union(items.selectExpr("route", "NULL"))
        .groupBy("route")
        .agg(
            expr("count(bytes) AS queries"),
            expr("sum(bytes) AS bytes"),
            expr("count_if(bytes IS NULL) AS items"),
        )
        .where("queries > 0 AND items > 0")
        .selectExpr(
            "route",
            f"int(ceil(greatest(queries / {limits.queries}, bytes / {limits.query_bytes}))) AS blocks",
            f"int(ceil(items / {limits.items})) AS shards",
            "double(queries) * items AS pairs",
        )
    )
    tile_grids, metrics = materialize_with_metrics(route_sizes, pairs=F.sum("pairs"))
    # Spark sizes tasks by bytes, but a tile's cost scales with its number of query-item pairs.
    num_tasks = min(int((metrics["pairs"] or 0) / _PAIRS_PER_TASK), _MAX_TASKS)
    needs_more_tasks = num_tasks > int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def group_by_tile(df: DataFrame, block_sql: str, shard_sql: str) -> GroupedData:
        tiled = skew_join(df, tile_grids, "route").selectExpr(
            *df.columns, f"{block_sql} AS block", f"{shard_sql} AS shard"
        )
        if needs_more_tasks:
            tiled = tiled.repartition(num_tasks, *_TILE_KEYS)
        # Re-alias the columns so Spark does not treat two inputs with shared lineage as an ambiguous self-join.
        return tiled.toDF(*tiled.columns).groupBy(*_TILE_KEYS)

    result_schema = to_arrow_schema(schema)

    def apply_kernel(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        result_batches = [
            batch.cast(result_schema)
            for batch in kernel(tile_queries, tile_items.to_batches())
        ]
        return pa.Table.from_batches(result_batches, result_schema)

    query_tiles = group_by_tile(
        queries, "pmod(hash(query_id), blocks)", "explode(sequence(0, shards - 1))"
    )
    item_tiles = group_by_tile(
        items, "explode(sequence(0, blocks - 1))", "pmod(hash(chunk_id), shards)"
    )
    return query_tiles.cogroup(item_tiles).applyInArrow(apply_kernel, schema)


def _row_bytes_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of ``df`` in bytes."""
    size_exprs = (
        (
            f"4L * array_size({name})"
            if dtype == "array<float>"
            else f"octet_length(CAST({name} AS string))"
        )
        for name, dtype in df.dtypes
    )
    return " + ".join(f"coalesce({size_expr}, 0L)" for size_expr in size_exprs)
