"""Build verified groups of similar texts from hash buckets, without enumerating the pairs in any bucket.

Buckets with the same minimum node (the *hub*) are merged into one *neighbourhood*, so a text is shuffled once for all
the buckets it shares with a duplicate. Linking then takes two passes:

1. Each neighbourhood is hash-partitioned into blocks of bounded size. A task runs union-find over a block plus the
   hub, skipping pairs that are already connected and emitting one link per text. This resolves every small
   neighbourhood, and handles any number of near-duplicates of one text in linear time.
2. If a multi-block neighbourhood still has several components, the texts outside its largest component are compared
   with all its other texts, block by block, unless a bound prunes them. No pair that shares a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    octet_length,
)

from ticketlake.llm.batches import (
    SLICE_BYTES,
    positions_in_runs,
    arrow_to_numpy,
    run_sums,
    short_lived_memory,
    slice_by_weight,
)
from ticketlake.llm.lookups import Lookup
from ticketlake.operators.components import component_labels
from ticketlake.partitioning import skew_join
from ticketlake.session import materialize, materialize_with_metrics

BLOCK_BYTES = 2 << 20
# Added to the byte size of every text to bound the number of texts per block.
_MEMBER_OVERHEAD_BYTES = 2 << 10
# Per-text overhead when sizing a slice of whole blocks, where only memory usage matters.
_SLICE_MEMBER_BYTES = 128
_PAIRS_PER_BATCH = 1 << 19
# Longer texts are in many neighbourhoods and costly to compare, so a pair is only compared in the first it shares.
_LONG_TEXT_BYTES = 1 << 10


class Comparator(Protocol):
    """Decides which texts in an array are linked. Constructed from that array inside a task."""

    def shortlist(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that may be linked to ``index``. ``candidates`` must be sorted ascending."""

    def confirms(self, index: int, other: int) -> bool:
        """Return whether a shortlisted pair is linked."""


@runtime_checkable
class BulkComparator(Protocol):
    """Vectorized comparator for short texts, where per-pair call overhead would exceed the comparison cost."""

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the linked pairs. ``left`` must be sorted ascending."""


ComparatorFactory = Callable[[pa.Array], Comparator | BulkComparator]


def build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Return ``(hub, node)``, with duplicates, for nodes that share a bucket. Reads ``buckets(bucket, node)`` twice."""
    hubs = buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    shared_buckets = Lookup.of(hubs.where("size > 1").drop("size"), row_bytes=48)
    return shared_buckets.join_to(buckets, "bucket").select("hub", "node")


def collect_memberships(members: DataFrame) -> DataFrame:
    """Aggregate ``members(hub, node)`` to ``(node, hubs, own_hub)``: each node's hubs and its own id if it is a hub."""
    return (
        members.distinct()
        .groupBy("node")
        .agg(collect_list("hub").alias("hubs"), col("node").alias("own_hub"))
    )


def find_linked_components(
    nodes: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    comparator_factory: ComparatorFactory,
    block_bytes: int = BLOCK_BYTES,
    find_prunable: Callable[[DataFrame], DataFrame] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``(node, label)`` for every node linked to another. Connected nodes share a label.

    ``nodes`` is the output of :func:`collect_memberships`, and ``attach_texts`` must return each of its rows once,
    with the node's ``text``. Each text carries its hubs, so assigning it to blocks needs no extra join. Before the
    second pass, ``find_prunable`` receives the ``(hub, node, text)`` rows of unresolved neighbourhoods and returns the
    ``(hub, node)`` rows that provably have no links there. ``comparator_factory`` receives the texts of whole blocks,
    about ``slice_bytes`` at a time.
    """
    texts = materialize(
        attach_texts(nodes).withColumn("weight", _estimate_member_bytes())
    )
    exploded = texts.withColumn("hub", explode("hubs"))
    members = exploded.select("hub", "node", "weight")
    block_counts = members.groupBy("hub").agg(
        _block_count(F.sum("weight"), block_bytes).alias("blocks")
    )
    multi_block_hubs = Lookup.of(block_counts.where("blocks > 1"), row_bytes=48)
    tiles = _assign_blocks(
        multi_block_hubs.join_to(exploded, "hub", "left").fillna(1, "blocks")
    )
    labels = component_labels(_find_links(tiles, comparator_factory, slice_bytes))
    if not multi_block_hubs.count:
        return labels
    split_members = materialize(multi_block_hubs.join_to(members, "hub", "left_semi"))
    split_members = relabel(split_members.withColumn("label", col("node")), labels)
    mixed_hubs = (
        split_members.groupBy("hub")
        .agg(expr("min(label) != max(label) AS mixed"))
        .where("mixed")
    )
    unresolved, metrics = materialize_with_metrics(
        skew_join(split_members, mixed_hubs, "hub", "left_semi"), rows=count("*")
    )
    if not metrics["rows"]:
        return labels
    unresolved_nodes = Lookup.of(unresolved.select("node").distinct(), row_bytes=32)
    texts = unresolved_nodes.join_to(
        texts.select("node", "text", "weight"), "node", "left_semi"
    )
    if find_prunable:
        prunable = find_prunable(
            skew_join(unresolved.select("hub", "node"), texts, "node")
        )
        unresolved = materialize(
            unresolved.join(prunable, ["hub", "node"], "left_anti")
        )
    tiles = skew_join(_stray_tiles(unresolved, block_bytes), texts, "node")
    merges = component_labels(_find_links(tiles, comparator_factory, slice_bytes))
    return materialize(relabel(labels, merges).union(merges).distinct())


def relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap the ``label`` column of ``rows`` through ``labels(node, label)``, leaving unmatched labels unchanged."""
    joined = skew_join(rows, labels.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", coalesce("new_label", "label")).drop("new_label")


def _estimate_member_bytes() -> Column:
    return octet_length("text").cast("bigint") + _MEMBER_OVERHEAD_BYTES


def _block_count(weight: Column, block_bytes: int) -> Column:
    return ceil(weight / block_bytes)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block and replicate the hub to all. Long texts also list their ``earlier`` hubs."""
    block_expr = "explode(IF(own_hub = hub, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS block"
    earlier_expr = f"IF(weight > {_MEMBER_OVERHEAD_BYTES + _LONG_TEXT_BYTES}, filter(hubs, other -> other < hub), NULL) AS earlier"
    assigned = members.selectExpr("*", block_expr)
    role_exprs = ("node AS label", "true AS asks", "true AS answers")
    return assigned.selectExpr(
        "xxhash64(hub, block) AS tile",
        "node",
        *role_exprs,
        "text",
        "weight",
        earlier_expr,
    )


def _stray_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block outside the largest component with itself, later such blocks, and that component's blocks."""
    component_sizes = members.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_sizes.groupBy("hub").agg(
        expr("max(struct(weight, label)).label AS main"),
        _block_count(F.sum("weight") - F.max("weight"), block_bytes).alias(
            "stray_blocks"
        ),
        _block_count(F.max("weight"), block_bytes).alias("main_blocks"),
    )
    block_expr = "IF(label = main, stray_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), stray_blocks))"
    other_blocks_expr = "explode(sequence(0L, stray_blocks + IF(label = main, 0, main_blocks) - 1)) AS other"
    joined = skew_join(members, block_counts.where("stray_blocks > 0"), "hub")
    return joined.selectExpr(
        "hub", "node", "label", f"{block_expr} AS own", other_blocks_expr
    ).selectExpr(
        "xxhash64(hub, least(own, other), greatest(own, other)) AS tile",
        "node",
        "label",
        "own <= other AS asks",
        "own >= other AS answers",
        "CAST(NULL AS array<bigint>) AS earlier",
    )


def _find_links(
    tiles: DataFrame, comparator_factory: ComparatorFactory, slice_bytes: int
) -> DataFrame:
    """Find links between labels by comparing each tile's query rows (``asks``) with its candidates (``answers``)."""

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with short_lived_memory():
            yield from _link_tiles(
                comparator_factory, _rebatch_by_tile(batches, slice_bytes)
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "answers", "node"
    )
    return sorted_tiles.mapInArrow(link_partition, "a bigint, b bigint")


def _link_tiles(
    comparator_factory: ComparatorFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        comparison = comparator_factory(batch["text"])
        labels, asks, answers = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("label", "asks", "answers")
        )
        if isinstance(comparison, BulkComparator):
            connect = _connect_in_bulk
            comparison = _PairDeduplicator(comparison, batch["earlier"])
        else:
            connect = _connect_sequentially
        roots = connect(comparison, _tile_offsets(batch), labels, asks, answers)
        changed = roots != labels
        yield pa.record_batch({"a": roots[changed], "b": labels[changed]})


class _PairDeduplicator:
    """Skips pairs that share an ``earlier`` hub, since that neighbourhood connects them if they are linked."""

    def __init__(self, comparison: BulkComparator, earlier_hubs: pa.ListArray) -> None:
        self.comparison = comparison
        self.listed = earlier_hubs.value_lengths().fill_null(0).to_numpy() > 0
        self.hubs = np.empty(len(earlier_hubs), object)
        self.hubs[self.listed] = [
            set(hubs.tolist())
            for hubs in arrow_to_numpy(earlier_hubs.filter(self.listed))
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked = np.ones(len(left), bool)
        both_listed = np.flatnonzero(self.listed[left])
        both_listed = both_listed[self.listed[right[both_listed]]]
        linked[both_listed] = list(
            map(
                set.isdisjoint,
                self.hubs[left[both_listed]],
                self.hubs[right[both_listed]],
            )
        )
        to_compare = np.flatnonzero(linked)
        linked[to_compare] = self.comparison.links(left[to_compare], right[to_compare])
        return linked


def _connect_sequentially(
    comparison: Comparator,
    offsets: np.ndarray,
    labels: np.ndarray,
    asks: np.ndarray,
    answers: np.ndarray,
) -> np.ndarray:
    """Return the minimum label in each row's connected component, processing one tile at a time."""
    roots = labels.copy()
    for start, stop in pairwise(offsets):
        tile_roots = roots[start:stop]
        for index in start + np.flatnonzero(asks[start : stop - 1]):
            candidates = (
                index
                + 1
                + np.flatnonzero(
                    answers[index + 1 : stop]
                    & (roots[index + 1 : stop] != roots[index])
                )
            )
            for other in (
                comparison.shortlist(index, candidates) if len(candidates) else ()
            ):
                if roots[index] != roots[other] and comparison.confirms(index, other):
                    low, high = sorted((roots[index], roots[other]))
                    tile_roots[tile_roots == high] = low
    return roots


def _connect_in_bulk(
    comparison: BulkComparator,
    offsets: np.ndarray,
    labels: np.ndarray,
    asks: np.ndarray,
    answers: np.ndarray,
) -> np.ndarray:
    """Return the minimum label in each row's connected component, processing all tiles at once.

    The first row of each tile is compared first, which resolves near-duplicates. Later rounds grow in size.
    """
    sizes, (unique_labels, roots) = np.diff(offsets), np.unique(
        labels, return_inverse=True
    )
    ranks = positions_in_runs(sizes)
    rows_after = np.repeat(sizes, sizes) - ranks - 1
    round_ids = np.ceil(np.log2(ranks + 1) / 3)
    for round_id in np.unique(round_ids):
        query_rows = np.flatnonzero(asks & (round_ids == round_id))
        for start, stop in slice_by_weight(rows_after[query_rows], _PAIRS_PER_BATCH):
            pair_counts = rows_after[query_rows[start:stop]]
            left = np.repeat(query_rows[start:stop], pair_counts)
            right = left + 1 + positions_in_runs(pair_counts)
            is_candidate = answers[right] & (roots[left] != roots[right])
            left = left[is_candidate]
            right = right[is_candidate]
            linked = comparison.links(left, right)
            roots = _union_roots(roots, left[linked], right[linked])
    return unique_labels[roots]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``roots`` with each pair merged under its smaller root. Root values must be below ``len(roots)``."""
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        parents = np.arange(len(roots))
        np.minimum.at(
            parents,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots = parents[roots]
    return roots


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile into slices of bounded size, without splitting any tile."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        offsets = _tile_offsets(rows)[:-1]
        weights = (
            rows["weight"].to_numpy() - _MEMBER_OVERHEAD_BYTES + _SLICE_MEMBER_BYTES
        )
        for start, stop in slice_by_weight(run_sums(weights, offsets), slice_bytes):
            yield pa.concat_batches(rows[offsets[start] : offsets[stop]].to_batches())
        pending = [pa.concat_batches(rows[offsets[-1] :].to_batches())]
    yield from pending


def _tile_offsets(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    tiles = rows["tile"].to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]]
    )
