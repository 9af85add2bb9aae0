"""Approximate nearest neighbour search with an inverted file (IVF) index: a query probes only its nearest cells.

See Jegou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011), section IV. The
vectors themselves are not quantised here, so every returned score is an exact cosine similarity. A query
whose cells contain too few passages is retried with more probes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sqrt, xxhash64

from ticketlake.functions.vectors import dot
from ticketlake.operators import kernels, kmeans
from ticketlake.operators.embedding import filter_valid_embeddings
from ticketlake.operators.search import (
    VECTOR_SCORE,
    SearchIndex,
    rank_matches,
    vector_search,
)
from ticketlake.operators.tiles import DEFAULT_LIMITS, TileLimits, compare_routed
from ticketlake.partitioning import top_k_per_group
from ticketlake.session import materialize, materialize_with_metrics

CENTRES_SCHEMA = "parent bigint, cell bigint, embedding array<float>"

_TRAINING_ITERATIONS = 4
# The top-level centres are sent to every task, so an index whose centres exceed this size is rejected.
_MAX_CENTRE_BYTES = 64 << 20
# Maximum number of cell ids to push down in a scan filter.
_MAX_PUSHED_CELLS = 4096


@dataclass(frozen=True)
class IvfCells:
    """A partitioning of vector space into cells with roughly equal numbers of distinct vectors.

    With one level, the ``centres`` define the cells: sqrt(n) of them for n vectors. With two, each is subdivided,
    so both levels and the cell size grow with the cube root of n; those ``children`` (see
    :data:`CENTRES_SCHEMA`) stay in a DataFrame. Two levels become worthwhile at about ten million vectors.
    """

    centres: np.ndarray
    children: DataFrame | None = None

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @property
    def probes(self) -> int:
        """Default number of cells to probe per query: two for each doubling of the cell count."""
        levels = 1 if self.children is None else 2
        return 2 * levels * len(self.centres).bit_length()

    @classmethod
    def train(cls, valid_vectors: DataFrame, width: int, levels: int = 1) -> IvfCells:
        """Fit cells to all rows returned by :func:`ticketlake.operators.kmeans.usable_vectors`."""
        vectors = valid_vectors.select("embedding", "lot")
        distinct_vectors, metrics = materialize_with_metrics(
            top_k_per_group(vectors, ["lot"], ["lot"], 1).drop("rank"),
            rows=F.count("*"),
        )
        num_centres = max(round(metrics["rows"] ** (1 / (levels + 1))), 1)
        if levels not in (1, 2) or 8 * num_centres * width > _MAX_CENTRE_BYTES:
            raise ValueError(
                f"{metrics['rows']} vectors cannot be indexed in {levels} levels; there may be 1 or 2"
            )
        seeds = kmeans.sample(distinct_vectors, width, num_centres, metrics["rows"])
        centres = (
            kmeans.refine_centres(distinct_vectors, seeds, _TRAINING_ITERATIONS)
            if len(seeds)
            else np.ones((1, width))
        )
        return cls(
            centres,
            (
                _fit_child_centres(distinct_vectors, centres, cell_rows=num_centres)
                if levels == 2
                else None
            ),
        )

    def count(self) -> int:
        return len(self.centres) if self.children is None else self.children.count()

    def nearest(self, vectors: DataFrame, key: str, count: int) -> DataFrame:
        """Add ``cells``, the ``count`` nearest cells in order of distance, to rows with a valid ``embedding``."""
        if self.children is None:
            return vectors.withColumn(
                "cells", kmeans.nearest_centres(self.centres, count)
            )
        parents = explode(kmeans.nearest_centres(self.centres, count)).alias("route")
        queries = materialize(
            vectors.select(col(key).alias("query_id"), "embedding", parents)
        )
        cells = (
            _nearest_children(queries, self.children, self.width, count)
            .groupBy(col("query_id").alias(key))
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, chunk_id))).chunk_id AS cells"
                )
            )
        )
        return vectors.join(cells, key)

    def members(self, valid_vectors: DataFrame) -> DataFrame:
        """Return each passage's assigned ``cell``, with its id and embedding."""
        return self.nearest(valid_vectors, "chunk_id", 1).selectExpr(
            "cells[0] AS cell", "chunk_id", "embedding"
        )


def search_cells(
    questions: DataFrame,
    cells: IvfCells,
    members: DataFrame,
    k: int = 10,
    probes: int | None = None,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find each question's ``k`` nearest passages among the ``members`` of its ``probes`` nearest cells."""
    probes = probes or cells.probes
    assigned = cells.nearest(
        filter_valid_embeddings(questions.select("query_id", "embedding"), cells.width),
        "query_id",
        probes,
    )
    queries, metrics = materialize_with_metrics(assigned, rows=F.count("*"))
    probed_members = members
    if metrics["rows"] * probes <= _MAX_PUSHED_CELLS:
        # Members are stored in cell order, so this filter lets the scan skip most of their pages.
        cell_ids = queries.selectExpr(
            "array_distinct(flatten(collect_list(cells)))"
        ).first()[0]
        probed_members = members.where(
            f"cell IN ({', '.join(map(str, cell_ids)) or 'NULL'})"
        )
    kernel = kernels.TopKKernel(
        {VECTOR_SCORE: partial(kernels.cosine_scorer, width=cells.width)},
        k,
        ["chunk_id"],
    )
    matches = _search_probed_cells(
        queries, cells, probes, probed_members, members, kernel, limits
    )
    return matches.select("query_id", "rank", "chunk_id", VECTOR_SCORE)


def recall_by_probes(
    questions: DataFrame,
    cells: IvfCells,
    members: DataFrame,
    probes: Sequence[int],
    k: int = 10,
) -> DataFrame:
    """Measure recall at ``k`` against exact search for each probe count in ``probes``."""
    queries = filter_valid_embeddings(
        questions.select("query_id", "embedding"), cells.width
    )
    exact_neighbours = vector_search(
        queries, SearchIndex(members, cells.width), k, ["chunk_id", "cell"]
    )
    recall_sql = ", ".join(
        f"struct({n:d} AS probes, avg(int(place BETWEEN 1 AND {n:d})) AS recall)"
        for n in probes
    )
    return (
        exact_neighbours.join(
            cells.nearest(queries, "query_id", max(probes)), "query_id"
        )
        .selectExpr("array_position(cells, cell) AS place")
        .selectExpr(f"array({recall_sql}) AS shares")
        .selectExpr("inline(shares)")
    )


def related_passages(
    passages: DataFrame,
    width: int,
    k: int = 5,
    probes: int | None = None,
    levels: int = 1,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find each passage's ``k`` nearest passages from other tickets within its ``probes`` nearest cells."""
    valid_vectors = kmeans.usable_vectors(passages, width, "chunk_id", "ticket_id")
    cells = IvfCells.train(valid_vectors, width, levels)
    # The cells were trained on these same vectors, so they need fewer probes than a question does.
    probes = probes or 1 + math.ceil(cells.probes / 3)
    assigned = materialize(cells.nearest(valid_vectors, "chunk_id", probes))
    # Duplicate vectors are interchangeable as neighbours. Capping them at k per ticket and 2k overall still
    # leaves k after excluding any one ticket, and stops boilerplate text from skewing cell sizes.
    all_members = assigned.selectExpr("cells[0] AS cell", "* EXCEPT (cells)")
    capped_per_ticket = top_k_per_group(
        all_members, ["cell", "lot", "ticket_id"], ["chunk_id"], k
    )
    members = materialize(
        top_k_per_group(capped_per_ticket, ["cell", "lot"], ["chunk_id"], 2 * k).drop(
            "lot", "rank"
        )
    )
    scorer = partial(kernels.cosine_scorer, width=cells.width, other="ticket_id")
    kernel = kernels.TopKKernel({VECTOR_SCORE: scorer}, k, ["chunk_id", "ticket_id"])
    queries = assigned.withColumnRenamed("chunk_id", "query_id").drop("lot")
    return _search_probed_cells(
        queries, cells, probes, members, members, kernel, limits
    ).selectExpr(
        "query_id AS chunk_id",
        "rank",
        "chunk_id AS similar_chunk_id",
        "ticket_id AS similar_ticket_id",
        VECTOR_SCORE,
    )


def _search_probed_cells(
    queries: DataFrame,
    cells: IvfCells,
    probes: int,
    probed_members: DataFrame,
    members: DataFrame,
    kernel: kernels.TopKKernel,
    limits: TileLimits,
) -> DataFrame:
    """Search each query's ``cells`` in ``probed_members``.

    Queries with fewer than ``kernel.k`` matches are retried against ``members`` with four times as many probes.
    """
    routed_queries = queries.withColumn("route", explode("cells")).drop("cells")
    items = probed_members.withColumnRenamed("cell", "route")
    matches = compare_routed(
        routed_queries, items, kernel, kernel.schema(queries, members), limits
    )
    top_matches = materialize(
        top_k_per_group(
            matches, ["query_id"], [desc(VECTOR_SCORE), "chunk_id"], kernel.k
        )
    )
    completed_ids = top_matches.where(col("rank") == kernel.k).select("query_id")
    if completed_ids.count() == queries.count() or probes >= cells.count():
        return top_matches
    retry_queries = cells.nearest(
        queries.drop("cells").join(completed_ids, "query_id", "left_anti"),
        "query_id",
        4 * probes,
    )
    retry_matches = _search_probed_cells(
        materialize(retry_queries), cells, 4 * probes, members, members, kernel, limits
    )
    return top_matches.join(completed_ids, "query_id", "left_semi").unionByName(
        retry_matches
    )


def _nearest_children(
    queries: DataFrame, children: DataFrame, width: int, count: int
) -> DataFrame:
    """For ``queries(query_id, embedding, route)``, rank the nearest child cells of the ``route`` parents.

    The cell id is returned as ``chunk_id``.
    """
    items = children.selectExpr("parent AS route", "cell AS chunk_id", "embedding")
    kernel = kernels.TopKKernel(
        {VECTOR_SCORE: partial(kernels.cosine_scorer, width=width)}, count, ["chunk_id"]
    )
    return rank_matches(
        compare_routed(queries, items, kernel, kernel.schema(queries, items)), count
    )


def _fit_child_centres(
    distinct_vectors: DataFrame, centres: np.ndarray, cell_rows: int
) -> DataFrame:
    """Fit child centres for all parents at once on all their vectors, sampling one seed per ``cell_rows`` vectors."""
    width = centres.shape[1]
    parent = kmeans.nearest_centres(centres, 1)[0].alias("route")
    routed_vectors = materialize(
        distinct_vectors.select(
            xxhash64("embedding").alias("query_id"), "embedding", "lot", parent
        )
    )
    seeds = routed_vectors.where(f"lot * {cell_rows} < 1").unionByName(
        top_k_per_group(routed_vectors, ["route"], ["lot"], 1).drop("rank")
    )
    children = materialize(
        seeds.selectExpr("route AS parent", "query_id AS cell", "embedding").distinct()
    )
    mean = expr(
        f"array({', '.join(f'float(avg(unit[{axis}]))' for axis in range(width))}) AS embedding"
    )
    unit_vectors = routed_vectors.withColumn(
        "length", sqrt(dot("embedding", "embedding"))
    )
    unit_vectors = unit_vectors.selectExpr(
        "query_id", "route AS parent", "transform(embedding, x -> x / length) AS unit"
    )
    for _ in range(_TRAINING_ITERATIONS):
        assignments = _nearest_children(routed_vectors, children, width, 1).selectExpr(
            "query_id", "chunk_id AS cell"
        )
        children = materialize(
            unit_vectors.join(assignments, "query_id")
            .groupBy("parent", "cell")
            .agg(mean)
        )
    return children
