"""Spherical k-means on an ``embedding`` column, initialised from a bounded sample and refined on all rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from ticketlake.matrices import as_list_array, as_matrix, normalize_rows
from ticketlake.operators.embedding import filter_valid_embeddings
from ticketlake.partitioning import LIGHT_BYTES_PER_TASK, top_k_per_group
from ticketlake.session import repartition_for_reuse

_SEED_SAMPLE_PER_CLUSTER = 256
_SEED_ITERATIONS = 50
# Sums use fixed-point arithmetic, in units of 1 / _FIXED_POINT_SCALE, so they do not depend on row order.
_FIXED_POINT_SCALE = 1 << 30
_ROWS_PER_PRODUCT = 1024


def usable_vectors(passages: DataFrame, width: int, *columns: str) -> DataFrame:
    """Select ``columns`` and ``embedding`` from passages with valid embeddings, repartitioned for repeated scans.

    Adds ``lot``, a pseudo-random sampling key between 0 and 1 derived from a hash of the vector.
    """
    sample_key = expr("xxhash64(embedding) / pow(2, 64) + 0.5 AS lot")
    return repartition_for_reuse(
        filter_valid_embeddings(passages, width).select(
            *columns, "embedding", sample_key
        ),
        LIGHT_BYTES_PER_TASK,
    )


def estimate_distinct_vectors(vectors: DataFrame) -> int:
    """Return the approximate number of distinct vectors."""
    return vectors.selectExpr("approx_count_distinct(lot)").first()[0]


def sample(
    vectors: DataFrame, width: int, sample_size: int, distinct_count: int
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct vectors, L2-normalised, in a deterministic pseudo-random order."""
    sampled = top_k_per_group(
        vectors.select("embedding", "lot").where(
            col("lot") * distinct_count <= 2 * sample_size
        ),
        ["lot"],
        ["lot"],
        1,
    )
    return _unit_vectors(
        sampled.orderBy("lot").limit(sample_size).toArrow()["embedding"], width
    )


def refine_centres(
    vectors: DataFrame, seeds: np.ndarray, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm from ``seeds``, scanning all ``vectors`` once per iteration."""
    centres = seeds
    for _ in range(iterations):
        centres = _update_centres(_cluster_sums(vectors, centres), seeds)
    return centres


def _refine_on_sample(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on an in-memory sample."""
    for _ in range(iterations):
        sums = _sum_by_cluster(
            points, _nearest_centre_indices(points, centres, 1)[:, 0], len(centres)
        )
        previous = centres
        centres = _update_centres(sums, points)
        if np.array_equal(previous, centres):
            break
    return centres


def nearest_centres(centres: np.ndarray, count: int) -> Column:
    """Return the indices of the ``count`` centres nearest to each ``embedding``, nearest first."""

    @arrow_udf("array<bigint>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return as_list_array(
            _nearest_centre_indices(
                _unit_vectors(vectors, centres.shape[1]), centres, count
            )
        )

    return find_nearest("embedding")


def cluster(
    passages: DataFrame,
    width: int,
    clusters: int = 16,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each passage's ``cluster_no`` and its cosine ``similarity`` to the cluster mean.

    Each iteration is one scan that shuffles a partial sum per task and cluster. The algorithm converges when no
    centre moves by more than ``tolerance``; no passage is then closer to another centre by more than twice that.
    """
    vectors = usable_vectors(passages, width, "chunk_id")
    seeds = sample(
        vectors,
        width,
        clusters * _SEED_SAMPLE_PER_CLUSTER,
        estimate_distinct_vectors(vectors),
    )
    if not len(seeds):
        return vectors.selectExpr("chunk_id", "0 AS cluster_no", "1D AS similarity")
    means = _refine_on_sample(
        seeds, _init_kmeans_plus_plus(seeds, clusters), _SEED_ITERATIONS
    )
    for _ in range(max_iterations):
        centres = means
        means = _update_centres(_cluster_sums(vectors, centres), seeds)
        if np.linalg.norm(means - centres, axis=1).max() <= tolerance:
            break
    else:
        raise RuntimeError(
            f"clusters were still moving after {max_iterations} iterations"
        )

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit_vectors(batch["embedding"], width)
            labels = _nearest_centre_indices(points, centres, 1)[:, 0]
            similarity = np.einsum("ij,ij->i", points, means[labels])
            yield pa.record_batch(
                {
                    "chunk_id": batch["chunk_id"],
                    "cluster_no": labels.astype(np.int32),
                    "similarity": similarity,
                }
            )

    return vectors.mapInArrow(
        assign_clusters, "chunk_id string, cluster_no int, similarity double"
    )


def _cluster_sums(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape, dtype=np.int64)
        for batch in batches:
            points = _unit_vectors(batch["embedding"], centres.shape[1])
            labels = _nearest_centre_indices(points, centres, 1)[:, 0]
            total += _sum_by_cluster(
                np.rint(points * _FIXED_POINT_SCALE), labels, len(centres)
            ).astype(np.int64)
        yield pa.record_batch({"slot": np.arange(total.size), "total": total.ravel()})

    totals = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, "slot bigint, total bigint")
        .groupBy("slot")
        .agg(expr("double(sum(CAST(total AS decimal(28, 0)))) AS total"))
        .toArrow()
    )
    return np.array(totals.sort_by("slot")["total"]).reshape(centres.shape)


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return normalize_rows(as_matrix(vectors, width)[0])


def _nearest_centre_indices(
    points: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    indices = np.empty((len(points), min(count, len(centres))), dtype=np.int64)
    for start in range(0, len(points), _ROWS_PER_PRODUCT):
        block = slice(start, start + _ROWS_PER_PRODUCT)
        # Round off floating-point noise so identical points get the same centres at any position in a batch.
        scores = np.rint(points[block] @ centres.T * 1e9)
        for rank in range(indices.shape[1]):
            indices[block, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), indices[block, rank]] = -np.inf
    return indices


def _sum_by_cluster(
    points: np.ndarray, labels: np.ndarray, clusters: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, values, clusters) for values in points.T]
    )


def _update_centres(sums: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute centres from cluster sums, reseeding empty clusters with the ``candidates`` farthest from any centre."""
    centres = normalize_rows(sums)
    empty_clusters = np.flatnonzero(~centres.any(axis=1))
    if len(empty_clusters):
        similarity = np.einsum(
            "ij,ij->i",
            candidates,
            centres[_nearest_centre_indices(candidates, centres, 1)[:, 0]],
        )
        centres[empty_clusters] = candidates[
            np.argsort(similarity, kind="stable")[: len(empty_clusters)]
        ]
    return centres


def _init_kmeans_plus_plus(points: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` initial centres with k-means++ (Arthur and Vassilvitskii, SODA 2007)."""
    rng = np.random.default_rng(0)
    centre_indices = [0]
    distances = np.full(len(points), np.inf)
    while len(centre_indices) < count:
        distances = np.minimum(distances, 1 - points @ points[centre_indices[-1]])
        distances[distances < 1e-9] = 0
        if not distances.any():
            break
        centre_indices.append(rng.choice(len(points), p=distances / distances.sum()))
    return points[centre_indices]
