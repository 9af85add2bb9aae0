"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from ticketlake.llm import linking
from ticketlake.llm.batches import (
    ORIGIN_COLUMN,
    TokenizedTexts,
    hash_strings,
    map_column,
    mix64,
    counts_to_offsets,
    run_sums,
    generate_salts,
    limit_arrow_batch_size,
)
from ticketlake.llm.frames import text_hash
from ticketlake.llm.lookups import Lookup, document_keys
from ticketlake.llm.superminhash import compute_signatures
from ticketlake.partitioning import skew_join
from ticketlake.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for linking documents.

    A document is represented as its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter
    document is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    Signatures have ``slots`` values, with bands sized so that the false negative probability for a pair exactly at
    the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots: int = 256
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self._missed(1) > self.miss_chance
        ):
            raise ValueError(f"no banding can serve {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold is linked."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_width(self) -> int:
        return max(
            width
            for width in range(1, self.slots + 1)
            if self._missed(width) <= self.miss_chance
        )

    def _missed(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** (self.slots // band_width)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Documents with identical shingle sets are collapsed before the search. Shingles are compared by 64-bit hash.

    A text that is null or has no words is never linked and always kept. Each row is evaluated on its own text, even if
    ids are duplicated, so duplicate rows get identical results. ``component_id`` is null only if every id in the
    component is null.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        sketches, grouped = _group_documents(docs, similarity, block_bytes)
    empty_docs = sketches.where("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    components = empty_docs.union(
        grouped.select("doc_id", "n_shingles", "keeper.doc_id")
    )
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, with all its columns. Rows without words are all kept.

    Ties on ``doc_id`` are broken by the minimum text hash, and only one copy of that row is kept.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        _, grouped = _group_documents(docs, similarity, linking.BLOCK_BYTES)
    is_canonical = expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash AS keeps"
    )
    duplicates = Lookup.of(
        grouped.groupBy("doc_id", "text_hash", is_canonical)
        .count()
        .where("NOT keeps OR count > 1")
    )
    unique_docs = duplicates.join_to(docs, document_keys(), "left_anti")
    repeated_canonical = duplicates.where("keeps")
    if repeated_canonical.stored.isEmpty():
        return unique_docs
    canonical_copies = repeated_canonical.join_to(docs, document_keys(), "left_semi")
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _group_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and the rows that have words with their group's canonical row (``keeper``)."""
    kernel = partial(_compute_sketches, similarity)
    schema = "n_shingles bigint, node bigint, bands array<bigint>"
    sketches = materialize(
        map_column(docs, col("text"), schema, lambda: kernel, "doc_id", text_hash())
    )
    non_empty = sketches.where("n_shingles > 0")
    unique_sets = materialize(
        non_empty.groupBy("node").agg(
            expr("min(struct(doc_id, text_hash, bands)) AS example")
        )
    )

    def attach_texts(nodes: DataFrame) -> DataFrame:
        representatives = unique_sets.join(nodes, "node").select(
            *nodes.columns, "example.doc_id", "example.text_hash"
        )
        lookup = Lookup.of(representatives, 96 + 8 * size("hubs"))
        return (
            lookup.join_to(docs.select("doc_id", "text"), document_keys())
            .select(*nodes.columns, "text")
            .distinct()
        )

    nodes = linking.collect_memberships(
        linking.build_neighbourhoods(
            unique_sets.selectExpr("explode(example.bands) AS bucket", "node")
        )
    )
    comparator_factory = partial(_JaccardComparator, similarity)
    find_prunable = partial(_find_prunable_members, similarity)
    labels = linking.find_linked_components(
        nodes, attach_texts, comparator_factory, block_bytes, find_prunable
    )
    labelled = linking.relabel(
        non_empty.selectExpr("doc_id", "n_shingles", "text_hash", "node AS label"),
        labels,
    )
    canonical_docs = labelled.groupBy("label").agg(
        expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS keeper")
    )
    return sketches, skew_join(labelled, canonical_docs, "label")


def _find_prunable_members(
    similarity: SimilarityConfig, members: DataFrame
) -> DataFrame:
    """Find members with too many unique shingles to reach the threshold with any other text in their neighbourhood.

    Shingles unique to either text count towards the union but not the intersection. This prunes templated pages with
    distinct content, and heavily edited copies, in linear time.
    """

    def explode_shingles(texts: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return {
            ORIGIN_COLUMN: row_indices,
            "shingle": shingles.view(np.int64),
            "size": np.diff(offsets)[row_indices],
        }

    exploded = map_column(
        members,
        col("text"),
        "shingle bigint, size bigint",
        lambda: explode_shingles,
        "hub",
        "node",
    )
    frequencies = exploded.groupBy("hub", "shingle").agg(
        *map(expr, ("count(*) n", "min(node) node", "min(size) size"))
    )
    unique_counts = materialize(
        frequencies.where("n = 1")
        .groupBy("hub", "node", "size")
        .agg(expr("count(*) AS own"))
    )
    all_unique_counts = members.select("hub", "node").join(
        unique_counts, ["hub", "node"], "left"
    )
    min_unique_counts = all_unique_counts.groupBy("hub").agg(
        expr("min(coalesce(own, 0)) AS fewest")
    )
    threshold = similarity.ratio
    below_threshold = f"(size - own) * {threshold.denominator} < (size + fewest) * {threshold.numerator}"
    return (
        skew_join(unique_counts, min_unique_counts, "hub")
        .where(below_threshold)
        .select("hub", "node")
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the per-text offsets."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    counts = words.counts
    is_short = (counts > 0) & (counts < width)
    window_counts = np.maximum(counts - width + 1, 0)
    shingles = words.windows(hashes, width)[1]
    if is_short.any():
        mask = np.repeat(is_short, counts)
        digests = TokenizedTexts(
            words.vocabulary, words.codes[mask], counts_to_offsets(counts[is_short])
        ).digests(hashes[mask])
        shingles = np.insert(
            shingles, counts_to_offsets(window_counts)[:-1][is_short], digests
        )

    offsets = counts_to_offsets(window_counts + is_short)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], counts_to_offsets(run_sums(is_first[:-1], offsets))


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    width = similarity.band_width
    num_bands = similarity.slots // width
    slot_hashes = mix64(
        compute_signatures(shingles, offsets, similarity.slots)
        + generate_salts(similarity.slots)
    )
    band_keys = (
        slot_hashes[:, : num_bands * width]
        .reshape(-1, width)
        .sum(axis=1, dtype=np.uint64)
    )
    return {
        "n_shingles": np.diff(offsets),
        "node": run_sums(shingles, offsets, np.uint64).view(np.int64),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_bands, band_keys.view(np.int64)
        ),
    }


class _JaccardComparator:
    """Compares one text against many using exact Jaccard similarity."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array) -> None:
        shingles, self.offsets = build_shingle_sets(texts, similarity.shingle_words)
        encoded = pa.array(shingles).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.marked = np.zeros(len(encoded.dictionary), np.int32)
        self.sizes = np.diff(self.offsets)
        self.threshold = similarity.ratio

    def shortlist(self, index: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self.codes[self.offsets[index] : self.offsets[index + 1]]
        bounds = self.offsets[candidates[0] : candidates[-1] + 2]
        self.marked[query_codes] = 1
        hits = self.marked.take(self.codes[bounds[0] : bounds[-1]])
        self.marked[query_codes] = 0
        intersection = np.add.reduceat(hits, bounds[:-1] - bounds[0], dtype=np.int32)[
            candidates - candidates[0]
        ].astype(np.int64)
        union = self.sizes[index] + self.sizes[candidates] - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]

    def confirms(self, index: int, other: int) -> bool:
        return True
