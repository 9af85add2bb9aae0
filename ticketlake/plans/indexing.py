"""Build, update and load the stored search indexes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, sha2, unhex

from ticketlake import schema
from ticketlake.functions.vectors import dot
from ticketlake.models.inference import EmbeddingModel, repartition_across_cores
from ticketlake.operators import chunking, keyword, kmeans, neighbours
from ticketlake.operators.embedding import embed
from ticketlake.operators.keyword import TermStatistics
from ticketlake.operators.search import MOST_COMMON_WIDTH_SQL, SearchIndex
from ticketlake.operators.tiles import DEFAULT_LIMITS, TileLimits
from ticketlake.partitioning import skew_join, repartition_small_input, top_k_per_group
from ticketlake.session import materialize, create_local_df
from ticketlake.sources import files
from ticketlake.sources.logs import RecordLog
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)

_TERMS_SCHEMA = "term string, df bigint, occurrences bigint, idf double, floored boolean, passages bigint, mean_length double"
_POSTINGS_SCHEMA = "term string, chunk_id string, tf int, dl int, weight double"
# Allows for rounding differences from other hardware or a quantised copy of the model.
_SAME_MODEL_MIN_COSINE = 0.95


class ModelMismatch(ValueError):
    """The embedding model differs from the one that built the index, so their vectors are not comparable."""


def build_gold_chunks(gold: DataFrame) -> DataFrame:
    """Split the ``gold`` documents into index chunks, without embeddings."""
    return chunking.build_passages(
        repartition_small_input(gold.select("ticket_id", "document_text"))
    )


class StoredKeywordIndex:
    """BM25 term statistics and optional postings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.terms = Table(spark, f"{path}/terms", _TERMS_SCHEMA)
        self.postings = Table(spark, f"{path}/postings", _POSTINGS_SCHEMA)

    def save_statistics(self, statistics: TermStatistics, label: str = "") -> None:
        """Overwrite the statistics. Corpus-level values are repeated on every row to keep the write atomic."""
        corpus_columns = {
            "passages": lit(statistics.passages).cast("bigint"),
            "mean_length": lit(statistics.mean_length),
        }
        self.terms.replace(statistics.terms.withColumns(corpus_columns), label)

    def load_statistics(self) -> TermStatistics:
        terms = self.terms.read()
        passage_count, mean_length = terms.select(
            "passages", "mean_length"
        ).first() or (0, 0.0)
        return TermStatistics(
            terms.drop("passages", "mean_length"), passage_count, mean_length
        )

    def save_postings(
        self, passages: DataFrame, statistics: TermStatistics, label: str = ""
    ) -> None:
        """Overwrite the postings. Each file is sorted by term so that lookups can skip most pages."""
        self.postings.replace(
            keyword.postings(passages, statistics).sortWithinPartitions("term"), label
        )


class StoredIndex:
    """The search index: chunks with unit vectors, and the keyword statistics of those chunks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.chunks = Table(spark, f"{path}/chunks", schema.PASSAGE_SCHEMA)
        self.keywords = StoredKeywordIndex(spark, path)
        self._builds = RecordLog(spark, f"{path}/builds", "width int")

    def save(self, passages: DataFrame) -> int:
        """Overwrite the index and return the chunk count. The index width is the most common vector dimension."""
        build_id = uuid.uuid4().hex
        observation = Observation()
        count = self.chunks.replace(
            passages.observe(observation, expr(MOST_COMMON_WIDTH_SQL)), build_id
        )
        self._builds.add(build_id, observation.get)
        self.keywords.save_statistics(
            TermStatistics.of(self.chunks.read(), count), build_id
        )
        log.info("indexed %d chunks in %s", count, self.chunks.path)
        return count

    def add_postings(self) -> None:
        """Store postings for the current chunks so that keyword searches avoid scanning the text."""
        index = self.load()
        self.keywords.save_postings(
            index.passages, index.statistics, self.chunks.last_label()
        )

    def has_postings(self) -> bool:
        return self.keywords.postings.last_label() == (self.chunks.last_label() or None)

    def load(self, limits: TileLimits = DEFAULT_LIMITS) -> SearchIndex:
        """Load the current index, ignoring statistics or postings from a different build."""
        if not self.chunks.exists():
            raise FileNotFoundError(f"no index has been built at {self.chunks.path}")
        build_id = self.chunks.last_label() or None
        keywords = self.keywords
        is_complete = keywords.terms.last_label() == build_id
        return SearchIndex(
            self.chunks.read(),
            width=self._builds.get(build_id).width if is_complete else None,
            statistics=keywords.load_statistics() if is_complete else None,
            postings=keywords.postings.read() if self.has_postings() else None,
            unit_length=True,
            limits=limits,
        )

    def check_model(self, load_model: Callable[[], EmbeddingModel]) -> None:
        """Raise :class:`ModelMismatch` if the model does not reproduce a stored passage's embedding."""
        sample = self.chunks.read().where("exists(embedding, x -> x != 0)").limit(1)
        reembedded = embed(
            sample.withColumnRenamed("embedding", "stored"), "text", load_model
        )
        for (cosine,) in reembedded.select(dot("stored", "embedding")).collect():
            if cosine is None or cosine < _SAME_MODEL_MIN_COSINE:
                raise ModelMismatch(
                    f"the index at {self.chunks.path} was built with another embedding model"
                )

    def rebuild(self, gold: DataFrame, load_model: Callable[[], EmbeddingModel]) -> int:
        """Chunk and embed every gold document, overwrite the index and return the chunk count."""
        return self.save(embed(build_gold_chunks(gold), "text", load_model))

    def rebuild_from_export(
        self, export_path: str, load_model: Callable[[], EmbeddingModel]
    ) -> int:
        """Rebuild from the ``.json`` files of a JSON-lines export of gold."""
        return self.rebuild(
            files.read_json_lines(self.spark, export_path, schema.GOLD_SCHEMA),
            load_model,
        )

    def update(
        self, gold: DataFrame, load_model: Callable[[], EmbeddingModel]
    ) -> DataFrame:
        """Sync the index with ``gold``, reusing stored embeddings and embedding each distinct new text once.

        Returns one row per changed chunk: its ``action``, new ``text`` and whether it ``needs_embedding``.
        """
        existing = self.chunks.read()
        digest = unhex(sha2("text", 256)).alias("digest")
        changes = materialize(
            chunking.diff_chunks(existing, build_gold_chunks(gold)).select("*", digest)
        )
        texts = changes.where("action != 'delete'").select("digest", "text").distinct()

        vectors = existing.where("embedding IS NOT NULL").select(
            "chunk_id", "embedding", digest
        )
        matched_vectors = skew_join(
            vectors, texts.select("digest"), "digest", "left_semi"
        )
        reused_vectors = materialize(
            top_k_per_group(matched_vectors, ["digest"], ["chunk_id"], 1).select(
                "digest", "embedding"
            )
        )
        new_texts = repartition_across_cores(
            texts.join(reused_vectors, "digest", "left_anti")
        )
        new_vectors = embed(new_texts, "text", load_model).selectExpr(
            "digest", "embedding", "true AS needs_embedding"
        )
        vectors_by_digest = materialize(new_vectors).unionByName(
            reused_vectors, allowMissingColumns=True
        )
        embedded = skew_join(changes, vectors_by_digest, "digest", "left").fillna(False)

        unchanged = existing.join(changes, "chunk_id", "left_anti")
        self.save(
            unchanged.union(
                embedded.where("action != 'delete'").select(existing.columns)
            )
        )
        return embedded.drop("embedding", "digest")


class StoredIvfIndex:
    """An inverted file (IVF) index for approximate search: cell centroids, and vectors sorted by cell."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.centres = Table(spark, f"{path}/centres", neighbours.CENTRES_SCHEMA)
        self.members = Table(
            spark,
            f"{path}/members",
            "cell bigint, chunk_id string, embedding array<float>",
        )

    def rebuild(self, passages: DataFrame, width: int, levels: int = 1) -> int:
        """Rebuild the index with one or two ``levels`` of cells and return the vector count."""
        build_id = uuid.uuid4().hex
        valid_vectors = kmeans.usable_vectors(passages, width, "chunk_id")
        cells = neighbours.IvfCells.train(valid_vectors, width, levels)
        top_level_rows = [
            (None, cell, centroid)
            for cell, centroid in enumerate(cells.centres.tolist())
        ]
        centroids = create_local_df(
            self.spark, top_level_rows, neighbours.CENTRES_SCHEMA
        ).coalesce(1)
        self.centres.replace(
            centroids if cells.children is None else centroids.union(cells.children),
            build_id,
        )
        # Rebalancing co-locates rows like repartitioning by cell, but also splits skewed partitions.
        members = (
            cells.members(valid_vectors)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell")
        )
        return self.members.replace(members, build_id)

    def search(
        self, questions: DataFrame, k: int = 10, probes: int | None = None
    ) -> DataFrame:
        """Return each question's ``k`` nearest passages within its ``probes`` nearest cells."""
        return neighbours.search_cells(
            questions, self._cells(), self.members.read(), k, probes
        )

    def recall(
        self, questions: DataFrame, probes: Sequence[int], k: int = 10
    ) -> DataFrame:
        """Measure recall against exact search for each value in ``probes``, to help tune the probe count."""
        return neighbours.recall_by_probes(
            questions, self._cells(), self.members.read(), probes, k
        )

    def _cells(self) -> neighbours.IvfCells:
        build_id = self.members.last_label()
        if not build_id:
            raise FileNotFoundError(f"no index has been built at {self.members.path}")
        # A failed rebuild may have written centroids but no members, so use the members' build id.
        part = next(part for part in self.centres.parts() if part.label == build_id)
        centroids = self.centres.read_parts([part])
        top_level_rows = sorted(
            centroids.where("parent IS NULL").select("cell", "embedding").collect()
        )
        children = (
            centroids.where("parent IS NOT NULL")
            if part.rows > len(top_level_rows)
            else None
        )
        return neighbours.IvfCells(
            np.array([centroid for _, centroid in top_level_rows]), children
        )
