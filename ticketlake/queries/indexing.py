"""Queries that chunk, embed and index tickets, and report on the index contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.learning import word_vectors
from ticketlake.models.offline import HashingEmbedder
from ticketlake.operators import chunking, embedding, keyword, kmeans, zones
from ticketlake.operators.keyword import TermStatistics
from ticketlake.partitioning import (
    LIGHT_BYTES_PER_TASK,
    MEDIUM_BYTES_PER_TASK,
    repartition_small_input,
)
from ticketlake.plans import configured
from ticketlake.plans.indexing import StoredIndex, StoredKeywordIndex, build_gold_chunks
from ticketlake.queries.inputs import EMBEDDING_WIDTH
from ticketlake.session import create_work_dir
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.tables import Table


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split gold documents into one row per sentence."""
    return chunking.explode_sentences(
        repartition_small_input(
            read_dataset(spark, data_dir, "gold_tickets"), MEDIUM_BYTES_PER_TASK
        )
    )


def chunk_tickets(
    spark: SparkSession, data_dir: str, max_chars: int = 200, overlap: int = 2
) -> DataFrame:
    """Chunk gold documents with the given size and overlap, including each chunk's sentence range."""
    gold_df = repartition_small_input(
        read_dataset(spark, data_dir, "gold_tickets"), MEDIUM_BYTES_PER_TASK
    )
    return chunking.chunk_documents(gold_df, max_chars, overlap)


def chunk_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index size across nine chunking configurations without computing embeddings."""
    gold_df = repartition_small_input(read_dataset(spark, data_dir, "gold_tickets"))
    return chunking.compare_settings(gold_df, sizes=(150, 300, 600), overlaps=(0, 1, 2))


def approx_chunk_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passage length percentiles per category, for sizing model inputs."""
    return chunking.length_percentiles(
        read_dataset(spark, data_dir, "passages"),
        read_dataset(spark, data_dir, "gold_tickets"),
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each passage's text as a unit vector using the offline hashing embedder."""
    texts_df = repartition_small_input(
        read_dataset(spark, data_dir, "passages").select("chunk_id", "text"),
        LIGHT_BYTES_PER_TASK,
    )
    return embedding.embed(texts_df, "text", HashingEmbedder).drop("text")


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the stored vectors and flag those that are invalid for search."""
    vectors_df = repartition_small_input(
        read_dataset(spark, data_dir, "passages"), LIGHT_BYTES_PER_TASK
    )
    return embedding.normalize(vectors_df, EMBEDDING_WIDTH).select(
        "chunk_id", "status", "norm", "unit_vector"
    )


def index_gold_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from gold with the configured sentence encoder, or the offline fallback if none is set."""
    index = StoredIndex(spark, create_work_dir(spark, "index"))
    index.rebuild(
        read_dataset(spark, data_dir, "gold_tickets"),
        configured.get_embedding_model_loader(spark),
    )
    return configured.with_model_name(
        index.chunks.read(), configured.EMBEDDING_MODEL_KEY
    )


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index gold, upsert silver into gold, then update the index. Return one row per changed chunk."""
    gold_df = read_dataset(spark, data_dir, "gold_tickets")
    index = StoredIndex(spark, create_work_dir(spark, "index"))
    index.chunks.replace(
        embedding.embed(build_gold_chunks(gold_df), "text", HashingEmbedder)
    )
    merged_df = zones.upsert_gold_rows(
        gold_df, read_dataset(spark, data_dir, "silver_tickets")
    )
    return index.update(merged_df, HashingEmbedder)


def bm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and return the term statistics for the passages."""
    index = StoredKeywordIndex(spark, create_work_dir(spark, "keywords"))
    index.save_statistics(TermStatistics.of(read_dataset(spark, data_dir, "passages")))
    return index.terms.read().drop("passages", "mean_length")


def bm25_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the inverted index of the passages, with a BM25 weight per posting."""
    passages_df = read_dataset(spark, data_dir, "passages")
    index = StoredKeywordIndex(spark, create_work_dir(spark, "keywords"))
    index.save_postings(passages_df, TermStatistics.of(passages_df))
    return index.postings.read()


def approx_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in bronze tickets that are frequent enough to dominate keyword search."""
    return keyword.common_terms(read_dataset(spark, data_dir, "bronze_tickets"), "body")


def cluster_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passage to one of 16 topic clusters using k-means."""
    return kmeans.cluster(
        read_dataset(spark, data_dir, "passages"), EMBEDDING_WIDTH, clusters=16
    )


def learn_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an embedding model on the passage texts, then use it to embed each passage."""
    texts_df = read_dataset(spark, data_dir, "passages").select("chunk_id", "text")
    model = word_vectors.train(texts_df, EMBEDDING_WIDTH)
    Table(spark, create_work_dir(spark, "word-vectors")).replace(model.to_frame(spark))
    embedded_df = embedding.embed(
        repartition_small_input(texts_df, MEDIUM_BYTES_PER_TASK), "text", model.load
    )
    return embedded_df.selectExpr("chunk_id", "embedding AS learned_vector")
