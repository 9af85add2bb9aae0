"""Queries that retrieve passages and generate answers for the ``questions`` dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.learning import relevance
from ticketlake.models.offline import HashingEmbedder, QuotingModel
from ticketlake.models.replies import ReplyLog
from ticketlake.operators import evaluation, neighbours, rerank, search
from ticketlake.operators.answers import Agent
from ticketlake.plans import answering, configured
from ticketlake.plans.indexing import StoredIvfIndex, StoredIndex
from ticketlake.queries.inputs import EMBEDDING_WIDTH, passage_index
from ticketlake.session import materialize, create_work_dir
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.tables import Table


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per question by BM25 score."""
    return search.bm25_search(
        *_load_questions_and_index(spark, data_dir), columns=["chunk_id", "ticket_id"]
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per question by exact cosine similarity."""
    return search.vector_search(*_load_questions_and_index(spark, data_dir))


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each question's top 10 vector and keyword results using reciprocal rank fusion (RRF)."""
    return search.hybrid_search(
        *_load_questions_and_index(spark, data_dir), columns=["chunk_id", "ticket_id"]
    ).select(
        "query_id",
        "rank",
        "chunk_id",
        "ticket_id",
        "vector_rank",
        "bm25_rank",
        "rrf_score",
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tickets that meet the similarity threshold for each question, to gauge how widespread its issue is."""
    return search.search_tickets_by_threshold(
        *_load_questions_and_index(spark, data_dir), threshold=0.8
    )


def filtered_ticket_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest distinct gold tickets per question, filtered to its requested category."""
    return search.ticket_search(
        *_load_questions_and_index(spark, data_dir),
        read_dataset(spark, data_dir, "gold_tickets"),
    )


def diversify_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 5 relevant, diverse passages per question using maximal marginal relevance (MMR)."""
    return rerank.rerank_by_mmr(*_load_questions_and_index(spark, data_dir))


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an IVF index, then search it for the approximate top 10 passages per question."""
    return _build_ivf_index(spark, data_dir).search(
        read_dataset(spark, data_dir, "questions")
    )


def probe_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recall of approximate search against exact search, by number of IVF cells probed."""
    return _build_ivf_index(spark, data_dir).recall(
        read_dataset(spark, data_dir, "questions"), (1, 2, 4, 8, 16, 32)
    )


def similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each passage, find 5 similar passages from other tickets."""
    return neighbours.related_passages(
        read_dataset(spark, data_dir, "passages"), EMBEDDING_WIDTH
    )


def retrieve_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's 10 hybrid candidates by token overlap and return the top 5."""
    return _retrieve(spark, data_dir, rerank.overlap_scorer)


def retrieve_cross_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank hybrid candidates with the configured cross-encoder, or the offline fallback if none is set."""
    passages_df = _retrieve(spark, data_dir, configured.get_cross_encoder_scorer(spark))
    return configured.with_model_name(passages_df, configured.CROSS_ENCODER_KEY)


def retrieve_llm_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank hybrid candidates by ratings from the configured hosted LLM, or the offline fallback if none is set."""
    rating_log = ReplyLog(spark, create_work_dir(spark, "ratings"))
    passages_df = _retrieve(
        spark, data_dir, configured.get_rating_scorer(spark, rating_log)
    )
    return configured.with_model_name(passages_df, configured.CHAT_MODEL_KEY)


def index_and_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index gold, then retrieve from the saved index, embedding chunks and questions with the same model."""
    index = StoredIndex(spark, create_work_dir(spark, "index"))
    index.rebuild(read_dataset(spark, data_dir, "gold_tickets"), HashingEmbedder)
    agent = Agent(index.load(), QuotingModel, load_embedding_model=HashingEmbedder)
    passages_df = agent.retrieve(
        read_dataset(spark, data_dir, "questions").select("query_id", "question")
    )
    return passages_df.select(
        "query_id", "rank", "chunk_id", "ticket_id", "text", "rerank_score"
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with the offline ``QuotingModel``, including the context and sources."""
    return _answer(spark, data_dir, Agent(passage_index(spark, data_dir), QuotingModel))


def answer_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answer and context passage, with the search, fusion and rerank scores."""
    questions_df, index = _load_questions_and_index(spark, data_dir)
    agent = Agent(
        index, QuotingModel, replies=ReplyLog(spark, create_work_dir(spark, "replies"))
    )
    return agent.answer(questions_df, with_evidence=True).selectExpr(
        "query_id", "inline(evidence)", "answer"
    )


def answer_questions_llm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with the configured hosted LLM, or the offline fallback if none is set."""
    answers_df = _answer(
        spark,
        data_dir,
        Agent(
            passage_index(spark, data_dir), configured.get_language_model_loader(spark)
        ),
    )
    return configured.with_model_name(answers_df, configured.CHAT_MODEL_KEY)


def score_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword and vector scores for each judged question-passage pair."""
    return _score_judged_pairs(spark, data_dir).drop("question", "text")


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate keyword, vector, hybrid and reranked retrieval against the relevance judgments."""
    judgments_df = read_dataset(spark, data_dir, "judgments")
    return evaluation.compare_methods(
        *_load_questions_and_index(spark, data_dir), judgments_df
    )


def fusion_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hybrid search against the relevance judgments for 12 combinations of list depth and RRF constant."""
    judgments_df = read_dataset(spark, data_dir, "judgments")
    return evaluation.compare_fusion_settings(
        *_load_questions_and_index(spark, data_dir),
        judgments_df,
        depths=(5, 10, 20, 40),
        constants=(1, 10, 60),
    )


def pairs_to_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unjudged top hits from either retriever as the next batch to label."""
    return evaluation.ungraded_hits(
        *_load_questions_and_index(spark, data_dir),
        read_dataset(spark, data_dir, "judgments"),
    )


def learn_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a reranker, and score each judged pair using a model trained with its question held out."""
    examples_df = materialize(
        relevance.build_examples(_score_judged_pairs(spark, data_dir))
    )
    training_result = relevance.train(examples_df)
    Table(spark, create_work_dir(spark, "relevance-model")).replace(
        training_result.model.to_frame(spark)
    )
    return examples_df.select(
        "query_id", "chunk_id", "grade", training_result.held_out_score().alias("score")
    )


def _load_questions_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, search.SearchIndex]:
    return read_dataset(spark, data_dir, "questions"), passage_index(spark, data_dir)


def _build_ivf_index(spark: SparkSession, data_dir: str) -> StoredIvfIndex:
    index = StoredIvfIndex(spark, create_work_dir(spark, "cells"))
    index.rebuild(read_dataset(spark, data_dir, "passages"), EMBEDDING_WIDTH)
    return index


def _retrieve(
    spark: SparkSession, data_dir: str, scorer: rerank.PairScorer
) -> DataFrame:
    return rerank.retrieve(*_load_questions_and_index(spark, data_dir), scorer).select(
        "query_id",
        "rank",
        "chunk_id",
        "ticket_id",
        "text",
        "fused_rank",
        "rrf_score",
        "rerank_score",
    )


def _answer(spark: SparkSession, data_dir: str, agent: Agent) -> DataFrame:
    answers_table = answering.answer_table(spark, create_work_dir(spark, "answers"))
    return answering.answer_questions(
        read_dataset(spark, data_dir, "questions"), agent, answers_table
    )


def _score_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs_df = evaluation.deduplicate_judgments(
        read_dataset(spark, data_dir, "judgments")
    )
    return evaluation.score_query_chunk_pairs(
        pairs_df, *_load_questions_and_index(spark, data_dir)
    )
