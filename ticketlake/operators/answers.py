"""Build context blocks, grounded prompts and answers with sources from ranked passages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketlake.functions import prompts
from ticketlake.models import inference
from ticketlake.models.replies import ReplyLog, with_replies
from ticketlake.operators import rerank
from ticketlake.operators.embedding import embed
from ticketlake.operators.search import SearchIndex
from ticketlake.session import materialize

_EVIDENCE_SQL = """struct(
    rank, chunk_id, ticket_id, text, nvl2(vector_rank, vector_score, NULL) AS vector_score,
    nvl2(bm25_rank, bm25_score, NULL) AS bm25_score, rrf_score, rerank_score)"""


def with_context(
    questions_df: DataFrame,
    passages_df: DataFrame,
    k: int = 5,
    key: str = "query_id",
    order: str = "rank",
) -> DataFrame:
    """Add context columns from each question's top ``k`` passages. Expects already truncated passage lists.

    ``context`` has one ``[ticket id] text`` entry per passage, ``sources`` has their ticket ids including duplicates,
    and ``passages_used`` has their chunk ids. All three are empty, not null, for a question with no passages.
    """
    top_passages_df = passages_df.groupBy(key).agg(
        expr(
            f"slice(sort_array(collect_list(struct({order}, chunk_id, ticket_id, text))), 1, {k:d}) AS used"
        )
    )
    return questions_df.join(top_passages_df, key, "left").selectExpr(
        "* EXCEPT (used)",
        r"concat_ws('\n\n', transform(used, passage -> '[' || passage.ticket_id || '] ' || passage.text)) AS context",
        "coalesce(used.ticket_id, array()) AS sources",
        "coalesce(used.chunk_id, array()) AS passages_used",
    )


@dataclass(frozen=True)
class Agent:
    """Answers a DataFrame of questions from an index: retrieve, rerank, build prompts and generate completions.

    If ``load_embedding_model`` is set, the questions are embedded first; it must load the model used by the index.
    Otherwise they must already have an ``embedding`` column. With a ``replies`` log, answers are persisted
    incrementally and never requested twice. Without one, materialize the result before reusing it.
    """

    index: SearchIndex
    load_language_model: Callable[[], inference.LanguageModel]
    load_embedding_model: Callable[[], inference.EmbeddingModel] | None = None
    scorer: rerank.PairScorer = rerank.overlap_scorer
    candidates: int = 10
    passages: int = 5
    instruction: str = prompts.ANSWER_INSTRUCTION
    max_tokens: int = inference.MAX_TOKENS
    concurrency: int = 1
    replies: ReplyLog | None = None

    def retrieve(self, questions_df: DataFrame) -> DataFrame:
        """Return the ranked passages used to ground the answers, with all their scores."""
        if self.load_embedding_model:
            # Materialize, because the search measures the size of the input before reading it.
            questions_df = materialize(
                embed(questions_df, "question", self.load_embedding_model)
            )
        return rerank.retrieve(
            questions_df, self.index, self.scorer, self.candidates, self.passages
        )

    def answer(self, questions_df: DataFrame, with_evidence: bool = False) -> DataFrame:
        """Return one answer row per question. ``sources`` lists what was retrieved, not what the answer cites.

        ``with_evidence`` adds an ``evidence`` array of the prompt's passages in rank order, with their scores.
        A retriever's score is null unless that retriever returned the passage.
        """
        passages_df = self.retrieve(questions_df)
        queries_df = questions_df.select("query_id", "question")
        if with_evidence:
            passages_df = materialize(passages_df)
        context_df = with_context(queries_df, passages_df, self.passages)
        prompt = prompts.build_grounded_prompt("question", "context", self.instruction)
        replies_df = with_replies(
            context_df,
            prompt,
            self.load_language_model,
            self.max_tokens,
            self.concurrency,
            self.replies,
            "query_id",
        )
        answers_df = replies_df.selectExpr(
            "query_id",
            "question",
            "context",
            "reply AS answer",
            "sources",
            "passages_used",
        )
        if not with_evidence:
            return answers_df
        evidence_df = passages_df.groupBy("query_id").agg(
            expr(f"sort_array(collect_list({_EVIDENCE_SQL})) AS evidence")
        )
        return answers_df.join(evidence_df, "query_id", "left").withColumn(
            "evidence", expr("coalesce(evidence, array())")
        )
