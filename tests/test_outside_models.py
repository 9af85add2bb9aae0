"""Tests for user-supplied, pretrained and hosted models. The libraries, API key and responses are test fakes."""

import io
import json
from types import SimpleNamespace
from unittest import mock

import pytest
import requests
from pyspark.errors import PythonException

from tests.support import tiny_network
from tests.support.builders import fail_once, read_recorded_field, make_recording_loader
from tests.support.compare import (
    assert_matches_sql,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.exact import group_ranked_rows
from ticketlake import schema
from ticketlake.models import adapters, onnx
from ticketlake.models.offline import (
    EchoModel,
    HashingEmbedder,
    OverlapRater,
    QuotingModel,
)
from ticketlake.models.replies import CallsFailed, ReplyLog
from ticketlake.operators import rerank
from ticketlake.operators.answers import Agent
from ticketlake.operators.embedding import embed
from ticketlake.operators.search import SearchIndex
from ticketlake.plans import answering, configured
from ticketlake.queries import indexing, retrieval, retrieval_sql
from ticketlake.session import create_local_df

URL = "https://models.example/v1/chat/completions"


def make_prompts(spark, *texts):
    return create_local_df(
        spark, list(enumerate(texts)), "request_id bigint, prompt string"
    )


def test_model_loads_once_per_task_and_receives_untruncated_texts(spark, tmp_path):
    texts_df = spark.range(0, 25_000, numPartitions=1).selectExpr(
        "IF(id = 0, repeat('long ', 20000), 'short') AS text"
    )
    embed(
        texts_df, "text", make_recording_loader(HashingEmbedder, tmp_path / "journal")
    ).toArrow()
    batches = read_recorded_field(tmp_path / "journal", "given")
    assert len(batches) > 1 and len(batches[0][0]) == 100_000
    assert read_recorded_field(tmp_path / "journal", "loaded") == [True]


def test_embed_raises_on_invalid_model_output_shape(spark):
    with pytest.raises(PythonException, match="the model gave shape"):
        embed(
            make_prompts(spark, "a"), "prompt", lambda: lambda texts: [1.0, 2.0]
        ).collect()


def test_retries_only_requests_without_completion(spark, tmp_path):
    completions = answering.completion_table(spark, str(tmp_path / "completions"))
    answering.complete_prompts(
        make_prompts(spark, "a b c", " "),
        completions,
        EchoModel,
        max_tokens=2,
        concurrency=3,
    )
    assert collect_sorted_tuples(completions.read())[1] == (
        1,
        "failed",
        None,
        "ValueError: the prompt is empty",
        1,
    )
    load_model = make_recording_loader(EchoModel, tmp_path / "journal")
    assert (
        answering.complete_prompts(
            make_prompts(spark, "a b c", "mended"), completions, load_model
        )
        == 2
    )
    assert read_recorded_field(tmp_path / "journal", "given") == ["mended"]
    assert collect_sorted_tuples(completions.read()) == [
        (0, "ok", "a b", None, 1),
        (1, "ok", "mended", None, 2),
    ]


def test_interrupted_run_skips_committed_completions_on_retry(
    spark, tmp_path, monkeypatch
):
    completions = answering.completion_table(spark, str(tmp_path / "completions"))
    prompts_df = make_prompts(spark, *"abcdefghij")
    load_model = make_recording_loader(EchoModel, tmp_path / "journal")
    fail_once(monkeypatch, completions, "append", after_the_work=True)
    with pytest.raises(OSError):
        answering.complete_prompts(
            prompts_df, completions, load_model, calls_per_commit=5
        )
    assert 0 < completions.count() < 10
    answering.complete_prompts(prompts_df, completions, load_model, calls_per_commit=5)
    assert sorted(read_recorded_field(tmp_path / "journal", "given")) == list(
        "abcdefghij"
    )


def make_rejecting_loader(load_model, trigger_text):
    """Return a loader whose model raises ``TimeoutError`` for prompts containing ``trigger_text``."""

    def complete(prompt, max_tokens):
        if trigger_text in prompt:
            raise TimeoutError("no reply")
        return load_model()(prompt, max_tokens)

    return lambda: complete


def make_sample_questions(spark):
    rows = [
        (n, text, None, [1.0] * 64)
        for n, text in enumerate(["refund", "zebra crossing", "refund"])
    ]
    return create_local_df(spark, rows, schema.QUESTION_SCHEMA)


def test_keeps_successful_answers_and_retries_only_failures(spark, odd, tmp_path):
    answers = answering.answer_table(spark, str(tmp_path / "answers"))
    index = SearchIndex(odd("passages"), 64)
    with pytest.raises(CallsFailed, match="1 model calls failed.*no reply"):
        answering.answer_questions(
            make_sample_questions(spark),
            Agent(index, make_rejecting_loader(QuotingModel, "zebra")),
            answers,
        )
    agent = Agent(index, make_recording_loader(QuotingModel, tmp_path / "journal"))
    assert (
        answering.answer_questions(make_sample_questions(spark), agent, answers)
        .where("answer != ''")
        .count()
        == 3
    )
    assert [
        "zebra" in prompt
        for prompt in read_recorded_field(tmp_path / "journal", "given")
    ] == [True]


def test_retries_only_failed_ratings(spark, odd, tmp_path):
    reply_log = ReplyLog(spark, str(tmp_path / "ratings"), calls_per_commit=10)
    index = SearchIndex(odd("passages"), 64)
    with pytest.raises(CallsFailed):
        rerank.retrieve(
            make_sample_questions(spark),
            index,
            rerank.RatingScorer(
                make_rejecting_loader(OverlapRater, "zebra"), replies=reply_log
            ),
        )
    scorer = rerank.RatingScorer(
        make_recording_loader(OverlapRater, tmp_path / "journal"), replies=reply_log
    )
    assert rerank.retrieve(make_sample_questions(spark), index, scorer).count() == 15
    assert {
        "zebra" in prompt
        for prompt in read_recorded_field(tmp_path / "journal", "given")
    } == {True}


def test_answer_evidence_includes_passage_scores(spark, any_dir):
    evidence_df = retrieval.answer_evidence(spark, any_dir)
    assert_matches_sql(
        evidence_df.drop("answer"), retrieval_sql.SCORED_EVIDENCE, any_dir
    )
    assert all(
        f"[{row['ticket_id']}]" in row["answer"]
        for row in collect_dicts(evidence_df.where("rank = 1"))
    )


def test_hosted_model_is_called_from_spark_tasks(spark, odd):
    def load_mocked_model():
        def send(adapter, request, **kwargs):
            question = json.loads(request.body)["messages"][0]["content"].splitlines()[
                -2
            ]
            response = requests.Response()
            response.status_code = 200
            response.raw = io.BytesIO(
                json.dumps({"choices": [{"message": {"content": question}}]}).encode()
            )
            return response

        return mock.patch.object(requests.adapters.HTTPAdapter, "send", send)(
            adapters.ChatEndpoint(URL, "tiny")()
        )

    answers_df = Agent(SearchIndex(odd("passages"), 64), load_mocked_model).answer(
        make_sample_questions(spark)
    )
    assert all(
        row["answer"] == f"Question: {row['question']}"
        for row in collect_dicts(answers_df)
    )


def test_onnx_models_process_all_token_windows_and_ignore_padding(tmp_path):
    texts = ["so " * 199 + "Refund", "card", ""]
    encoder = onnx.OnnxEncoder(tiny_network.write_encoder(tmp_path), window_tokens=4)()
    assert [list(vector) for vector in encoder(texts)] == [
        [0, 199, 1, 0],
        [0, 0, 0, 1],
        [0, 0, 0, 0],
    ]
    cross_encoder = onnx.OnnxCrossEncoder(
        tiny_network.write_cross_encoder(tmp_path), window_tokens=4
    )()
    assert list(cross_encoder([("refund", text) for text in texts])) == [1, 0, 0]


def test_indexing_uses_configured_onnx_encoder(spark, odd_dir, tmp_path):
    session = spark.newSession()
    model_path = tiny_network.write_encoder(tmp_path)
    session.conf.set(configured.EMBEDDING_MODEL_KEY, model_path)
    index_df = indexing.index_gold_neural(session, odd_dir)
    assert collect_sorted_tuples(index_df.select("embedding", "model").distinct()) == [
        ([0, 1, 0, 0], model_path)
    ]


def test_reranking_uses_configured_onnx_cross_encoder(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(
        configured.CROSS_ENCODER_KEY, tiny_network.write_cross_encoder(tmp_path)
    )
    hits = collect_dicts(retrieval.retrieve_cross_encoder(session, odd_dir))
    assert group_ranked_rows(hits, "query_id", "rerank_score")
    assert [hit["rerank_score"] for hit in hits] == [
        hit["text"].lower().split().count("refund") for hit in hits
    ]


def test_chat_endpoint_sends_single_user_message_and_propagates_http_errors(
    monkeypatch,
):
    sent_requests, status_codes = [], [200, 401]

    def send(adapter, request, **kwargs):
        sent_requests.append(
            (
                request.url,
                request.headers["Authorization"],
                json.loads(request.body),
                kwargs["timeout"],
            )
        )
        response = requests.Response()
        response.status_code, response.raw = status_codes.pop(0), io.BytesIO(
            b'{"choices": [{"message": {"content": "7"}}]}'
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    monkeypatch.setenv("TICKETLAKE_API_KEY", "made-up")
    model = adapters.ChatEndpoint(URL, "tiny")()
    assert model("Rate it.", 5) == "7"
    expected_body = {
        "model": "tiny",
        "messages": [{"role": "user", "content": "Rate it."}],
        "max_tokens": 5,
    }
    assert sent_requests == [(URL, "Bearer made-up", expected_body, 60)]
    with pytest.raises(requests.HTTPError):
        model("Again.", 5)


def test_models_are_resolved_from_session_config():
    config_keys = (
        configured.EMBEDDING_MODEL_KEY,
        configured.CROSS_ENCODER_KEY,
        configured.CHAT_URL_KEY,
        configured.CHAT_MODEL_KEY,
    )
    session = SimpleNamespace(
        conf=dict(zip(config_keys, ("small", "cross", URL, "tiny"), strict=True))
    )
    assert configured.get_embedding_model_loader(session) == onnx.OnnxEncoder("small")
    assert configured.get_cross_encoder_scorer(session) == rerank.ModelScorer(
        onnx.OnnxCrossEncoder("cross")
    )
    assert configured.get_language_model_loader(session) == adapters.ChatEndpoint(
        URL, "tiny"
    )
    assert configured.get_rating_scorer(session) == rerank.RatingScorer(
        adapters.ChatEndpoint(URL, "tiny")
    )


def test_fallback_models_are_used_and_logged_when_unconfigured(spark, odd_dir, caplog):
    reranked_df = retrieval.retrieve_cross_encoder(spark, odd_dir)
    assert_matches_sql(
        reranked_df.drop("model"), retrieval_sql.RERANKED_TOP_FIVE, odd_dir
    )
    answers_df = retrieval.answer_questions_llm(spark, odd_dir)
    assert_matches_sql(
        answers_df.drop("answer", "model"), retrieval_sql.ANSWER_CONTEXTS, odd_dir
    )
    rated_df = retrieval.retrieve_llm_rated(spark, odd_dir)
    hits_by_query = group_ranked_rows(
        collect_dicts(rated_df), "query_id", "rerank_score"
    )
    assert [len(hits) for hits in hits_by_query.values()] == [5] * answers_df.count()
    assert {df.first().model for df in (reranked_df, answers_df, rated_df)} == {
        "stand-in"
    }
    assert caplog.text.count("as a stand-in") == 3
