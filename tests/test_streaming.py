"""Tests for streaming queries across micro-batches, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import append_parquet_file, fail_once, send, write_jsonl
from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import june_timestamp, make_ticket
from ticketlake import schema
from ticketlake.models.offline import HashingEmbedder, QuotingModel
from ticketlake.operators.answers import Agent
from ticketlake.operators.search import SearchIndex
from ticketlake.plans.answering import answer_table
from ticketlake.plans.lakehouse import stream_landing
from ticketlake.session import create_local_df
from ticketlake.sources.tables import Table
from ticketlake.streaming import ingest, monitors, search
from ticketlake.streaming.runner import StreamRun


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a helper that fails a job between a batch write and its checkpoint commit, then restarts it."""

    def run_with_restart(job, table):
        fail_once(monkeypatch, table, "append", after_the_work=True)
        with pytest.raises(StreamingQueryException, match="injected fault"):
            job()
        job()

    return run_with_restart


def test_ingest_routes_each_message_exactly_once_after_crash(
    lake, topic, run, crash_and_restart
):
    send(topic, {1: make_ticket(1), 2: "junk"})
    send(topic, {3: make_ticket(1, category="spam"), 4: make_ticket(2)})
    crash_and_restart(
        lambda: ingest.ingest(topic.stream(1), lake.landing, lake.dead_letters, run),
        lake.landing,
    )
    assert collect_sorted_tuples(
        lake.landing.read().select("msg_offset", "ticket_id")
    ) == [(1, "T-1"), (4, "T-2")]
    assert collect_sorted_tuples(
        lake.dead_letters.read().select("msg_offset", "error")
    ) == [(2, "malformed"), (3, "enum")]
    assert [part.rows for part in lake.landing.parts()] == [1, 1]

    idle_progress = ingest.ingest(topic.stream(), lake.landing, lake.dead_letters, run)
    assert (idle_progress.landed, idle_progress.rejected) == (0, 0)


def test_continuous_ingest_processes_new_messages(lake, topic, path):
    progress = ingest.ingest(
        topic.stream(),
        lake.landing,
        lake.dead_letters,
        StreamRun(path, "100 milliseconds"),
    )
    try:
        for offset in (1, 2):
            send(topic, {offset: make_ticket(offset)})
            progress.query.processAllAvailable()
        progress.query.processAllAvailable()
        assert progress.query.isActive and (progress.landed, lake.landing.count()) == (
            2,
            2,
        )
    finally:
        progress.query.stop()


def test_late_or_invalid_message_does_not_overwrite_latest_version(
    spark, lake, topic, run, path
):
    silver = ingest.live_silver_table(spark, path)
    for batch in (
        {5: make_ticket(1, body=" new ")},
        {4: make_ticket(1, body="late"), 6: make_ticket(1, body=""), 7: make_ticket(2)},
    ):
        send(topic, batch)
        ingest.upsert_silver(topic.stream(), silver, lake.dead_letters, run)
    assert collect_sorted_tuples(silver.read().select("msg_offset", "body")) == [
        (5, "new"),
        (7, "It drops at noon."),
    ]
    assert lake.dead_letters.count() == 1


@pytest.mark.parametrize("max_lateness", [None, "30 days"])
def test_redeliveries_are_deduplicated_across_restarts(
    spark, topic, run, path, crash_and_restart, max_lateness
):
    sink = Table(spark, path, schema.MESSAGE_SCHEMA)
    send(topic, {1: "same", 2: "same"}, at=june_timestamp(20))
    crash_and_restart(
        lambda: ingest.deduplicate_messages(topic.stream(), sink, run, max_lateness),
        sink,
    )
    send(topic, {1: "same"}, at=june_timestamp(20))
    send(topic, {3: "late"}, at=june_timestamp(1))
    ingest.deduplicate_messages(topic.stream(), sink, run, max_lateness)
    assert collect_sorted_tuples(sink.read().select("msg_offset", "msg_value")) == [
        (1, b"same"),
        (2, b"same"),
        (3, b"late"),
    ]


def test_hourly_metrics_use_event_time_and_count_each_batch_once(
    spark, topic, run, path, crash_and_restart
):
    hourly_metrics = monitors.hourly_metrics_table(spark, path)
    original_conf = spark.conf.getAll
    send(topic, {1: make_ticket(), 2: "junk"}, at=june_timestamp(1, 3599))
    send(topic, {3: make_ticket()}, at=june_timestamp(9))
    crash_and_restart(
        lambda: monitors.monitor_reject_rate(topic.stream(), hourly_metrics, run),
        hourly_metrics,
    )
    send(topic, {4: "[]", 5: "[]"}, at=june_timestamp(1))
    monitors.monitor_reject_rate(topic.stream(), hourly_metrics, run)
    assert collect_sorted_tuples(hourly_metrics.read()) == [
        (june_timestamp(1), 4, 3, 1, 0.75),
        (june_timestamp(9), 1, 0, 0, 0.0),
    ]
    assert spark.conf.getAll == original_conf


def test_late_terminal_event_clears_or_updates_alert(spark, run, path, tmp_path):
    alerts = monitors.AlertTable(spark, path)
    events_dir = str(tmp_path / "events")

    def process_and_get_alerts(*events):
        rows = [
            (run_id, event_type, june_timestamp(1, second), "north", "job", "tests")
            for run_id, event_type, second in events
        ]
        append_parquet_file(events_dir, rows, schema.STAGE_EVENT_SCHEMA)
        monitors.monitor_overdue_runs(
            spark.readStream.schema(schema.STAGE_EVENT_SCHEMA).parquet(events_dir),
            alerts,
            run,
        )
        return dict(collect_sorted_tuples(alerts.standing().select("run_id", "alert")))

    initial_alerts = process_and_get_alerts(
        ("a", "START", 0), ("b", "START", 0), ("c", "FAIL", 900)
    )
    updated_alerts = process_and_get_alerts(
        ("a", "COMPLETE", 300), ("b", "FAIL", 301), ("c", "START", 0)
    )
    assert (initial_alerts, updated_alerts) == (
        {"a": "never_ended", "b": "never_ended"},
        {"b": "slow", "c": "slow"},
    )


def test_latest_ticket_version_replaces_all_its_chunks(spark, run, path, tmp_path):
    index = search.LiveIndex(spark, path)
    bronze_dir = str(tmp_path / "bronze")
    bronze_schema = f"arrival_no bigint, {schema.TICKET_SCHEMA}"
    initial_passages = [
        (f"T-{ticket_no}-c{chunk_no}", f"T-{ticket_no}", "Old.", None)
        for ticket_no, chunk_no in ((1, 0), (1, 1), (2, 0), (3, 0))
    ]
    index.start_from(create_local_df(spark, initial_passages, schema.PASSAGE_SCHEMA))
    newer_batch = {
        8: make_ticket(1, subject="New", body=None),
        9: make_ticket(2, subject=None, body=" "),
    }
    for batch in (
        newer_batch,
        {1: make_ticket(1), 2: make_ticket(2), 3: make_ticket(ticket_id=None)},
    ):
        append_parquet_file(
            bronze_dir,
            [(arrival_no, *fields.values()) for arrival_no, fields in batch.items()],
            bronze_schema,
        )
        search.index_arrivals(
            spark.readStream.schema(bronze_schema).parquet(bronze_dir),
            index,
            HashingEmbedder,
            run,
        )
    passages_df = index.passages().selectExpr(
        "chunk_id", "text", "arrival_no", "array_size(embedding)"
    )
    assert collect_sorted_tuples(passages_df) == [
        ("T-1-c0", "New", 8, 64),
        ("T-3-c0", "Old.", None, None),
    ]


def test_answers_are_not_duplicated_after_crash(
    spark, odd, run, path, tmp_path, crash_and_restart
):
    answers = answer_table(spark, path)
    agent = Agent(SearchIndex(odd("passages"), 64), QuotingModel)
    append_parquet_file(
        tmp_path / "questions",
        [(1, "refund", None, None), (2, None, None, None)],
        schema.QUESTION_SCHEMA,
    )
    questions_df = spark.readStream.schema(schema.QUESTION_SCHEMA).parquet(
        str(tmp_path / "questions")
    )
    crash_and_restart(
        lambda: search.answer_arrivals(questions_df, agent, answers, run), answers
    )
    assert collect_sorted_tuples(
        answers.read().selectExpr("query_id", "size(sources)")
    ) == [(1, 5), (2, 5)]


def test_each_landing_file_is_loaded_once(lake, run, tmp_path):
    for name, bodies in (("first", "ab"), ("second", "cd")):
        write_jsonl(
            tmp_path / "landing" / f"{name}.jsonl",
            *(make_ticket(1, subject="s", body=body) for body in bodies),
        )
        stream_landing(lake, str(tmp_path / "landing"), run)
    assert (
        lake.bronze.count(),
        collect_sorted_tuples(lake.gold.read().select("document_text")),
    ) == (4, [("s. d",)])
