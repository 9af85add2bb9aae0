"""End-to-end tests for the refresh pipeline: quality gate, retries and stage events."""

import json
import time

import pytest

from tests.support.builders import (
    make_ticket_arrivals,
    fail_once,
    read_recorded_field,
    make_recording_loader,
    send,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.odd_tables import make_ticket
from ticketlake import schema
from ticketlake.models.offline import HashingEmbedder
from ticketlake.operators import runs
from ticketlake.operators.quality import QualityGateError
from ticketlake.plans import intake
from ticketlake.plans.lake import dead_letter_table
from ticketlake.plans.refresh import Refresh, RefreshFailed
from ticketlake.sources import files


def read_gold_export(lake):
    return collect_sorted_tuples(
        files.read_json_lines(lake.spark, lake.gold_export, schema.GOLD_SCHEMA)
    )


def read_stage_runs(lake):
    sorted_runs_df = runs.summarize_runs(lake.events.read()).sort("started_at")
    return [(run["job_name"], run["status"]) for run in collect_dicts(sorted_runs_df)]


def test_quality_gate_failure_keeps_silver_merge_and_leaves_downstream_outputs_unchanged(
    spark, lake, topic
):
    send(topic, {1: make_ticket(1), 2: "junk"})
    Refresh(lake, topic, HashingEmbedder, retries=0).run()
    downstream_snapshot = (
        lake.gold.parts(),
        read_gold_export(lake),
        lake.index.chunks.parts(),
    )

    lake.silver.append(
        make_ticket_arrivals(spark, make_ticket(9, body=None)).drop("arrival_no")
    )
    send(topic, {3: make_ticket(2)})
    with pytest.raises(RefreshFailed) as exc_info:
        Refresh(lake, topic, HashingEmbedder, retries=0).run()

    assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert [attempt[2:] for attempt in exc_info.value.attempts] == [
        *[("COMPLETE", 1, 2)] * 2,
        ("FAIL", 2, 3),
        *[("SKIPPED", 1, 1)] * 2,
    ]
    assert (
        lake.gold.parts(),
        read_gold_export(lake),
        lake.index.chunks.parts(),
    ) == downstream_snapshot
    completed_runs = [(stage, "COMPLETE") for stage in schema.STAGES]
    assert read_stage_runs(lake) == [
        *completed_runs,
        *completed_runs[:2],
        (schema.SILVER_STAGE, "FAIL"),
    ]


def test_task_retry_is_idempotent_and_skips_completed_tasks(
    spark, lake, topic, monkeypatch
):
    send(topic, {1: make_ticket(1, body="Old."), 2: make_ticket(1, body="New.")})
    fail_once(monkeypatch, lake.gold, "replace", after_the_work=True)
    attempts = Refresh(lake, topic, HashingEmbedder, retry_delay_seconds=0).run()
    assert [
        (attempt.attempt, attempt.status, attempt.rows_after) for attempt in attempts
    ] == [
        (1, "COMPLETE", 2),
        *[(1, "COMPLETE", 2), (1, "COMPLETE", 1), (1, "FAIL", 1)],
        *[(2, "COMPLETE", 2), (2, "COMPLETE", 1), (2, "COMPLETE", 1)],
        (1, "COMPLETE", 1),
    ]
    assert read_stage_runs(lake) == [
        (attempt.stage, attempt.status) for attempt in attempts
    ]
    assert read_gold_export(lake) == collect_sorted_tuples(lake.gold.read())
    assert collect_sorted_tuples(lake.index.chunks.read().select("text")) == [
        ("Router - Bug. New.",)
    ]


def test_dead_letter_replay_does_not_overwrite_newer_version(
    spark, lake, topic, tmp_path
):
    dead_letters = dead_letter_table(spark, str(tmp_path / "rejects"))
    refresh = Refresh(
        lake, topic, HashingEmbedder, retries=0, dead_letters=dead_letters
    )
    stale_reject = make_ticket(1, body="OLD", category="Refund")
    latest_reject = make_ticket(2, body="MENDED", category="Refund")
    send(
        topic,
        {
            1: stale_reject,
            2: make_ticket(1, body="NEW"),
            3: make_ticket(2, body="EARLY"),
            4: latest_reject,
        },
    )
    refresh.run()
    assert (dead_letters.count(), lake.dead_letters.exists()) == (2, False)
    intake.replay_dead_letters(dead_letters, lake.landing)
    refresh.run()
    assert (
        lake.bronze.count(),
        collect_sorted_tuples(lake.silver.read().select("body")),
    ) == (4, [("MENDED",), ("NEW",)])
    expected_texts = [("Router - Bug. MENDED",), ("Router - Bug. NEW",)]
    assert (
        collect_sorted_tuples(lake.gold.read().select("document_text"))
        == collect_sorted_tuples(lake.index.chunks.read().select("text"))
        == expected_texts
    )


def test_failing_task_waits_between_attempts_and_raises_after_max_retries(
    lake, monkeypatch
):
    class UnreachableTopic:
        def stream(self, batch_limit):
            raise ConnectionError("no broker")

    retry_delays = []
    monkeypatch.setattr("ticketlake.plans.refresh.sleep", retry_delays.append)
    with pytest.raises(RefreshFailed, match="no broker") as exc_info:
        Refresh(lake, UnreachableTopic(), HashingEmbedder, retry_delay_seconds=7).run()
    assert [attempt.status for attempt in exc_info.value.attempts] == ["FAIL"] * 3 + [
        "SKIPPED"
    ] * 4
    assert retry_delays == [7, 7]


def test_refresh_can_reuse_embeddings_of_unchanged_tickets(lake, topic, tmp_path):
    refresh = Refresh(
        lake,
        topic,
        make_recording_loader(HashingEmbedder, tmp_path / "journal"),
        retries=0,
        reuse_vectors=True,
    )
    for number in (1, 2):
        send(topic, {number: make_ticket(number, subject="Case", body=str(number))})
        refresh.run()
    assert read_recorded_field(tmp_path / "journal", "given") == [
        ["Case. 1"],
        ["Case. 2"],
    ]
    assert collect_sorted_tuples(lake.index.chunks.read().select("chunk_id")) == [
        ("T-1-c0",),
        ("T-2-c0",),
    ]


def test_stage_events_convert_to_open_lineage_documents(lake):
    with lake.events.run("gold_merge") as run_id:
        time.sleep(0.001)
    events_df = lake.events.read()
    started_at = collect_dicts(runs.summarize_runs(events_df))[0]["started_at"]
    (_, complete_event), (key, start_event) = collect_sorted_tuples(
        runs.as_open_lineage(events_df.union(events_df))
    )
    assert (key, json.loads(complete_event)["eventType"]) == (run_id, "COMPLETE")
    assert json.loads(start_event) == {
        "eventType": "START",
        "eventTime": time.strftime(
            f"%Y-%m-%dT%H:%M:%S.{started_at.microsecond:06d}Z",
            started_at.utctimetuple(),
        ),
        "run": {"runId": run_id},
        "job": {"namespace": "default", "name": "gold_merge"},
        "producer": "urn:ticketlake",
        "schemaURL": "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent",
    }
