"""Check reports against hand-computed results on small synthetic inputs covering ties and boundary conditions."""

import math
from datetime import date

import pytest

from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.odd_tables import june_timestamp, make_ticket, write_tables
from ticketlake.queries import exports, messages, request_log, retrieval, runs, zones
from ticketlake.schema import GOLD_STAGE, INDEX_STAGE, SILVER_STAGE

MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            collect_sorted_tuples(query(spark, write_tables(tmp_path, tables))),
            expected,
        )

    return assert_query_result


def run(run_id, stage, start_seconds, end_seconds=None, status="COMPLETE"):
    """Build the stage events for one run, with times given in seconds from the start of June 2."""
    event_times = [("START", start_seconds), (status, end_seconds)]
    return [
        (run_id, event_type, june_timestamp(2, seconds), "north", stage, "tests")
        for event_type, seconds in event_times
        if seconds is not None
    ]


def passage(chunk_id, text="text", angle=0.0):
    return (
        chunk_id,
        chunk_id.partition("-c")[0],
        text,
        [math.cos(angle), math.sin(angle), *[0.0] * 62],
    )


def test_stage_health_groups_by_start_date_and_uses_lower_median(check):
    events = [
        *run("overnight", GOLD_STAGE, -1, 9),
        *run("quick", GOLD_STAGE, 0, 2),
        *run("slow", GOLD_STAGE, 0, 8),
        *run("unstarted", GOLD_STAGE, None, 0, "FAIL"),
        *run("open", GOLD_STAGE, 5),
    ]
    expected = [
        (
            GOLD_STAGE,
            date(2026, 6, 1),
            1,
            1,
            0,
            0,
            0.0,
            10 * MICROS_PER_SECOND,
            10 * MICROS_PER_SECOND,
        ),
        (
            GOLD_STAGE,
            date(2026, 6, 2),
            4,
            2,
            1,
            1,
            1 / 3,
            2 * MICROS_PER_SECOND,
            8 * MICROS_PER_SECOND,
        ),
    ]
    check(runs.stage_health, expected, stage_events=events)


def test_stage_outages_breaks_end_time_ties_by_run_id(check):
    run_outcomes = [
        ("a", 1, "FAIL"),
        ("b", 5, "FAIL"),
        ("c", 5, "COMPLETE"),
        ("d", 5, "FAIL"),
    ]
    events = [
        event
        for run_id, end, status in run_outcomes
        for event in run(run_id, GOLD_STAGE, 0, end, status)
    ]
    expected = [
        (
            "north",
            GOLD_STAGE,
            "a",
            2,
            june_timestamp(2, 1),
            june_timestamp(2, 5),
            june_timestamp(2, 5),
            4 * MICROS_PER_SECOND,
        ),
        (
            "north",
            GOLD_STAGE,
            "d",
            1,
            june_timestamp(2, 5),
            june_timestamp(2, 5),
            None,
            None,
        ),
    ]
    check(runs.stage_outages, expected, stage_events=events)


def test_gate_bypass_audit_includes_gate_ending_at_run_start_and_breaks_ties_by_highest_id(
    check,
):
    gate_events = [
        *run("gate-1", SILVER_STAGE, 0, 10),
        *run("gate-2", SILVER_STAGE, 0, 10, "FAIL"),
    ]
    events = [
        *gate_events,
        *run("early", GOLD_STAGE, 9),
        *run("prompt", INDEX_STAGE, 10),
    ]
    expected = [
        ("north", GOLD_STAGE, "early", june_timestamp(2, 9), "no_gate", None, None),
        (
            "north",
            INDEX_STAGE,
            "prompt",
            june_timestamp(2, 10),
            "gate_failed",
            "gate-2",
            june_timestamp(2, 10),
        ),
    ]
    check(runs.gate_bypass_audit, expected, stage_events=events)


def test_index_freshness_reports_later_gap_on_tie(check):
    build_events = [
        event
        for end in (10, 40, 70, 75)
        for event in run(f"at-{end}", INDEX_STAGE, 0, end)
    ]
    events = [*build_events, *run("failed", INDEX_STAGE, 0, 55, "FAIL")]
    check(
        runs.index_freshness,
        [
            (
                "north",
                4,
                june_timestamp(2, 75),
                30 * MICROS_PER_SECOND,
                june_timestamp(2, 40),
            )
        ],
        stage_events=events,
    )


def test_ticket_history_treats_reverted_value_as_new_version(check):
    bronze_rows = [
        {"arrival_no": n, **make_ticket(body=body)}
        for n, body in enumerate(["a", " a ", None, "a"])
    ]
    versions = [(1, "a", 0, 2, 2), (2, None, 2, 3, 1), (3, "a", 3, None, 1)]
    expected = [
        ("T-1", version_no, *list(make_ticket(body=body).values())[1:], *span)
        for version_no, body, *span in versions
    ]
    check(zones.ticket_history, expected, bronze_tickets=bronze_rows)


def test_change_feed_flags_field_if_any_row_with_same_id_differs(check):
    incoming_rows = [
        make_ticket(1, category="TECHNICAL"),
        make_ticket(2),
        make_ticket(3),
    ]
    silver_rows = [
        make_ticket(1),
        make_ticket(2, body=None),
        make_ticket(2, customer="Kim"),
    ]
    expected = [
        ("T-1", "unchanged", 1, []),
        ("T-2", "update", 2, ["customer", "body"]),
        ("T-3", "insert", 0, []),
    ]
    bronze_rows = [
        {"arrival_no": arrival_no, **row}
        for arrival_no, row in enumerate(incoming_rows)
    ]
    check(
        zones.silver_change_feed,
        expected,
        bronze_tickets=bronze_rows,
        silver_tickets=silver_rows,
    )


def test_reconciliation_marks_gold_current_if_any_silver_row_matches_document_text(
    check,
):
    check(
        zones.zone_reconciliation,
        [
            ("T-1", 0, 2, True, 0, True),
            ("T-2", 0, 1, True, 1, False),
            ("T-3", 0, 0, True, 0, None),
        ],
        silver_tickets=[
            make_ticket(1),
            make_ticket(1, subject=None, body="b"),
            make_ticket(2, subject="", body="b"),
        ],
        gold_tickets=[
            {"ticket_id": f"T-{number}", "document_text": "b"} for number in (1, 2, 3)
        ],
        passages=[passage("T-2-c0")],
    )


def test_ticket_volume_groups_by_utc_month_and_breaks_customer_ties_by_code_point(
    check,
):
    rows = [
        ("amy", "2025-04-01T00:00:00Z"),
        ("Zoe", "2025-03-31T23:30:00-02:00"),
        (None, "2025-04-01"),
    ]
    gold_rows = [
        (f"T-{number}", customer, None, "", created_at)
        for number, (customer, created_at) in enumerate(rows)
    ]
    expected = [
        ("2025-04", "unknown", 2, 2, "Zoe", 1),
        ("unknown", "unknown", 1, 0, None, 0),
    ]
    check(zones.ticket_volume, expected, gold_tickets=gold_rows)


def test_retriever_agreement_breaks_score_ties_by_id(check):
    hits = [
        (1, 1, "b", 1.0),
        (1, 1, "a", 1.0),
        (1, 2, "a", 0.0),
        (2, 1, "a", 1.0),
        (2, 2, "c", 1.0),
        (2, 2, "a", None),
    ]
    check(request_log.retriever_agreement, [(1, 2, 2, 0.25, 1, 1)], search_hits=hits)


def test_source_usage_counts_each_source_once_per_request(check):
    check(
        request_log.source_usage,
        [("T-1", 2, 1, 2, 1, june_timestamp(3)), ("T-2", 1, 0, 0, 0, None)],
        passages=[passage("T-1-c0"), passage("T-1-c1"), passage("T-2-c0")],
        search_hits=[
            (1, 1, "T-1-c0", None),
            (1, 2, "T-1-c1", 1.0),
            (404, 1, "T-2-c0", 1.0),
        ],
        agent_requests=[
            (1, june_timestamp(3), "", "[T-1] [T-1]", None),
            (2, june_timestamp(4), "", "[T-1]", None),
        ],
    )


def test_message_exactly_at_watermark_is_not_late(check):
    message_rows = [
        (offset, june_timestamp(9, -lag_seconds), None, None)
        for offset, lag_seconds in [(1, 0), (2, 60), (3, 61), (3, 61), (4, 3601)]
    ]
    expected = [
        (60, 2, 0.5),
        (3600, 1, 0.25),
        (86400, 0, 0.0),
        (259200, 0, 0.0),
        (604800, 0, 0.0),
    ]
    check(messages.message_lateness, expected, ticket_messages=message_rows)


def test_valid_rating_range_includes_zero_and_ten(check):
    ratings = [
        {"chunk_id": "a", "reply": reply}
        for reply in ("0", " 10 ", "10.5", "8/10", None)
    ]
    requests = [(1, june_timestamp(2), "", "", ratings)]
    check(
        request_log.rating_health,
        [(date(2026, 6, 2), 5, 1, 1, 1, 5.0)],
        agent_requests=requests,
    )


def test_repeated_questions_window_boundary_is_inclusive(check):
    questions = [
        (0, "Reset it"),
        (3600, "reset  IT"),
        (7201, "reset it"),
        (7202, "other"),
        (7203, " "),
    ]
    requests = [
        (seconds, june_timestamp(2, seconds), question, None, None)
        for seconds, question in questions
    ]
    check(
        request_log.repeated_questions,
        [(3600, 1, 0.25), (86400, 2, 0.5), (604800, 2, 0.5)],
        agent_requests=requests,
    )


def test_stage_counts_reports_row_count_per_stage(check):
    raw_tickets = [
        ("1", "Old."),
        ("1", "New."),
        ("2", None),
        ("3.0", "Bad id."),
        ("4", f"{'x' * 200}. {'y' * 200}."),
    ]
    export_rows = [
        {"row_no": n, "ticket_id": raw_id, "issue_description": body}
        for n, (raw_id, body) in enumerate(raw_tickets)
    ]
    counts = {
        "exported": 5,
        "prepared": 4,
        "dead_letter": 1,
        "landing": 3,
        "bronze": 3,
        "silver": 2,
        "gold": 2,
    }
    expected = [
        (stage_no, *stage_count)
        for stage_no, stage_count in enumerate([*counts.items(), ("indexed", 3)], 1)
    ]
    check(exports.stage_counts, expected, ticket_export=export_rows)


# Vector search ranks 1, 2, 3 and keyword search 2, 1, 3, so 1 and 2 tie in rank fusion. Vector rank breaks the tie.
GRADED_TABLES = {
    "questions": [(7, "refund", None, passage("")[3])],
    "passages": [
        passage("T-1-c0"),
        passage("T-2-c0", "refund", 0.1),
        passage("T-3-c0", angle=0.2),
    ],
    "judgments": [
        (7, "T-2-c0", 0),
        (7, "T-2-c0", 2),
        (7, "T-3-c0", None),
        (7, "gone", 2),
    ],
}
FOUND_FIRST = (1, 0.2, 1.0, 1.0)
FOUND_SECOND = (1, 0.2, 0.5, 1 / math.log2(3))


def test_retrieval_quality_scores_each_method_by_rank_of_relevant_passage(check):
    metrics_by_method = {
        "bm25": FOUND_FIRST,
        "vector": FOUND_SECOND,
        "hybrid": FOUND_SECOND,
        "reranked": FOUND_FIRST,
    }
    check(
        retrieval.retrieval_quality,
        [(method, *metrics) for method, metrics in metrics_by_method.items()],
        **GRADED_TABLES,
    )


def test_rank_fusion_breaks_ties_consistently_across_settings(check):
    expected = [
        (depth, rank_constant, *FOUND_SECOND)
        for depth in (5, 10, 20, 40)
        for rank_constant in (1, 10, 60)
    ]
    check(retrieval.fusion_settings_report, expected, **GRADED_TABLES)


def test_pairs_to_grade_includes_pairs_with_null_grade(check):
    check(
        retrieval.pairs_to_grade,
        [(7, "T-1-c0", "text", 1, 2), (7, "T-3-c0", "text", 3, 2)],
        **GRADED_TABLES,
    )
