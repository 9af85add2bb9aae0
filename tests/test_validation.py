"""Tests for message validation. All payloads, including the deliberately corrupted ones, are synthetic."""

import json
import random
import re

from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import PAYLOADS, june_timestamp, make_ticket, omit_fields
from ticketlake import schema
from ticketlake.operators import validation
from ticketlake.plans import intake
from ticketlake.session import create_local_df


def make_messages(spark, payloads):
    values = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return create_local_df(
        spark,
        [
            (offset, june_timestamp(1), None, value)
            for offset, value in enumerate(values)
        ],
        schema.MESSAGE_SCHEMA,
    )


def validate_payloads(spark, payloads, *columns, **options):
    validated_df = validation.validate(make_messages(spark, payloads), **options)
    return [
        row[1:]
        for row in collect_sorted_tuples(validated_df.select("msg_offset", *columns))
    ]


def reference_error_code(payload):
    try:
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        return "malformed"
    required_fields = set(schema.TICKET_FIELDS)
    checks = {
        "not_object": lambda: isinstance(parsed, dict),
        "required": lambda: required_fields <= parsed.keys(),
        "additional": lambda: required_fields == parsed.keys(),
        "type": lambda: all(
            isinstance(field_value, str) for field_value in parsed.values()
        ),
        "pattern": lambda: re.fullmatch("T-[A-Za-z0-9]+", parsed["ticket_id"]),
        "min_length": lambda: parsed["customer"]
        and parsed["subject"]
        and parsed["body"],
        "enum": lambda: parsed["category"] in schema.CATEGORIES,
    }
    return next((code for code, check in checks.items() if not check()), None)


def test_validation_reports_expected_error_and_field(spark):
    expected = [(error, field) for _, error, field in PAYLOADS]
    assert (
        validate_payloads(
            spark, [payload for payload, _, _ in PAYLOADS], "error", "field"
        )
        == expected
    )


def test_fuzzed_payload_errors_match_strict_reference_parser(spark):
    rng = random.Random(11)
    fragments = [
        *'{}[]",:\\ \n\t05e-é',
        "",
        "null",
        "true",
        "NaN",
        '"body"',
        '"body": 1,',
    ]
    fragments += ["\\u00", "//", "\N{BYTE ORDER MARK}"]

    def mutate(text):
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.choice(
                [0, len(text), *rng.choices(range(len(text) + 1), k=8)]
            )
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1, 9]) :]
            )
        return text

    payloads = [mutate(payload) for payload, _, _ in PAYLOADS for _ in range(200)]
    results = zip(payloads, validate_payloads(spark, payloads, "error"), strict=True)
    assert [
        (payload, error)
        for payload, (error,) in results
        if error != reference_error_code(payload)
    ] == []


def test_date_validation_is_opt_in(spark):
    payloads = [
        json.dumps(make_ticket()),
        json.dumps(make_ticket(created_at="yesterday")),
    ]
    assert validate_payloads(spark, payloads, "error") == [(None,), (None,)]
    assert validate_payloads(spark, payloads, "error", "field", check_dates=True) == [
        (None, None),
        ("format", "created_at"),
    ]


def test_stored_dead_letters_preserve_full_payload(spark, lake):
    payloads = ['{"torn": "é\n', b"\xff\xfe", None]
    lake.dead_letters.append(
        validation.dead_letters(
            validation.validate_for_routing(make_messages(spark, payloads))
        )
    )
    assert collect_sorted_tuples(
        lake.dead_letters.read().select(
            "msg_offset", "payload", "payload_bytes", "error"
        )
    ) == [
        (0, payloads[0], None, "malformed"),
        (1, None, payloads[1], "malformed"),
        (2, None, None, "malformed"),
    ]


def test_replay_lands_repaired_messages_once_and_retains_unrepairable_ones(spark, lake):
    invalid_payloads = [
        omit_fields(make_ticket(1, category=" Refund", zone=3), "customer"),
        make_ticket(2, body="", zone=3),
        [1],
    ]
    validated_df = validation.validate(
        make_messages(spark, map(json.dumps, invalid_payloads))
    )
    lake.dead_letters.append(validation.dead_letters(validated_df.union(validated_df)))
    for _ in range(2):
        intake.replay_dead_letters(lake.dead_letters, lake.landing)
        landed_df = lake.landing.read().select("ticket_id", "customer", "category")
        assert collect_sorted_tuples(landed_df) == [("T-1", "Unknown", "billing")]
        assert collect_sorted_tuples(
            lake.dead_letters.read().select("msg_offset", "error")
        ) == [(1, "min_length"), (2, "not_object")]
