"""Small synthetic input tables covering edge cases, including corrupt payloads."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake.schema import STAGES, TICKET_FIELDS
from ticketlake.sources.datasets import SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
WORDS = "refund Refund card declined reset password app crash the THE the invoice Überall 画面 🙏 100% {name}".split()

EXPORT_DATES = [
    *(
        "2025-03-05",
        "03/05/2025",
        " 2025-03-05 ",
        "2025-03-05 10:20",
        "03/05/2025T10:20Z",
        "2024-02-29",
    ),
    *(
        "2025-03-05T10:20:30.5",
        "2025-03-05 10:20:30.000",
        "2025-03-05 10:20:30.000010-00:00",
    ),
    *(
        "2025-03-05 23:59:59-05:30",
        "2025-03-05 00:00+18:00",
        "2025-03-05 00:00+18:01",
        "2025-03-05 10:20+02:60",
    ),
    *(
        "2025-02-29",
        "13/01/2025",
        "2025-03-05 24:00",
        "2025-03-05 10:20:60",
        "2025-03-05Z",
        "2025-3-5",
    ),
    *(
        "2025-03-05 10:20:30.1234567",
        "2025-03-05 10:20.5",
        "\t2025-03-05",
        "2025-03-05\n",
        "0000-00-00",
    ),
    *("２０２５-03-05", "junk", "", None),
]
CREATED_AT = [
    *(
        "2025-03-05T10:20:30+00:00",
        "2025-03-31t23:30:00-02:00",
        "2025-04-01T00:10:00.123456789z",
    ),
    *(
        "2025-04-01T03:00:00+18:00",
        "2025-04-01T03:00:00+18:30",
        "2025-02-30T00:00:00Z",
        "2025-03-05T24:00:00Z",
    ),
    *(
        "2025-03-05T10:20:60Z",
        "2025-03-05 10:20:30Z",
        "2025-03-05T10:20:30+0200",
        "2025-03-05T10:20:30",
    ),
    *(
        "2025-03-05T10:20:30.Z",
        " 2025-03-05T10:20:30Z",
        "2025-03-05T10:20:30Z\n",
        "2025-03-05",
        "",
        None,
    ),
]
TEXTS = [
    *(
        "",
        " ",
        f"{IDEOGRAPHIC_SPACE}\n\t",
        "One.",
        "Dr. Lee paid 3.50!\nOk",
        "one\ntwo",
        f"Why?{NO_BREAK_SPACE}Because.\x1cSo...  on. ",
    ),
    'She said "no, \\thanks", twice.\r\nThen left.',
    ". . ! ?",
    "x" * 700 + ". Short. " + "y" * 290 + ". End",
    " ".join(f"Sentence {number} of a long 🧾 thread." for number in range(60)),
    "a" * 149 + ". " + "b" * 149 + ". " + "c" * 49 + ". d.",
]
REPLIES = [
    *(
        None,
        "",
        "No citation.",
        "[T-1]",
        "[T-1][T-1] and [ T-2 , T-3,x]",
        "[[T-4]] [t-5] [T-] [T-6 T-7] [\tT-8]",
    ),
    *(
        "[T-3, T-9]",
        "[T-9,\nT-10] [T-9,T-11",
        "[T-404]",
        "[T-20, T-21] []",
        "[T-22] [T-21]",
        "[T-23, T-22]",
    ),
]
RATINGS = [
    "7",
    " 7 ",
    f"{IDEOGRAPHIC_SPACE}9.\n",
    ".5",
    "+3",
    "1e1",
    "42",
    "-1",
    "-0",
    "1e999",
    "8/10",
    "7d",
    "7,5",
    "nan",
    "inf",
]
RATINGS += ["", ".", "1e", "\x1c7", "７", "0x1p3", None]


def make_ticket(number=1, **overrides):
    """Build a ticket from valid defaults, with ``overrides`` applied."""
    return {
        "ticket_id": f"T-{number}",
        "customer": "Sam Ito",
        "subject": "Router - Bug",
        "body": "It drops at noon.",
        "category": "technical",
        "created_at": "2025-03-05T00:00:00+00:00",
        **overrides,
    }


def omit_fields(record, *names):
    return {name: value for name, value in record.items() if name not in names}


def june_timestamp(day, seconds=0):
    return datetime(2026, 6, day, tzinfo=UTC) + timedelta(seconds=seconds)


_VALID_PAYLOAD = json.dumps(make_ticket())
# Validation cases: (payload, expected error, expected error field).
PAYLOADS = [
    (_VALID_PAYLOAD, None, None),
    (
        json.dumps(
            make_ticket(2, body=" ", subject="  padded ", created_at="yesterday")
        ),
        None,
        None,
    ),
    (
        json.dumps(
            make_ticket(3, body='Ünï "cödé"\\\n\t🙏', customer="5", subject="true"),
            ensure_ascii=False,
        ),
        None,
        None,
    ),
    (
        json.dumps(
            make_ticket(
                4, body='{"looks": ["like", "json"]}', subject="[1]", created_at=""
            )
        ),
        None,
        None,
    ),
    (f" \t{json.dumps(dict(reversed(make_ticket('A5b').items())))} ", None, None),
    ('{"category": 5, "body": null, ' + _VALID_PAYLOAD[1:], None, None),
    (_VALID_PAYLOAD.replace('"body"', '"\\' + 'u0062ody"'), None, None),
    (_VALID_PAYLOAD[:-1] + ', "category": "spam"}', "enum", "category"),
    (_VALID_PAYLOAD[:-1] + ', "body": null}', "type", "body"),
    *(
        (text, "malformed", None)
        for text in (
            "",
            " ",
            "ping",
            "{",
            "[1,]",
            "NaN",
            "01",
            _VALID_PAYLOAD[:60],
            _VALID_PAYLOAD[:-1],
        )
    ),
    *(
        (_VALID_PAYLOAD + suffix, "malformed", None)
        for suffix in (
            _VALID_PAYLOAD,
            f",{_VALID_PAYLOAD}",
            "]",
            ',{"seal":"0"}]',
            " x",
            ",",
        )
    ),
    (_VALID_PAYLOAD[:-1] + ",}", "malformed", None),
    (_VALID_PAYLOAD.replace('"', "'"), "malformed", None),
    (_VALID_PAYLOAD.replace("noon", "no\ton"), "malformed", None),
    (_VALID_PAYLOAD.replace("noon", "no\\qon"), "malformed", None),
    *(
        (text, "not_object", None)
        for text in (
            "null",
            "5",
            "true",
            '""',
            "[]",
            f"[{_VALID_PAYLOAD}]",
            json.dumps(_VALID_PAYLOAD),
        )
    ),
    ("{}", "required", "ticket_id"),
    (json.dumps(omit_fields(make_ticket(6), "customer")), "required", "customer"),
    (
        json.dumps(
            omit_fields(make_ticket(Body="x", category="no"), "body", "created_at")
        ),
        "required",
        "body",
    ),
    (
        json.dumps(make_ticket(7, zone={"ticket_id": 1}, Zone=None, é=2)),
        "additional",
        "Zone",
    ),
    (
        json.dumps({**make_ticket(8, customer=None, category=" Refund"), "": 1}),
        "additional",
        "",
    ),
    (json.dumps(make_ticket(9, customer=None)), "type", "customer"),
    (json.dumps(make_ticket(ticket_id=17, category=["billing"])), "type", "ticket_id"),
    (json.dumps(make_ticket(subject=2.5, body=False)), "type", "subject"),
    (json.dumps(make_ticket(category=None)), "type", "category"),
    (
        _VALID_PAYLOAD[:-1] + ', "created_at": {"a": 1, "a": [2, "é"]}}',
        "type",
        "created_at",
    ),
    *(
        (json.dumps(make_ticket(invalid_id, body="")), "pattern", "ticket_id")
        for invalid_id in ("", "1.0", "1\n", " 1", "１", "WEB-1")
    ),
    (
        json.dumps(make_ticket(subject="", body="", category="")),
        "min_length",
        "subject",
    ),
    (json.dumps(make_ticket(10, category="Billing")), "enum", "category"),
]


def write_tables(data_dir, rows_by_table):
    """Write each input table to ``data_dir`` as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = rows_by_table.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        random.Random(0).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_rows():
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    passages = _make_passage_rows(rng)
    chunk_ids = [passage[0] for passage in passages] + ["T-404-c0"]
    questions = _make_question_rows(rng, passages)
    return {
        "ticket_export": _make_export_rows(rng),
        "ticket_messages": _make_message_rows(rng),
        "landing_lines": _make_landing_lines(rng),
        "bronze_tickets": _make_bronze_rows(rng),
        "silver_tickets": [_make_stored_ticket(rng) for _ in range(16)]
        + [make_ticket(30), make_ticket(31), make_ticket(31), make_ticket(5)],
        "gold_tickets": _make_gold_rows(rng),
        "passages": passages,
        "questions": questions,
        "judgments": [
            (
                rng.randrange(len(questions) + 1),
                rng.choice(chunk_ids),
                rng.choice([None, 0, 1, 2]),
            )
            for _ in range(250)
        ],
        "agent_requests": _make_request_rows(rng, chunk_ids),
        "search_hits": [
            (
                rng.choice([0, 0, 0, 1, 2, 3, 4, 6, 99]),
                rng.choice([1, 1, 2, 3, 7]),
                rng.choice(chunk_ids),
                score,
            )
            for score in [
                None,
                float("nan"),
                float("inf"),
                -float("inf"),
                0.0,
                -0.0,
                -1.0,
                0.5,
                0.5,
                12.0,
            ]
            * 25
        ],
        "stage_events": _make_event_rows(rng),
    }


def _random_text(rng, word_count):
    return rng.choice([" ", "  ", NO_BREAK_SPACE, "\n"]).join(
        rng.choices(WORDS, k=word_count)
    )


def _make_export_rows(rng):
    categories = [
        None,
        "",
        "-",
        "BUG",
        f" Billing Inquiry{NO_BREAK_SPACE}",
        "Refund Request",
        "Problème",
    ]
    rows = [
        {
            "ticket_id": rng.choice(
                [None, "", "17", "17", "017", "17.0", " 18", "9b", str(i), str(i)]
            ),
            "customer_name": rng.choice(
                [None, "", " ", f"{IDEOGRAPHIC_SPACE}Sam Ito\n", "NA", 'Lee, "Kim"']
            ),
            "product": rng.choice([None, "", "-", " Router\t", "X-2 -"]),
            "category": rng.choice(categories),
            "issue_description": rng.choice([None, "NA", *TEXTS]),
            "ticket_created_date": date,
        }
        for i, date in enumerate(EXPORT_DATES * 3)
    ]
    return [{**row, "row_no": 3 * i} for i, row in enumerate(rows + rows[:12])]


def _make_message_rows(rng):
    updates = [
        json.dumps(make_ticket(rng.choice([1, 1, 2, 40]), body=text or "x"))
        for text in TEXTS
    ]
    texts = (
        [payload for payload, _, _ in PAYLOADS]
        + updates
        + [json.dumps(make_ticket(41), indent=2)]
    )
    values = [text.encode() for text in texts] + [
        None,
        _VALID_PAYLOAD.replace("Sam", "Søm").encode("latin-1"),
    ]
    timestamps = cycle(
        [
            june_timestamp(1),
            june_timestamp(11),
            june_timestamp(11, -1e-6),
            june_timestamp(21),
            june_timestamp(16),
            june_timestamp(16, -1),
            june_timestamp(30, 86_399),
        ]
    )
    rows = [
        (
            5_000_000_000 + 7 * i,
            next(timestamps),
            rng.choice([None, "", "T-1", "T-2"]),
            value,
        )
        for i, value in enumerate(values)
    ]
    return rows + rows[::5]


def _make_landing_lines(rng):
    updates = [
        json.dumps(
            make_ticket(rng.choice([1, 2, 5, 31]), body=rng.choice(["a", " a ", "b"]))
        )
        for _ in range(12)
    ]
    batches = {
        2: updates[:6],
        3: [payload for payload, _, _ in PAYLOADS] + [NO_BREAK_SPACE],
        4: ["", " \t"],
        10: [*updates[6:], ""],
    }
    lines = [(batch_no, line) for batch_no, batch in batches.items() for line in batch]
    return [(10 * i, batch_no, line) for i, (batch_no, line) in enumerate(lines)]


def _make_stored_ticket(rng):
    return make_ticket(
        ticket_id=rng.choice(
            [
                None,
                "",
                "T-1",
                "T-1",
                "T-1",
                "t-1",
                "T-2",
                "T-3",
                f"T-{rng.randrange(6, 14)}",
            ]
        ),
        subject=rng.choice([None, "", " Padded ", "Padded"]),
        body=rng.choice([None, "", f"\tKept{NO_BREAK_SPACE} ", "Plain."]),
        category=rng.choice([None, "Billing", "billing", "billing ", "other"]),
    )


def _make_bronze_rows(rng):
    tickets = [_make_stored_ticket(rng) for _ in range(40)]
    tickets += [
        make_ticket(50, body=body) for body in ("a", " a", "b", "a", "a", None, None)
    ]
    tickets += [make_ticket(51, created_at=created_at) for created_at in CREATED_AT]
    tickets += [
        make_ticket(30),
        make_ticket(31, body=TEXTS[-2]),
        make_ticket(4, subject=None, body=" "),
    ]
    tickets += [dict.fromkeys(TICKET_FIELDS)] * 2
    return [
        {"arrival_no": 11 * i, "load_no": i // 9, **row}
        for i, row in enumerate(tickets)
    ]


def _make_gold_rows(rng):
    rows = [
        (
            f"T-{i}",
            rng.choice([None, "Sam", "sam", "Éva"]),
            rng.choice([None, "billing", "unknown"]),
            text,
            date,
        )
        for i, (date, text) in enumerate(zip(CREATED_AT, cycle(TEXTS)))
    ]
    return [*rows, ("T-30", None, "other", "Router - Bug. It drops at noon.", None)]


def _random_vector(rng):
    return [rng.gauss(0, 1) * (1 if dim < 3 else 0.05) for dim in range(64)]


def _make_invalid_vectors():
    return [
        None,
        [0.0] * 64,
        [],
        [1.0] * 63,
        *([invalid] + [1.0] * 63 for invalid in (None, float("nan"), -float("inf"))),
    ]


def _make_passage_rows(rng):
    duplicate = (_random_text(rng, 5), _random_vector(rng))
    contents = [
        (_random_text(rng, rng.randrange(1, 12)), _random_vector(rng))
        for _ in range(24)
    ] + [duplicate] * 14
    contents += zip(TEXTS, _make_invalid_vectors(), strict=False)
    contents.append((duplicate[0].upper(), [value * 4 for value in duplicate[1]]))
    ticket_ids = [
        f"T-{rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 77])}" for _ in contents
    ]
    return [
        (f"{ticket_id}-c{i}", ticket_id, *content)
        for i, (ticket_id, content) in enumerate(zip(ticket_ids, contents, strict=True))
    ]


def _make_question_rows(rng, passages):
    texts = [
        None,
        "",
        IDEOGRAPHIC_SPACE,
        "unheard of",
        "refund refund",
        "REFUND card?",
        "the",
        _random_text(rng, 300),
    ]
    texts += [_random_text(rng, 3) for _ in range(8)]
    vectors = [
        passages[30][3],
        *(_random_vector(rng) for _ in range(4)),
        *_make_invalid_vectors(),
    ]
    vectors += [_random_vector(rng) for _ in range(4)]
    categories = cycle([None, "billing", "Billing", None, "unknown"])
    return [
        (i, text, next(categories), vector)
        for i, (text, vector) in enumerate(zip(texts, vectors, strict=True))
    ]


def _make_request_rows(rng, chunk_ids):
    long_question = _random_text(rng, 450)
    questions = cycle(
        [
            None,
            f" {IDEOGRAPHIC_SPACE}",
            "refund? Refund? refund",
            "CARD declined",
            "card  DECLINED",
            long_question,
        ]
    )
    candidates = [
        {"chunk_id": rng.choice([None, *chunk_ids[:3]]), "reply": reply}
        for reply in RATINGS
    ] + [None]
    ratings = cycle(
        [
            None,
            [],
            candidates,
            *(candidates[start : start + 5] for start in range(0, len(candidates), 5)),
        ]
    )
    return [
        (i, june_timestamp(10 + i), next(questions), reply, next(ratings))
        for i, reply in enumerate(REPLIES)
    ]


def _make_event_rows(rng):
    rows = []
    for i in range(90):
        run = (
            f"run-{i}",
            rng.choice(["north", "north", "south"]),
            rng.choice(STAGES[2:]),
        )
        start_seconds = rng.randrange(-8, 8) * 300
        for event_type in rng.choices(
            ["START", "START", "COMPLETE", "COMPLETE", "FAIL", "RUNNING", "fail"], k=3
        ):
            event_time = june_timestamp(
                2, start_seconds + rng.choice([0, 0, 300, 300.000001, 600])
            )
            rows.append((run[0], event_type, event_time, *run[1:], "tests"))
    return rows + rows[::7]
