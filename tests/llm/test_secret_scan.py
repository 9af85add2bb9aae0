"""Tests for secret spans against Python regexes, and for randomness checks on random and non-secret tokens.

All keys and passwords in this module are synthetic test data.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, table
from ticketlake.llm import queries, randomness, secret_scan
from ticketlake.session import create_local_df

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRETS = [
    "Internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountDetailsVersion2",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/documentation",
    "state-of-the-art-results-2024",
    "MAXIMUM_CONNECTION_TIMEOUT",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1",
    "4117250150314303",
]


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, regex, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def random_tokens(encoding, length, count):
    rng = random.Random(length)
    alphabet = "".join(randomness.ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def scan(spark, texts):
    scanned_df = secret_scan.find_secrets(make_documents(spark, texts))
    redacted_df = scanned_df.withColumn(
        "redacted", secret_scan.redact(col("text"), col("secrets"))
    )
    return sorted(collect_dicts(redacted_df), key=lambda row: row["doc_id"])


def test_pattern_spans_match_python_regex_reference(spark):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "Passwd",
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        "Q7" * 6,
        "0f" * 8,
        "e",
        "😀",
        "\n",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret : abcdefghij",
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        assert [
            span for span in row["secrets"] if span["kind"] != "random"
        ] == reference_spans(text)


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 40), ("base32", 32), ("base62", 24), ("base64", 88)],
)
def test_random_token_rejection_rate_is_near_significance_level(
    spark, encoding, length
):
    df = create_local_df(
        spark,
        [(token,) for token in random_tokens(encoding, length, 2_000)],
        "token string",
    )
    tests = (
        randomness.uniformity_test,
        randomness.runs_test,
        randomness.serial_test,
        randomness.p_value,
    )
    rejection_rates = [
        avg((test(col("token"), lit(encoding)) < 0.05).cast("int")) for test in tests
    ]
    assert all(
        0.02 < rate < 0.09 for rate in df.repartition(4).select(rejection_rates).first()
    )


def test_detects_keys_and_ignores_non_secrets(spark):
    key_formats = [
        ("hex", 24),
        ("upper_hex", 32),
        ("base32", 26),
        ("base62", 20),
        ("base62", 40),
        ("base64url", 43),
    ]
    keys = [
        token for key_format in key_formats for token in random_tokens(*key_format, 50)
    ]
    rows = scan(spark, [f"é {token} here" for token in (*NON_SECRETS, *keys)])
    assert [row["text"] for row in rows[: len(NON_SECRETS)] if row["secrets"]] == []
    assert sum(row["redacted"] == "é [SECRET] here" for row in rows) >= 0.97 * len(keys)


def test_p_value_threshold_increases_only_in_strata_dominated_by_words(spark):
    words = [f"Unquestionablenesses{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    thresholds = secret_scan.compute_p_value_thresholds(
        make_documents(spark, [*words, *random_tokens("base62", 64, 200)])
    )
    assert list(thresholds) == ["base62/8"] and thresholds["base62/8"] == pytest.approx(
        secret_scan.FALSE_DISCOVERY_RATE, rel=0.15
    )


def test_overlapping_spans_are_redacted_once(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [f'😀 token = "x{digest}.v2" and {digest}', digest, "nothing here", None]
    expected = ['😀 token = "[SECRET]" and [SECRET]', "[SECRET]", *texts[2:]]
    assert [row["redacted"] for row in scan(spark, texts)] == expected


def test_redacts_long_text_with_many_secrets(spark):
    (row,) = scan(spark, ["é password=hunter2222\n" * 50_000])
    assert (
        len(row["secrets"]) == 50_000
        and row["redacted"] == "é password=[SECRET]\n" * 50_000
    )


def test_scan_handles_conflicting_columns_duplicate_rows_and_empty_input(spark):
    docs = make_documents(spark, ["secret: abcdefgh"] * 2, ids=[None, None])
    rows = collect_dicts(secret_scan.find_secrets(with_conflicting_columns(docs)))
    assert [row["secrets"] for row in rows] == [
        [{"kind": "assign", "start": 8, "end": 16}]
    ] * 2
    assert conflicting_columns_preserved(rows, "secrets") and scan(spark, []) == []


def test_query_finds_sample_secrets_without_python_udf(spark, sample_dir):
    result_df = queries.secret_spans(spark, sample_dir)
    expected = {
        row["doc_id"]: reference_spans(row["text"], whole_matches=True)
        for row in table(sample_dir, "documents")
    }
    rows = collect_dicts(result_df)
    for row in rows:
        spans = expected[row["doc_id"]]
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind, *_ in REFERENCE_RULES
        )
    assert (
        len(rows) == len(expected)
        and sum(row["n_random"] for row in rows) <= 1
        and not uses_python_udf(result_df)
    )


def test_query_starts_assignment_span_at_name_but_applies_min_length_to_value(
    spark, tmp_path
):
    texts = [
        f'😀 Token = "{"0f" * 16}"',
        f"api_key:AKIA{'Q' * 12}",
        "password = seven77",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(
        collect_dicts(queries.secret_spans(spark, str(tmp_path))),
        key=lambda row: row["doc_id"],
    )
    expected = ["assign:2:43,hex:11:43", "assign:0:24,access:8:24", ""]
    assert [row["spans"] for row in rows] == expected
    assert [row["base_sha256"] for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark):
    keys = random_tokens("base62", 40, 50)
    url_template = "😀 see https://host.com/v1/api-keys/{} now"
    cases = [
        *((url_template, key) for key in keys),
        *(
            (
                "https://host.com/my_hooks/{}/last-run",
                f"{key[:20]}-{key[20:30]}_{key[30:]}",
            )
            for key in keys
        ),
        *(("backup_{}-old", f"{key[:10]}/{key[10:30]}+{key[30:]}") for key in keys),
    ]
    non_secret = "/usr/share/my-project/AbstractSingletonProxyFactoryBean/state-of-the-art-results"
    *rows, non_secret_row = scan(
        spark,
        [
            *(text for template, key in cases for text in (key, template.format(key))),
            non_secret,
        ],
    )
    assert non_secret_row["secrets"] == []
    assert sum(row["redacted"] == "[SECRET]" for row in rows[::2]) > 0.9 * len(cases)
    for (template, key), standalone_row, embedded_row in zip(
        cases, rows[::2], rows[1::2], strict=True
    ):
        start = template.index("{}")
        is_covered = any(
            span["start"] <= start and start + len(key) <= span["end"]
            for span in embedded_row["secrets"]
        )
        assert is_covered == bool(standalone_row["secrets"])
        assert template != url_template or embedded_row[
            "redacted"
        ] == url_template.format(standalone_row["redacted"])
