"""Tests for the text, timestamp, prompt and vector column expressions."""

import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support.builders import evaluate_column_function
from tests.support.odd_tables import TEXTS
from ticketlake.functions import prompts, text, timestamps, vectors

PYTHON_WHITESPACE = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
NON_WHITESPACE = [
    "\N{ZERO WIDTH SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\0",
]
WHITESPACE_CASES = [
    f"{space}A{space}{space}b{space}" for space in PYTHON_WHITESPACE + NON_WHITESPACE
]


def test_strip_matches_python_strip(spark):
    assert evaluate_column_function(spark, text.strip, WHITESPACE_CASES) == [
        value.strip() for value in WHITESPACE_CASES
    ]


def test_tokens_match_python_lower_and_split(spark):
    values = [*WHITESPACE_CASES, *TEXTS, "İSTANBUL ΟΔΟΣ Straße Refund?"]
    assert evaluate_column_function(spark, text.tokens, [*values, None]) == [
        *(value.lower().split() for value in values),
        [],
    ]


def test_sentences_split_on_terminal_punctuation_followed_by_whitespace(spark):
    cases = {
        " Dr. Lee paid 3.50!\nOk ": ["Dr.", "Lee paid 3.50!", "Ok"],
        "one\ntwo": ["one\ntwo"],
        "Why?\N{NO-BREAK SPACE} So...  on.": ["Why?", "So...", "on."],
        " \t": [],
    }
    assert evaluate_column_function(spark, text.sentences, cases) == list(
        cases.values()
    )


def test_token_overlap_is_fraction_of_distinct_question_tokens(spark):
    cases = {"Refund refund CARD gone": 2 / 3, "refund?": 0.0, " ": 0.0, None: 0.0}
    overlaps = evaluate_column_function(
        spark, lambda question: text.token_overlap(question, lit("card REFUND")), cases
    )
    assert overlaps == list(cases.values())


def test_lenient_timestamp_parsing_normalizes_to_iso_8601(spark):
    cases = {
        "2024-03-05": "2024-03-05T00:00:00+00:00",
        " 03/05/2024 10:20 ": "2024-03-05T10:20:00+00:00",
        "2024-03-05T10:20:30.5+02:00": "2024-03-05T10:20:30.500000+02:00",
        "2024-03-05 10:20:30.000Z": "2024-03-05T10:20:30+00:00",
        **dict.fromkeys(
            [
                "2025-02-29",
                "13/01/2024",
                "2024-03-05 24:00",
                "2024-03-05 00:00+18:01",
                "junk",
                None,
            ]
        ),
    }
    assert evaluate_column_function(spark, timestamps.iso_timestamp, cases) == list(
        cases.values()
    )


def test_strict_timestamp_parsing_requires_full_rfc3339(spark):
    cases = {
        "2025-03-31t23:30:00.1234569-02:00": datetime(
            2025, 4, 1, 1, 30, 0, 123456, UTC
        ),
        **dict.fromkeys(
            [
                "2025-03-05",
                "2025-03-05T10:20:30",
                "2025-03-05 10:20:30Z",
                "2025-02-30T00:00:00Z",
                None,
            ]
        ),
    }
    assert evaluate_column_function(spark, timestamps.rfc3339_instant, cases) == list(
        cases.values()
    )


def test_rating_parses_decimals_and_defaults_to_zero(spark):
    cases = {" 7 ": 7, "9.": 9, ".5": 0.5, "1e1": 10, "42": 42, "-1": -1}
    cases |= dict.fromkeys(["8/10", "7d", "7,5", "nan", "inf", "1e999", "", None], 0)
    assert evaluate_column_function(spark, prompts.rating, cases) == list(
        cases.values()
    )


def test_citations_are_ticket_ids_in_innermost_brackets(spark):
    # These replies are synthetic test data.
    cases = {
        "See [T-2][T-1] and [ T-2 , T-3,x]": ["T-1", "T-2", "T-3"],
        "[[T-4]] [t-5] [T-] T-6": ["T-4"],
        None: [],
    }
    assert evaluate_column_function(spark, prompts.citations, cases) == list(
        cases.values()
    )


def test_prompts_insert_text_verbatim(spark):
    rating_prompts = evaluate_column_function(
        spark,
        lambda question: prompts.build_rating_prompt(question, lit("{p}\n"), "Rate."),
        ["100%s", None],
    )
    assert rating_prompts == [
        "Rate.\n\nQuery: 100%s\nPassage: {p}\n",
        "Rate.\n\nQuery: \nPassage: {p}\n",
    ]
    grounded_prompts = evaluate_column_function(
        spark,
        lambda question: prompts.build_grounded_prompt(
            question, lit("[T-1] x"), "Cite."
        ),
        ["Why?"],
    )
    assert grounded_prompts == ["Cite.\n\nContext:\n[T-1] x\n\nQuestion: Why?\nAnswer:"]


def test_norm_is_null_unless_vector_is_finite_with_expected_dimension(spark):
    values = [
        [3.0, 4.0],
        [0.0, 0.0],
        [3.0],
        [3.0, None],
        [3.0, float("nan")],
        [3.0, float("inf")],
        None,
    ]
    assert (
        evaluate_column_function(
            spark, lambda vector: vectors.norm(vector, 2), values, "array<float>"
        )
        == [5, 0] + [None] * 5
    )


def test_cosine_is_scale_invariant_and_zero_for_zero_vector(spark):
    def cosine_to_reference(vector):
        return vectors.cosine(
            vector, vectors.norm(vector, 2), lit([3.0, 4.0]), lit(5.0)
        )

    cosines = evaluate_column_function(
        spark,
        cosine_to_reference,
        [[9.0, 0.0], [0.0, -1.0], [0.0, 0.0], None],
        "array<float>",
    )
    assert cosines == [pytest.approx(0.6), pytest.approx(-0.8), 0, None]
