"""Tests for quality signals against a pure-Python reference, and for host-level filtering."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from ticketlake.llm import quality, queries, queries_sql
from ticketlake.session import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_signals_match_reference_for_edge_case_and_boundary_texts(spark):
    five_gram = random_text(5, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n_words, 1) for n_words in (9, 10, 10)),
        *(
            f"{five_gram} {random_text(gap_length, 2)} {five_gram}"
            for gap_length in (39, 40)
        ),
        "x x x x x x",
        "a\n \na\n \na\r\nA\n<&>\x0b\x0c|\x1c\x85",
        "\n".join(random_text(100, line % 3_000) for line in range(4_000)),
    ]
    rows = collect_dicts(quality.evaluate_documents(make_documents(spark, texts)))
    assert len(rows) == len(texts)
    for row in rows:
        assert reference_signals(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_query_signals_match_duckdb_for_every_sample_document(spark, sample_dir):
    quality_df = queries.host_quality(spark, sample_dir)
    assert_same_rows(
        collect_sorted_tuples(quality_df.select(quality_df.columns[:7])),
        run_duckdb_query(queries_sql.QUALITY_SIGNALS, sample_dir),
    )


def test_drops_passing_pages_of_low_quality_host_unless_host_has_few_pages(spark):
    host_counts = {
        "https://WWW.Spam.example/a?b": (36, 40),
        "tiny.example": (2, 3),
        None: (9, 10),
    }
    host_counts |= {f"fine-{n}.example": (1, 20) for n in range(30)}
    pages = [
        (host, "junk" if n < n_failures else random_text(30, n))
        for host, (n_failures, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    docs = make_documents(
        spark, [text for _, text in pages], sources=[host for host, _ in pages]
    )
    passing_by_host = {
        row["host"]: row
        for row in collect_dicts(
            quality.evaluate_documents(docs).where("NOT base_failed")
        )
    }
    assert [host for host, row in passing_by_host.items() if not row["kept"]] == [
        "spam.example"
    ]
    assert (
        passing_by_host["tiny.example"]["host_failure_rate"]
        < 0.5
        < passing_by_host["spam.example"]["host_failure_rate"]
        < 36 / 40
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 60) for _ in range(5_000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = quality.BetaPrior.fit(
        create_local_df(spark, hosts, "host_docs bigint, host_failures bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_filter_preserves_other_columns_and_evaluates_duplicate_ids_separately(spark):
    passing_text = random_text(20, 0)
    docs = make_documents(
        spark,
        [passing_text, passing_text, "short", passing_text, None],
        ids=[1, 1, 1, None, None],
    )
    rows = collect_dicts(quality.drop_low_quality(with_conflicting_columns(docs)))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == {
        (1, passing_text): 2,
        (None, passing_text): 1,
    }
    assert conflicting_columns_preserved(rows)
    assert quality.drop_low_quality(make_documents(spark, [])).count() == 0


def test_invalid_utf8_bytes_count_as_characters(spark):
    # The malformed text is synthetic test data.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF2062' AS string) AS text", "'site' AS source"
    )
    assert collect_sorted_tuples(
        quality.evaluate_documents(docs).select("n_words", "word_chars")
    ) == [(2, 3)]
