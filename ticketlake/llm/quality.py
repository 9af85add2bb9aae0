"""Document-level and host-level quality filters.

If most of a host's documents fail the rules, all of its documents are rejected, including those that passed. Raw
failure rates could reject a host based on a single bad page, so each rate is shrunk towards a beta prior fitted to
all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    when,
    xxhash64,
)

from ticketlake.llm.batches import (
    TokenizedTexts,
    map_column,
    mix64,
    generate_salts,
    limit_arrow_batch_size,
)
from ticketlake.llm.frames import text_hash
from ticketlake.llm.lookups import Lookup, document_keys
from ticketlake.partitioning import skew_join
from ticketlake.session import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_DOMAIN_REGEX = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Bounds on the prior's effective sample size in documents, so it always has some weight but a host can outweigh it.
_PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds (counts and percentages) and the failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_100_words: int = 50
    max_duplicate_lines_percent: int = 60
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions of the word-based rules, keyed by rule name."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_words_percent * col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        return self.base_failures() | {
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * col("n_words"),
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_lines_percent * col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, defined by its ``mean`` and ``strength`` (effective number of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit a beta-binomial model to ``host_stats(host_docs, host_failures)``.

        Uses the method of moments (Kleinman, JASA 1973). Only overdispersion counts, so sampling noise from many
        small hosts is not mistaken for real variation between hosts.
        """
        n_hosts, n_docs, n_failures, squared_docs, squared_failures = (
            host_stats.selectExpr(
                "count(*)",
                "sum(host_docs)",
                "sum(host_failures)",
                "sum(pow(host_docs, 2))",
                "sum(pow(host_failures, 2) / host_docs)",
            ).first()
        )
        min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
        mean = n_failures / n_docs if n_hosts else 0.0
        if (
            not 0 < mean < 1
            or (denominator := n_docs - squared_docs / n_docs - (n_hosts - 1)) <= 0
        ):
            return cls(mean, max_strength)
        chi_squared = (squared_failures - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / denominator
        return cls(
            mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
        )

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def extract_host(source: Column | str) -> Column:
    """Extract the lowercase domain, without ``www.``, from a URL or bare hostname. Return null if there is none."""
    return nullif(regexp_extract(lower(trim(source)), _DOMAIN_REGEX, 1), lit(""))


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs(doc_id, text, source)``, omitting the text from the result.

    Returns ``doc_id``, the ``SIGNALS``, ``base_failed``, ``failed_rules``, the ``host`` with its statistics, and
    ``kept``, which is true if no rule failed and the host is not rejected. Null text has no words and so fails.
    Documents without a host are subject only to the document rules. Duplicate rows each count towards their host's
    statistics.
    """
    passthrough = ["doc_id", col(source_col).alias("source"), text_hash()]
    signals = map_column(
        docs,
        col("text"),
        ", ".join(f"{name} bigint" for name in SIGNALS),
        lambda: _compute_signals,
        *passthrough,
    )
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in rules.failures().items()))
    )
    rule_columns = {
        "base_failed": greatest(*rules.base_failures().values()),
        "failed_rules": failed_rules,
    }
    with limit_arrow_batch_size(docs.sparkSession):
        rule_results = materialize(
            signals.withColumns({**rule_columns, "host": extract_host("source")})
        )
    joined = skew_join(
        rule_results, evaluate_hosts(rule_results, rules), "host", "left"
    ).fillna({"host_rejected": False})
    return joined.withColumn(
        "kept", expr("size(failed_rules) = 0 AND NOT host_rejected")
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_results(host, failed_rules)`` by host and flag the rejected hosts.

    Returns ``host, host_docs, host_failures, host_failure_rate, host_rejected``. Both the smoothed and the raw rate
    must exceed the threshold, so a low-quality corpus does not cause a host with clean pages to be rejected.
    """
    counts = [
        expr("count(*) AS host_docs"),
        expr("count_if(size(failed_rules) > 0) AS host_failures"),
    ]
    host_stats = materialize(
        rule_results.where("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    n_failures = col("host_failures")
    n_docs = col("host_docs")
    smoothed_rate = BetaPrior.fit(host_stats).shrink(n_failures, n_docs)
    is_rejected = (
        least(smoothed_rate, n_failures / n_docs) > rules.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, preserving all columns."""
    failed = evaluate_documents(docs, rules, source_col).where("NOT kept")
    rejected_keys = Lookup.of(
        failed.selectExpr(
            "doc_id", "text_hash", "xxhash64(source) AS origin"
        ).distinct()
    )
    return rejected_keys.join_to(
        docs, document_keys() | {"origin": xxhash64(source_col)}, "left_anti"
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.only(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    n_distinct_lines = np.bincount(
        np.unique(lines.owners << 32 | lines.codes) >> 32, minlength=len(texts)
    )
    return {
        "n_words": words.counts,
        "word_chars": words.sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        "n_dup_lines": lines.counts - n_distinct_lines,
        "n_repeat_words": words.sums(_repeated_window_mask(words)),
        "n_lines": lines.counts,
    }


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram occurring more than once in the same text."""
    hashes = mix64(
        generate_salts(len(words.vocabulary))[words.codes]
        + words.owners.astype(np.uint64)
    )
    starts, window_hashes = words.windows(hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[
        pc.is_in(window_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[duplicate_starts + offset] = True
    return mask
