"""Detect and redact secrets using known patterns and statistical randomness tests.

Every long token is scored with the tests in :mod:`randomness`. It is treated as ordinary text if the
Benjamini-Hochberg procedure rejects the hypothesis that it is random, and reported otherwise. The tests gain power
with length, so the procedure runs separately for each stratum (encoding and length bucket), over the distinct tokens
of the whole corpus. The p-value threshold rises in strata dominated by words, while almost no tokens are rejected
in strata dominated by keys.

All text processing uses column expressions, and document text is never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log10,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ticketlake.functions.binding import bind
from ticketlake.llm.arrays import prefix_scan
from ticketlake.llm.randomness import detect_encoding, p_value
from ticketlake.partitioning import repartition_small_input


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret.

    The secret is capture ``group`` of ``regex``. It must end the match and have at least ``min_length`` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# Sixteen characters hold 64 bits even in hex; shorter tokens are too weak for keys and too short to test.
CANDIDATE_PATTERN = SecretPattern("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
# No encoding uses both "+/" and "_-". A candidate that mixes them is split on each set and on both together, so a
# key containing either set stays intact.
_PART_PATTERNS = tuple(
    SecretPattern(
        CANDIDATE_PATTERN.kind,
        f"(?<![A-Za-z0-9{symbols}]){lookahead}[A-Za-z0-9{symbols}]{{16,}}",
    )
    for symbols, lookahead in (
        ("", ""),
        ("+/", "(?=[A-Za-z0-9]*+[+/])"),
        ("_-", "(?=[A-Za-z0-9]*+[_-])"),
    )
)
# Matches a path with plain directory names. Only its last segment is tested.
_PATH_REGEX = "^/?(?:(?:[a-z]{3,}|v[0-9]+)/)++[A-Za-z0-9]{16,}$"
FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "[SECRET]"
# Number of p-value bins per power of ten. Binning bounds the size of each stratum's histogram.
_LEVELS_PER_DECADE = 16
_SPAN_TYPE = "struct<kind: string, start: int, end: int>"


def find_secrets(
    docs: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``output_col``, an array of ``(kind, start, end)`` secret spans in ``text``, sorted by start, then pattern.

    Offsets are zero-based code point positions with an exclusive end. Spans from different patterns may overlap,
    but a ``random`` span is omitted if a pattern match covers it. Null text has no spans. Document ids are not used.
    An assignment's span covers only its value, or starts at the variable name if ``whole_matches`` is set.
    """
    text = coalesce(col("text"), lit(""))
    thresholds = compute_p_value_thresholds(docs, fdr)
    matches = [
        F.filter(
            _find_matches(text, pattern, whole_matches), _min_length_predicate(pattern)
        )
        for pattern in PATTERNS
    ]
    matches.append(
        F.filter(_token_spans(text), lambda span: _looks_random(span.value, thresholds))
    )
    return repartition_small_input(docs).withColumn(output_col, _merge_matches(matches))


def redact(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace the ``secrets`` spans in ``text`` with ``placeholder``, merging overlaps. Null text stays null."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end), lambda i: when(i < end, chars[i])), ""
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), lit(placeholder)),
            )

        return concat(
            array_join(transform(secrets, redact_segment), ""),
            slice_text(array_max(max_ends), size(chars)),
        )

    max_ends = prefix_scan(secrets["end"], greatest)
    redacted = bind(
        split(text, ""),
        lambda chars: bind(max_ends, lambda ends: replace_spans(chars, ends)),
    )
    return when(size(secrets) > 0, redacted).otherwise(text)


def compute_p_value_thresholds(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> dict[str, float]:
    """Compute each stratum's p-value threshold, at or below which tokens are classified as ordinary text.

    The false discovery rate ``fdr`` bounds the expected fraction of those tokens that are actually random. There are
    at most a few hundred strata: one per encoding and length bucket, with two buckets per power of two.
    """
    token = col("token")
    encoding = col("encoding")
    candidates = repartition_small_input(docs.select("text")).select(
        explode(_extract_all(col("text"), CANDIDATE_PATTERN)).alias("run")
    )
    tokens = candidates.select(
        explode(_split_candidate(col("run"), lit(0))["value"]).alias("token")
    )
    distinct_tokens = (
        tokens.withColumn("encoding", detect_encoding(token)).dropna().distinct()
    )
    level = floor(-log10(p_value(token, encoding)) * _LEVELS_PER_DECADE)
    histogram = distinct_tokens.groupBy(
        _stratum(token, encoding).alias("stratum"), level.alias("level")
    ).count()

    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    bin_upper_bound = F.pow(10.0, -col("level") / _LEVELS_PER_DECADE)
    significant_bins = histogram.withColumn("bar", fdr * cumulative_fraction).where(
        bin_upper_bound <= col("bar")
    )
    return dict(significant_bins.groupBy("stratum").max("bar").collect())


def _token_spans(text: Column) -> Column:
    return flatten(
        transform(
            _find_matches(text, CANDIDATE_PATTERN),
            lambda match: _split_candidate(match.value, match.start),
        )
    )


def _split_candidate(candidate: Column, start: Column) -> Column:
    """Return ``(start, end, value)`` for the candidate, or for its long parts if it mixes symbols from two encodings."""

    def make_span(offset: Column, value: Column) -> Column:
        return struct(
            offset.alias("start"),
            (offset + length(value)).alias("end"),
            value.alias("value"),
        )

    parts = F.filter(
        concat(*(_find_matches(candidate, pattern) for pattern in _PART_PATTERNS)),
        lambda part: ~part.value.rlike(_PATH_REGEX),
    )
    part_spans = transform(
        parts, lambda part: make_span(start + part.start, part.value)
    )
    return when(
        candidate.rlike("[+/]") & candidate.rlike("[_-]"), part_spans
    ).otherwise(array(make_span(start, candidate)))


def _stratum(token: Column, encoding: Column) -> Column:
    return concat_ws("/", encoding, floor(2 * log2(length(token) + 0.5)))


def _looks_random(token: Column, thresholds: Mapping[str, float]) -> Column:
    entries = ", ".join(
        f"'{stratum}', {threshold!r}D"
        for stratum, threshold in sorted(thresholds.items())
    )
    threshold_map = expr(f"CAST(map({entries}) AS map<string, double>)")

    def exceeds_threshold(encoding: Column) -> Column:
        threshold = coalesce(threshold_map[_stratum(token, encoding)], lit(0.0))
        return when(
            encoding.isNotNull(), p_value(token, encoding) > threshold
        ).otherwise(False)

    return bind(detect_encoding(token), exceeds_threshold)


def _min_length_predicate(pattern: SecretPattern):
    return lambda span: length(span.value) >= pattern.min_length


def _extract_all(text: Column, pattern: SecretPattern, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern.regex), group)


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return ``(start, end, value)`` for each match. End offsets are the cumulative sum of gap and match lengths."""

    def make_span(end: Column, match: Column) -> Column:
        start = end - length(match.whole if whole_matches else match.value)
        return struct(
            start.alias("start"), end.alias("end"), match.value.alias("value")
        )

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(full_matches))
        ends = prefix_scan(
            zip_with(
                gaps, full_matches, lambda gap, match: length(gap) + length(match)
            ),
            operator.add,
        )
        values = (
            _extract_all(text, pattern, pattern.group)
            if pattern.group
            else full_matches
        )
        matches = zip_with(
            full_matches,
            values,
            lambda match, value: struct(match.alias("whole"), value.alias("value")),
        )
        return when(
            size(full_matches) > 0, zip_with(ends, matches, make_span)
        ).otherwise(array())

    return bind(_extract_all(text, pattern), locate_matches)


def _merge_matches(matches: list[Column]) -> Column:
    """Merge span arrays into one sorted array. Expects one array per pattern, followed by the random-token spans."""
    kinds = lit([pattern.kind for pattern in (*PATTERNS, CANDIDATE_PATTERN)])

    def tag_with_rank(rank: int) -> Column:
        spans = transform(
            matches[rank], lambda span: struct(span.start, lit(rank), span.end)
        )
        return spans.cast("array<struct<start: int, rank: int, end: int>>")

    def drop_covered_tokens(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_longest = ~get(spans, i + 1).start.eqNullSafe(span.start)
            return (span.rank < len(PATTERNS)) | (
                is_longest & ((i == 0) | (get(max_ends, i - 1) < span.end))
            )

        return F.filter(spans, should_keep)

    sorted_spans = sort_array(concat(*map(tag_with_rank, range(len(matches)))))
    filtered_spans = bind(
        sorted_spans,
        lambda spans: bind(
            prefix_scan(spans["end"], greatest),
            lambda ends: drop_covered_tokens(spans, ends),
        ),
    )
    return transform(
        filtered_spans,
        lambda span: struct(kinds[span.rank], span.start, span.end).cast(_SPAN_TYPE),
    )
