"""Trimming, tokenisation and sentence splitting based on a shared definition of whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    try_divide,
)

from ticketlake.functions.binding import bind

# Whitespace as defined by Python's str.split(): Unicode whitespace plus the separators U+001C to U+001F.
UNICODE_WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
WHITE_SPACE = UNICODE_WHITE_SPACE + "\x1c\x1d\x1e\x1f"
# The same set for a Java regex character class under (?U). Listing each character is many times slower.
_WHITE_SPACE_CLASS = r"\s\x1c-\x1f"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing ``characters`` (whitespace by default)."""
    return btrim(text, lit(characters))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split on whitespace. Punctuation stays attached; null yields an empty array."""
    lowercased = coalesce(lower(text), lit(""))
    return regexp_extract_all(lowercased, lit(f"(?U)[^{_WHITE_SPACE_CLASS}]+"), 0)


def sentences(text: Column | str) -> Column:
    """Trim the text and split it into sentences on whitespace that follows ``.``, ``!`` or ``?``."""
    return array_remove(
        split(strip(text), f"(?U)(?<=[.!?])[{_WHITE_SPACE_CLASS}]+"), ""
    )


def token_overlap(question: Column | str, passage: Column | str) -> Column:
    """Return the fraction of distinct question tokens found in the passage, or 0 if the question has no tokens."""
    passage_tokens = tokens(passage)
    overlap = bind(
        array_distinct(tokens(question)),
        lambda terms: try_divide(
            size(array_intersect(terms, passage_tokens)), size(terms)
        ),
    )
    return coalesce(overlap, lit(0.0))
